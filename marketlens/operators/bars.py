"""Positions, lookback cut, history and liquidity gates.

Every window counts rows, not time: gaps in a series are not filled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["symbol", "market"]
LOOKBACK = 3000
LOAD_MIN_BARS = 100
ANALYSE_MIN_BARS = 200
DAY_BARS = 96
MIN_DAY_VOLUME = 5_000_000.0
#: Rows that one task sorts where their number is known beforehand.
PART_ROWS = 250_000


def by_series(frame: DataFrame, keys: list[str] = SERIES, rows: int = 0) -> DataFrame:
    """Hash-partition ``frame`` by series into ``spark.sql.shuffle.partitions``
    parts, or more if it has so many ``rows`` that a part would pass ``PART_ROWS``.

    This is the one exchange a chain of series windows and grouped pandas
    passes needs; every later operator keyed by the series reuses it.  The
    count is explicit on purpose: adaptive execution would otherwise merge
    the few bytes per series into a handful of partitions and leave the
    CPU-heavy per-series work (recursions, model fits) to a few tasks.
    """
    n = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return frame.repartition(max(n, -(-rows // PART_ROWS)), *keys)


def by_time(keys: list[str] = SERIES) -> Window:
    return Window.partitionBy(*keys).orderBy("ts")


def with_position(bars: DataFrame, keys: list[str] = SERIES) -> DataFrame:
    """Add ``i``, the 0-based position of each bar in its series."""
    return bars.withColumn("i", (F.row_number().over(by_time(keys)) - 1).cast("int"))


def recent_candles(bars: DataFrame, n: int = LOOKBACK, keys: list[str] = SERIES) -> DataFrame:
    """Each series cut to its ``n`` latest bars, with position ``i`` and ``age``.

    ``age`` is 1 for the newest bar.  Both follow from one sort by time, which
    later windows over the series reuse, and the number of bars in the series.
    """
    numbered = (bars.withColumn("_nth", F.row_number().over(by_time(keys)))
                .withColumn("_bars", F.count("*").over(Window.partitionBy(*keys))))
    kept = numbered.withColumn("age", (F.col("_bars") - F.col("_nth") + 1).cast("int")).where(F.col("age") <= n)
    return kept.withColumn("i", (F.least(F.col("_bars"), F.lit(n)) - F.col("age")).cast("int")).drop("_nth", "_bars")


def history_gate(bars: DataFrame, n: int = LOOKBACK, load_min: int = LOAD_MIN_BARS,
                 analyse_min: int = ANALYSE_MIN_BARS, keys: list[str] = SERIES) -> DataFrame:
    """Per series: bars (capped at the lookback), loaded and analysed flags."""
    counted = bars.groupBy(*keys).agg(F.least(F.count("*"), F.lit(n)).cast("long").alias("bars"))
    return counted.select(*keys, "bars", (F.col("bars") >= load_min).alias("loaded"),
                          (F.col("bars") >= analyse_min).alias("analysed"))


def with_volume_24h(bars: DataFrame, day_bars: int = DAY_BARS, keys: list[str] = SERIES) -> DataFrame:
    """Add ``window_bars`` and ``vol_24h``: volume over the bar and the
    ``day_bars - 1`` bars before it."""
    frame = by_time(keys).rowsBetween(-(day_bars - 1), 0)
    return (bars.withColumn("vol_24h", F.sum("volume").over(frame))
            .withColumn("window_bars", F.count("*").over(frame).cast("int")))


def liquidity_gate(bars: DataFrame, day_bars: int = DAY_BARS, min_volume: float = MIN_DAY_VOLUME,
                   keys: list[str] = SERIES) -> DataFrame:
    """Per series: latest bar time, volume of its latest ``day_bars`` bars and
    whether that reaches ``min_volume``.  One row per series, liquid or not.

    The volume is the rolling 24-hour sum read at the newest bar, so it is the
    same number the every-bar gate sees there.  The aggregate reuses the
    window's partitioning: no second exchange.
    """
    rolled = with_volume_24h(bars, day_bars, keys)
    agg = rolled.groupBy(*keys).agg(F.max("ts").alias("ts"), F.max_by("vol_24h", "ts").alias("vol_24h"))
    return agg.withColumn("liquid", F.col("vol_24h") >= F.lit(min_volume))
