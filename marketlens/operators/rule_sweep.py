"""Entry rules under tighter and looser limits, judged by the move that followed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.bars import by_series, with_position, with_volume_24h
from marketlens.operators.features import HORIZON, THRESHOLD
from marketlens.operators.indicators import with_native_indicators, with_recursive_indicators
from marketlens.operators.levels import levels_asof
from marketlens.operators.signals import gates
from marketlens.session import materialize

SERIES = ["symbol", "market"]
RSI_LIMITS = {"LONG": (25.0, 30.0, 35.0, 40.0), "SHORT": (60.0, 65.0, 70.0, 75.0)}
VOLUME_LIMITS = (1.0, 1.5, 2.0, 3.0)
LEVEL_LIMITS = (0.0025, 0.005, 0.01)
LIMITS = ["rsi_limit", "volume_limit", "level_limit"]


def _nearest(price: Column, levels: str) -> Column:
    """Relative distance to the nearest level; NULL without one."""
    return F.array_min(F.transform(levels, lambda x: F.try_divide(F.abs(price - x), x)))


def _doubles(values: tuple[float, ...]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def tested_bars(bars: DataFrame) -> DataFrame:
    """Bars past the history and liquidity gates that have a bar ``HORIZON``
    later: rsi, vol_ratio, distance to the nearest level of each kind, and
    whether the price rose or fell by more than the expected move."""
    by_time = Window.partitionBy(*SERIES).orderBy("ts")
    base = by_series(bars.select(*SERIES, "ts", "open", "high", "low", "close", "volume"))
    known = with_position(levels_asof(with_volume_24h(with_native_indicators(base))))
    later = F.lead(F.struct("high", "low"), HORIZON).over(by_time)
    price = F.col("close")
    read = (known.withColumn("later", later)
            .select(*SERIES, "ts", "i", "close", "vol_24h", "vol_ratio", F.col("later").isNotNull().alias("followed"),
                    _nearest(price, "supports").alias("to_support"), _nearest(price, "resistances").alias("to_resistance"),
                    (F.col("later.high") > price * (F.lit(1.0) + F.lit(THRESHOLD))).alias("rose"),
                    (F.col("later.low") < price * (F.lit(1.0) - F.lit(THRESHOLD))).alias("fell")))
    return with_recursive_indicators(read, only=("rsi",)).where(gates() & F.col("followed"))


def entry_rule_sweep(bars: DataFrame) -> DataFrame:
    """One row per side and combination of limits: bars that meet all three,
    their series, hits, hit_rate, and base_rate over all tested bars.

    Bars are first counted by the limits they pass, so what is spread over the
    combinations is a few rows per series and not every bar.
    """
    def passed(side: str, level: str, hit: str) -> Column:
        beyond = (lambda x: F.col("rsi") < x) if side == "LONG" else (lambda x: F.col("rsi") > x)
        return F.struct(
            F.lit(side).alias("side"), F.filter(_doubles(RSI_LIMITS[side]), beyond).alias("rsi_limits"),
            F.filter(_doubles(VOLUME_LIMITS), lambda x: F.col("vol_ratio") > x).alias("volume_limits"),
            F.filter(_doubles(LEVEL_LIMITS), lambda x: F.col(level) <= x).alias("level_limits"), F.col(hit).alias("hit"))

    sides = F.array(passed("LONG", "to_support", "rose"), passed("SHORT", "to_resistance", "fell"))
    counted = (tested_bars(bars).select(*SERIES, F.explode(sides).alias("s")).select(*SERIES, "s.*")
               .groupBy(*SERIES, "side", "rsi_limits", "volume_limits", "level_limits")
               .agg(F.count("*").alias("bars"), F.sum(F.col("hit").cast("long")).alias("hits")))
    counted = materialize(counted, "rule_sweep")
    met = counted
    for limit in LIMITS:
        met = met.withColumn(limit, F.explode(f"{limit}s"))
    met = (met.groupBy(*SERIES, "side", *LIMITS).agg(F.sum("bars").alias("bars"), F.sum("hits").alias("hits"))
           .groupBy("side", *LIMITS).agg(F.sum("bars").alias("bars"), F.count("*").alias("series"), F.sum("hits").alias("hits")))
    every = counted.groupBy("side").agg((F.sum("hits") / F.sum("bars")).alias("base_rate"))
    grid = bars.sparkSession.createDataFrame(
        [(side, r, v, d) for side, limits in RSI_LIMITS.items() for r in limits for v in VOLUME_LIMITS for d in LEVEL_LIMITS],
        "side string, rsi_limit double, volume_limit double, level_limit double")
    count = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("bars", "series", "hits")}
    return (grid.join(met, ["side", *LIMITS], "left").join(every, "side", "left")
            .select("side", *LIMITS, *[v.alias(k) for k, v in count.items()], (F.col("hits") / F.col("bars")).alias("hit_rate"), "base_rate"))
