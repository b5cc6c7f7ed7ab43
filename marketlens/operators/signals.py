"""Entry rules, take-profit tiers and trade levels.

The rules read one row per bar: position, 24-hour volume, RSI, volume
ratio and the support and resistance levels known at the bar.  Every rule
input is a column, so the rules also run on a stand-in confidence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.bars import ANALYSE_MIN_BARS, MIN_DAY_VOLUME, by_series, with_position, with_volume_24h
from marketlens.operators.indicators import with_native_indicators, with_recursive_indicators
from marketlens.operators.levels import levels_asof, near_any

SERIES = ["symbol", "market"]
CONFIDENCE = 0.75
RSI_LOW = 35.0
RSI_HIGH = 70.0
SURGE = 1.5
STOP_PERCENT = 10


def signal_panel(bars: DataFrame, keys: list[str] = SERIES) -> DataFrame:
    """Bars with i, price, vol_24h, vol_ratio, rsi and whether the price is near
    a support or resistance known at the bar.  All native windows run before
    the one grouped pass, which gets no more than the rules read."""
    base = by_series(bars.select(*keys, "ts", "open", "high", "low", "close", "volume"), keys)
    native = levels_asof(with_volume_24h(with_native_indicators(base, keys), keys=keys), keys=keys)
    rules = with_position(native, keys).select(
        *keys, "ts", "i", "close", "vol_24h", "vol_ratio",
        near_any(F.col("close"), F.col("supports")).alias("near_support"),
        near_any(F.col("close"), F.col("resistances")).alias("near_resistance"))
    return with_recursive_indicators(rules, keys, only=("rsi",)).withColumnRenamed("close", "price")


def gates(min_bars: int = ANALYSE_MIN_BARS, min_volume: float = MIN_DAY_VOLUME) -> Column:
    """History (position) and liquidity (24-hour volume) gates of a bar."""
    return (F.col("i") >= min_bars - 1) & (F.col("vol_24h") >= F.lit(min_volume))


def entry_side(confidence: Column | None = None) -> Column:
    """'LONG', 'SHORT' or NULL by the entry rules; NULL inputs fail a test.
    Without ``confidence`` the confidence test is left out."""
    # cheap comparisons first: the level test only runs where they hold
    surge = F.col("vol_ratio") > F.lit(SURGE)
    long_ = (F.col("rsi") < F.lit(RSI_LOW)) & surge
    short = (F.col("rsi") > F.lit(RSI_HIGH)) & surge
    if confidence is not None:
        sure = confidence > F.lit(CONFIDENCE)
        long_, short = sure & long_, sure & short
    long_ = long_ & F.col("near_support")
    short = short & F.col("near_resistance")
    return (F.when(F.coalesce(long_, F.lit(False)), F.lit("LONG"))
            .when(F.coalesce(short, F.lit(False)), F.lit("SHORT")))


def tp_percent(confidence: Column) -> Column:
    """30 above 0.88, 20 above 0.82, else 10."""
    return F.when(confidence > 0.88, F.lit(30)).when(confidence > 0.82, F.lit(20)).otherwise(F.lit(10))


def round4(x: Column) -> Column:
    """x rounded to 4 decimals, halves to even, on the double value."""
    return F.rint(x * F.lit(10000.0)) / F.lit(10000.0)


def with_trade_levels(frame: DataFrame, confidence: str = "boosted") -> DataFrame:
    """Add tp_percent, sl_percent, tp and sl for rows with ``side`` and ``price``."""
    tpp = tp_percent(F.col(confidence))
    up = F.col("side") == "LONG"
    tp_move = F.col("tp_percent").cast("double") / F.lit(100.0)
    sl_move = F.col("sl_percent").cast("double") / F.lit(100.0)
    one = F.lit(1.0)
    return (frame.withColumn("tp_percent", tpp)
            .withColumn("sl_percent", F.lit(STOP_PERCENT))
            .withColumn("tp", F.when(up, round4(F.col("price") * (one + tp_move)))
                        .otherwise(round4(F.col("price") * (one - tp_move))))
            .withColumn("sl", F.when(up, round4(F.col("price") * (one - sl_move)))
                        .otherwise(round4(F.col("price") * (one + sl_move)))))
