"""How much of a pair's movement it shares with the whole market and with its sector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["symbol", "market"]


def price_changes(bars: DataFrame, bar: str = "15 minutes") -> DataFrame:
    """``bars`` with ``change``, relative to the bar right before; bars behind a gap are left out."""
    w = Window.partitionBy(*SERIES).orderBy("ts")
    follows = F.lag("ts").over(w) + F.expr(f"INTERVAL {bar}") == F.col("ts")
    return bars.withColumn("change", F.when(follows, F.col("close") / F.lag("close").over(w) - 1)).where(F.col("change").isNotNull())


def _others(changes: DataFrame, spot: DataFrame, group: list[str], name: str) -> DataFrame:
    """Add ``name``: the mean change at the time of all ``spot`` series of the group but those of the row's own base.

    Sums per base and per group stand in for the series, so no pair of series ever meets."""
    own = spot.groupBy(*group, "base").agg(F.sum("change").alias("_own"), F.count("*").alias("_own_n"))
    every = own.groupBy(*group).agg(F.sum("_own").alias("_sum"), F.sum("_own_n").alias("_n"))
    left = F.col("_n") - F.coalesce("_own_n", F.lit(0))
    mean = F.when(left > 0, (F.col("_sum") - F.coalesce("_own", F.lit(0.0))) / left)
    return changes.join(every, group, "left").join(own, [*group, "base"], "left").withColumn(name, mean).drop("_own", "_own_n", "_sum", "_n")


def market_exposure(bars: DataFrame, sectors: DataFrame) -> DataFrame:
    """Per series: bars with a market value, beta against the market, and correlation with market and sector.

    ``bars`` are clean bars of USDT series with their ``base``.  The market is the
    mean of all spot pairs of other bases; the sector likewise, over the bases that
    ``sectors`` puts in the same one.  The three figures are NULL with fewer than two
    bars or where either side never moves.
    """
    changes = price_changes(bars).join(sectors.select("base", "sector"), "base", "left").select("base", "sector", *SERIES, "ts", "change")
    spot = changes.where(F.col("market") == "spot")
    placed = _others(_others(changes, spot, ["ts"], "everyone"), spot.where(F.col("sector").isNotNull()), ["ts", "sector"], "peers")

    def varied(other: str, figure: Column) -> Column:
        both = F.col("change").isNotNull() & F.col(other).isNotNull()
        moves = [F.max(F.when(both, F.col(c))) > F.min(F.when(both, F.col(c))) for c in ("change", other)]
        return F.when(moves[0] & moves[1], figure)

    change = F.when(F.col("everyone").isNotNull(), F.col("change"))
    return placed.groupBy(*SERIES).agg(
        F.count("everyone").alias("bars"), varied("everyone", F.covar_pop(change, "everyone") / F.var_pop("everyone")).alias("beta"),
        varied("everyone", F.corr("change", "everyone")).alias("market_corr"), varied("peers", F.corr("change", "peers")).alias("sector_corr"))
