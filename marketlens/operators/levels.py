"""Support and resistance levels from local price pivots.

Bar j is a support pivot when it has a bar on each side and its low equals
the minimum of the three lows (equal values count); a resistance pivot
likewise with highs and the maximum.  A scan tests the price against the
last ``keep`` pivots of each kind, oldest first, repeats kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["symbol", "market"]
KEEP = 30
NEAR = 0.005


def _w(keys):
    return Window.partitionBy(*keys).orderBy("ts")


def with_pivots(bars: DataFrame, keys: list[str] = SERIES) -> DataFrame:
    """Add boolean ``is_support`` and ``is_resistance``."""
    w = _w(keys)
    pl, nl = F.lag("low").over(w), F.lead("low").over(w)
    ph, nh = F.lag("high").over(w), F.lead("high").over(w)
    return (bars
            .withColumn("is_support", F.coalesce(pl.isNotNull() & nl.isNotNull()
                                                 & (F.col("low") == F.least(pl, F.col("low"), nl)), F.lit(False)))
            .withColumn("is_resistance", F.coalesce(ph.isNotNull() & nh.isNotNull()
                                                    & (F.col("high") == F.greatest(ph, F.col("high"), nh)),
                                                    F.lit(False))))


def last_levels(bars: DataFrame, kind: str, keep: int = KEEP, keys: list[str] = SERIES) -> DataFrame:
    """Per series: the last ``keep`` pivot levels in time order and the pivot count.

    ``kind`` is ``"support"`` (lows) or ``"resistance"`` (highs).  Pivots are
    ranked from the end with a running count in the same window pass, so at
    most ``keep`` values per series are collected.
    """
    flag, value, out = (("is_support", "low", "supports") if kind == "support"
                        else ("is_resistance", "high", "resistances"))
    run = _w(keys).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    hit = F.col(flag).cast("int")
    # rank from the end = pivots in all - pivots before; a frame reaching to
    # the partition end would be re-aggregated for every row
    flagged = with_pivots(bars, keys).withColumn("_rank", F.sum(hit).over(whole) - F.sum(hit).over(run) + hit)
    kept = F.when(F.col(flag) & (F.col("_rank") <= keep), F.struct("ts", F.col(value).alias("level")))
    agg = flagged.groupBy(*keys).agg(F.sort_array(F.collect_list(kept)).alias("_levels"),
                                     F.sum(F.col(flag).cast("long")).alias("pivots"))
    return agg.select(*keys, F.transform("_levels", lambda x: x["level"]).alias(out), "pivots")


def levels_asof(bars: DataFrame, keep: int = KEEP, keys: list[str] = SERIES) -> DataFrame:
    """At every bar, the support and resistance levels known then.

    A pivot at bar j is known from bar j + 1 (it needs its right neighbour),
    so it is stamped there.  Stamps are numbered by a running count, and the
    last ``keep`` are gathered with a range frame over that number; a frame
    only changes at a new stamp, so the cost is about ``keep`` per pivot.
    """
    w = _w(keys)
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    stamped = (with_pivots(bars, keys)
               .withColumn("_s_new", F.lag(F.when(F.col("is_support"), F.col("low"))).over(w))
               .withColumn("_r_new", F.lag(F.when(F.col("is_resistance"), F.col("high"))).over(w)))
    counted = (stamped
               .withColumn("_ks", F.sum(F.col("_s_new").isNotNull().cast("long")).over(run))
               .withColumn("_kr", F.sum(F.col("_r_new").isNotNull().cast("long")).over(run)))
    by_s = Window.partitionBy(*keys).orderBy("_ks").rangeBetween(-(keep - 1), 0)
    by_r = Window.partitionBy(*keys).orderBy("_kr").rangeBetween(-(keep - 1), 0)
    out = (counted.withColumn("supports", F.collect_list("_s_new").over(by_s))
           .withColumn("resistances", F.collect_list("_r_new").over(by_r)))
    return out.drop("_s_new", "_r_new", "_ks", "_kr", "is_support", "is_resistance")


def near_any(price: Column, levels: Column, threshold: float = NEAR) -> Column:
    """True when some level L has abs(price - L) / L <= threshold; false when none."""
    return F.coalesce(F.exists(levels, lambda lvl: F.try_divide(F.abs(price - lvl), lvl) <= F.lit(threshold)),
                      F.lit(False))
