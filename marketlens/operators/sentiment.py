"""News mood per asset: latest response, as-of lookup per bar, confidence boost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.time import epoch_day
from marketlens.sources.news import scored_responses

STRONG = 0.3
BOOST = 0.1
CAP = 0.99
BAR_MINUTES = 15


def label(sentiment: Column) -> Column:
    """'positive' above 0.3, 'negative' below -0.3, else 'neutral'."""
    return (F.when(sentiment > STRONG, F.lit("positive"))
            .when(sentiment < -STRONG, F.lit("negative"))
            .otherwise(F.lit("neutral")))


def latest_sentiment(scored: DataFrame) -> DataFrame:
    """Per base, its latest scored response (greatest fetched_at, then id),
    whatever its status.  Scores are taken map-side, so only small rows
    reach the shuffle."""
    pick = F.max_by(F.struct("response_id", "fetched_at", "votes", "sentiment"),
                    F.struct("fetched_at", "response_id"))
    best = scored.groupBy("base").agg(pick.alias("_r")).select("base", "_r.*")
    return best.select("base", "response_id", "fetched_at", "votes", "sentiment",
                       label(F.col("sentiment")).alias("label"))


def news_sentiment(news: DataFrame) -> DataFrame:
    """Each asset's current news mood from its latest stored response."""
    return latest_sentiment(scored_responses(news))


def sentiment_asof(bars: DataFrame, news: DataFrame, bar_minutes: int = BAR_MINUTES) -> DataFrame:
    """For every bar (with ``base``), the sentiment known when the bar closed.

    A bar at ts sees the latest response fetched up to ts + bar length
    (greatest fetched_at, then id); none gives id NULL and 0.0.

    Bars and scored responses are merged on one time line per (base, day):
    at equal times a response sorts before the bar and equal-time responses
    by id, so a running ``last`` finds the answer within the day.  The last
    response of each earlier day comes from a small per-(base, day) table
    carried forward by a running ``last``.  Splitting by day keeps a heavily
    polled asset from landing in one task.
    """
    scored = scored_responses(news)
    horizon = F.col("ts") + F.expr(f"INTERVAL {bar_minutes} MINUTES")
    bar_rows = (bars.select("base", "symbol", "market", "ts", horizon.alias("_t"))
                .withColumn("_kind", F.lit(1)).withColumn("_rid", F.lit(None).cast("long"))
                .withColumn("_s", F.lit(None).cast("double")))
    resp_rows = scored.select("base", F.lit(None).cast("string").alias("symbol"),
                              F.lit(None).cast("string").alias("market"),
                              F.lit(None).cast("timestamp").alias("ts"), F.col("fetched_at").alias("_t"),
                              F.lit(0).alias("_kind"), F.col("response_id").alias("_rid"),
                              F.col("sentiment").alias("_s"))
    merged = bar_rows.unionByName(resp_rows).withColumn("_day", epoch_day("_t"))
    within_day = (Window.partitionBy("base", "_day").orderBy("_t", "_kind", "_rid")
                  .rowsBetween(Window.unboundedPreceding, 0))
    known = F.last(F.when(F.col("_kind") == 0, F.struct(F.col("_rid").alias("rid"), F.col("_s").alias("s"))),
                   ignorenulls=True).over(within_day)
    bars_known = merged.withColumn("_known", known).where(F.col("_kind") == 1)
    # last response of each (base, day), then for each day the last of any earlier day
    day_last = (resp_rows.withColumn("_day", epoch_day("_t")).groupBy("base", "_day")
                .agg(F.max_by(F.struct(F.col("_rid").alias("rid"), F.col("_s").alias("s")),
                              F.struct("_t", "_rid")).alias("_dl")))
    bar_days = (bars_known.select("base", "_day").distinct().withColumn("_order", F.lit(0))
                .withColumn("_dl", F.lit(None).cast(day_last.schema["_dl"].dataType)))
    # within a day the bar-day row sorts first, so it only sees earlier days
    days = bar_days.unionByName(day_last.withColumn("_order", F.lit(1)))
    earlier = Window.partitionBy("base").orderBy("_day", "_order").rowsBetween(Window.unboundedPreceding, -1)
    carried = (days.withColumn("_before", F.last("_dl", ignorenulls=True).over(earlier))
               .where(F.col("_order") == 0).select("base", "_day", "_before"))
    out = bars_known.join(carried, ["base", "_day"], "left")
    best = F.coalesce(F.col("_known"), F.col("_before"))
    return out.select("symbol", "market", "base", "ts", best["rid"].alias("response_id"),
                      F.coalesce(best["s"], F.lit(0.0)).alias("sentiment"))


def boost(proba: Column, sentiment: Column) -> Column:
    """Confidence raised by 0.1 and capped at 0.99 when the mood is strong
    either way; otherwise unchanged and uncapped.  NULL stays NULL."""
    return (F.when(proba.isNull(), F.lit(None).cast("double"))
            .when(F.abs(sentiment) > STRONG, F.least(proba + F.lit(BOOST), F.lit(CAP)))
            .otherwise(proba))
