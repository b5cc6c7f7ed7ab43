"""How prices move in the hours after a news response."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.sentiment import BAR_MINUTES, label
from marketlens.operators.universe import usdt_series
from marketlens.sources.news import results, scored_responses

SERIES = ["symbol", "market"]
HOURS = 4
MOVE = 0.025


def _minutes(n: int) -> Column:
    return F.expr(f"INTERVAL {n} MINUTES")


def news_reaction(bars: DataFrame, news: DataFrame, hours: int = HOURS, move: float = MOVE,
                  bar_minutes: int = BAR_MINUTES) -> DataFrame:
    """Per market and mood: events, mean_change, rise_rate and fall_rate.

    An event is a usable response and the bar of its asset that opens within
    ``bar_minutes`` after it.  It is left out when the series ends before the
    ``hours`` are over.  What follows a bar is computed once per bar, so many
    responses about one asset cost one join row each; the join is on asset and
    quarter hour.
    """
    series = Window.partitionBy(*SERIES)
    order = series.orderBy(F.unix_micros("ts"))
    ahead = order.rangeBetween(0, hours * 3_600_000_000 - 1)
    slot_seconds = bar_minutes * 60
    followed = (usdt_series(bars)
                .withColumn("before", F.lag("ts").over(order))
                .withColumn("last_ts", F.max("ts").over(series))
                .withColumn("change", F.last("close").over(ahead) / F.col("open") - F.lit(1.0))
                .withColumn("rose", F.max("high").over(ahead) > F.col("open") * (F.lit(1.0) + F.lit(move)))
                .withColumn("fell", F.min("low").over(ahead) < F.col("open") * (F.lit(1.0) - F.lit(move)))
                .where(F.col("last_ts") >= F.col("ts") + _minutes(60 * hours - bar_minutes))
                .select("base", "market", "ts", "before", "change", "rose", "fell",
                        F.floor(F.unix_seconds("ts") / slot_seconds).alias("slot")))
    slot = F.floor(F.unix_seconds("fetched_at") / slot_seconds)
    events = (scored_responses(news.where(results().isNotNull()))
              .select("base", "fetched_at", label(F.col("sentiment")).alias("label"), F.explode(F.array(slot, slot + 1)).alias("slot")))
    # the first bar at or after the response is the one whose predecessor came before it
    first = ((F.col("ts") >= F.col("fetched_at")) & (F.col("ts") < F.col("fetched_at") + _minutes(bar_minutes))
             & F.coalesce(F.col("before") < F.col("fetched_at"), F.lit(True)))
    return (events.join(followed, ["base", "slot"]).where(first).groupBy("market", "label")
            .agg(F.count("*").alias("events"), F.avg("change").alias("mean_change"),
                 F.avg(F.col("rose").cast("double")).alias("rise_rate"), F.avg(F.col("fell").cast("double")).alias("fall_rate")))
