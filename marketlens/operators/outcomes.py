"""What happened after an alert: take-profit or stop-loss first, or neither.

An alert is followed over the clean bars that open within ``hours`` from when
it was sent.  A LONG hits its take-profit when a bar's high reaches it and
its stop when a bar's low reaches it; a SHORT the other way round.  When
both are reached in the same bar the stop is counted first, since the
order inside a bar is unknown.

The first bar after each alert is found on one time line per series with a
running ``last`` over descending time; the bars after it are then an
equi-join on (series, position), at most one row per quarter of an hour and
alert, never all pairs of a series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.symbols import pair_symbol

SERIES = ["symbol", "market"]
HOURS = 4


def alert_outcomes(bars: DataFrame, alerts: DataFrame, hours: int = HOURS) -> DataFrame:
    """Per alert: outcome ('tp', 'sl' or 'open'), exit_ts and bars_held.

    ``bars`` are clean bars with position ``i``; ``alerts`` has alert_id,
    base, market, sent_at, side, tp and sl.
    """
    a = alerts.withColumn("symbol", pair_symbol())
    bar_rows = bars.select(*SERIES, F.col("ts").alias("_t"), F.lit(0).alias("_kind"), F.col("i").alias("_i"),
                           F.lit(None).cast("long").alias("alert_id"))
    alert_rows = a.select(*SERIES, F.col("sent_at").alias("_t"), F.lit(1).alias("_kind"),
                          F.lit(None).cast("int").alias("_i"), "alert_id")
    # newest first: the latest bar seen so far is the first bar at or after the alert
    w = (Window.partitionBy(*SERIES).orderBy(F.col("_t").desc(), F.col("_kind"))
         .rowsBetween(Window.unboundedPreceding, 0))
    first_bar = (bar_rows.unionByName(alert_rows)
                 .withColumn("_start", F.last("_i", ignorenulls=True).over(w))
                 .where(F.col("_kind") == 1).select("alert_id", "_start"))
    span = (a.join(first_bar, "alert_id", "left")
            .withColumn("i", F.explode_outer(F.sequence(F.col("_start"), F.col("_start") + F.lit(4 * hours - 1)))))
    joined = span.join(bars.select(*SERIES, "i", "ts", "high", "low"), SERIES + ["i"], "left")
    joined = joined.withColumn("_in_time", F.col("ts") < F.col("sent_at") + F.expr(f"INTERVAL {hours} HOURS"))
    up = F.col("side") == "LONG"
    tp_hit = F.col("_in_time") & F.when(up, F.col("high") >= F.col("tp")).otherwise(F.col("low") <= F.col("tp"))
    sl_hit = F.col("_in_time") & F.when(up, F.col("low") <= F.col("sl")).otherwise(F.col("high") >= F.col("sl"))
    per_alert = joined.groupBy("alert_id", "base", "market", "side", "sent_at").agg(
        F.min(F.when(tp_hit, F.col("i"))).alias("_tp_i"),
        F.min(F.when(sl_hit, F.col("i"))).alias("_sl_i"),
        F.min(F.when(tp_hit, F.col("ts"))).alias("_tp_ts"),
        F.min(F.when(sl_hit, F.col("ts"))).alias("_sl_ts"),
        F.first("_start", ignorenulls=True).alias("_start"))
    stop_first = F.col("_sl_i").isNotNull() & (F.col("_tp_i").isNull() | (F.col("_sl_i") <= F.col("_tp_i")))
    outcome = F.when(stop_first, F.lit("sl")).when(F.col("_tp_i").isNotNull(), F.lit("tp")).otherwise(F.lit("open"))
    exit_i = F.when(stop_first, F.col("_sl_i")).otherwise(F.col("_tp_i"))
    return per_alert.select(
        "alert_id", "base", "market", "side", "sent_at", outcome.alias("outcome"),
        F.when(stop_first, F.col("_sl_ts")).otherwise(F.col("_tp_ts")).alias("exit_ts"),
        (exit_i - F.col("_start") + F.lit(1)).cast("int").alias("bars_held"))
