"""The latest event known at each row, with the time line cut into days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.time import epoch_day


def with_latest(rows: DataFrame, events: DataFrame, keys: list[str], event_id: str) -> DataFrame:
    """``rows`` and a struct ``latest``: the event of the same key with the greatest ``ts``, then
    ``event_id``, up to the row's own ``ts``; NULL before the first one.

    Rows and events share one time line per key and day, where a running ``last`` finds the
    event.  What earlier days leave behind is carried forward in a table of one row per key and
    day, so the busiest key is spread over as many tasks as it has days.
    """
    event = F.struct(*events.columns)
    events = events.select(*keys, "ts", F.col(event_id).alias("_id"), event.alias("_event")).withColumn("_day", epoch_day("ts"))
    own = rows.select(*keys, "ts", F.struct(*rows.columns).alias("_row")).withColumn("_day", epoch_day("ts"))
    today = Window.partitionBy(*keys, "_day").orderBy("ts", F.col("_row").isNotNull(), "_id").rowsBetween(Window.unboundedPreceding, 0)
    known = (own.unionByName(events, allowMissingColumns=True).withColumn("_today", F.last("_event", ignorenulls=True).over(today))
             .where(F.col("_row").isNotNull()))
    ends = events.groupBy(*keys, "_day").agg(F.max_by("_event", F.struct("ts", "_id")).alias("_end"))
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (own.select(*keys, "_day").distinct().join(ends, [*keys, "_day"], "full")
            .select(*keys, "_day", F.last("_end", ignorenulls=True).over(earlier).alias("_before")))
    return known.join(days, [*keys, "_day"], "left").select("_row.*", F.coalesce("_today", "_before").alias("latest"))
