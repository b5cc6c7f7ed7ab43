"""Quarter hours that the feed never completed, as ranges to request again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sources.klines import row_is_valid

SERIES = ["symbol", "market"]
SLOT_MS = 15 * 60 * 1000


def missing_ranges(klines: DataFrame, interval: str = "15m", slot_ms: int = SLOT_MS) -> DataFrame:
    """Per series, every unbroken run of slots without a finished valid bar.

    A series is followed from its first filled slot to the latest one that any
    series fills, so one that fell silent shows too.  ``seen`` counts the slots
    of a run that hold some row all the same, forming or invalid.  The feed is
    reduced to one flag per slot before it is shuffled.
    """
    slot = F.floor(F.col("open_time") / slot_ms)
    rows = klines.where((F.col("interval") == interval) & F.col("open_time").isNotNull())
    finished = F.coalesce(F.col("is_closed") & row_is_valid(), F.lit(False))
    latest = rows.where(finished).agg(F.max(slot)).scalar()
    slots = (rows.groupBy(*SERIES, slot.alias("slot")).agg(F.max(finished).alias("filled"))
             .where(F.col("slot") <= latest))
    by_slot = Window.partitionBy(*SERIES).orderBy("slot")
    numbered = (slots.withColumn("nth", F.row_number().over(by_slot))
                .withColumn("rows", F.count("*").over(Window.partitionBy(*SERIES))).where("filled"))
    # the slot after the latest one closes the last run
    following = F.coalesce(F.lead("slot").over(by_slot), latest + 1)
    following_nth = F.coalesce(F.lead("nth").over(by_slot), F.col("rows") + 1)
    runs = (numbered.withColumn("missing", following - F.col("slot") - 1)
            .withColumn("seen", following_nth - F.col("nth") - 1).where("missing > 0"))

    def start(s):
        return F.timestamp_millis((s * slot_ms).cast("long"))

    return runs.select(*SERIES, start(F.col("slot") + 1).alias("from_ts"), start(F.col("slot") + F.col("missing")).alias("to_ts"),
                       F.col("missing").cast("long").alias("missing"), F.col("seen").cast("long").alias("seen"))
