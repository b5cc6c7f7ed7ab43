"""News ingest: every post of every usable response into a typed post table.

Posts are upserted by (response_id, pos) into a table partitioned by the
response's fetch day; responses that cannot be read go to a quarantine
table with their status, partitioned by batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.time import epoch_day
from marketlens.schemas import NEWS_PULLS
from marketlens.sinks.tables import read_or_empty, replace_partition, upsert
from marketlens.sources.news import posts, unusable
from marketlens.sources.tables import read_stream
from marketlens.streaming.runner import drain, start

POST_COLUMNS = ["response_id", "base", "fetched_at", "pos", "post_id", "kind", "title", "published_at"]


def news_batch(batch: DataFrame, batch_id: int, post_table: str, quarantine_table: str) -> None:
    batch.persist()
    try:
        replace_partition(unusable(batch), quarantine_table, "batch_id", batch_id)
        upsert(posts(batch, first=None), post_table, ["response_id", "pos"], ["fetched_at"], "day",
               epoch_day("fetched_at"))
    finally:
        batch.unpersist()


def start_news_ingest(spark: SparkSession, source: str, out_dir: str, trigger: dict | None = None,
                      max_files_per_trigger: int | None = None):
    stream = read_stream(spark, source, "news_pulls", max_files_per_trigger)
    p, q = f"{out_dir}/posts", f"{out_dir}/news_quarantine"
    writer = stream.writeStream.foreachBatch(lambda df, bid: news_batch(df, bid, p, q))
    return start(writer, f"{out_dir}/_checkpoints/news_ingest", trigger)


def read_posts(spark: SparkSession, out_dir: str) -> DataFrame:
    empty = posts(spark.createDataFrame([], NEWS_PULLS), first=None).select(*POST_COLUMNS)
    return read_or_empty(spark, f"{out_dir}/posts", empty)


def news_ingest(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None):
    drain(start_news_ingest(spark, source, out_dir, None, max_files_per_trigger))
    return read_posts(spark, out_dir)
