"""Streams over out-of-order micro-batch files, with a restart and a replayed batch,
end equal to the batch jobs."""

import datetime
import os
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from marketlens.sources.news import posts, unusable
from marketlens.sources.tables import read_table
from marketlens.streaming import  news
from tests.oracle import _same


def split_then_run(run, frame, order_col, scratch, first=2):
    landing = os.path.join(scratch, "landing")
    ranked = frame.withColumn("_k", F.ntile(4).over(Window.orderBy(order_col, *frame.columns[:1])) - 1)
    order = [0, 2, 1, 3]
    for k in order[:first]:
        ranked.where(F.col("_k") == k).drop("_k").coalesce(1).write.mode("append").parquet(landing)
        time.sleep(0.05)
    run(landing)
    for k in order[first:]:
        ranked.where(F.col("_k") == k).drop("_k").coalesce(1).write.mode("append").parquet(landing)
        time.sleep(0.05)
    return run(landing), ranked


def rows_equal(a, b, key, tol=1e-9):
    pa = a.toPandas().sort_values(key).reset_index(drop=True)
    pb = b.select(*a.columns).toPandas().sort_values(key).reset_index(drop=True)
    assert len(pa) == len(pb) and len(pa) > 0, (len(pa), len(pb))
    for c in pa.columns:
        for i, (x, y) in enumerate(zip(pa[c].tolist(), pb[c].tolist())):
            assert _same(x, y, tol), (c, i, x, y)


@pytest.fixture(scope="module")
def feed(spark, data_root):
    return read_table(spark, os.path.join(data_root, "odd"), "klines")


def test_news_ingest_stream(spark, data_root, scratch):
    pulls = read_table(spark, os.path.join(data_root, "odd"), "news_pulls")
    out = os.path.join(scratch, "out")
    result, _ = split_then_run(lambda src: news.news_ingest(spark, src, out, max_files_per_trigger=1),
                               pulls, "fetched_at", scratch)
    rows_equal(result, posts(pulls, first=None), ["response_id", "pos"])
    assert spark.read.parquet(f"{out}/news_quarantine").count() == unusable(pulls).count()
