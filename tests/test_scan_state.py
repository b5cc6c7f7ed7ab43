"""The scheduled scan keeps its alert table idempotent and remembers earlier alerts."""

import os

from pyspark.sql import functions as F

from marketlens.plans.scan import run_scan
from marketlens.schemas import SENT_ALERTS

PAIR = ("ZEVA/USDT", "spot")


def test_earlier_alert_blocks_and_retry_replaces(spark, sf001, scratch):
    table = os.path.join(scratch, "alerts")
    first = run_scan(spark, sf001, table, 1, *PAIR).toPandas()
    assert len(first) == 1 and bool(first.allowed.iloc[0])
    ts, price = first.ts.iloc[0].to_pydatetime(), float(first.price.iloc[0])
    # made up for the test: an alert this job "sent" at the latest bar, price unchanged
    fake = spark.createDataFrame(
        [(99, "ZEVA", "spot", ts, "LONG", price, round(price * 1.2, 4), round(price * 0.9, 4), "test alert")],
        SENT_ALERTS).withColumn("scan_id", F.lit(1).cast("long"))
    fake.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("scan_id").parquet(table)
    second = run_scan(spark, sf001, table, 2, *PAIR).toPandas()
    assert not bool(second.allowed.iloc[0]) and second.proba.isna().all()
    # retrying scan 2 replaces its own partition; scan 1's alert stays once
    run_scan(spark, sf001, table, 2, *PAIR)
    rows = spark.read.parquet(table)
    assert rows.where("scan_id = 1").count() == 1
    assert rows.where("scan_id = 2").count() == len(second[second.side.notna()])


def test_other_pairs_do_not_change_a_pair_verdict(spark, sf001, scratch):
    """The on-demand analysis of one pair is the same without any other pair's data."""
    from marketlens.plans.scan import VERDICT_COLUMNS, pair_analysis_verdict
    from marketlens.sources.tables import read_table

    alone = os.path.join(scratch, "alone")
    for name in ["kline_pages", "instruments", "asset_sectors", "news_pulls", "sent_alerts"]:
        read_table(spark, sf001, name).write.parquet(os.path.join(alone, f"{name}.parquet"))
    (read_table(spark, sf001, "klines").where((F.col("symbol") == PAIR[0]) & (F.col("market") == PAIR[1]))
     .write.parquet(os.path.join(alone, "klines.parquet")))
    a = pair_analysis_verdict(spark, sf001, *PAIR).toPandas()
    b = pair_analysis_verdict(spark, alone, *PAIR).toPandas()
    assert len(a) == len(b) == 1
    for c in VERDICT_COLUMNS:
        x, y = a[c].iloc[0], b[c].iloc[0]
        assert x == y or (x != x and y != y) or (x is None and y is None), (c, x, y)
