"""Physical plans: filters reach the scan, one series exchange, no row-at-a-time Python."""

import pytest
from pyspark.sql import functions as F

from marketlens.plans import candles, indicators, levels, news, scan


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_filters_and_columns_reach_the_scan(spark, sf001):
    text = plan_of(indicators.panel(spark, sf001))
    assert "PushedFilters: [IsNotNull(interval), IsNotNull(is_closed), EqualTo(interval,15m), EqualTo(is_closed,true)" in text
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "trade_count" not in read_schema


@pytest.mark.parametrize("job", [indicators.panel, levels.support_levels_by_series, levels.point_of_control_by_series,
                                 scan.liquid_pair_snapshot_by_series, levels.rolling_point_of_control_by_bar,
                                 scan.signal_candidate_bars])
def test_one_dedup_and_one_series_exchange(spark, sf001, job):
    text = plan_of(job(spark, sf001))
    assert text.count("Exchange hashpartitioning") == 2, text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


@pytest.mark.parametrize("job", [candles.live_bar_view, candles.volume_24h_by_bar, news.sentiment_asof_by_bar,
                                 levels.levels_asof_by_bar])
def test_no_row_at_a_time_python(spark, sf001, job):
    text = plan_of(job(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


@pytest.mark.parametrize("job", [indicators.mfi_by_bar, indicators.obv_by_bar, indicators.bollinger_by_bar,
                                 indicators.roc_by_bar, indicators.volume_ratio_by_bar])
def test_window_indicators_stay_out_of_python(spark, sf001, job):
    assert "Pandas" not in plan_of(job(spark, sf001))


@pytest.mark.parametrize("job", [scan.latest_snapshot_by_series, levels.near_level_by_series])
def test_the_feed_is_read_once(spark, sf001, job):
    assert plan_of(job(spark, sf001)).count("FileScan parquet") == 1


def test_series_are_independent(spark, sf001):
    """A series' panel does not depend on the other series in the table."""
    from marketlens.operators.indicators import indicator_panel
    from marketlens.plans.common import bars

    allb = bars(spark, sf001)
    one = allb.where((F.col("symbol") == "ZEVA/USDT") & (F.col("market") == "spot"))
    a = indicator_panel(one).orderBy("ts").collect()
    b = indicator_panel(allb).where((F.col("symbol") == "ZEVA/USDT") & (F.col("market") == "spot")) \
        .orderBy("ts").collect()
    assert len(a) == len(b) > 0
    for x, y in zip(a, b):
        assert x.asDict() == y.asDict()


def test_a_larger_feed_gets_more_tasks_for_its_levels(spark, sf001, monkeypatch):
    from marketlens.operators import bars

    rows = spark.read.parquet(f"{sf001}/klines.parquet").count()
    monkeypatch.setattr(bars, "PART_ROWS", rows // 10)
    job = levels.levels_asof_by_bar(spark, sf001)
    assert plan_of(job).count("Exchange hashpartitioning") == 2
    assert job.rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))
