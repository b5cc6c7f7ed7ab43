"""Properties of the indicator and profile operators on the stored tables."""
from pyspark.sql import functions as F

from marketlens.operators.indicators import indicator_panel
from marketlens.plans.common import bars
from marketlens.sources.klines import clean_bars
from marketlens.sources.tables import read_table


def _rows(df, key=("symbol", "market", "ts")):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple(str(x) for x in t[:len(key)]))


def test_row_order_and_partitioning_do_not_matter(spark, sf001):
    feed = read_table(spark, sf001, "klines")
    shuffled = feed.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    assert _rows(clean_bars(feed)) == _rows(clean_bars(shuffled))
    a = indicator_panel(clean_bars(feed)).where(F.col("symbol") == "ZEVA/USDT")
    b = indicator_panel(clean_bars(shuffled)).where(F.col("symbol") == "ZEVA/USDT")
    assert _rows(a) == _rows(b)


def test_appending_bars_keeps_earlier_values(spark, sf001):
    series = bars(spark, sf001).where((F.col("symbol") == "ZEVA/USDT") & (F.col("market") == "spot"))
    cut = series.orderBy("ts").limit(series.count() - 25)
    early = {r.ts: r for r in indicator_panel(cut).collect()}
    later = {r.ts: r for r in indicator_panel(series).collect()}
    assert len(early) > 500
    for ts, r in early.items():
        assert r.asDict() == later[ts].asDict()
