"""The panel in chunks of time equals the panel of whole series."""

import pytest
from pyspark.sql import functions as F

from marketlens.operators.chunks import FIRST, _scanned, chunked_panel, with_lead
from marketlens.operators.indicators import DEFAULT, indicator_panel
from marketlens.schemas import INDICATORS
from marketlens.sources.klines import clean_bars
from marketlens.sources.tables import read_table


def _panel(frame):
    return {(r.symbol, r.market, r.ts): r for r in frame.collect()}


@pytest.mark.parametrize("thinned", [1, 7])
def test_chunks_equal_whole_series(spark, sf001, thinned):
    """With one bar in seven left, a chunk has fewer bars than the next one needs before it."""
    feed = read_table(spark, sf001, "klines").where("market = 'futures' OR symbol = 'ZEVA/USDT'")
    bars = clean_bars(feed).where(F.pmod(F.xxhash64("ts"), F.lit(thinned)) == 0)
    expected, found = _panel(indicator_panel(bars)), _panel(chunked_panel(bars, days=2 if thinned == 1 else 1))
    assert expected.keys() == found.keys() and len({k[:2] for k in found}) > 1
    for key, row in expected.items():
        for c in [*INDICATORS, "hour"]:
            assert found[key][c] == (None if row[c] is None else pytest.approx(row[c], rel=1e-8, abs=1e-8)), (key, c)


def test_several_tasks_put_the_chunks_of_different_series_in_order(spark, sf001):
    bars = clean_bars(read_table(spark, sf001, "klines"))
    starts = _scanned(with_lead(bars, days=10), FIRST, DEFAULT)
    assert len(starts.inputFiles()) > 1  # one file per task that had series


def test_no_bars(spark, sf001):
    assert chunked_panel(clean_bars(read_table(spark, sf001, "klines")).where("false")).count() == 0
