"""Candle and indicator jobs against their DuckDB statements (sf0.01 and the odd tables)."""

import pytest

from marketlens.plans import candles, indicators
from tests.oracle import assert_matches, connect

CASES = [
    (candles.recent_candles_by_series, candles.RECENT_CANDLES_SQL, ["symbol", "market", "ts"]),
    (candles.history_gate_by_series, candles.HISTORY_GATE_SQL, ["symbol", "market"]),
    (candles.volume_24h_by_bar, candles.VOLUME_24H_SQL, ["symbol", "market", "ts"]),
    (candles.liquidity_gate_by_series, candles.LIQUIDITY_GATE_SQL, ["symbol", "market"]),
    (candles.live_bar_view, candles.LIVE_BARS_SQL, ["symbol", "market", "interval", "ts"]),
    (candles.kline_quarantine_rows, candles.KLINE_QUARANTINE_SQL, None),
    (candles.candle_scan_history, candles.CANDLE_SCAN_SQL, ["symbol", "market", "ts"]),
    (indicators.panel, indicators.INDICATOR_PANEL_SQL, ["symbol", "market", "ts"]),
    (indicators.feature_table_rows, indicators.FEATURE_TABLE_SQL, ["symbol", "market", "ts"]),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def where(request, data_root):
    import os
    path = os.path.join(data_root, request.param)
    return path, connect(path)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, where, job, sql, key):
    path, con = where
    assert_matches(job(spark, path), con, sql, key)
