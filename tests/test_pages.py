"""REST page decoding: table checks and hand-made pages."""

import datetime as dt

import pytest

from marketlens.plans import pages
from marketlens.schemas import KLINE_PAGES
from marketlens.sources.pages import decode, rejects
from tests.oracle import assert_matches, connect


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_pages_match_sql(spark, data_root, sf):
    import os
    path = os.path.join(data_root, sf)
    con = connect(path)
    assert_matches(pages.page_candles(spark, path), con, pages.PAGE_DECODE_SQL, ["symbol", "market", "interval", "ts"])
    got = pages.page_reject_report(spark, path)
    assert_matches(got, con, pages.PAGE_REJECTS_SQL, ["symbol", "market", "interval"],
                   require_rows=False)


def test_bad_page_isolates_its_series(spark):
    t = dt.datetime(2026, 2, 1, 12)
    # made up for the test: candle pages, some deliberately corrupted
    ok = '[[1769904000000,"1.5",2,1,1.5,10],[1769904900000,1.5,2,1,1.6,11]]'
    later = '[[1769904900000,1.5,2,1,1.7,12],[1769905800000,1.7,2,1,null,13]]'
    rows = [
        (1, "AAA/USDT", "spot", "15m", 500, t, 200, ok),
        (2, "AAA/USDT", "spot", "15m", 500, t + dt.timedelta(hours=1), 200, later),
        (3, "BBB/USDT", "spot", "15m", 500, t, 200, ok),
        (4, "BBB/USDT", "spot", "15m", 500, t, 200, '[[1769904000000,1,2,1,"n/a",3]]'),
        (5, "CCC/USDT", "spot", "15m", 500, t, 500, '{"code": -1}'),
        (6, "CCC/USDT", "spot", "15m", 500, t, 200, ok),
        (7, "DDD/USDT", "spot", "15m", 500, t, 200, '[[1769904000000,1,2,1,1,3]'),
        (8, "EEE/USDT", "spot", "15m", 500, t, 200, '[[1769904000000,1,2,1,1]]'),
        (9, "FFF/USDT", "spot", "15m", 500, t, 200, '[[1769904000000,1,2,1,1," 2"]]'),
        (10, "GGG/USDT", "spot", "15m", 500, t, 200, '[[1769904000000,1,2,1,1,3]]xx'),
        (11, "HHH/USDT", "spot", "15m", 500, t, 200, "[[1769904000000,'1',2,1,1,3]]"),
        (12, "III/USDT", "spot", "15m", 500, t, 200, '[[1769904000000,"1\\n",2,1,1,3]]'),
        (13, "JJJ/USDT", "spot", "15m", 500, t, 200, '[[1769904000000,1,2,1,1,3]]]'),
        (14, "KKK/USDT", "spot", "15m", 500, t, 200, '[[1769904000000,1,2,1,1,3]],[[1769904900000,1,2,1,1,3]]'),
    ]
    df = spark.createDataFrame(rows, KLINE_PAGES)
    out = {(r.symbol, r.ts.isoformat()): r for r in decode(df).collect()}
    assert set(s for s, _ in out) == {"AAA/USDT", "CCC/USDT"}
    # the later page supersedes the earlier candle; a null cell drops the candle it wins
    assert out[("AAA/USDT", "2026-02-01T00:15:00")].close == 1.7
    assert out[("AAA/USDT", "2026-02-01T00:15:00")].page_id == 2
    assert ("AAA/USDT", "2026-02-01T00:30:00") not in out
    assert out[("AAA/USDT", "2026-02-01T00:00:00")].open == 1.5
    rej = {r.symbol: r for r in rejects(df).collect()}
    assert set(rej) == {"BBB/USDT", "DDD/USDT", "EEE/USDT", "FFF/USDT", "GGG/USDT", "HHH/USDT", "III/USDT", "JJJ/USDT", "KKK/USDT"}
    assert rej["BBB/USDT"].bad_pages == 1 and rej["BBB/USDT"].pages == 2
