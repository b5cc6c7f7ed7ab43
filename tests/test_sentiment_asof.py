"""The news sentiment known at each bar equals a brute-force search."""

import datetime as dt

from pyspark.sql import functions as F

from marketlens.operators.sentiment import sentiment_asof
from marketlens.schemas import NEWS_PULLS
from tests.helpers import BAR_SCHEMA

# made up for the test: news bodies with one or three voting posts
POS = '{"results": [{"id": 1, "kind": "positive"}]}'
NEG = '{"results": [{"id": 1, "kind": "negative"}]}'
MIX = '{"results": [{"id": 1, "kind": "positive"}, {"id": 2, "kind": "negative"}, {"id": 3, "kind": "negative"}]}'


def test_asof_matches_brute_force(spark):
    d0 = dt.datetime(2026, 2, 1, 23, 0)
    bars = [("AAA/USDT", "spot", d0 + dt.timedelta(minutes=15 * k)) for k in range(12)]
    bars += [("AAAUSDT", "futures", d0 + dt.timedelta(minutes=15 * k)) for k in range(0, 12, 3)]
    bars += [("BBB/USDT", "spot", d0 + dt.timedelta(days=2, minutes=15 * k)) for k in range(3)]
    bars += [("CCC/USDT", "spot", d0)]
    news = [
        (10, "AAA", d0 - dt.timedelta(days=1), 200, NEG),                 # an earlier day only
        (11, "AAA", d0 + dt.timedelta(minutes=30), 200, POS),             # exactly at a bar's horizon
        (12, "AAA", d0 + dt.timedelta(minutes=59, seconds=59), 200, MIX),  # just before midnight
        (14, "AAA", d0 + dt.timedelta(hours=1), 200, NEG),                # exactly midnight, equal times:
        (13, "AAA", d0 + dt.timedelta(hours=1), 200, POS),                # the greater id wins
        (15, "AAA", d0 + dt.timedelta(hours=1, minutes=40), 500, POS),    # unusable: scores 0.0
        (20, "BBB", d0 - dt.timedelta(days=3), 200, POS),                 # carried over several days
    ]
    bdf = spark.createDataFrame([(s, m, t, 1.0, 1.0, 1.0, 1.0, 1.0) for s, m, t in bars], BAR_SCHEMA)
    bdf = bdf.withColumn("base", F.regexp_replace(F.regexp_replace("symbol", "/USDT$", ""), "USDT$", ""))
    ndf = spark.createDataFrame(news, NEWS_PULLS)
    got = {(r.symbol, r.ts): (r.response_id, r.sentiment) for r in sentiment_asof(bdf, ndf).collect()}
    score = {POS: 1.0, NEG: -1.0, MIX: -1.0 / 3.0}
    for sym, market, ts in bars:
        base = sym.replace("/USDT", "").replace("USDT", "")
        seen = [n for n in news if n[1] == base and n[2] <= ts + dt.timedelta(minutes=15)]
        if not seen:
            expected = (None, 0.0)
        else:
            rid, _, _, status, body = max(seen, key=lambda n: (n[2], n[0]))
            expected = (rid, score[body] if status == 200 else 0.0)
        g = got[(sym, ts)]
        assert g[0] == expected[0] and abs(g[1] - expected[1]) < 1e-12, (sym, ts, g, expected)
    assert len(got) == len(bars)
