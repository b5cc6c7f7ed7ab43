"""Boundary cases of the levels, labels, news, rules, trade levels and cooldown."""

import datetime as dt

from pyspark.sql import functions as F
from marketlens.operators.levels import last_levels, near_any, with_pivots
from marketlens.operators.sentiment import boost, label
from marketlens.operators.signals import entry_side, tp_percent, with_trade_levels
from marketlens.schemas import NEWS_PULLS, SENT_ALERTS
from marketlens.sources.news import scored_responses, unusable
from tests.helpers import bars_frame


def test_near_level_boundaries(spark):
    df = spark.createDataFrame([(100.5, [100.0]), (100.51, [100.0]), (100.0, [])],
                               "price double, levels array<double>")
    got = [r[0] for r in df.select(near_any(F.col("price"), F.col("levels"))).collect()]
    assert got == [True, False, False]


def test_equal_lows_are_pivots_except_the_ends(spark):
    b = bars_frame(spark, [5] * 5, [3] * 5, [4] * 5, [1] * 5)
    rows = with_pivots(b).orderBy("ts").collect()
    assert [r.is_support for r in rows] == [False, True, True, True, False]
    lv = last_levels(b, "support").first()
    assert lv.supports == [3.0, 3.0, 3.0] and lv.pivots == 3


def test_sentiment_votes_and_unusable_bodies(spark):
    t = dt.datetime(2026, 2, 1)
    # made up for the test: news bodies, including broken and empty ones
    posts = ('{"results": [{"id": 1, "kind": "positive"}, {"id": 2, "kind": "positive"}, '
             '{"id": 3, "kind": "negative"}, {"id": 4, "kind": "news"}, {"id": 5}, '
             '{"id": 6, "kind": "negative"}]}')
    rows = [(1, "AAA", t, 200, posts), (2, "BBB", t, 500, posts), (3, "CCC", t, 200, '{"results": ['),
            (4, "DDD", t, 200, "{}"), (5, "EEE", t, 200, '{"results": []}'),
            (6, "FFF", t, 200, '{"results": [{"id": 1, "kind": "Positive"}, {"id": 2, "kind": "NEGATIVE"}]}'),
            (7, "GGG", t, 200, posts + " x"), (8, "HHH", t, 200, '{"results": ["a", {"id": 1, "kind": "positive"}]}')]
    df = spark.createDataFrame(rows, NEWS_PULLS)
    got = {r.base: (r.votes, r.sentiment) for r in scored_responses(df).collect()}
    assert got["AAA"][0] == 3 and abs(got["AAA"][1] - 1 / 3) < 1e-12
    for b in "BBB", "CCC", "DDD", "EEE", "FFF", "GGG":
        assert got[b] == (0, 0.0)
    assert got["HHH"] == (1, 1.0)
    assert [r.base for r in unusable(df).orderBy("base").collect()] == ["BBB", "CCC", "DDD", "GGG"]
    labels = spark.createDataFrame([(0.31,), (0.3,), (-0.31,), (1 / 3,)], "s double")
    assert [r[0] for r in labels.select(label(F.col("s"))).collect()] == ["positive", "neutral", "negative",
                                                                          "positive"]


def test_boost(spark):
    df = spark.createDataFrame([(0.7, -1.0), (0.7, 0.3), (0.995, 1.0), (0.995, 0.0), (None, 1.0)],
                               "p double, s double")
    got = [r[0] for r in df.select(boost(F.col("p"), F.col("s"))).collect()]
    assert abs(got[0] - 0.8) < 1e-12 and got[1] == 0.7 and got[2] == 0.99 and got[3] == 0.995 and got[4] is None


def test_rules_are_strict(spark):
    rows = [(0.75, True, False, 30.0, 2.0), (0.76, True, False, 35.0, 2.0), (0.76, True, False, 30.0, 1.5),
            (0.76, False, True, 70.0, 2.0), (0.76, True, False, 30.0, 2.0), (0.76, False, True, 71.0, 2.0),
            (0.76, True, True, None, 2.0)]
    df = spark.createDataFrame(rows, "p double, near_support boolean, near_resistance boolean, rsi double, "
                                     "vol_ratio double")
    got = [r[0] for r in df.select(entry_side(F.col("p"))).collect()]
    assert got == [None, None, None, None, "LONG", "SHORT", None]


def test_tiers_and_trade_levels(spark):
    df = spark.createDataFrame([(0.82,), (0.88,), (0.89,)], "b double")
    assert [r[0] for r in df.select(tp_percent(F.col("b"))).collect()] == [10, 20, 30]
    sides = spark.createDataFrame([("LONG", 100.0, 0.85), ("SHORT", 100.0, 0.85)], "side string, price double, "
                                                                                   "boosted double")
    got = {r.side: (r.tp, r.sl) for r in with_trade_levels(sides).collect()}
    assert got == {"LONG": (120.0, 90.0), "SHORT": (80.0, 110.0)}


def _alerts(spark, rows):
    return spark.createDataFrame(rows, SENT_ALERTS)


CAND_SCHEMA = "base string, market string, symbol string, ts timestamp, side string, price double, tp double, sl double"


def _cands(spark, rows):
    return spark.createDataFrame(rows, CAND_SCHEMA)
