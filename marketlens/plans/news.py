"""News jobs: posts, latest sentiment per asset, sentiment known at each bar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.sentiment import news_sentiment, sentiment_asof
from marketlens.operators.universe import usdt_series
from marketlens.plans.common import bars, table
from marketlens.sources.klines import CLEAN_BARS_SQL
from marketlens.sources.news import posts


def news_post_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five posts of every usable stored response."""
    return posts(table(spark, data_dir, "news_pulls"), first=5)


def news_sentiment_by_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each asset's mood from its latest stored response."""
    return news_sentiment(table(spark, data_dir, "news_pulls"))


def sentiment_asof_by_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment known when each USDT-series bar closed."""
    b = usdt_series(bars(spark, data_dir))
    return sentiment_asof(b, table(spark, data_dir, "news_pulls")).select(
        "symbol", "market", "ts", "response_id", "sentiment")


# Usable responses with their posts as a JSON list, in DuckDB.
USABLE_NEWS_SQL = """
SELECT response_id, base, fetched_at::TIMESTAMP AS fetched_at, status,
  CASE WHEN status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
            AND json_type(body, '$.results') = 'ARRAY'
       THEN json_extract(body, '$.results[*]') END AS results
FROM news_pulls
"""

NEWS_POSTS_SQL = f"""
SELECT response_id, base, fetched_at, (pos - 1)::INTEGER AS pos,
  json_extract(p, '$.id')::BIGINT AS post_id, json_extract_string(p, '$.kind') AS kind,
  json_extract_string(p, '$.title') AS title,
  try_cast(json_extract_string(p, '$.published_at') AS TIMESTAMPTZ)::TIMESTAMP AS published_at
FROM (SELECT *, unnest(results) AS p, generate_subscripts(results, 1) AS pos
      FROM ({USABLE_NEWS_SQL}) WHERE results IS NOT NULL)
WHERE pos <= 5
"""

SCORED_NEWS_SQL = f"""
SELECT response_id, base, fetched_at, status,
  len(list_filter(kinds, lambda k: k = 'positive')) AS pos_votes,
  len(list_filter(kinds, lambda k: k = 'negative')) AS neg_votes
FROM (SELECT *, list_transform(coalesce(results, []::JSON[])[1:5], lambda p: json_extract_string(p, '$.kind')) AS kinds
      FROM ({USABLE_NEWS_SQL}))
"""

NEWS_SENTIMENT_SQL = f"""
SELECT base, response_id, fetched_at, (pos_votes + neg_votes)::INTEGER AS votes,
  CASE WHEN pos_votes + neg_votes > 0 THEN (pos_votes - neg_votes)::DOUBLE / (pos_votes + neg_votes) ELSE 0.0 END
    AS sentiment,
  CASE WHEN pos_votes + neg_votes > 0 AND (pos_votes - neg_votes)::DOUBLE / (pos_votes + neg_votes) > 0.3 THEN 'positive'
       WHEN pos_votes + neg_votes > 0 AND (pos_votes - neg_votes)::DOUBLE / (pos_votes + neg_votes) < -0.3 THEN 'negative'
       ELSE 'neutral' END AS label
FROM (SELECT *, row_number() OVER (PARTITION BY base ORDER BY fetched_at DESC, response_id DESC) AS rn
      FROM ({SCORED_NEWS_SQL})) WHERE rn = 1
"""

SENTIMENT_ASOF_SQL = f"""
WITH b AS (
  SELECT symbol, market, ts,
    CASE WHEN strpos(symbol, '/') > 0 THEN split_part(symbol, '/', 1) ELSE left(symbol, length(symbol) - 4) END AS base
  FROM ({CLEAN_BARS_SQL})
  WHERE CASE WHEN market = 'spot' THEN suffix(symbol, '/USDT') ELSE suffix(symbol, 'USDT') END
),
s AS (
  SELECT response_id, base, fetched_at,
    CASE WHEN pos_votes + neg_votes > 0 THEN (pos_votes - neg_votes)::DOUBLE / (pos_votes + neg_votes) ELSE 0.0 END
      AS sentiment
  FROM ({SCORED_NEWS_SQL})
),
m AS (
  SELECT b.symbol, b.market, b.ts, s.response_id, s.sentiment,
    row_number() OVER (PARTITION BY b.symbol, b.market, b.ts ORDER BY s.fetched_at DESC, s.response_id DESC) AS rn
  FROM b LEFT JOIN s ON s.base = b.base AND s.fetched_at <= b.ts + INTERVAL 15 MINUTE
)
SELECT symbol, market, ts, response_id, coalesce(sentiment, 0.0) AS sentiment FROM m WHERE rn = 1
"""
