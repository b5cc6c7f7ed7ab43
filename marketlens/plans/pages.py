"""REST page jobs: decoded candles and rejected series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans.common import table
from marketlens.session import materialize
from marketlens.sources.pages import decode, rejects


def page_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of candles decoded from stored REST pages, later fetches winning."""
    return materialize(decode(table(spark, data_dir, "kline_pages")).drop("fetched_at"), "page_candles")


def page_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series whose stored pages cannot all be decoded."""
    return rejects(table(spark, data_dir, "kline_pages"))


_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

PAGES_CLASSIFIED_SQL = f"""
SELECT *, status = 200 AND NOT coalesce(
  CASE WHEN json_valid(payload) AND json_type(payload) = 'ARRAY' THEN
  coalesce(list_bool_and(list_transform(json_extract(payload, '$[*]'), lambda r:
      json_type(r) = 'ARRAY' AND json_array_length(r) = 6 AND
      list_bool_and(list_transform(json_extract(r, '$[*]'), lambda c:
          json_type(c) IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
          OR (json_type(c) = 'VARCHAR' AND regexp_full_match(json_extract_string(c, '$'), '{_NUMBER}')))))), true)
  ELSE false END, false) AS bad
FROM kline_pages
"""

PAGE_REJECTS_SQL = f"""
SELECT symbol, market, interval, sum(bad::INTEGER)::BIGINT AS bad_pages,
       min(CASE WHEN bad THEN fetched_at END)::TIMESTAMP AS first_bad_at, count(*)::BIGINT AS pages
FROM ({PAGES_CLASSIFIED_SQL}) GROUP BY ALL HAVING sum(bad::INTEGER) > 0
"""

PAGE_DECODE_SQL = f"""
WITH ok AS (
  SELECT c.* FROM ({PAGES_CLASSIFIED_SQL}) c
  WHERE c.status = 200 AND NOT EXISTS (SELECT 1 FROM ({PAGES_CLASSIFIED_SQL}) b
                                       WHERE b.bad AND b.symbol = c.symbol AND b.market = c.market
                                         AND b.interval = c.interval)
),
cells AS (
  SELECT symbol, market, interval, page_id, fetched_at,
         list_transform(json_extract(r, '$[*]'), lambda c: json_extract_string(c, '$')) AS v
  FROM (SELECT *, unnest(json_extract(payload, '$[*]')) AS r FROM ok)
),
typed AS (
  SELECT symbol, market, interval, page_id, fetched_at,
    make_timestamp((try_cast(v[1] AS DOUBLE)::BIGINT) * 1000) AS ts,
    try_cast(v[2] AS DOUBLE) AS open, try_cast(v[3] AS DOUBLE) AS high, try_cast(v[4] AS DOUBLE) AS low,
    try_cast(v[5] AS DOUBLE) AS close, try_cast(v[6] AS DOUBLE) AS volume,
    list_bool_or(list_transform(v, lambda x: x IS NULL)) AS has_null
  FROM cells
)
SELECT symbol, market, interval, ts, open, high, low, close, volume, page_id FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, market, interval, ts ORDER BY fetched_at DESC, page_id DESC) rn
  FROM typed) WHERE rn = 1 AND NOT has_null
"""
