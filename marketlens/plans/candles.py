"""Candle jobs: lookback cut, gates, rolling volume, live view, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators.bars import history_gate, liquidity_gate, recent_candles, with_volume_24h
from marketlens.operators.universe import watchlist_pairs
from marketlens.plans.common import bars, table
from marketlens.sources.klines import CLEAN_BARS_SQL, POSITIONED_BARS_SQL, live_bars

SERIES = ["symbol", "market"]


def recent_candles_by_series(spark: SparkSession, data_dir: str, n: int = 3000) -> DataFrame:
    """Each series' latest ``n`` clean bars with position i and age."""
    return recent_candles(bars(spark, data_dir), n).select(
        "symbol", "market", "ts", "i", "age", "open", "high", "low", "close", "volume")


RECENT_CANDLES_SQL = f"""
SELECT symbol, market, ts,
       (row_number() OVER (PARTITION BY symbol, market ORDER BY ts) - 1)::INTEGER AS i,
       age::INTEGER AS age, open, high, low, close, volume
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, market ORDER BY ts DESC) AS age
      FROM ({CLEAN_BARS_SQL})) WHERE age <= 3000
"""


def history_gate_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: bars (capped at 3000), loaded (>= 100) and analysed (>= 200)."""
    return history_gate(bars(spark, data_dir))


HISTORY_GATE_SQL = f"""
SELECT symbol, market, least(count(*), 3000)::BIGINT AS bars,
       least(count(*), 3000) >= 100 AS loaded, least(count(*), 3000) >= 200 AS analysed
FROM ({CLEAN_BARS_SQL}) GROUP BY symbol, market
"""


def volume_24h_by_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 96-bar traded volume at every bar."""
    return with_volume_24h(bars(spark, data_dir)).select("symbol", "market", "ts", "window_bars", "vol_24h")


VOLUME_24H_SQL = f"""
SELECT symbol, market, ts, least(i + 1, 96)::INTEGER AS window_bars,
       sum(volume) OVER (PARTITION BY symbol, market ORDER BY ts ROWS BETWEEN 95 PRECEDING AND CURRENT ROW) AS vol_24h
FROM ({POSITIONED_BARS_SQL})
"""


def liquidity_gate_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: latest bar, its 24-hour volume and whether it is liquid."""
    return liquidity_gate(bars(spark, data_dir)).select("symbol", "market", "ts", "vol_24h", "liquid")


LIQUIDITY_GATE_SQL = f"""
SELECT symbol, market, max(ts) AS ts, sum(volume) AS vol_24h, sum(volume) >= 5000000 AS liquid
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, market ORDER BY ts DESC) AS age
      FROM ({CLEAN_BARS_SQL})) WHERE age <= 96 GROUP BY symbol, market
"""


def live_bar_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest valid update of every bar, forming or closed."""
    return live_bars(table(spark, data_dir, "klines"))


LIVE_BARS_SQL = """
SELECT symbol, market, interval, make_timestamp(open_time * 1000) AS ts, open, high, low, close, volume,
       is_closed, received_at::TIMESTAMP AS received_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, market, interval, open_time
                               ORDER BY received_at DESC, seq DESC) AS rn
  FROM klines
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND volume IS NOT NULL AND open > 0 AND high > 0 AND low > 0 AND close > 0 AND low <= high
) WHERE rn = 1
"""


def kline_quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row failing validation, with the first failing test.

    The whole feed is ingested as one batch: the quarantine table is written
    next to the candle table, and read back.
    """
    from marketlens.session import run_dir
    from marketlens.streaming.ingest import ingest_batch, read_quarantine

    out = run_dir(spark, "kline_batch_ingest")
    ingest_batch(table(spark, data_dir, "klines"), 0, f"{out}/candles", f"{out}/quarantine")
    return read_quarantine(spark, out).select("seq", "symbol", "market", "interval", "open_time", "is_closed", "reason")


KLINE_QUARANTINE_SQL = """
SELECT seq, symbol, market, interval, open_time, is_closed, reason FROM (
  SELECT *, CASE
    WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL THEN 'null_field'
    WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'non_positive_price'
    WHEN high < low THEN 'high_below_low' END AS reason
  FROM klines) WHERE reason IS NOT NULL
"""


def candle_scan_history(spark: SparkSession, data_dir: str, n: int = 3000, min_bars: int = 100) -> DataFrame:
    """The scan's history: latest ``n`` clean bars of each watchlist pair with
    at least ``min_bars`` of them.

    The watchlist is a semi-join on (symbol, market) applied before the
    windows, so only watched series are sorted.
    """
    universe = watchlist_pairs(table(spark, data_dir, "instruments"), table(spark, data_dir, "asset_sectors"))
    watched = bars(spark, data_dir).join(universe.select("symbol", "market"), SERIES, "left_semi")
    cut = recent_candles(watched, n)
    counted = cut.withColumn("_n", F.count("*").over(Window.partitionBy(*SERIES)))
    return counted.where(F.col("_n") >= min_bars).select(
        "symbol", "market", "ts", "i", "open", "high", "low", "close", "volume")


WATCHLIST_SQL = """
SELECT i.symbol, i.market,
       CASE WHEN strpos(i.symbol, '/') > 0 THEN split_part(i.symbol, '/', 1)
            ELSE left(i.symbol, length(i.symbol) - 4) END AS base, s.sector
FROM instruments i JOIN asset_sectors s
  ON s.base = CASE WHEN strpos(i.symbol, '/') > 0 THEN split_part(i.symbol, '/', 1)
                   ELSE left(i.symbol, length(i.symbol) - 4) END
WHERE coalesce(i.active, false)
  AND CASE WHEN i.market = 'spot' THEN suffix(i.symbol, '/USDT') ELSE suffix(i.symbol, 'USDT') END
"""

CANDLE_SCAN_SQL = f"""
SELECT symbol, market, ts, (row_number() OVER (PARTITION BY symbol, market ORDER BY ts) - 1)::INTEGER AS i,
       open, high, low, close, volume
FROM (
  SELECT c.*, row_number() OVER (PARTITION BY c.symbol, c.market ORDER BY c.ts DESC) AS age,
         count(*) OVER (PARTITION BY c.symbol, c.market) AS n
  FROM ({CLEAN_BARS_SQL}) c JOIN ({WATCHLIST_SQL}) w ON c.symbol = w.symbol AND c.market = w.market
) WHERE age <= 3000 AND least(n, 3000) >= 100
"""
