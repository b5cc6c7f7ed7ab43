"""Universe jobs: catalogue pairs, watchlist, fallback, sectors, base assets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.universe import (active_pairs, base_asset, fallback_universe, scan_universe, sector_lookup,
                                           watchlist_pairs)
from marketlens.plans.candles import WATCHLIST_SQL
from marketlens.plans.common import readable_catalogue, table


def active_pair_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tradable USDT pairs of the catalogue, per market."""
    return active_pairs(table(spark, data_dir, "instruments"))


def watchlist_pair_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active USDT pairs of watchlist assets, with their sector."""
    return watchlist_pairs(table(spark, data_dir, "instruments"), table(spark, data_dir, "asset_sectors"))


def fallback_pair_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15-asset stand-in universe for an unreadable catalogue."""
    return fallback_universe(table(spark, data_dir, "asset_sectors"))


def sector_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector of every USDT series in the 15-minute feed, default Other."""
    return sector_lookup(table(spark, data_dir, "klines"), table(spark, data_dir, "asset_sectors"))


def base_asset_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base parsed from each traded symbol, beside the catalogue's base."""
    return base_asset(table(spark, data_dir, "klines"), table(spark, data_dir, "instruments"))


_PAIR_BASE = """CASE WHEN strpos(symbol, '/') > 0 THEN split_part(symbol, '/', 1)
     WHEN suffix(symbol, 'USDT') THEN left(symbol, length(symbol) - 4) ELSE symbol END"""

ACTIVE_PAIRS_SQL = f"""
SELECT symbol, market, {_PAIR_BASE} AS base FROM instruments
WHERE coalesce(active, false)
  AND CASE WHEN market = 'spot' THEN suffix(symbol, '/USDT') ELSE suffix(symbol, 'USDT') END
"""

WATCHLIST_PAIRS_SQL = WATCHLIST_SQL

FALLBACK_UNIVERSE_SQL = """
WITH first AS (SELECT DISTINCT base FROM asset_sectors ORDER BY base COLLATE "binary" LIMIT 15)
SELECT base || '/USDT' AS symbol, 'spot' AS market, base FROM first
UNION ALL
SELECT base || 'USDT' AS symbol, 'futures' AS market, base FROM first
"""

SECTOR_LOOKUP_SQL = f"""
SELECT k.symbol, k.market, {_PAIR_BASE.replace('symbol', 'k.symbol')} AS base, coalesce(s.sector, 'Other') AS sector
FROM (SELECT DISTINCT symbol, market FROM klines WHERE interval = '15m') k
LEFT JOIN asset_sectors s ON s.base = {_PAIR_BASE.replace('symbol', 'k.symbol')}
WHERE CASE WHEN k.market = 'spot' THEN suffix(k.symbol, '/USDT') ELSE suffix(k.symbol, 'USDT') END
"""

BASE_ASSET_SQL = """
WITH s AS (SELECT symbol, market FROM klines UNION SELECT symbol, market FROM instruments)
SELECT s.symbol, s.market,
  CASE WHEN strpos(s.symbol, '/') > 0 THEN split_part(s.symbol, '/', 1)
       WHEN suffix(s.symbol, 'USDT') THEN left(s.symbol, length(s.symbol) - 4)
       WHEN suffix(s.symbol, 'USDC') THEN left(s.symbol, length(s.symbol) - 4)
       ELSE s.symbol END AS base,
  i.base AS catalogue_base
FROM s LEFT JOIN instruments i ON i.symbol = s.symbol AND i.market = s.market
"""


def scan_universe_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs the scan visits in both markets; the fallback list only when the
    catalogue cannot be read at all (an empty catalogue is a valid answer)."""
    return scan_universe(readable_catalogue(spark, data_dir), table(spark, data_dir, "asset_sectors"))


SCAN_UNIVERSE_SQL = WATCHLIST_SQL
