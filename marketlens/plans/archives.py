"""Candle history from archive files, beneath the bars of the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.time import epoch_day
from marketlens.operators.bars import LOAD_MIN_BARS, LOOKBACK, by_series, recent_candles
from marketlens.operators.snapshot import latest_snapshot_frame
from marketlens.operators.universe import watchlist_pairs
from marketlens.plans.candles import RECENT_CANDLES_SQL, WATCHLIST_SQL
from marketlens.plans.common import bars, table
from marketlens.plans.levels import POINT_OF_CONTROL_SQL, RESISTANCE_LEVELS_SQL, SUPPORT_LEVELS_SQL
from marketlens.session import run_dir
from marketlens.sinks.tables import upsert
from marketlens.sources.archives import archive_bars, broken_files
from marketlens.sources.klines import CLEAN_BARS_SQL, OHLCV

SERIES = ["symbol", "market"]


def import_archives(files: DataFrame, feed: DataFrame, out_dir: str) -> DataFrame:
    """Merge archive files and clean feed bars into the table ``out_dir``/candles and return it.

    A feed bar replaces a file's; of files, the one fetched last wins.  So files may
    be imported in any order and more than once.  Broken ones are listed in
    ``out_dir``/broken_files for a new download.
    """
    broken_files(files).write.mode("overwrite").parquet(f"{out_dir}/broken_files")
    path, order, keys = f"{out_dir}/candles", ["from_feed", "fetched_at", "file_id", "line"], [*SERIES, "ts"]
    archived = archive_bars(files).select(*keys, *OHLCV, F.lit(False).alias("from_feed"), *order[1:])
    own = [F.lit(True).alias("from_feed"), F.lit(None).cast("timestamp").alias("fetched_at"), F.lit(None).cast("long").alias("file_id"),
           F.lit(None).cast("int").alias("line")]
    upsert(archived.unionByName(feed.select(*keys, *OHLCV, *own)), path, keys, order, "day", epoch_day("ts"))
    return files.sparkSession.read.parquet(path)


def history_report(candles: DataFrame, pairs: DataFrame, lookback: int = LOOKBACK, min_bars: int = LOAD_MIN_BARS) -> DataFrame:
    """Per pair with enough bars: how far its lookback reaches, how much of it is from files, and its price levels."""
    cut = recent_candles(by_series(candles.join(pairs.select(*SERIES), SERIES, "left_semi")), lookback)
    reach = cut.groupBy(*SERIES).agg(F.count_if(~F.col("from_feed")).alias("archived"), F.min("ts").alias("from_ts"))
    latest = latest_snapshot_frame(cut, min_bars=min_bars, partitioned=True)
    return latest.join(reach, SERIES).select(*SERIES, "bars", "archived", "from_ts", "ts", "price", "poc", "supports", "resistances")


def archive_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the stored archive files beneath the feed and report the history that each watchlist pair then has."""
    candles = import_archives(table(spark, data_dir, "kline_archives"), bars(spark, data_dir), run_dir(spark, "archive_import"))
    return history_report(candles, watchlist_pairs(table(spark, data_dir, "instruments"), table(spark, data_dir, "asset_sectors")))


def _over_merged(sql: str) -> str:
    """A statement over the feed's clean bars, over the merged ones instead."""
    return sql.replace(CLEAN_BARS_SQL, "SELECT symbol, market, ts, open, high, low, close, volume FROM merged")


ARCHIVE_HISTORY_SQL = f"""
WITH lines AS (
  SELECT symbol, market, fetched_at, file_id, unnest(str_split(content, chr(10))) AS line,
         generate_subscripts(str_split(content, chr(10)), 1) AS pos
  FROM kline_archives WHERE interval = '15m' AND sha256(content) = sha256
),
cells AS (
  SELECT *, str_split(line, ',')[1]::BIGINT AS t, list_transform(str_split(line, ',')[2:6], lambda x: x::DOUBLE) AS v
  FROM lines WHERE regexp_full_match(line, '[0-9]+(,-?[0-9]+([.][0-9]+)?){{5}}')
),
filed AS (
  SELECT symbol, market, make_timestamp(CASE WHEN t >= 100000000000000 THEN t ELSE t * 1000 END) AS ts,
         v[1] AS open, v[2] AS high, v[3] AS low, v[4] AS close, v[5] AS volume, fetched_at, file_id, pos
  FROM cells WHERE v[1] > 0 AND v[2] > 0 AND v[3] > 0 AND v[4] > 0 AND v[3] <= v[2]
),
feed AS MATERIALIZED ({CLEAN_BARS_SQL}),
merged AS MATERIALIZED (
  SELECT *, false AS filed FROM feed
  UNION ALL
  SELECT symbol, market, ts, open, high, low, close, volume, true
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, market, ts ORDER BY fetched_at DESC, file_id DESC, pos DESC) AS rk FROM filed)
  WHERE rk = 1 AND (symbol, market, ts) NOT IN (SELECT (symbol, market, ts) FROM feed)
),
reach AS (
  SELECT symbol, market, count(*) AS bars, count(*) FILTER (filed) AS archived, min(ts) AS from_ts, max(ts) AS ts, arg_max(close, ts) AS price
  FROM (SELECT r.*, m.filed FROM ({_over_merged(RECENT_CANDLES_SQL)}) r JOIN merged m USING (symbol, market, ts)) GROUP BY ALL
)
SELECT r.symbol, r.market, r.bars, r.archived, r.from_ts, r.ts, r.price, p.poc, s.supports, t.resistances
FROM reach r JOIN ({WATCHLIST_SQL}) w USING (symbol, market)
JOIN ({_over_merged(POINT_OF_CONTROL_SQL)}) p USING (symbol, market)
JOIN ({_over_merged(SUPPORT_LEVELS_SQL)}) s USING (symbol, market)
JOIN ({_over_merged(RESISTANCE_LEVELS_SQL)}) t USING (symbol, market)
WHERE r.bars >= 100
"""
