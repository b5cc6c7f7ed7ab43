"""Level and volume-profile jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.bars import by_series
from marketlens.operators.levels import last_levels, levels_asof, near_any
from marketlens.operators.profile import point_of_control, rolling_point_of_control, volume_profile
from marketlens.operators.snapshot import latest_snapshot_frame
from marketlens.plans.candles import RECENT_CANDLES_SQL
from marketlens.plans.common import bars, lookback_bars, table
from marketlens.sources.klines import POSITIONED_BARS_SQL, clean_bars

SERIES = ["symbol", "market"]


def support_levels_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last 30 support pivots of each series' lookback, and the pivot count."""
    return last_levels(lookback_bars(spark, data_dir), "support")


def resistance_levels_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last 30 resistance pivots of each series' lookback, and the pivot count."""
    return last_levels(lookback_bars(spark, data_dir), "resistance")


def levels_asof_by_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels known at every bar (a pivot counts once the bar after it exists).

    Rows with their levels are wide, and each task sorts its own: a larger feed gets more tasks, not larger ones."""
    feed = table(spark, data_dir, "klines")
    spread = by_series(clean_bars(feed).select(*SERIES, "ts", "low", "high"), rows=feed.count())
    return levels_asof(spread).select(*SERIES, "ts", "supports", "resistances")


def near_level_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each series' latest price is within 0.5% of a support or resistance."""
    lv = latest_snapshot_frame(lookback_bars(spark, data_dir), partitioned=True)
    return lv.select(*SERIES, "ts", "price",
                     near_any(F.col("price"), F.col("supports")).alias("near_support"),
                     near_any(F.col("price"), F.col("resistances")).alias("near_resistance"))


def volume_profile_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume per right-closed price bin over each series' lookback."""
    return volume_profile(lookback_bars(spark, data_dir))


def point_of_control_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price level of the heaviest volume bin over each series' lookback."""
    return point_of_control(lookback_bars(spark, data_dir))


def rolling_point_of_control_by_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point of control at every bar from the 3000 bars up to it."""
    return rolling_point_of_control(bars(spark, data_dir))


def _pivots_sql(src: str) -> str:
    return f"""
SELECT *,
  lag(low) OVER w IS NOT NULL AND lead(low) OVER w IS NOT NULL
    AND low = least(lag(low) OVER w, low, lead(low) OVER w) AS is_support,
  lag(high) OVER w IS NOT NULL AND lead(high) OVER w IS NOT NULL
    AND high = greatest(lag(high) OVER w, high, lead(high) OVER w) AS is_resistance
FROM ({src}) WINDOW w AS (PARTITION BY symbol, market ORDER BY ts)
"""


def _last_levels_sql(flag: str, value: str, out: str) -> str:
    return f"""
SELECT symbol, market,
  coalesce(list({value} ORDER BY ts) FILTER (WHERE {flag} AND from_end <= 30), []::DOUBLE[]) AS {out},
  count(*) FILTER (WHERE {flag})::BIGINT AS pivots
FROM (SELECT *, sum({flag}::INTEGER) OVER (PARTITION BY symbol, market ORDER BY ts
                ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS from_end
      FROM ({_pivots_sql(RECENT_CANDLES_SQL)}))
GROUP BY symbol, market
"""


SUPPORT_LEVELS_SQL = _last_levels_sql("is_support", "low", "supports")
RESISTANCE_LEVELS_SQL = _last_levels_sql("is_resistance", "high", "resistances")

# Brute force: pair every bar with every earlier pivot, keep the 30 latest.
LEVELS_ASOF_SQL = f"""
WITH p AS ({_pivots_sql(POSITIONED_BARS_SQL)}),
s AS (
  SELECT b.symbol, b.market, b.ts, q.i AS j, q.low AS v,
         row_number() OVER (PARTITION BY b.symbol, b.market, b.ts ORDER BY q.i DESC) AS rk
  FROM p b JOIN p q ON q.symbol = b.symbol AND q.market = b.market AND q.is_support AND q.i + 1 <= b.i
),
r AS (
  SELECT b.symbol, b.market, b.ts, q.i AS j, q.high AS v,
         row_number() OVER (PARTITION BY b.symbol, b.market, b.ts ORDER BY q.i DESC) AS rk
  FROM p b JOIN p q ON q.symbol = b.symbol AND q.market = b.market AND q.is_resistance AND q.i + 1 <= b.i
),
sl AS (SELECT symbol, market, ts, list(v ORDER BY j) AS supports FROM s WHERE rk <= 30 GROUP BY ALL),
rl AS (SELECT symbol, market, ts, list(v ORDER BY j) AS resistances FROM r WHERE rk <= 30 GROUP BY ALL)
SELECT p.symbol, p.market, p.ts, coalesce(sl.supports, []::DOUBLE[]) AS supports,
       coalesce(rl.resistances, []::DOUBLE[]) AS resistances
FROM p LEFT JOIN sl USING (symbol, market, ts) LEFT JOIN rl USING (symbol, market, ts)
"""

NEAR_LEVEL_SQL = f"""
WITH latest AS (SELECT symbol, market, max(ts) AS ts, arg_max(close, ts) AS price
                FROM ({RECENT_CANDLES_SQL}) GROUP BY ALL)
SELECT l.symbol, l.market, l.ts, l.price,
  len(list_filter(s.supports, lambda x: abs(l.price - x) / x <= 0.005)) > 0 AS near_support,
  len(list_filter(r.resistances, lambda x: abs(l.price - x) / x <= 0.005)) > 0 AS near_resistance
FROM latest l JOIN ({SUPPORT_LEVELS_SQL}) s USING (symbol, market)
JOIN ({RESISTANCE_LEVELS_SQL}) r USING (symbol, market)
"""

_BINNED_SQL = f"""
SELECT *, len(list_filter(range(1, 49), lambda j: lo + j::DOUBLE * step < close))::INTEGER AS price_bin
FROM (SELECT *, (hi - lo) / 49.0::DOUBLE AS step
      FROM (SELECT *, min(low) OVER (PARTITION BY symbol, market) AS lo,
                      max(high) OVER (PARTITION BY symbol, market) AS hi FROM ({RECENT_CANDLES_SQL})))
WHERE lo <> hi AND close >= lo AND close <= hi
"""

VOLUME_PROFILE_SQL = f"""
SELECT symbol, market, price_bin, any_value(lo) + price_bin::DOUBLE * any_value(step) AS bin_low,
       count(*)::BIGINT AS bars, sum(volume) AS volume
FROM ({_BINNED_SQL}) GROUP BY symbol, market, price_bin
"""

POINT_OF_CONTROL_SQL = f"""
WITH latest AS (SELECT symbol, market, arg_max(close, ts) AS last_close FROM ({RECENT_CANDLES_SQL}) GROUP BY ALL),
best AS (SELECT symbol, market, bin_low FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, market ORDER BY volume DESC, price_bin) AS rk
  FROM ({VOLUME_PROFILE_SQL})) WHERE rk = 1)
SELECT l.symbol, l.market, coalesce(b.bin_low, l.last_close) AS poc
FROM latest l LEFT JOIN best b USING (symbol, market)
"""

# Brute force: every bar against each bar of its trailing 3000-bar window.
ROLLING_POINT_OF_CONTROL_SQL = f"""
WITH b AS (
  SELECT *, min(low) OVER w AS lo, max(high) OVER w AS hi
  FROM ({POSITIONED_BARS_SQL})
  WINDOW w AS (PARTITION BY symbol, market ORDER BY ts ROWS BETWEEN 2999 PRECEDING AND CURRENT ROW)
),
pairs AS (
  SELECT a.symbol, a.market, a.ts, a.lo, (a.hi - a.lo) / 49.0::DOUBLE AS step, c.close, c.volume
  FROM b a JOIN b c ON c.symbol = a.symbol AND c.market = a.market AND c.i BETWEEN a.i - 2999 AND a.i
  WHERE a.lo <> a.hi AND c.close >= a.lo AND c.close <= a.hi
),
binned AS (
  SELECT symbol, market, ts, lo, step,
         len(list_filter(range(1, 49), lambda j: lo + j::DOUBLE * step < close)) AS price_bin, volume
  FROM pairs
),
sums AS (SELECT symbol, market, ts, price_bin, any_value(lo) AS lo, any_value(step) AS step, sum(volume) AS v
         FROM binned GROUP BY ALL),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, market, ts ORDER BY v DESC, price_bin) rk
                        FROM sums) WHERE rk = 1)
SELECT b.symbol, b.market, b.ts, coalesce(best.lo + best.price_bin::DOUBLE * best.step, b.close) AS poc
FROM b LEFT JOIN best USING (symbol, market, ts)
"""
