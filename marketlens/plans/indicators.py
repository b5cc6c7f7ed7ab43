"""Indicator jobs: one column family per job, all from the same panel code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.bars import by_series
from marketlens.operators.chunks import chunked_panel
from marketlens.operators.indicators import (RECURSIVE, feature_rows, indicator_panel, with_native_indicators,
                                             with_recursive_indicators)
from marketlens.plans.common import bars
from marketlens.schemas import INDICATORS
from marketlens.sources.klines import POSITIONED_BARS_SQL

KEY = ["symbol", "market", "ts"]


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every indicator and the hour at every clean bar, each series whole."""
    return indicator_panel(bars(spark, data_dir))


def long_history_panel(spark, data_dir) -> DataFrame:
    """Every indicator and the hour at every clean bar, each series in chunks of 30 days side by side."""
    return chunked_panel(bars(spark, data_dir))


def _columns(spark, data_dir, cols) -> DataFrame:
    """Some indicators alone: those that windows express never leave the JVM,
    and the others get only the prices they read."""
    base = by_series(bars(spark, data_dir).select(*KEY, "high", "low", "close", "volume"))
    if set(cols) <= set(RECURSIVE):
        prices = ["high", "low", "close"] if {"atr", "adx", "cci"} & set(cols) else ["close"]
        return with_recursive_indicators(base.select(*KEY, *prices), only=tuple(cols)).select(*KEY, *cols)
    return with_native_indicators(base).select(*KEY, *cols)


def rsi_by_bar(spark, data_dir):
    """Relative strength index (14)."""
    return _columns(spark, data_dir, ["rsi"])


def macd_by_bar(spark, data_dir):
    """MACD line: EMA-12 minus EMA-26 of close."""
    return _columns(spark, data_dir, ["macd"])


def ema_by_bar(spark, data_dir):
    """EMAs of close over 9, 21 and 50 bars."""
    return _columns(spark, data_dir, ["ema9", "ema21", "ema50"])


def cci_by_bar(spark, data_dir):
    """Commodity channel index (20)."""
    return _columns(spark, data_dir, ["cci"])


def adx_by_bar(spark, data_dir):
    """Average directional index (14), Wilder smoothing."""
    return _columns(spark, data_dir, ["adx"])


def mfi_by_bar(spark, data_dir):
    """Money flow index (14)."""
    return _columns(spark, data_dir, ["mfi"])


def obv_by_bar(spark, data_dir):
    """On-balance volume."""
    return _columns(spark, data_dir, ["obv"])


def bollinger_by_bar(spark, data_dir):
    """Bollinger bands (20, two population deviations)."""
    return _columns(spark, data_dir, ["bb_high", "bb_low"])


def atr_by_bar(spark, data_dir):
    """Average true range (14), Wilder smoothing."""
    return _columns(spark, data_dir, ["atr"])


def roc_by_bar(spark, data_dir):
    """Ten-bar rate of change of close."""
    return _columns(spark, data_dir, ["roc"])


def volume_ratio_by_bar(spark, data_dir):
    """Volume over its 20-bar average."""
    return _columns(spark, data_dir, ["volume_ma", "vol_ratio"])


def feature_table_rows(spark, data_dir):
    """Panel rows with no missing indicator."""
    return feature_rows(panel(spark, data_dir))


# Row-frame indicators over positioned clean bars, in DuckDB.
NATIVE_INDICATORS_SQL = f"""
SELECT symbol, market, ts, i, open, high, low, close, volume,
  CASE WHEN i >= 19 AND md <> 0 AND list_min(typ_win) <> list_max(typ_win) THEN (typ - typ_m) / (0.015::DOUBLE * md) END AS cci,
  CASE WHEN i >= 13 AND p + n <> 0 THEN 100.0::DOUBLE * (p / (p + n)) END AS mfi,
  obv,
  CASE WHEN i >= 19 THEN bb_m + 2.0::DOUBLE * bb_sd END AS bb_high,
  CASE WHEN i >= 19 THEN bb_m - 2.0::DOUBLE * bb_sd END AS bb_low,
  CASE WHEN i >= 10 THEN close / close10 - 1.0::DOUBLE END AS roc,
  CASE WHEN i >= 19 THEN vol_ma END AS volume_ma,
  CASE WHEN i >= 19 AND vol_ma <> 0 THEN volume / vol_ma END AS vol_ratio,
  hour(ts)::INTEGER AS hour
FROM (
  SELECT *, list_sum(list_transform(typ_win, lambda x: abs(x - typ_m))) / len(typ_win) AS md,
    sum(pos) OVER (PARTITION BY symbol, market ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS p,
    sum(neg) OVER (PARTITION BY symbol, market ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS n,
    sum(obv_step) OVER (PARTITION BY symbol, market ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS obv
  FROM (
    SELECT *,
      CASE WHEN typ > prev_typ THEN typ * volume ELSE 0.0::DOUBLE END AS pos,
      CASE WHEN typ < prev_typ THEN typ * volume ELSE 0.0::DOUBLE END AS neg,
      CASE WHEN close < prev_close THEN -volume ELSE volume END AS obv_step
    FROM (
      SELECT *,
        lag(close) OVER w AS prev_close, lag(typ) OVER w AS prev_typ, lag(close, 10) OVER w AS close10,
        avg(volume) OVER w20 AS vol_ma, avg(close) OVER w20 AS bb_m, stddev_pop(close) OVER w20 AS bb_sd,
        avg(typ) OVER w20 AS typ_m, list(typ) OVER w20 AS typ_win
      FROM (SELECT *, (high + low + close) / 3.0::DOUBLE AS typ FROM ({POSITIONED_BARS_SQL}))
      WINDOW w AS (PARTITION BY symbol, market ORDER BY ts),
             w20 AS (PARTITION BY symbol, market ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
    )
  )
)
"""

# Recursive indicators as a recursive CTE that walks each series bar by
# bar, with every smoother's state (and the running sums that seed the
# Wilder averages) carried as columns.
RECURSIVE_INDICATORS_SQL = f"""
WITH RECURSIVE b AS (
  SELECT *,
    CASE WHEN i = 0 THEN high - low
         ELSE greatest(high - low, abs(high - prev_close), abs(low - prev_close)) END AS tr,
    CASE WHEN i = 0 THEN 0.0::DOUBLE ELSE close - prev_close END AS d,
    CASE WHEN i > 0 AND high - prev_high > prev_low - low AND high - prev_high > 0 THEN high - prev_high
         ELSE 0.0::DOUBLE END AS pdm,
    CASE WHEN i > 0 AND prev_low - low > high - prev_high AND prev_low - low > 0 THEN prev_low - low
         ELSE 0.0::DOUBLE END AS mdm
  FROM (SELECT *, lag(close) OVER w AS prev_close, lag(high) OVER w AS prev_high, lag(low) OVER w AS prev_low
        FROM ({POSITIONED_BARS_SQL}) WINDOW w AS (PARTITION BY symbol, market ORDER BY ts))
),
r AS (
  SELECT symbol, market, ts, i, close AS e9, close AS e21, close AS e50, close AS e12, close AS e26,
         0.0::DOUBLE AS g, 0.0::DOUBLE AS l,
         tr AS tr0_sum, CASE WHEN 13 = 0 THEN tr ELSE NULL::DOUBLE END AS atr_w,
         0.0::DOUBLE AS tr1_sum, 0.0::DOUBLE AS pdm_sum, 0.0::DOUBLE AS mdm_sum,
         NULL::DOUBLE AS wtr, NULL::DOUBLE AS wp, NULL::DOUBLE AS wm, 0.0::DOUBLE AS dx,
         0.0::DOUBLE AS dx_sum, NULL::DOUBLE AS adx_w
  FROM b WHERE i = 0
  UNION ALL
  SELECT b.symbol, b.market, b.ts, b.i,
    (1.0::DOUBLE - 2.0::DOUBLE / 10) * r.e9 + (2.0::DOUBLE / 10) * b.close,
    (1.0::DOUBLE - 2.0::DOUBLE / 22) * r.e21 + (2.0::DOUBLE / 22) * b.close,
    (1.0::DOUBLE - 2.0::DOUBLE / 51) * r.e50 + (2.0::DOUBLE / 51) * b.close,
    (1.0::DOUBLE - 2.0::DOUBLE / 13) * r.e12 + (2.0::DOUBLE / 13) * b.close,
    (1.0::DOUBLE - 2.0::DOUBLE / 27) * r.e26 + (2.0::DOUBLE / 27) * b.close,
    (1.0::DOUBLE - 1.0::DOUBLE / 14) * r.g + (1.0::DOUBLE / 14) * greatest(b.d, 0.0),
    (1.0::DOUBLE - 1.0::DOUBLE / 14) * r.l + (1.0::DOUBLE / 14) * greatest(-b.d, 0.0),
    CASE WHEN b.i <= 13 THEN r.tr0_sum + b.tr ELSE r.tr0_sum END,
    CASE WHEN b.i < 13 THEN NULL WHEN b.i = 13 THEN (r.tr0_sum + b.tr) / 14
         ELSE (r.atr_w * 13 + b.tr) / 14 END,
    CASE WHEN b.i <= 14 THEN r.tr1_sum + b.tr ELSE r.tr1_sum END,
    CASE WHEN b.i <= 14 THEN r.pdm_sum + b.pdm ELSE r.pdm_sum END,
    CASE WHEN b.i <= 14 THEN r.mdm_sum + b.mdm ELSE r.mdm_sum END,
    CASE WHEN b.i < 14 THEN NULL WHEN b.i = 14 THEN (r.tr1_sum + b.tr) / 14 ELSE (r.wtr * 13 + b.tr) / 14 END,
    CASE WHEN b.i < 14 THEN NULL WHEN b.i = 14 THEN (r.pdm_sum + b.pdm) / 14 ELSE (r.wp * 13 + b.pdm) / 14 END,
    CASE WHEN b.i < 14 THEN NULL WHEN b.i = 14 THEN (r.mdm_sum + b.mdm) / 14 ELSE (r.wm * 13 + b.mdm) / 14 END,
    NULL::DOUBLE, r.dx_sum, r.adx_w
  FROM r JOIN b ON b.symbol = r.symbol AND b.market = r.market AND b.i = r.i + 1
),
di AS (
  SELECT *,
    CASE WHEN wtr IS NULL OR wtr = 0 THEN 0.0::DOUBLE ELSE 100.0::DOUBLE * wp / wtr END AS pdi,
    CASE WHEN wtr IS NULL OR wtr = 0 THEN 0.0::DOUBLE ELSE 100.0::DOUBLE * wm / wtr END AS mdi
  FROM r
),
dxs AS (
  SELECT *, CASE WHEN i < 14 OR pdi + mdi = 0 THEN 0.0::DOUBLE
                 ELSE 100.0::DOUBLE * (abs(pdi - mdi) / (pdi + mdi)) END AS dx_v
  FROM di
),
a AS (
  SELECT symbol, market, ts, i, dx_v, dx_v AS dx_sum, NULL::DOUBLE AS adx_w FROM dxs WHERE i = 14
  UNION ALL
  SELECT d.symbol, d.market, d.ts, d.i, d.dx_v,
    CASE WHEN d.i <= 27 THEN a.dx_sum + d.dx_v ELSE a.dx_sum END,
    CASE WHEN d.i < 27 THEN NULL WHEN d.i = 27 THEN (a.dx_sum + d.dx_v) / 14 ELSE (a.adx_w * 13 + d.dx_v) / 14 END
  FROM a JOIN dxs d ON d.symbol = a.symbol AND d.market = a.market AND d.i = a.i + 1
)
SELECT x.symbol, x.market, x.ts, x.i,
  CASE WHEN x.i < 13 THEN NULL WHEN x.l = 0 THEN 100.0::DOUBLE ELSE 100.0::DOUBLE - 100.0::DOUBLE / (1.0::DOUBLE + x.g / x.l) END AS rsi,
  CASE WHEN x.i >= 25 THEN x.e12 - x.e26 END AS macd,
  CASE WHEN x.i >= 8 THEN x.e9 END AS ema9,
  CASE WHEN x.i >= 20 THEN x.e21 END AS ema21,
  CASE WHEN x.i >= 49 THEN x.e50 END AS ema50,
  coalesce(x.atr_w, 0.0::DOUBLE) AS atr,
  coalesce(a.adx_w, 0.0::DOUBLE) AS adx
FROM dxs x LEFT JOIN a ON a.symbol = x.symbol AND a.market = x.market AND a.i = x.i
"""

INDICATOR_PANEL_SQL = f"""
SELECT n.symbol, n.market, n.ts, n.open, n.high, n.low, n.close, n.volume,
  r.rsi, r.macd, r.ema9, r.ema21, r.ema50, n.cci, r.adx, n.mfi, n.obv, n.bb_high, n.bb_low, r.atr, n.roc,
  n.volume_ma, n.vol_ratio, n.hour
FROM ({NATIVE_INDICATORS_SQL}) n JOIN ({RECURSIVE_INDICATORS_SQL}) r
  ON r.symbol = n.symbol AND r.market = n.market AND r.ts = n.ts
"""


def _pick(cols: str) -> str:
    return f"SELECT symbol, market, ts, {cols} FROM ({INDICATOR_PANEL_SQL})"


RSI_SQL = _pick("rsi")
MACD_SQL = _pick("macd")
EMA_SQL = _pick("ema9, ema21, ema50")
CCI_SQL = _pick("cci")
ADX_SQL = _pick("adx")
MFI_SQL = _pick("mfi")
OBV_SQL = _pick("obv")
BOLLINGER_SQL = _pick("bb_high, bb_low")
ATR_SQL = _pick("atr")
ROC_SQL = _pick("roc")
VOLUME_RATIO_SQL = _pick("volume_ma, vol_ratio")
FEATURE_TABLE_SQL = f"""
SELECT * FROM ({INDICATOR_PANEL_SQL})
WHERE {' AND '.join(c + ' IS NOT NULL' for c in INDICATORS)} AND hour IS NOT NULL
"""
