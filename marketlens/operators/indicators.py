"""Technical indicators at every bar of every series.

Row-frame indicators (MFI, OBV, Bollinger bands, rate of change, volume
average and ratio) are Spark window expressions, evaluated JVM-side in one
window operator per frame shape.  The recursive ones (RSI, MACD, EMAs,
ATR, ADX) need an exponential recursion Spark lacks, and CCI needs every
value of its frame for the mean deviation; they run in one grouped pandas
pass per series.  The native windows come first: the grouped pass then
reuses their partitioning and ordering, so the whole panel costs a single
exchange on the series key.

A series after de-duplication holds one row per bar, so a group is bounded
by the covered time span (a year of 15-minute bars is 35,040 rows), not by
how much feed data arrives.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators import recursions as rec
from marketlens.operators.bars import by_series
from marketlens.schemas import INDICATORS

SERIES = ["symbol", "market"]


@dataclass(frozen=True)
class Lengths:
    """Indicator lengths; the defaults are the scan's settings."""

    rsi: int = 14
    macd_fast: int = 12
    macd_slow: int = 26
    ema: tuple[int, int, int] = (9, 21, 50)
    cci: int = 20
    adx: int = 14
    mfi: int = 14
    bollinger: int = 20
    atr: int = 14
    roc: int = 10
    volume_ma: int = 20


DEFAULT = Lengths()


def _w(keys: list[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("ts")


def utc_hour(ts: str = "ts"):
    """Hour of day in UTC, independent of the session time zone."""
    return F.expr(f"cast(pmod(div(unix_micros({ts}), 3600000000), 24) as int)")


def with_native_indicators(bars: DataFrame, keys: list[str] = SERIES, n: Lengths = DEFAULT) -> DataFrame:
    """Add mfi, obv, bb_high, bb_low, roc, volume_ma, vol_ratio and hour.

    Needs (keys..., ts, high, low, close, volume).  Warm-up rows are NULL;
    frame counts guard against Spark evaluating partial frames.
    """
    w = _w(keys)
    w_bb = w.rowsBetween(-(n.bollinger - 1), 0)
    w_vol = w.rowsBetween(-(n.volume_ma - 1), 0)
    w_mfi = w.rowsBetween(-(n.mfi - 1), 0)
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    typ = (F.col("high") + F.col("low") + F.col("close")) / F.lit(3.0)
    step1 = (bars.withColumn("_typ", typ)
             .withColumn("_i", F.row_number().over(w) - 1)
             .withColumn("_prev_close", F.lag("close").over(w))
             .withColumn("_prev_typ", F.lag("_typ").over(w))
             .withColumn("_close_back", F.lag("close", n.roc).over(w))
             .withColumn("_vol_ma", F.avg("volume").over(w_vol))
             .withColumn("_bb_m", F.avg("close").over(w_bb))
             .withColumn("_bb_sd", F.stddev_pop("close").over(w_bb))
             )
    flow = F.col("_typ") * F.col("volume")
    step2 = (step1
             .withColumn("_pos", F.when(F.col("_typ") > F.col("_prev_typ"), flow).otherwise(F.lit(0.0)))
             .withColumn("_neg", F.when(F.col("_typ") < F.col("_prev_typ"), flow).otherwise(F.lit(0.0)))
             .withColumn("_obv_step", F.when(F.col("close") < F.col("_prev_close"), -F.col("volume"))
                         .otherwise(F.col("volume"))))
    step3 = (step2
             .withColumn("_p", F.sum("_pos").over(w_mfi))
             .withColumn("_n", F.sum("_neg").over(w_mfi))
             .withColumn("obv", F.sum("_obv_step").over(run)))
    i = F.col("_i")
    pn = F.col("_p") + F.col("_n")
    # the ratio first: P / (P + N) is at most 1 exactly, so mfi stays <= 100
    mfi = F.when((i >= n.mfi - 1) & (pn != 0), F.lit(100.0) * (F.col("_p") / pn))
    vol_ma = F.when(i >= n.volume_ma - 1, F.col("_vol_ma"))
    full_bb = i >= n.bollinger - 1
    out = (step3
           .withColumn("mfi", mfi)
           .withColumn("bb_high", F.when(full_bb, F.col("_bb_m") + F.lit(2.0) * F.col("_bb_sd")))
           .withColumn("bb_low", F.when(full_bb, F.col("_bb_m") - F.lit(2.0) * F.col("_bb_sd")))
           .withColumn("roc", F.when(i >= n.roc, F.col("close") / F.col("_close_back") - F.lit(1.0)))
           .withColumn("volume_ma", vol_ma)
           .withColumn("vol_ratio", F.when(vol_ma != 0, F.col("volume") / vol_ma))
           .withColumn("hour", utc_hour()))
    return out.drop(*[c for c in out.columns if c.startswith("_")])


RECURSIVE = ("rsi", "macd", "ema9", "ema21", "ema50", "atr", "adx", "cci")


def _recursive_pass(n: Lengths, only: tuple[str, ...]):
    """The indicators named in ``only``, each a function of the prices it reads."""
    e1, e2, e3 = n.ema
    of_close = {
        "rsi": lambda c: rec.rsi(c, n.rsi), "macd": lambda c: rec.macd(c, n.macd_fast, n.macd_slow),
        "ema9": lambda c: rec.ema(c, e1), "ema21": lambda c: rec.ema(c, e2), "ema50": lambda c: rec.ema(c, e3),
    }
    of_range = {
        "atr": lambda h, lo, c: rec.atr(h, lo, c, n.atr), "adx": lambda h, lo, c: rec.adx(h, lo, c, n.adx),
        "cci": lambda h, lo, c: rec.cci(h, lo, c, n.cci),
    }

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts", kind="stable").reset_index(drop=True)
        for name in only:
            prices = ["close"] if name in of_close else ["high", "low", "close"]
            values = (of_close | of_range)[name](*[pdf[p].to_numpy(dtype=float) for p in prices])
            pdf[name] = pd.Series(values, dtype="float64")
        return pdf

    return run


def with_recursive_indicators(bars: DataFrame, keys: list[str] = SERIES, n: Lengths = DEFAULT,
                              only: tuple[str, ...] = RECURSIVE) -> DataFrame:
    """Add rsi, macd, ema9, ema21, ema50, atr, adx and cci, or ``only`` some of
    them, in one pass per series.

    All columns of ``bars`` travel through the pass: select what is needed
    first.  CCI is here too: its mean absolute deviation needs every value of
    its frame, which a vectorised sliding window computes in one step.

    NaN from the pandas side arrives as NULL, so warm-up rows are NULL.
    """
    schema = T.StructType(list(bars.schema.fields) + [T.StructField(c, T.DoubleType()) for c in only])
    out = bars.groupBy(*keys).applyInPandas(_recursive_pass(n, only), schema)
    return out.select(*[F.col(c) for c in bars.columns],
                      *[F.when(~F.isnan(c), F.col(c)).alias(c) for c in only])


def indicator_panel(bars: DataFrame, keys: list[str] = SERIES, n: Lengths = DEFAULT,
                    partitioned: bool = False) -> DataFrame:
    """Every indicator and the hour, side by side at every bar.

    ``partitioned`` says ``bars`` already went through ``by_series``."""
    base = bars.select(*keys, "ts", "open", "high", "low", "close", "volume")
    base = base if partitioned else by_series(base, keys)
    panel = with_recursive_indicators(with_native_indicators(base, keys, n), keys, n)
    return panel.select(*keys, "ts", "open", "high", "low", "close", "volume", *INDICATORS, "hour")


def feature_rows(panel: DataFrame) -> DataFrame:
    """Panel rows with no missing indicator: the model-ready feature table."""
    return panel.dropna(subset=INDICATORS + ["hour"])
