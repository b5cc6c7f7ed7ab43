"""The indicator panel of long histories, computed in chunks of time side by side.

Exponential smoothing is a linear map: what a chunk makes of the value before it is
``decay * value + shift``, and both numbers follow from the chunk alone.  So

1. every chunk gets the few bars before it,
2. every chunk computes its maps, all at the same time,
3. the maps of a series are applied in order, which gives each chunk its start; that
   handles one short row per chunk, not per bar,
4. every chunk computes its panel from its start.

The directional index smooths a ratio of smoothed values, so its own map needs the
starts of the others, and steps 2 and 3 run twice.  No task holds more than a chunk.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.time import epoch_day
from marketlens.operators.bars import by_series
from marketlens.operators.indicators import DEFAULT, SERIES, Lengths
from marketlens.operators.resumable import BARS, SMOOTHED, STATE, continued_panel, smoothed, tail_bars
from marketlens.schemas import INDICATORS
from marketlens.session import materialize

#: Days in a chunk.
DAYS = 30
CHUNK = [*SERIES, "chunk"]
FIRST = [name for name in SMOOTHED if name != "s_adx"]


def _alphas(n: Lengths) -> dict[str, float]:
    """Weight of the newest value in each smoothing; nothing of a running sum fades."""
    spans = {"s_fast": n.macd_fast, "s_slow": n.macd_slow, **dict(zip(("s_ema9", "s_ema21", "s_ema50"), n.ema, strict=True))}
    wilder = {"s_gain": n.rsi, "s_loss": n.rsi, "s_atr": n.atr, **dict.fromkeys(("s_range", "s_plus", "s_minus", "s_adx"), n.adx)}
    return {k: 2 / (v + 1) for k, v in spans.items()} | {k: 1 / v for k, v in wilder.items()} | {"s_obv": 0.0}


def _fields(names: list[str], prefix: str = "") -> list[T.StructField]:
    return [T.StructField(prefix + name, T.DoubleType()) for name in names]


def with_lead(bars: DataFrame, days: int = DAYS, n: Lengths = DEFAULT) -> DataFrame:
    """The bars of every chunk behind the latest bars before it, which have their ``position`` in the series."""
    bars = bars.select(*SERIES, F.floor(epoch_day("ts") / days).cast("long").alias("chunk"), *BARS)
    size = tail_bars(n)
    whole = Window.partitionBy(*CHUNK)
    newest = bars.withColumns({"age": F.row_number().over(whole.orderBy(F.col("ts").desc())), "n": F.count("*").over(whole)}).where(F.col("age") <= size)
    ends = newest.groupBy(*CHUNK).agg(F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct(*BARS))).alias("tail"))

    def before(pdf: pd.DataFrame) -> pd.DataFrame:
        rows, lead, count = [], [], 0
        for row in pdf.sort_values("chunk").itertuples():
            rows += [(row.symbol, row.market, row.chunk, count - len(lead) + i, *(bar[c] for c in BARS)) for i, bar in enumerate(lead)]
            lead = [*lead, *row.tail][-size:]
            count += row.n
        return pd.DataFrame(rows, columns=[*CHUNK, "position", *BARS])

    types = [bars.schema[c] for c in CHUNK] + [T.StructField("position", T.LongType())] + [bars.schema[c] for c in BARS]
    lead = by_series(ends).groupBy(*SERIES).applyInPandas(before, T.StructType(types))
    return bars.withColumn("position", F.lit(None).cast("long")).unionByName(lead)


def _maps(names: list[str], n: Lengths):
    """Per chunk, decay and shift of each smoothed value over the chunk; the starts that are known already are columns."""
    alphas = _alphas(n)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts", kind="stable").reset_index(drop=True)
        known = int(pdf["position"].notna().sum())
        begins = known == 0 or pdf["position"].iloc[known - 1] == known - 1
        at = 0 if begins else known - 1
        high, low, close, volume = (pdf[c].to_numpy(dtype=float)[at:] for c in ("high", "low", "close", "volume"))
        start = {} if begins else {c: float(pdf[c].iloc[0]) if c in pdf else 0.0 for c in SMOOTHED}
        found = smoothed(high, low, close, n, start)
        flow = np.where(np.diff(close, prepend=close[:1]) < 0, -volume, volume)
        found["s_obv"] = np.cumsum(flow if begins else np.concatenate(([0.0], flow[1:])))
        out = {c: [pdf[c].iloc[0]] for c in CHUNK}
        for name in names:
            out |= {f"decay_{name}": [0.0 if begins else (1 - alphas[name]) ** (len(pdf) - known)], f"shift_{name}": [found[name][-1]]}
        return pd.DataFrame(out)

    return run


def _starts(names: list[str]):
    """Each chunk's value before its first bar, by applying the maps of the chunks before it."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("chunk").reset_index(drop=True)
        for name in names:
            value, values = 0.0, []
            for decay, shift in zip(pdf[f"decay_{name}"], pdf[f"shift_{name}"], strict=True):
                values.append(value)
                # a chunk that begins anew does not depend on a value that may still be undefined
                value = shift + (decay * value if decay else 0.0)
            pdf[name] = values
        return pdf[[*CHUNK, *names]]

    return run


def _scanned(framed: DataFrame, names: list[str], n: Lengths) -> DataFrame:
    """Each chunk's starts of ``names``; further starts that ``framed`` has are taken as they are.

    The series are dealt out to all tasks: their few short rows would otherwise end up in one."""
    key = [framed.schema[c] for c in CHUNK]
    maps = framed.groupBy(*CHUNK).applyInPandas(_maps(names, n), T.StructType([*key, *_fields(names, "decay_"), *_fields(names, "shift_")]))
    return materialize(by_series(maps).groupBy(*SERIES).applyInPandas(_starts(names), T.StructType([*key, *_fields(names)])), "chunk_starts")


def chunked_panel(bars: DataFrame, days: int = DAYS, n: Lengths = DEFAULT) -> DataFrame:
    """What ``indicator_panel`` returns, for series of any length: chunks of ``days`` days are computed side by side."""
    framed = materialize(with_lead(bars, days, n), "chunked_bars")
    prices = framed.select(*CHUNK, "ts", "high", "low", "close", "volume", "position")
    starts = _scanned(prices, FIRST, n)
    last = _scanned(prices.join(starts, CHUNK), ["s_adx"], n)
    panel = continued_panel(framed.join(starts.join(last, CHUNK), CHUNK).select(*CHUNK, *BARS, *STATE), n, CHUNK)
    own = F.floor(epoch_day("ts") / days) == F.col("chunk")
    return panel.where(own).select(*SERIES, *BARS, *INDICATORS, "hour")
