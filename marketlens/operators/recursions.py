"""Recursive smoothers over one series, for the grouped pandas pass.

Spark has no exponential-smoothing window, and folding a growing window
frame is quadratic, so the recursive indicators are computed in one linear
pass per series inside ``applyInPandas``, by pandas' compiled smoother.
Values before an indicator's first defined bar are NaN here and become NULL
(or the documented 0.0) in the output.
"""

from __future__ import annotations

import numpy as np
import pandas as pd


def ewm(x: np.ndarray, alpha: float) -> np.ndarray:
    """y_0 = x_0, then y_i = (1 - alpha) * y_{i-1} + alpha * x_i."""
    return pd.Series(x, dtype="float64").ewm(alpha=alpha, adjust=False).mean().to_numpy(copy=True)


def wilder(x: np.ndarray, n: int, start: int = 0) -> np.ndarray:
    """Wilder smoothing of x from bar ``start``: the plain mean of the first n
    values at bar start + n - 1, then (prev * (n - 1) + x_i) / n.  NaN before."""
    out = np.full(len(x), np.nan)
    first = start + n - 1
    if first < len(x):
        out[first:] = ewm(np.concatenate(([x[start:first + 1].sum() / n], x[first + 1:])), 1.0 / n)
    return out


def ema(close: np.ndarray, n: int) -> np.ndarray:
    """EMA seeded with the first close, NaN before bar n - 1."""
    out = ewm(close, 2.0 / (n + 1))
    out[: n - 1] = np.nan
    return out


def macd(close: np.ndarray, fast: int = 12, slow: int = 26) -> np.ndarray:
    out = ewm(close, 2.0 / (fast + 1)) - ewm(close, 2.0 / (slow + 1))
    out[: slow - 1] = np.nan
    return out


def ratio(a: np.ndarray, b: np.ndarray, where_zero: float) -> np.ndarray:
    """a / b, and ``where_zero`` where b is 0."""
    return np.divide(a, b, out=np.full(len(a), where_zero), where=b != 0)


def rsi(close: np.ndarray, n: int = 14) -> np.ndarray:
    d = np.diff(close, prepend=close[:1])
    gain, loss = ewm(np.maximum(d, 0.0), 1.0 / n), ewm(np.maximum(-d, 0.0), 1.0 / n)
    out = 100.0 - 100.0 / (1.0 + ratio(gain, loss, np.inf))
    out[: n - 1] = np.nan
    return out


def true_range(high: np.ndarray, low: np.ndarray, close: np.ndarray) -> np.ndarray:
    tr = high - low
    if len(tr) > 1:
        prev = close[:-1]
        tr[1:] = np.maximum(np.maximum(high[1:] - low[1:], np.abs(high[1:] - prev)), np.abs(low[1:] - prev))
    return tr


def atr(high: np.ndarray, low: np.ndarray, close: np.ndarray, n: int = 14) -> np.ndarray:
    """Wilder ATR from bar 0; 0.0 before bar n - 1."""
    return np.nan_to_num(wilder(true_range(high, low, close), n, 0))


def adx(high: np.ndarray, low: np.ndarray, close: np.ndarray, n: int = 14) -> np.ndarray:
    """Average directional index; 0.0 before bar 2n - 1, and 0 for any zero divisor."""
    up, down = np.diff(high, prepend=high[:1]), -np.diff(low, prepend=low[:1])
    tr = wilder(true_range(high, low, close), n, 1)
    plus = 100.0 * ratio(wilder(np.where((up > down) & (up > 0), up, 0.0), n, 1), tr, 0.0)
    minus = 100.0 * ratio(wilder(np.where((down > up) & (down > 0), down, 0.0), n, 1), tr, 0.0)
    # the ratio first keeps dx (and so adx) within [0, 100]
    dx = 100.0 * ratio(np.abs(plus - minus), plus + minus, 0.0)
    return np.nan_to_num(wilder(dx, n, n))


def cci(high: np.ndarray, low: np.ndarray, close: np.ndarray, n: int = 20) -> np.ndarray:
    """Commodity channel index: (typ - mean) / (0.015 * mean absolute
    deviation) over the last n bars; NaN before bar n - 1 or on a flat frame."""
    typ = (high + low + close) / 3.0
    out = np.full(len(typ), np.nan)
    if len(typ) < n:
        return out
    win = np.lib.stride_tricks.sliding_window_view(typ, n)
    mean = win.sum(axis=1) / n
    md = np.abs(win - mean[:, None]).sum(axis=1) / n
    # rounding leaves a flat frame a tiny deviation from its own mean
    md[win.min(axis=1) == win.max(axis=1)] = 0.0
    with np.errstate(divide="ignore", invalid="ignore"):
        val = (typ[n - 1:] - mean) / (0.015 * md)
    out[n - 1:] = np.where(md != 0, val, np.nan)
    return out
