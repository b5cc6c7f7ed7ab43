"""The candle update feed: validation, quarantine and the bar tables.

A bar is (symbol, market, interval, open_time).  The feed sends several
rows per bar: snapshots of a forming bar, then one or more closed rows (a
later closed row is a correction), plus exact re-deliveries of a message.
The winner of a bar is the row with the latest ``received_at``, ties broken
by the greatest ``seq``.

The winner is picked with ``max_by`` in an aggregate keyed by bar, which
Spark evaluates partially on the map side before the shuffle: a hot pair
that sends dozens of snapshots (or re-deliveries) per bar ships one row
per bar and task, and the bar key is fine-grained enough that no reducer
gets a hot group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRICE_COLS = ["open", "high", "low", "close"]
OHLCV = ["open", "high", "low", "close", "volume"]
SERIES = ["symbol", "market"]


def row_is_valid() -> Column:
    """All five values present, every price positive, low not above high."""
    c = F.col
    present = c("open").isNotNull()
    for name in OHLCV[1:]:
        present = present & c(name).isNotNull()
    positive = (c("open") > 0) & (c("high") > 0) & (c("low") > 0) & (c("close") > 0)
    return present & positive & (c("low") <= c("high"))


def invalid_reason() -> Column:
    """First failing validation test of a feed row, NULL when it passes."""
    c = F.col
    nulls = c("open").isNull()
    for name in OHLCV[1:]:
        nulls = nulls | c(name).isNull()
    non_positive = (c("open") <= 0) | (c("high") <= 0) | (c("low") <= 0) | (c("close") <= 0)
    return (F.when(nulls, F.lit("null_field"))
            .when(non_positive, F.lit("non_positive_price"))
            .when(c("high") < c("low"), F.lit("high_below_low")))


def quarantine(klines: DataFrame) -> DataFrame:
    """Every feed row that fails validation, repeats included, with the first reason."""
    return (klines.select("seq", "symbol", "market", "interval", "open_time", "is_closed",
                          invalid_reason().alias("reason"), *OHLCV)
            .where(F.col("reason").isNotNull())
            .select("seq", "symbol", "market", "interval", "open_time", "is_closed", "reason"))


def latest_per_bar(rows: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """Per ``keys``, the row with the latest received_at, then greatest seq."""
    winner = F.max_by(F.struct(*[F.col(p) for p in payload]), F.struct("received_at", "seq"))
    return rows.groupBy(*keys).agg(winner.alias("_w")).select(*keys, "_w.*")


def bar_ts(col: str = "open_time") -> Column:
    """Bar start in epoch milliseconds as a timestamp."""
    return F.timestamp_millis(F.col(col))


def live_bars(klines: DataFrame) -> DataFrame:
    """Current view of every bar, forming or closed: its latest valid update."""
    payload = OHLCV + ["is_closed", "received_at", "seq"]
    best = latest_per_bar(klines.where(row_is_valid()),
                          ["symbol", "market", "interval", "open_time"], payload)
    return best.select("symbol", "market", "interval", bar_ts().alias("ts"), *OHLCV,
                       "is_closed", "received_at")


def closed_bars(klines: DataFrame) -> DataFrame:
    """Final value of every closed bar of any interval (the candle table).

    Only valid closed rows compete; a bar whose closed rows are all invalid
    is absent.
    """
    payload = OHLCV + ["trade_count", "received_at", "seq"]
    best = latest_per_bar(klines.where(F.col("is_closed") & row_is_valid()),
                          ["symbol", "market", "interval", "open_time"], payload)
    return best.select("symbol", "market", "interval", bar_ts().alias("ts"), *OHLCV,
                       "trade_count", "received_at")


def clean_bars(klines: DataFrame, interval: str = "15m") -> DataFrame:
    """Clean bars of one bar size: (symbol, market, ts, open, high, low, close, volume).

    The interval and closed filters reach the Parquet scan, so forming
    snapshots are dropped before anything is shuffled.
    """
    rows = klines.where((F.col("interval") == interval) & F.col("is_closed") & row_is_valid())
    best = latest_per_bar(rows, ["symbol", "market", "open_time"], OHLCV + ["received_at", "seq"])
    return best.select("symbol", "market", bar_ts().alias("ts"), *OHLCV)


# DuckDB form of the clean-bar rule, over a view named ``klines``.
CLEAN_BARS_SQL = """
SELECT symbol, market, make_timestamp(open_time * 1000) AS ts, open, high, low, close, volume
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, market, open_time
                               ORDER BY received_at DESC, seq DESC) AS rn
  FROM klines
  WHERE interval = '15m' AND is_closed
    AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
    AND close IS NOT NULL AND volume IS NOT NULL
    AND open > 0 AND high > 0 AND low > 0 AND close > 0 AND low <= high
) WHERE rn = 1
"""

# Clean bars with their 0-based position i in the series.
POSITIONED_BARS_SQL = f"""
SELECT *, (row_number() OVER (PARTITION BY symbol, market ORDER BY ts) - 1)::INTEGER AS i
FROM ({CLEAN_BARS_SQL})
"""
