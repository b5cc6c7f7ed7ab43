"""Daily candle files from an exchange's archive.

A file is a text of lines ``open_time,open,high,low,close,volume`` with the
SHA-256 that was published for it.  Files that do not match it were broken on
the way and are set aside.  open_time is in milliseconds or, in newer files, in
microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.sources.klines import OHLCV, row_is_valid

#: Epoch times from here on are microseconds.
FIRST_MICROS = 10**14
#: Six decimal numbers, the first one whole.
CANDLE_LINE = r"^\d+(,-?\d+(\.\d+)?){5}$"


def is_whole() -> Column:
    """Whether a file's content has its published SHA-256."""
    return F.coalesce(F.sha2("content", 256) == F.col("sha256"), F.lit(False))


def broken_files(files: DataFrame) -> DataFrame:
    """Files to be downloaded again."""
    return files.where(~is_whole()).select("file_id", "symbol", "market", "interval", "day", "fetched_at")


def archive_bars(files: DataFrame, interval: str = "15m") -> DataFrame:
    """Valid bars of all whole files, repeats included, with the file's fetched_at and file_id and the line.

    Headings and lines that are not six numbers are left out, as are bars that
    the feed's price tests reject."""
    whole = files.where((F.col("interval") == interval) & is_whole())
    lines = whole.select("symbol", "market", "interval", "fetched_at", "file_id", F.posexplode(F.split("content", "\r?\n")).alias("line", "text"))
    cells = lines.where(F.col("text").rlike(CANDLE_LINE)).withColumn("cell", F.split("text", ","))
    opened = F.col("cell")[0].cast("long")
    numbers = [F.col("cell")[i].cast("double").alias(name) for i, name in enumerate(OHLCV, 1)]
    ts = F.timestamp_micros(F.when(opened >= FIRST_MICROS, opened).otherwise(opened * 1000))
    return cells.select("symbol", "market", "interval", ts.alias("ts"), *numbers, "fetched_at", "file_id", "line").where(row_is_valid())
