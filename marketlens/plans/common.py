"""Shared loading steps of the jobs."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.bars import by_series, recent_candles
from marketlens.sources.klines import clean_bars
from marketlens.sources.tables import read_table

log = logging.getLogger(__name__)


def bars(spark: SparkSession, data_dir: str, interval: str = "15m") -> DataFrame:
    """Clean bars of every series, whole."""
    return clean_bars(read_table(spark, data_dir, "klines"), interval)


def lookback_bars(spark: SparkSession, data_dir: str, n: int = 3000) -> DataFrame:
    """Clean bars cut to each series' latest ``n``, with i and age,
    hash-partitioned by series for the windows that follow."""
    return recent_candles(by_series(bars(spark, data_dir)), n)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def readable_catalogue(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """The instrument catalogue, or None when it is missing or holds no
    Parquet data; any other failure is raised."""
    try:
        # without a declared schema Spark opens the files' footers right here
        spark.read.parquet(f"{data_dir.rstrip('/')}/instruments.parquet")
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        log.warning("no readable catalogue in %s; the fallback universe stands in", data_dir)
        return None
    return read_table(spark, data_dir, "instruments")
