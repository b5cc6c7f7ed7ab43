"""Session construction and the shared work folder."""

from __future__ import annotations

import logging
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "marketlens") -> SparkSession:
    """A session with the settings every job here assumes.

    Candle times are compared and bucketed in UTC, AQE re-plans shuffles at
    run time (coalescing small partitions and splitting skewed ones), and
    Arrow carries batches to the grouped pandas steps.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-owned tables.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session may
    leave it unset: a fresh private folder is then taken and also set as the
    context's checkpoint directory.  On a cluster that would be a folder that
    the executors cannot see, so it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    base = configured or current
    if not base:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = tempfile.mkdtemp(prefix="marketlens-")
        log.warning("spark.checkpoint.dir is unset; using %s", base)
    if not current:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A path under the work folder for one run of one job.

    Its parent is made here, for this run alone, and is removed when the
    application ends, so that scheduled jobs leave nothing behind.
    """
    parent = f"{work_dir(spark)}/marketlens/{name}/{uuid.uuid4().hex}"
    jpath = spark._jvm.org.apache.hadoop.fs.Path(parent)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(jpath)
    fs.deleteOnExit(jpath)
    return f"{parent}/table"


def stage(frame, name: str):
    """Like ``materialize``, also returning the folder, so that a caller that
    made it only for one step can remove it with ``unstage`` afterwards."""
    spark = frame.sparkSession
    path = run_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.parquet(path), path


def unstage(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``stage`` made in this run, once nothing reads it."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jpath, True)


def materialize(frame, name: str):
    """Write ``frame`` once as a table under the shared work folder and
    return it read back.

    Used where a result feeds several branches or a long lineage should be
    cut: the plan runs exactly once (``checkpoint()`` would run it twice,
    once to count and once to write), and the written table survives the
    loss of any executor.
    """
    spark = frame.sparkSession
    path = run_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.parquet(path)
