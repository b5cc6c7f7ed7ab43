"""Batch and stream readers of the stored input tables.

Each table is a Parquet dataset named ``<name>.parquet`` inside a data
folder.  Reads always declare the schema, so a scan never infers types and
Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.schemas import TABLES

#: Files that one micro-batch takes unless a job says otherwise, so that a first drain of a long backlog is many batches.
FILES_PER_BATCH = 64


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def _kind(spark: SparkSession, path: str) -> str | None:
    """'file', 'dir' or None, on whatever filesystem the cluster uses."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return None
    return "dir" if fs.getFileStatus(jpath).isDirectory() else "file"


def read_stream(spark: SparkSession, source: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream of the files that land in ``source``.

    ``source`` is either a folder that receives files of the table, or a
    data folder holding ``<name>.parquet``; in the latter case only that
    file (or the files of that dataset) is picked up.
    """
    reader = spark.readStream.schema(TABLES[name]).option("maxFilesPerTrigger", str(max_files_per_trigger or FILES_PER_BATCH))
    single = table_path(source, name)
    kind = _kind(spark, single)
    if kind == "file":
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source)
    if kind == "dir":
        return reader.parquet(single)
    return reader.parquet(source)
