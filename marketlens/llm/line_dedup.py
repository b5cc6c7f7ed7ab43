"""Remove lines that many documents share.

How many documents hold a line is kept in runs: tables of line hashes with
counts, in buckets sorted by hash.  Each batch of documents is merge-anti-joined
with the lines that a run already knows to be common, bucket by bucket, so that
runs are never shuffled again, and the rest is added as a run of its own.
When a level has enough runs they are merged into one of the next level, so a
growing corpus is counted without ever recounting what came before.  At the end
the documents lose the lines that are common over all runs.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.text import with_row
from marketlens.session import materialize, run_dir, unstage

SPACES = b" \t\n\v\f\r"
#: Runs of a level that are merged into one of the next.
FANOUT = 3


def line_key(line: bytes) -> bytes | None:
    """128-bit hash of a line without white space at its ends, A to Z lower-cased; None for an empty one."""
    line = line.strip(SPACES)
    return xxhash.xxh3_128_digest(line.lower()) if line else None


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def line_keys(text: pa.Array) -> pa.Array:
    """The different line keys of each text."""
    return pa.array([sorted({line_key(x) for x in (t.as_py() or "").encode().split(b"\n")} - {None}) for t in text], pa.list_(pa.binary()))


CLEANED = T.StructType([T.StructField("text", T.StringType()), T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])


@F.arrow_udf(CLEANED)
def without_lines(text: pa.Array, common: pa.Array) -> pa.Array:
    """Each text without the lines whose key is in ``common``."""
    kept, lines, dropped = [], [], []
    for t, keys in zip(text, common, strict=True):
        drop = set(keys.as_py() or ())
        every = (t.as_py() or "").encode().split(b"\n")
        stay = [x for x in every if line_key(x) not in drop] if drop else every
        kept.append(b"\n".join(stay).decode())
        lines.append(len(every))
        dropped.append(len(every) - len(stay))
    return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())], ["text", "n_lines", "n_dropped"])


class LineRuns:
    """Sorted runs of (key, documents), level by level: bucketed tables in the shared work folder."""

    def __init__(self, spark: SparkSession, min_documents: int):
        self.spark, self.min_documents = spark, min_documents
        # as many buckets as a shuffle has partitions, so that a batch's counts meet them as they are
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[tuple[str, str]]] = []

    def _merged(self, runs: list[tuple[str, str]]) -> DataFrame:
        # read as plain files: over a union of bucketed tables, Spark 4.1 returned sums that missed rows of the same key
        rows = [self.spark.read.schema("key binary, documents long").parquet(path) for _, path in runs]
        return reduce(DataFrame.unionByName, rows).groupBy("key").agg(F.sum("documents").alias("documents"))

    def _runs(self) -> list[tuple[str, str]]:
        return [run for level in self.levels for run in level]

    def unsettled(self, keys: DataFrame) -> DataFrame:
        """Counts of a batch's lines that no run knows to be common yet."""
        counts = keys.groupBy("key").agg(F.count("*").alias("documents"))
        for name, _ in self._runs():
            counts = counts.join(self.spark.table(name).where(F.col("documents") >= self.min_documents).hint("merge"), "key", "left_anti")
        return counts

    def add(self, keys: DataFrame) -> None:
        """Count a batch: ``keys`` has one row (key) for each line of each document."""
        self._store(self.unsettled(keys), 0)

    def _store(self, counts: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        name, path = f"line_run_{uuid.uuid4().hex}", run_dir(self.spark, "line_run")
        counts.write.bucketBy(self.buckets, "key").sortBy("key").option("path", path).saveAsTable(name)
        self.levels[level].append((name, path))
        if len(self.levels[level]) == FANOUT:
            old, self.levels[level] = self.levels[level], []
            self._store(self._merged(old), level + 1)
            self._drop(old)

    def _drop(self, runs: list[tuple[str, str]]) -> None:
        for name, path in runs:
            self.spark.sql(f"DROP TABLE {name}")
            unstage(self.spark, path)

    def close(self) -> None:
        """Remove all runs."""
        self._drop(self._runs())
        self.levels = []

    def common(self) -> DataFrame:
        """Keys that at least ``min_documents`` documents hold."""
        return self._merged(self._runs()).where(F.col("documents") >= self.min_documents).select("key")


def without_common_lines(docs: DataFrame, min_documents: int = 10, batches: int = 4) -> DataFrame:
    """Every row with its text without common lines: row (the input's columns), doc_id, text, n_lines, n_dropped.

    Lines are split at line feeds and compared without white space at their ends
    and with A to Z lower-cased.  A line found in at least ``min_documents``
    documents goes from all of them; a line without content never does.  A null
    or empty text is one empty line.  Each row counts as a document.
    """
    spark = docs.sparkSession
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    lines = materialize(docs.select("doc_id", batch.alias("batch"), line_keys("text").alias("keys")), "line_keys")
    runs = LineRuns(spark, min_documents)
    for i in range(batches):
        runs.add(lines.where(F.col("batch") == i).select(F.explode("keys").alias("key")))
    common = materialize(runs.common(), "common_lines")
    runs.close()
    # which of a document's lines are common: they depend on the line alone, so rows that share a doc_id may share the list
    found = (lines.select("doc_id", F.explode("keys").alias("key")).join(common, "key", "left_semi")
             .groupBy(F.col("doc_id").alias("of_id")).agg(F.collect_set("key").alias("common")))
    rows = with_row(docs, doc_id=docs["doc_id"], text=docs["text"]).join(found, F.col("doc_id").eqNullSafe(F.col("of_id")), "left")
    return rows.select("row", "doc_id", without_lines("text", "common").alias("cleaned")).select("row", "doc_id", "cleaned.*")


@F.arrow_udf(T.StringType())
def sha256(text: pa.Array) -> pa.Array:
    return pa.array([hashlib.sha256(x.as_py().encode()).hexdigest() for x in text], pa.string())


def line_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its lines, those dropped because ten or more documents share them, and a digest of what stays."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return without_common_lines(docs).select("doc_id", "n_lines", "n_dropped", sha256("text").alias("kept_sha256"))
