"""What each filter of a chain removes, for every order of the filters.

A document's outcome depends only on which filters it fails: its mask.  For each
mask one wide integer has a counter for every (order, step), set to one where that
step removes the document.  The sum of the integers of all documents holds every
count at once.  Counters are 64 bits wide, so none can run into the next.

Equal masks are counted before anything is shuffled, so a part's integers are at
most as many as there are masks.
"""

from __future__ import annotations

import hashlib
from functools import cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.session import materialize

UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"
#: The filters of the report, one letter each; the last one needs other documents and is not in ``text_faults``.
SHORT, REPETITIVE, UPPER_CASE, SYMBOL, COPY = (1 << i for i in range(5))
COUNTS = "kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


@F.arrow_udf(T.StructType([T.StructField("mask", T.IntegerType()), T.StructField("digest", T.BinaryType())]))
def text_faults(text: pa.Array) -> pa.Array:
    """The filters that a text fails by itself, and its SHA-256.  A null text counts as empty."""
    masks, digests = [], []
    for t in text:
        t = t.as_py() or ""
        data = t.encode()
        words = data.split()
        mask = SHORT * (len(words) < 100) | REPETITIVE * (100 * len(set(words)) < 80 * len(words))
        mask |= UPPER_CASE * (100 * (len(data) - len(data.translate(None, UPPER))) > 10 * len(t))
        masks.append(mask | SYMBOL * (len(data.translate(None, SYMBOLS)) < len(data)))
        digests.append(hashlib.sha256(data).digest())
    return pa.StructArray.from_arrays([pa.array(masks, pa.int32()), pa.array(digests, pa.binary())], ["mask", "digest"])


def failed_filters(docs: DataFrame) -> DataFrame:
    """Every row's doc_id, part and mask of failed filters.

    ``docs`` has doc_id, text and part.  SHORT: under 100 words.  REPETITIVE: fewer
    than 80 different words in 100.  UPPER_CASE: over a tenth of the characters
    are A to Z.  SYMBOL: holds one of ``SYMBOLS``.  COPY: the same text has a
    smaller doc_id; rows that share the smallest one are no copies, nor are rows
    without a doc_id.
    """
    checked = docs.select("doc_id", "part", text_faults("text").alias("found")).select("doc_id", "part", "found.*")
    checked = materialize(checked, "text_faults")
    first = checked.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    copy = F.when(F.col("doc_id") > F.col("first"), COPY).otherwise(0)
    return checked.join(first, "digest", "left").select("doc_id", "part", F.col("mask").bitwiseOR(copy).alias("mask"))


@cache
def wide_counters(filters: int) -> tuple[list[tuple[int, ...]], list[int]]:
    """All orders of the filters, and for each mask the integer whose counter for (order, step) is one where
    that step removes a document with this mask."""
    orders = list(permutations(range(filters)))
    wide = [0] * (1 << filters)
    for i, order in enumerate(orders):
        for mask in range(1, 1 << filters):
            step = next(s for s, f in enumerate(order) if mask >> f & 1)
            wide[mask] += 1 << 64 * (i * filters + step)
    return orders, wide


def outcomes(masks: list[int], counts: list[int], filters: int) -> np.ndarray:
    """Documents removed by each (order, step), from the number of documents with each mask."""
    orders, wide = wide_counters(filters)
    total = sum(n * wide[mask] for mask, n in zip(masks, counts, strict=True))
    return np.frombuffer(total.to_bytes(8 * filters * len(orders), "little"), np.int64).reshape(-1, filters)


def audit(masked: DataFrame, names: str = "ABCDE") -> DataFrame:
    """Per part, order of the filters and step: what that step keeps, removes and loses.

    ``masked`` has part, mask (bit i set: fails filter i), good and toxic
    (booleans; null counts as false), one row for each document; ``names`` has one
    letter for each filter.  redundant counts documents that fail the step's
    filter but were gone before; unique_fails those that fail no other filter;
    shapley is what the filter removes summed over all orders.
    """
    def true(column: str) -> F.Column:
        return F.count_if(F.coalesce(column, F.lit(False))).alias(column)

    counted = masked.groupBy("part", "mask").agg(F.count("*").alias("n"), true("good"), true("toxic"))

    def unpack(rows: pa.Table) -> pa.Table:
        masks, n = rows["mask"].to_pylist(), rows["n"].to_pylist()
        orders = np.array(wide_counters(len(names))[0])
        removed, good, toxic = (outcomes(masks, rows[c].to_pylist(), len(names)) for c in ("n", "good", "toxic"))
        fails = np.array([sum(k for m, k in zip(masks, n, strict=True) if m >> f & 1) for f in range(len(names))])
        alone = np.array([sum(k for m, k in zip(masks, n, strict=True) if m == 1 << f) for f in range(len(names))])
        shapley = np.bincount(orders.ravel(), removed.ravel(), len(names)).astype(np.int64)
        columns = [sum(n) - np.cumsum(removed, axis=1), removed, fails[orders] - removed, alone[orders], good, toxic, shapley[orders]]
        steps = len(orders) * len(names)
        return pa.table({
            "part": pa.array(rows["part"].to_pylist()[:1] * steps, pa.string()),
            "filter_order": np.repeat(["".join(names[f] for f in order) for order in orders], len(names)),
            "step": pa.array(np.tile(np.arange(1, len(names) + 1), len(orders)), pa.int32()),
            **{c.split()[0]: pa.array(x.ravel().astype(np.int64)) for c, x in zip(COUNTS.split(", "), columns, strict=True)}})

    return counted.groupBy("part").applyInArrow(unpack, f"part string, filter_order string, step int, {COUNTS}")


def filter_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per language, order of five text filters and step: documents kept, removed, and good and toxic ones lost."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("part"))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    return audit(failed_filters(docs).join(labels, "doc_id", "left"))
