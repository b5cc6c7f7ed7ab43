"""Exact duplicates by distributed radix partitioning of the text bytes.

Documents are split by length and leading bytes, and each group is split again
by the bytes that follow.  A group is done when it has one document or when its
texts have ended: then they are equal, byte by byte, without any digest.  Digits
widen from level to level, so a text of n bytes takes about log(n) levels.  Only
groups still open are carried on, without the bytes already compared; most
documents leave after the first digit, before their text has moved at all.

Counts per digit are combined before the shuffle, and documents are matched to
their group by a join, whose large keys adaptive execution can split, so a
group that holds a third of all rows is never gathered in one task.  Before that
join, a bitmap of the groups' hashed keys lets only their likely members pass, so
that texts without a copy stay where they are.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.text import ascii_lower, with_row
from marketlens.session import materialize

#: Bits of the map of group keys.  Its size is bounded, so every task can hold it.
SLOTS = 1 << 24
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@F.arrow_udf(T.StringType())
def lower_sha256(text: pa.Array) -> pa.Array:
    """SHA-256 of the UTF-8 text with A to Z lower-cased, in lower-case hex; null counts as empty."""
    return pa.array([hashlib.sha256((x.as_py() or "").encode().lower()).hexdigest() for x in text], pa.string())


def _likely_members(rows: DataFrame, groups: DataFrame, key: list[str]) -> DataFrame:
    """``rows`` without most of those whose key is in no group; none that is in one is lost."""
    slot = F.pmod(F.xxhash64(*key), F.lit(SLOTS))
    word, bit = F.shiftright(slot, 6), F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63).cast("int"))
    words = groups.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    return rows.withColumn("word", word).join(F.broadcast(words), "word").where(F.col("bits").bitwiseAND(bit) != 0).drop("word", "bits")


def equal_texts(docs: DataFrame, first: int = 64, growth: int = 16) -> DataFrame:
    """Members of every group of two or more equal texts.

    ``docs`` has doc_id and text.  Returns doc_id, text_sha256, keep_id (the
    largest doc_id of the group) and group_size; one row for rows that repeat
    both doc_id and text.
    """
    text = F.coalesce("text", F.lit(""))
    # lower-casing the few bytes of the first digit is cheaper as an expression
    lower = F.translate(F.substring(text, 1, first), UPPER, LOWER).cast("binary")
    rows = docs.select("doc_id", F.lit(0).cast("long").alias("parent"), F.octet_length(text).alias("left"), F.substring(lower, 1, first).alias("digit"), text.alias("text"))
    key, done, width = ["parent", "left", "digit"], None, first
    while True:
        groups = rows.groupBy(*key).agg(F.count("*").alias("group_size"), F.max("doc_id").alias("keep_id")).where("group_size > 1")
        groups = materialize(groups.withColumn("group", F.monotonically_increasing_id()), "radix_groups")
        members = (_likely_members(rows, groups, key) if width == first else rows).join(groups, key)
        if width == first:
            members = members.withColumns({"text_sha256": lower_sha256("text"), "bytes": ascii_lower("text").cast("binary")})
        equal = members.where(F.col("left") <= width).select("doc_id", "text_sha256", "keep_id", "group_size")
        done = equal if done is None else done.unionByName(equal)
        if groups.where(F.col("left") > width).isEmpty():
            break
        rest = F.expr(f"substring(bytes, {width + 1})")
        still_open = members.where(F.col("left") > width).select("doc_id", F.col("group").alias("parent"), (F.col("left") - width).alias("left"), "text_sha256", rest.alias("bytes"))
        width *= growth
        rows = materialize(still_open, "radix_level").withColumn("digit", F.substring("bytes", 1, width))
    return done.groupBy("doc_id", "text_sha256").agg(F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"))


def mark_copies(docs: DataFrame) -> DataFrame:
    """Every row with the copy that stays in its place.

    Texts are equal when they are identical after lower-casing A to Z; null
    counts as empty.  Returns row (the input's columns), doc_id, text_sha256,
    keep_id, group_size and kept.  Of equal texts the row with the largest
    doc_id stays, a null doc_id being smallest; of rows that repeat both
    doc_id and text, one.
    """
    groups = equal_texts(docs.select("doc_id", "text")).withColumnsRenamed({"doc_id": "of_id", "text_sha256": "of_sha256"})
    rows = with_row(docs, doc_id=docs["doc_id"], text_sha256=lower_sha256(docs["text"]))
    marked = rows.join(groups, (F.col("text_sha256") == F.col("of_sha256")) & F.col("doc_id").eqNullSafe(F.col("of_id")), "left")
    # repeats of one row, which only a group can have
    nth = F.row_number().over(W.partitionBy("text_sha256", "doc_id").orderBy(F.lit(1)))
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (marked.withColumn("keep_id", keep_id).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")) & (nth == 1))
            .select("row", "doc_id", "text_sha256", "keep_id", F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), "kept"))


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of every group of equal texts, as ``mark_copies`` chooses it."""
    return mark_copies(docs).where("kept").select("row.*")


def copy_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: the equal document that stays, the number of equal texts, and whether this one stays."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
