"""Deal documents into shards of equal size by histogram sort.

Documents are ordered by a key.  The keys at which shards should end are found
by counting: every round counts the exact bytes below a set of probe keys in all
partitions at once and narrows each boundary to the two probes around it, until
all are within tolerance.  Only then do rows move, once.

The key is a hash of the text followed by a hash of the doc_id, so equal texts
stand together, and a boundary falls between groups of equal texts wherever the
tolerance allows.  A group too large for that is split by doc_id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.text import with_row
from marketlens.session import materialize

#: Low bits of a document's key, which only order equal texts.
ID_BITS = 24
#: Pieces that a shard is made of: the unit in which rows are exchanged and numbered.
PIECES = 8
#: Probe keys in a round, for each boundary.
PROBES = 16


def position(key: Column, splitters: np.ndarray) -> Column:
    """How many of the sorted ``splitters`` are at or below ``key``."""
    @F.arrow_udf(T.IntegerType())
    def find(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(splitters, keys.to_numpy(zero_copy_only=False), side="right").astype(np.int32))

    return find(key)


def splitters(sizes: DataFrame, parts: int, tolerance: float = 0.01, grain: int = 1) -> np.ndarray:
    """Keys that cut ``sizes`` (long key, long bytes) into ``parts`` of equal bytes.

    Each part's start is off by at most ``tolerance`` of a part, or as little as
    rows with one key allow.  Boundaries are multiples of ``grain`` where that
    is within the tolerance.  The result depends on the rows alone.
    """
    total, least, most = sizes.agg(F.sum("bytes"), F.min("key"), F.max("key")).first()
    if not total:
        return np.zeros(0, np.int64)
    aims = [total * i / parts for i in range(1, parts)]
    # per boundary: key and bytes below it, on either side of the aim
    low, high = [(least, 0)] * len(aims), [(most + 1, total)] * len(aims)
    while True:
        wide = sorted({(a[0], b[0]) for a, b, aim in zip(low, high, aims, strict=True)
                       if b[0] - a[0] > 1 and min(aim - a[1], b[1] - aim) > tolerance * total / parts})
        if not wide:
            break
        probes = set()
        for a, b in wide:
            n = min(b - a - 1, PROBES * parts // len(wide))
            even = [a + (b - a) * i // (n + 1) for i in range(1, n + 1)]
            probes |= {k for x in even if a < (k := x // grain * grain) < b} or set(even)
        keys = np.array(sorted(probes), np.int64)
        counts = {r[0]: r[1] for r in sizes.groupBy(position(F.col("key"), keys).alias("i")).agg(F.sum("bytes")).collect()}
        below = np.cumsum([counts.get(i, 0) for i in range(len(keys))]).tolist()
        for i, aim in enumerate(aims):
            at = int(np.searchsorted(below, aim))
            if at and keys[at - 1] > low[i][0]:
                low[i] = (int(keys[at - 1]), below[at - 1])
            if at < len(keys) and keys[at] < high[i][0]:
                high[i] = (int(keys[at]), below[at])
    return np.array([a[0] if aim - a[1] <= b[1] - aim else b[0] for a, b, aim in zip(low, high, aims, strict=True)], np.int64)


def into_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Every row with its place: row (the input's columns), doc_id, size, text_crc32, shard, slot.

    size is the text's UTF-8 bytes plus 8 and is what shards have equally much
    of; a null text counts as empty.  slot numbers a shard's rows from 0 without
    gaps.  Rows that repeat doc_id and text stay together.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 2 + ID_BITS), ID_BITS) + F.pmod(F.xxhash64("doc_id"), F.lit(1 << ID_BITS))
    size = F.octet_length(text).cast("long") + 8
    cuts = splitters(materialize(docs.select(key.alias("key"), size.alias("bytes")), "shard_keys"), shards * PIECES, grain=1 << ID_BITS)
    rows = (with_row(docs, doc_id=docs["doc_id"], size=size, text_crc32=F.crc32(text.cast("binary")), key=key)
            .withColumn("piece", position(F.col("key"), cuts)))
    counts = docs.select(key.alias("key")).groupBy(position(F.col("key"), cuts).alias("piece")).agg(F.count("*").alias("n"))
    shard = F.expr(f"cast(piece div {PIECES} AS int)")
    before = F.sum("n").over(W.partitionBy(shard).orderBy("piece")) - F.col("n")
    nth = F.row_number().over(W.partitionBy("piece").orderBy("key", "doc_id"))
    return (rows.withColumn("nth", nth).join(counts.select("piece", before.alias("before")), "piece")
            .select("row", "doc_id", "size", "text_crc32", shard.alias("shard"), (F.col("before") + F.col("nth") - 1).alias("slot")))


def shard_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its size and checksum, its shard of 24 with equal bytes, and its slot there."""
    placed = into_shards(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
