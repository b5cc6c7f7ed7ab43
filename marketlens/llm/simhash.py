"""Near duplicates by SimHash fingerprints, found with BK-trees.

A fingerprint's 64 bits are four blocks of 16.  Fingerprints that differ in at
most two bits agree on at least two blocks, so each one goes to the six shards
named by its pairs of blocks, and every link is found in one of them.  A shard
holds one BK-tree per pair value: children hang on their parent by their
Hamming distance to it, and a search follows only the edges within the radius
of its own distance.  Trees go to the fingerprints that can match, not to
every executor, since together they grow with the corpus.

Only distinct fingerprints enter the trees, and a shard hands on a spanning
star for each set of linked fingerprints instead of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.components import components
from marketlens.llm.text import with_row
from marketlens.session import materialize

#: Seed of the shingle hash.
SEED = 42
BITS = np.arange(64, dtype=np.uint64)
#: Tree positions compared at once, which bounds a search's memory.
FRONTIER = 2_000_000


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of the shingles of ``words`` words: a bit is set if over half of
    the shingles' hashes have it.  A text with fewer words is one shingle; one
    without words has fingerprint zero."""
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(parts) - words + 1)
    last = ends[words - 1:] if len(parts) >= words else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], SEED) for i, j in zip(starts[:n].tolist(), last.tolist(), strict=True)], dtype=np.uint64)
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 4096):
        octets = hashes[at:at + 4096].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.bitwise_or.reduce(np.where(counts * 2 > n, np.uint64(1) << BITS, np.uint64(0))))


def fingerprint_column(text: Column, words: int) -> Column:
    """Fingerprints as longs of the same 64 bits."""
    @F.arrow_udf(T.LongType())
    def simhash(text: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(x.as_py(), words) for x in text], dtype=np.uint64).view(np.int64))

    return simhash(text)


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, fingerprint and a hash of the text of every row, written once."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint_column(F.col("text"), words).alias("fingerprint"))
    return materialize(rows, "fingerprints")


class BKForest:
    """One BK-tree for each run of equal ``group`` values, built level by level."""

    def __init__(self, group: np.ndarray, value: np.ndarray):
        self.value, n = value, len(value)
        first = np.concatenate(([True], group[1:] != group[:-1])) if n else np.zeros(0, bool)
        self.root = np.flatnonzero(first)[np.cumsum(first) - 1] if n else np.zeros(0, np.int64)
        parent, edge = np.full(n, -1), np.zeros(n, np.int64)
        item, node = np.flatnonzero(~first), self.root[~first]
        while len(item):
            far = np.bitwise_count(value[item] ^ value[node]).astype(np.int64)
            # the first item at a distance becomes that child; the others go down to it
            _, at, which = np.unique(node * 65 + far, return_index=True, return_inverse=True)
            child = item[at]
            parent[child], edge[child] = node[at], far[at]
            down = np.ones(len(item), bool)
            down[at] = False
            item, node = item[down], child[which[down]]
        self.child = np.argsort(parent * 65 + edge, kind="stable")
        self.key = (parent * 65 + edge)[self.child]

    def links(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (item, other) of the same tree at most ``radius`` apart."""
        stack = [(part, self.root[part]) for part in np.array_split(np.arange(len(self.value)), 1 + len(self.value) // FRONTIER)]
        while stack:
            query, node = stack.pop()
            if len(query) > FRONTIER:
                half = len(query) // 2
                stack += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            far = np.bitwise_count(self.value[query] ^ self.value[node]).astype(np.int64)
            near = (far <= radius) & (query < node)
            yield query[near], node[near]
            low = np.searchsorted(self.key, node * 65 + np.maximum(far - radius, 1), "left")
            count = np.searchsorted(self.key, node * 65 + np.minimum(far + radius, 64), "right") - low
            if total := int(count.sum()):
                nth = np.arange(total) - np.repeat(np.cumsum(count) - count, count)
                stack.append((np.repeat(query, count), self.child[np.repeat(low, count) + nth]))


def least_linked(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of n items the least item that it reaches over the pairs."""
    least = np.arange(n)
    for a, b in pairs:
        while len(a):
            ra, rb = least[a], least[b]
            np.minimum.at(least, np.maximum(ra, rb), np.minimum(ra, rb))
            while (least[least] != least).any():
                least = least[least]
            still = least[a] != least[b]
            a, b = a[still], b[still]
    return least


def near_links(prints: DataFrame, bits: int) -> DataFrame:
    """Links that connect all fingerprints at most ``bits`` apart.

    ``prints`` has distinct fingerprints with an id each.  Returns a and b, ids
    that are linked directly or over others.
    """
    blocks = bits + 2
    edges = np.linspace(0, 64, blocks + 1).astype(int)
    masks = [sum(((1 << int(edges[i + 1])) - (1 << int(edges[i]))) for i in pair) for pair in combinations(range(blocks), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("shard"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(signed)])
    sharded = prints.select("id", "fingerprint", F.explode(keys).alias("k")).select("id", "fingerprint", "k.shard", "k.key")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not len(table):
            return
        ids, value, shard, key = (table[c].to_numpy() for c in ("id", "fingerprint", "shard", "key"))
        order = np.lexsort((ids, key, shard))
        ids, value, shard, key = ids[order], value[order].view(np.uint64), shard[order], key[order]
        group = np.cumsum(np.concatenate(([0], (shard[1:] != shard[:-1]) | (key[1:] != key[:-1]))))
        least = least_linked(len(ids), BKForest(group, value).links(bits))
        linked = np.flatnonzero(least != np.arange(len(ids)))
        yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[least[linked]])], names=["a", "b"])

    return sharded.repartition("shard", "key").mapInArrow(search, "a long, b long")


def near_copies(docs: DataFrame, words: int = 3, bits: int = 2) -> DataFrame:
    """Every row's fingerprint and group of near copies: doc_id, text_hash, fingerprint, component_id.

    Texts are lower-cased (A to Z) and cut into shingles of ``words`` words;
    fingerprints link at ``bits`` or fewer differing bits.  component_id is the
    smallest doc_id reachable over links, the row's own included.  Different texts
    under one doc_id are documents of their own and do not link by it.  Null and
    empty texts have fingerprint zero and link like any other.  Rows without a
    doc_id take part through others with their fingerprint only, and have no
    component if there are none.
    """
    prints = fingerprints(docs, words)
    distinct = materialize(prints.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct_fingerprints")
    reached = components(near_links(distinct.select(F.col("fingerprint").alias("id"), "fingerprint"), bits))
    reached = reached.select(F.col("id").alias("fingerprint"), F.col("component_id").alias("linked"))
    linked = distinct.join(reached, "fingerprint", "left").withColumn("linked", F.coalesce("linked", "fingerprint"))
    least = linked.groupBy("linked").agg(F.min("least_id").alias("component_id"))
    classes = linked.join(least, "linked").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint", "left").select("doc_id", "text_hash", "fingerprint", "component_id")


def without_near_copies(docs: DataFrame, words: int = 3, bits: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the
    smallest doc_id.  Rows without a doc_id stay, as do repeats of the one that stays."""
    gone = near_copies(docs, words, bits).where("doc_id <> component_id").select("doc_id", "text_hash").distinct()
    rows = with_row(docs, doc_id=docs["doc_id"], text_hash=F.xxhash64(docs["text"]))
    return rows.join(gone, ["doc_id", "text_hash"], "left_anti").select("row.*")


def near_copy_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest doc_id of its group of near copies."""
    found = near_copies(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
