"""Align two tokenizers over a corpus: which tokens of one cover the same bytes as which of the other.

Both tokenizers cut a text's bytes.  Where both end a token at the same byte, the
tokens so far form a group; every two tokens of a group that share a byte are
linked.  How often each pair of ids is linked in the whole corpus, and which
partner each id of the second tokenizer is linked with most, takes counting that
does not fit in memory:

* Documents are tokenized once, in blocks.  A block's links are sorted by pair,
  the second tokenizer's id first, and dealt by that id into parts.  What leaves
  the block are compressed runs of its different pairs with their number of
  links, so a frequent pair travels once per block however many links it has.
* Each part merges the runs of all blocks with a heap.  Ids come in order, so once
  the heap moves on an id's counts are complete and its maximum is known, and
  every run gets the counts of its own pairs back.
* Blocks add up what their documents' links are worth.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import materialize

#: Text bytes in a block, about.
BLOCK_BYTES = 2 << 20
#: Parts that count pairs: this many, and one more for each PART_BYTES of text.
PARTS, PART_BYTES = 64, 128 << 20
#: How byte-level vocabularies cut a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bits of a token id in a pair's sort key.
ID_BITS = 21

DOCS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
BLOCKS = f"block long, docs array<struct<{DOCS.replace(' ', ':').replace(',:', ',')}>>, links binary, runs array<struct<part:int,pairs:binary>>"
RESULT = f"{DOCS}, n_best long, count_sum long"


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable ones stand for themselves, the
    others for the letters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


@cache
def byte_level(path: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """A byte-level vocabulary file and the bytes of each id.  Its special tokens are left out."""
    with open(path, encoding="utf-8") as file:
        found = json.load(file)
    letters, special = _byte_letters(), {t["content"] for t in found["added_tokens"] if t["special"]}
    ids = {bytes(letters[c] for c in word): i for word, i in found["model"]["vocab"].items() if word not in special}
    pieces = [b""] * (max(ids.values()) + 1)
    for data, i in ids.items():
        pieces[i] = data
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ids, special_tokens={}), pieces


@cache
def piece_level(path: str) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """A sentence-piece model and the bytes of each id."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [(model.id_to_piece(i), model.is_byte(i)) for i in range(model.get_piece_size())]
    return model, [bytes([int(name[3:5], 16)]) if byte else name.replace("▁", " ").encode() for name, byte in names]


@cache
def _lengths_and_names(path: str, level: int) -> tuple[np.ndarray, list[str]]:
    """Bytes of each id, and each id as text with what follows it inside a group and at its end."""
    pieces = (byte_level, piece_level)[level](path)[1]
    return np.array([len(p) for p in pieces], np.int64), [f"{i}{mark}" for i in range(len(pieces)) for mark in (",", "|;"[level])]


def links(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For two ways to cut the same bytes, given by the ends of their tokens: all pairs of tokens that share a
    byte (first's position, second's position, in order), and which tokens of each end where the other's do."""
    last = np.searchsorted(b_ends, a_ends)
    a_shared = b_ends[last] == a_ends if len(a_ends) else np.zeros(0, bool)
    b_shared = np.zeros(len(b_ends), bool)
    b_shared[last[a_shared]] = True
    first = np.concatenate(([0], (last + a_shared)[:-1]))[:len(last)]
    size = last - first + 1
    a = np.repeat(np.arange(len(last)), size)
    b = np.arange(len(a)) + np.repeat(first - np.cumsum(size) + size, size)
    return a, b, a_shared, b_shared


def _group_texts(a: np.ndarray, b: np.ndarray, a_shared: np.ndarray, b_shared: np.ndarray, names: list[str], second: int) -> list[str]:
    """The ids of all groups in order, first tokenizer's before second's, each with the mark that follows it."""
    a_first = np.concatenate(([0], np.flatnonzero(a_shared) + 1))
    b_first = np.concatenate(([0], np.flatnonzero(b_shared) + 1))
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + b_first[np.cumsum(a_shared) - a_shared]] = a * 2 + a_shared
    order[np.arange(len(b)) + a_first[np.cumsum(b_shared) - b_shared + 1]] = second + b * 2 + b_shared
    return [names[i] for i in order.tolist()]


def _runs(pairs: np.ndarray, counts: np.ndarray) -> list[dict]:
    """Sorted pair keys with their counts as one compressed run for each part: ids of the second tokenizer with
    their number of partners, then partners and counts."""
    mask, runs = (1 << ID_BITS) - 1, []
    part = pairs >> 2 * ID_BITS
    for no in np.unique(part).tolist():
        at = slice(*np.searchsorted(part, [no, no + 1]))
        b, partners = np.unique(pairs[at] >> ID_BITS & mask, return_counts=True)
        columns = np.concatenate(([len(b)], b, partners, pairs[at] & mask, counts[at])).astype(np.uint32)
        runs.append({"part": no, "pairs": zstandard.compress(columns.tobytes(), 1)})
    return runs


def _encoded(number: int, doc_ids: list, texts: list[str | None], parts: int, a_path: str, b_path: str) -> dict:
    """One block: its documents' groups, its links as positions among its different pairs, and the runs of those."""
    (a_model, a_bytes), (b_model, b_bytes) = byte_level(a_path), piece_level(b_path)
    a_ids, b_ids = [], []
    for text, b in zip(texts, b_model.encode([t or "" for t in texts], num_threads=1), strict=True):
        data = f" {text}".encode()
        a = a_model.encode_to_numpy(f" {text}", disallowed_special=()) if text else []
        whole = text and b"".join(map(a_bytes.__getitem__, a)) == data == b"".join(map(b_bytes.__getitem__, b))
        a_ids.append(np.array(a if whole else [], np.int64))
        b_ids.append(np.array(b if whole else [], np.int64))
    n_a, n_b = np.array([len(x) for x in a_ids]), np.array([len(x) for x in b_ids])
    a, b = np.concatenate(a_ids), np.concatenate(b_ids)
    (a_length, a_names), (b_length, b_names) = _lengths_and_names(a_path, 0), _lengths_and_names(b_path, 1)
    a_at, b_at, a_shared, b_shared = links(np.cumsum(a_length[a]), np.cumsum(b_length[b]))
    texts = _group_texts(a, b, a_shared, b_shared, a_names + b_names, len(a_names))
    ends = np.cumsum(n_a)
    groups = np.diff(np.concatenate(([0], np.cumsum(a_shared)))[ends], prepend=0)
    n_links = np.diff(np.searchsorted(a_at, ends), prepend=0)
    docs, at = [], 0
    for row in zip(doc_ids, n_a.tolist(), n_b.tolist(), groups.tolist(), n_links.tolist(), strict=True):
        end = at + row[1] + row[2]
        digest = hashlib.sha256("".join(texts[at:end])[:-1].encode()).hexdigest() if end > at else ""
        docs.append(dict(zip(("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"), (*row, digest), strict=True)))
        at = end
    b = b[b_at]
    pairs, which, counts = np.unique(((b % parts) << 2 * ID_BITS) + (b << ID_BITS) + a[a_at], return_inverse=True, return_counts=True)
    # byte by byte, so that the high bytes, which are mostly zero, compress
    planes = which.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return {"block": number, "docs": docs, "links": zstandard.compress(planes, 1), "runs": _runs(pairs, counts)}


def _run_ids(no: int, data: bytes) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """A run's ids of the second tokenizer in order: id, the run's number, partners, counts."""
    columns = np.frombuffer(zstandard.decompress(data), np.uint32)
    ids = int(columns[0])
    rest = columns[1 + 2 * ids:].reshape(2, -1)
    start = 0
    for b, end in zip(columns[1:1 + ids].tolist(), np.cumsum(columns[1 + ids:1 + 2 * ids]).tolist(), strict=True):
        yield b, no, rest[0, start:end], rest[1, start:end]
        start = end


def merged_counts(runs: list[bytes]) -> list[np.ndarray]:
    """For each run, what each of its pairs is worth: twice the pair's links in all runs, plus one if no other
    partner of its second id has more."""
    worth: list[list[np.ndarray]] = [[] for _ in runs]
    for _, same in groupby(heapq.merge(*(_run_ids(i, data) for i, data in enumerate(runs))), itemgetter(0)):
        _, numbers, partners, counts = zip(*same, strict=True)
        _, at = np.unique(np.concatenate(partners), return_inverse=True)
        total = np.bincount(at, np.concatenate(counts)).astype(np.int64)
        found, start = (2 * total + (total == total.max()))[at], 0
        for no, own in zip(numbers, partners, strict=True):
            worth[no].append(found[start:start + len(own)])
            start += len(own)
    return [np.concatenate(w) for w in worth]


def _worth(rows: pa.Table) -> pa.Table:
    found = merged_counts(rows["pairs"].to_pylist())
    return pa.table({"block": rows["block"], "part": rows["part"], "worth": pa.array([zstandard.compress(w.tobytes(), 1) for w in found], pa.binary())})


def _finished(_: tuple, block: pa.Table, answers: pa.Table) -> pa.Table:
    """A block's documents with what their links are worth."""
    row = block.to_pylist()[0]
    worth = [zstandard.decompress(x["worth"]) for x in sorted(answers.to_pylist(), key=itemgetter("part"))]
    which = np.frombuffer(zstandard.decompress(row["links"]), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
    found = np.frombuffer(b"".join(worth), np.int64)[which]
    ends = np.cumsum([d["n_links"] for d in row["docs"]])
    sums = [np.diff(np.concatenate(([0], np.cumsum(x)))[ends], prepend=0) for x in (found & 1, found >> 1)]
    docs = {name: pa.array([d[name] for d in row["docs"]], pa.string() if name == "groups_sha256" else pa.int64()) for name in row["docs"][0]}
    return pa.table(docs | {"n_best": sums[0], "count_sum": sums[1]})


def aligned(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Per row: doc_id, n_a, n_b, n_groups, n_links, groups_sha256, n_best and count_sum.

    ``a_path`` names a byte-level vocabulary, ``b_path`` a sentence-piece model;
    both files must be there on every executor.  A text is tokenized behind one
    space.  n_best counts links whose pair is the most frequent one of its second
    id, ties included; count_sum adds up how often the pair of each link is linked.
    Null and empty texts, and those that a tokenizer does not reproduce byte by
    byte, have no tokens: their numbers are zero and the digest is empty.  Every
    row counts as a document, with or without a doc_id.
    """
    parts = PARTS + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([_encoded(number, ids, texts, parts, a_path, b_path)], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                ids.append(doc_id.as_py())
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= BLOCK_BYTES:
                    yield block()
                    number, ids, texts, size = number + 1, [], [], 0
        if ids:
            yield block()

    schema = pa.schema({
        "block": pa.int64(), "links": pa.binary(), "runs": pa.list_(pa.struct({"part": pa.int32(), "pairs": pa.binary()})),
        "docs": pa.list_(pa.struct({c.split()[0]: pa.string() if c.endswith("string") else pa.int64() for c in DOCS.split(", ")}))})
    schema = pa.schema([schema.field(name) for name in ("block", "docs", "links", "runs")])
    blocks = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, BLOCKS), "aligned_blocks")
    runs = blocks.select("block", F.explode("runs").alias("run")).select("block", "run.part", "run.pairs")
    worth = runs.groupBy("part").applyInArrow(_worth, "block long, part int, worth binary")
    return blocks.drop("runs").groupBy("block").cogroup(worth.groupBy("block")).applyInArrow(_finished, RESULT)


def alignment_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how a byte-level and a sentence-piece tokenizer cut it, and how usual the links between their tokens are."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return aligned(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
