"""Score documents with an interpolated n-gram language model.

Every n-gram estimate is a maximum-likelihood ratio of corpus counts.  A token's
probability mixes the estimates of all orders and a uniform one; the mixture
weights depend on how frequent the context is and are learned by expectation
maximisation on documents whose own counts are taken out.

Documents are encoded once into blocks.  A block sends its different n-grams to
the shards that count them, as sorted 64-bit keys, and gets back their counts in
the whole corpus, so frequent n-grams travel once per block and not once per
token.  Neither vocabulary nor counts ever pass through the driver.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import materialize, stage, unstage

#: What a block's documents are for.  Both of the last two train the model; the
#: weights are learned on TUNE.
HELD_OUT, TUNE, TRAIN = 0, 1, 2
#: Words in a block, about.
BLOCK_WORDS = 1_000_000
#: Tokens whose n-grams one shard counts, about, once there are more than 64 shards' worth.
SHARD_TOKENS = 1 << 22
START, END = 0, 1
BOUNDS = np.array([xxhash.xxh64_intdigest(b" start"), xxhash.xxh64_intdigest(b" end")], np.uint64)
MIX = np.uint64(0x9E3779B97F4A7C15)

BLOCKS = "block long, role int, doc_ids array<long>, lengths array<int>, tokens binary, vocabulary binary"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def _encode(rows: list[tuple[int | None, str | None]]) -> tuple[list, list, bytes, bytes]:
    """Documents as ids of a vocabulary of their own: start, words, end for each."""
    number = count(len(BOUNDS))
    ids: defaultdict[bytes, int] = defaultdict(number.__next__)
    parts, lengths = [], []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        parts += [[START], np.fromiter(map(ids.__getitem__, words), np.uint32, len(words)), [END]]
        lengths.append(len(words) + 1)
    words = np.array([xxhash.xxh64_intdigest(w) for w in ids], np.uint64)
    return [r[0] for r in rows], lengths, np.concatenate(parts).astype(np.uint32).tobytes(), np.concatenate((BOUNDS, words)).tobytes()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode the documents (doc_id, text, role) of a partition, one role to a block."""
    names = [f.split()[0] for f in BLOCKS.split(", ")]
    waiting: defaultdict[int, list] = defaultdict(list)
    size: defaultdict[int, int] = defaultdict(int)
    number = count(TaskContext.get().partitionId() << 32)

    def block(role: int) -> pa.RecordBatch:
        size[role] = 0
        values = [next(number), role, *_encode(waiting.pop(role))]
        types = [pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], names=names)

    for batch in batches:
        for doc_id, text, role in zip(*(batch.column(c) for c in ("doc_id", "text", "role")), strict=True):
            role, text = role.as_py(), text.as_py()
            waiting[role].append((doc_id.as_py(), text))
            size[role] += len(text or "") // 6
            if size[role] >= BLOCK_WORDS:
                yield block(role)
    for role in sorted(waiting):
        yield block(role)


def _grams(tokens: bytes, vocabulary: bytes, order: int) -> Iterator[np.ndarray]:
    """Order by order, the key of the n-gram that ends at each position.  One that ends at a document's start is
    the start alone, so no context reaches into the document before."""
    tokens = np.frombuffer(tokens, np.uint32)
    first = gram = np.frombuffer(vocabulary, np.uint64)[tokens]
    yield gram
    for _ in range(order - 1):
        before = np.concatenate((BOUNDS[:1], gram[:-1]))
        key = (before ^ (before >> np.uint64(29))) * MIX + first
        gram = np.where(tokens == START, BOUNDS[START], (key ^ (key >> np.uint64(32))) * MIX)
        yield gram


def _packed(values: np.ndarray) -> bytes:
    """64-bit numbers byte position by byte position, so that the zero high bytes of small ones compress."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


def _counted(n: int, bits: int):
    """A block's different n-grams of ``n`` tokens with their counts in it, in ``2 ** bits`` ranges of keys."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                *_, gram = _grams(row["tokens"], row["vocabulary"], n)
                keys, counts = np.unique(gram, return_counts=True)
                ends = np.searchsorted(keys >> np.uint64(64 - bits), np.arange(1 << bits, dtype=np.uint64), side="right")
                cuts = list(zip([0, *ends[:-1]], ends, strict=True))
                used = [(s, a, b) for s, (a, b) in enumerate(cuts) if b > a]
                yield pa.RecordBatch.from_arrays([
                    pa.array([n] * len(used), pa.int32()), pa.array([s for s, _, _ in used], pa.int32()),
                    pa.array([row["block"]] * len(used), pa.int64()), pa.array([row["role"]] * len(used), pa.int32()),
                    pa.array([_packed(np.diff(keys[a:b], prepend=np.uint64(0))) for _, a, b in used], pa.binary()),
                    pa.array([counts[a:b].astype(np.uint32).tobytes() for _, a, b in used], pa.binary())],
                    names=["n", "shard", "block", "role", "grams", "counts"])
    return split


def _answer(table: pa.Table) -> pa.Table:
    """Corpus counts for every block's n-grams of one shard: in all training documents, and in those not
    used for tuning.  A row without a block has the number of different training tokens."""
    rows = table.to_pylist()
    keys = [np.cumsum(_unpacked(r["grams"]), dtype=np.uint64) for r in rows]
    different, at = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([np.frombuffer(r["counts"], np.uint32) for r in rows]).astype(np.float64)
    role = np.repeat([r["role"] for r in rows], [len(k) for k in keys])
    train = np.bincount(at, counts * (role != HELD_OUT), len(different)).astype(np.int64)
    rest = np.bincount(at, counts * (role == TRAIN), len(different)).astype(np.int64)
    ends = np.cumsum([len(k) for k in keys])
    parts = [at[end - len(k):end] for end, k in zip(ends, keys, strict=True)]
    types = int(((train > 0) & (different != BOUNDS[START])).sum()) if rows[0]["n"] == 1 else 0
    return pa.table({
        "block": pa.array([r["block"] for r in rows] + [None], pa.int64()), "n": pa.array([r["n"] for r in rows] + [None], pa.int32()),
        "shard": pa.array([r["shard"] for r in rows] + [None], pa.int32()), "types": pa.array([0] * len(rows) + [types], pa.int64()),
        "train": pa.array([_packed(train[p]) for p in parts] + [None], pa.binary()),
        "rest": pa.array([_packed(rest[p]) if r["role"] == TUNE else None for p, r in zip(parts, rows, strict=True)] + [None], pa.binary())})


def _corpus_counts(block: dict, answers: list[dict], which: str, order: int) -> list[np.ndarray]:
    """Order by order, the corpus count of the n-gram that ends at each position of a block."""
    found = []
    for n, gram in enumerate(_grams(block["tokens"], block["vocabulary"], order), 1):
        mine = sorted((a["shard"], a[which]) for a in answers if a["n"] == n)
        at = np.unique(gram, return_inverse=True)[1]
        found.append(np.concatenate([_unpacked(x) for _, x in mine]).view(np.int64)[at])
    return found


def _context(found: list[np.ndarray], n: int, token: np.ndarray, total: int) -> np.ndarray:
    """Per token, the count of the ``n`` tokens before it; ``total`` for none."""
    return np.concatenate(([0], found[n - 1][:-1]))[token] if n else np.full(np.count_nonzero(token), total)


def _classes(found: list[np.ndarray], token: np.ndarray, total: int) -> np.ndarray:
    """Per token, the frequency class of its longest context."""
    return np.log2(_context(found, len(found) - 1, token, total) + 1).astype(np.uint8)


def _estimates(found: list[np.ndarray], token: np.ndarray, total: int, types: int) -> Iterator[np.ndarray]:
    """Per token, the estimates of all orders, one order at a time and a uniform one first.  After a context that
    the corpus lacks, an order's estimate is that of the order below, so that every estimate adds up to one over all
    tokens."""
    yield np.full(np.count_nonzero(token), 1 / (types + 1))
    estimate = np.zeros(np.count_nonzero(token))
    for n, counts in enumerate(found):
        context = _context(found, n, token, total)
        estimate = np.where(context > 0, counts[token] / np.maximum(context, 1), estimate)
        yield estimate


def _weights(tuning: DataFrame, order: int, rounds: int) -> np.ndarray:
    """Mixture weights by frequency class of the context (at most 64) and order, by expectation maximisation."""
    weights = np.full((64, order + 1), 1 / (order + 1))
    for _ in range(rounds):
        now = weights

        def expect(batches: Iterator[pa.RecordBatch], now: np.ndarray = now) -> Iterator[pa.RecordBatch]:
            shares = np.zeros_like(now)
            for batch in batches:
                for row in batch.to_pylist():
                    which = np.frombuffer(row["classes"], np.uint8)
                    part = now[which] * np.frombuffer(row["estimates"], np.float32).reshape(-1, order + 1)
                    part /= part.sum(axis=1, keepdims=True)
                    for n in range(order + 1):
                        shares[:, n] += np.bincount(which, part[:, n], 64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(64)), pa.array(list(shares))], names=["class", "shares"])

        sums = [F.sum(F.col("shares")[n]).alias(f"s{n}") for n in range(order + 1)]
        shares = np.zeros_like(weights)
        for row in tuning.mapInArrow(expect, "class long, shares array<double>").groupBy("class").agg(*sums).collect():
            shares[row[0]] = row[1:]
        # one token's worth for each order keeps every weight above zero
        weights = (shares + 1) / (shares + 1).sum(axis=1, keepdims=True)
    return weights


def _written(frame: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``frame`` written once, and its folder, with its shuffle files freed right after: those of all orders together take
    several times the corpus's room."""
    conf, key = frame.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key, "false")
    conf.set(key, "true")
    try:
        return stage(frame, name)
    finally:
        conf.set(key, before)


def score_documents(docs: DataFrame, order: int = 4, rounds: int = 10) -> DataFrame:
    """Log10 probability of every document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    A token is judged by up to ``order - 1`` tokens before it.  Tokens are the
    words with A to Z lower-cased and an end after each text; a null text counts
    as empty.  Documents whose crc32(doc_id) ends in 0 (and
    those without doc_id) are held out of training.  base_score is that of single
    tokens with 0.1 added to each count; score is the model's.  Every row counts
    as a document.  With nothing to train on, all tokens are equally likely.
    """
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10, F.lit(0))
    role = F.when(fold == 0, HELD_OUT).when(fold == 1, TUNE).otherwise(TRAIN)
    blocks = materialize(docs.select(F.col("doc_id").cast("long"), "text", role.alias("role")).mapInArrow(_blocks, BLOCKS), "token_blocks")
    sizes = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)
    tokens = dict.fromkeys((HELD_OUT, TUNE, TRAIN), 0) | {r[0]: r[1] for r in blocks.groupBy("role").agg(F.sum(sizes)).collect()}
    bits = max(6, (sum(tokens.values()) // SHARD_TOKENS).bit_length())

    def counted(n: int) -> DataFrame:
        asked = blocks.mapInArrow(_counted(n, bits), "n int, shard int, block long, role int, grams binary, counts binary")
        return _written(asked.groupBy("n", "shard").applyInArrow(_answer, "block long, n int, shard int, types long, train binary, rest binary"), "gram_counts")[0]

    answers = reduce(DataFrame.unionByName, map(counted, range(1, order + 1)))
    types = answers.agg(F.sum("types")).first()[0] or 0
    answers = answers.where("block IS NOT NULL").drop("types")
    train = tokens[TUNE] + tokens[TRAIN]

    def tune(_: tuple, block: pa.Table, answers: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        token = np.frombuffer(row["tokens"], np.uint32) != START
        found = _corpus_counts(row, answers.to_pylist(), "rest", order)
        estimates = np.empty((np.count_nonzero(token), order + 1), np.float32)
        for n, estimate in enumerate(_estimates(found, token, tokens[TRAIN], types)):
            estimates[:, n] = estimate
        return pa.table({"classes": [_classes(found, token, tokens[TRAIN]).tobytes()], "estimates": [estimates.tobytes()]})

    tuning = blocks.where(F.col("role") == TUNE)
    tuning, estimated = _written(tuning.groupBy("block").cogroup(answers.where("rest IS NOT NULL").drop("train").groupBy("block"))
                      .applyInArrow(tune, "classes binary, estimates binary"), "tuning_estimates")
    weights = _weights(tuning, order, rounds)
    unstage(docs.sparkSession, estimated)

    def score(_: tuple, block: pa.Table, answers: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        token = np.frombuffer(row["tokens"], np.uint32) != START
        found = _corpus_counts(row, answers.to_pylist(), "train", order)
        classes, model = _classes(found, token, train), 0
        for n, estimate in enumerate(_estimates(found, token, train, types)):
            model = model + weights[classes, n] * estimate
        counts, starts = found[0][token], np.cumsum([0, *row["lengths"][:-1]])
        base = np.log10((counts + 0.1) / (train + 0.1 * (types + 1)))
        return pa.table({
            "doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": [row["role"] == HELD_OUT] * len(starts), "n_tokens": pa.array(row["lengths"], pa.int64()),
            "n_known": np.add.reduceat((counts > 0).astype(np.int64), starts), "base_score": np.add.reduceat(base, starts),
            "score": np.add.reduceat(np.log10(model), starts)})

    scored = blocks.groupBy("block").cogroup(answers.drop("rest").groupBy("block")).applyInArrow(score, SCORES)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(train).cast("long").alias("train_tokens"), "base_score", "score")


def score_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its log10 probability under the language model and under single-token counts."""
    return score_documents(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
