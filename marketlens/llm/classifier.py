"""Score documents for quality with supervised subword embeddings.

A document is the average of the vectors of its n-grams: runs of three to five
bytes, words, and pairs of neighbouring words, hashed into a table of fixed
size.  A softmax layer turns the average into a probability.  Vectors and layer
are learned together by stochastic gradient descent on labelled documents.

Training runs side by side on equal parts of the sample, from the same start, and
the parts' models are averaged.  Scoring needs one number per bucket, since the
layer's output for an average is the average of its outputs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.session import materialize

BUCKET_BITS, DIMENSIONS = 16, 8
#: Labelled documents that the model learns from, about, at most.
SAMPLE = 8000
#: Parts of the sample that train side by side.
PARTS = 4
#: Passes over a part, steps of the layer at first, and how much longer those of the vectors are.
EPOCHS, RATE, VECTOR_RATE = 3, 0.5, 30
#: Bytes hashed at once.  N-grams do not reach from one piece into the next.
PIECE = 1 << 20
#: Odd multipliers: one for each byte of an n-gram, then one for each kind of n-gram.
FACTORS = np.random.default_rng(7).integers(1, 1 << 32, 72, dtype=np.uint64).astype(np.uint32) | 1
SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: A word after itself is the same pair whatever the word is.
REPEATED = np.uint32(12345)


def buckets(text: str | None) -> Iterator[np.ndarray]:
    """The buckets of a text's n-grams, piece by piece, repeats included.  The first piece is one bucket that
    every text has, so that empty ones have a vector too."""
    yield np.zeros(1, np.int64)
    data = (text or "").encode()
    for at in range(0, len(data), PIECE):
        piece = np.frombuffer(b" " + data[at:at + PIECE] + b" ", np.uint8)
        x, space = piece.astype(np.uint32), SPACE[piece]
        grams, found = x * FACTORS[0], []
        for n in range(1, 5):
            grams = grams[:-1] + x[n:] * FACTORS[n]
            if n > 1:
                found.append(grams * FACTORS[64 + n])
        starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
        if len(starts):
            in_word = np.arange(starts[0], len(x)) - np.repeat(starts, np.diff(starts, append=len(x)))
            letters = np.where(space[starts[0]:], 0, x[starts[0]:] * FACTORS[np.minimum(in_word + 8, 63)])
            words = np.add.reduceat(letters.astype(np.uint32), starts - starts[0], dtype=np.uint32)
            pairs = np.where(words[:-1] == words[1:], REPEATED, words[:-1] * FACTORS[5] + words[1:])
            found += [words * FACTORS[70], pairs * FACTORS[71]]
        yield (np.concatenate(found) >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)


def _start() -> tuple[np.ndarray, np.ndarray]:
    """Small random vectors and opposite outputs for the two classes."""
    random = np.random.default_rng(1)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    good = random.uniform(-1, 1, DIMENSIONS).astype(np.float32)
    return vectors, np.stack([-good, good], axis=1)


def descend(texts: list[str | None], labels: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Vectors and output layer after stochastic gradient descent on labelled texts."""
    bags = []
    for text in texts:
        which, times = np.unique(np.concatenate(list(buckets(text))), return_counts=True)
        bags.append((which, (times / times.sum()).astype(np.float32)))
    vectors, layer = _start()
    random = np.random.default_rng(2)
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in random.permutation(len(bags)):
            which, share = bags[i]
            mean = share @ vectors[which]
            out = mean @ layer
            error = np.exp(out - out.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = layer @ error
            layer -= rate * np.outer(mean, error)
            vectors[which] -= np.outer(share, rate * VECTOR_RATE * back)
    return vectors, layer


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """A trained model: for each bucket, what it adds to the log odds of label 1.

    ``docs`` has doc_id and text, ``labels`` has doc_id and label (0 or 1; null
    ones are ignored).  At most about ``sample`` labelled documents are used,
    chosen by a hash of their doc_id.  Without any, all texts score 0.5.
    """
    labels = labels.where("label IS NOT NULL AND doc_id IS NOT NULL")
    share = min(1.0, sample / max(1, labels.count()))
    few = materialize(labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20))), "label_sample")
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(PARTS))
    # the sample's size is bounded, so every executor can hold its labels
    rows = docs.select("doc_id", "text").join(F.broadcast(few), "doc_id").select("doc_id", "text", F.col("label").cast("int").alias("label"), part.alias("part"))

    def fit(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        vectors, layer = descend(rows["text"].to_pylist(), rows["label"].to_pylist())
        return pa.table({"vectors": [vectors.tobytes()], "layer": [layer.tobytes()]})

    models = rows.groupBy("part").applyInArrow(fit, "vectors binary, layer binary").collect()
    if not models:
        return np.zeros(1 << BUCKET_BITS, np.float32)
    vectors = np.mean([np.frombuffer(m["vectors"], np.float32) for m in models], axis=0).reshape(-1, DIMENSIONS)
    layer = np.mean([np.frombuffer(m["layer"], np.float32) for m in models], axis=0).reshape(-1, 2)
    return vectors @ (layer[:, 1] - layer[:, 0])


def probability(text: Column, model: np.ndarray) -> Column:
    """The probability of label 1, between 0 and 1.  A null text counts as empty."""
    @F.arrow_udf(T.DoubleType())
    def score(text: pa.Array) -> pa.Array:
        odds = []
        for t in text:
            total = n = 0
            for found in buckets(t.as_py()):
                total, n = total + float(model[found].sum(dtype=np.float64)), n + len(found)
            odds.append(total / n)
        return pa.array(1 / (1 + np.exp(-np.array(odds, np.float64))))

    return score(text)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: the probability that it is a good one, learned from two thirds of the labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), probability(F.col("text"), train(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
