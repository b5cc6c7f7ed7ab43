"""Reject documents that repeat themselves, found with suffix arrays.

The words of a text are sorted by the suffixes that start at them.  The longest
common prefix of neighbours in that order gives the maximal repeated passages;
the words they cover and the longest of them decide.  A batch of documents is
sorted at once: words of different documents are different symbols, so suffixes
of one document stay together and never match another's.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.text import with_row

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
#: Words sorted at once, about.
BATCH_WORDS = 250_000
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"]


def repeat_lengths(words: np.ndarray) -> np.ndarray:
    """For each position, the words of the longest passage starting there that
    also starts elsewhere.

    Prefix doubling: ``same[k]`` numbers the passages of 2^k words in sorted
    order, equal ones alike.  Only positions whose passage occurs elsewhere are
    sorted further, so the last numbers are the order of the suffixes, and
    neighbours' common prefixes are read off from the longest passages down.
    """
    n = len(words)
    _, rank, size = np.unique(words, return_inverse=True, return_counts=True)
    same = [np.append((np.cumsum(size) - size)[rank], -1)]
    repeated = live = np.flatnonzero(size[rank] > 1)
    width = 1
    while len(live):
        now = same[-1]
        pairs, rank, size = np.unique(now[live] * (n + 1) + now[np.minimum(live + width, n)] + 1, return_inverse=True, return_counts=True)
        group, at = pairs // (n + 1), np.cumsum(size) - size
        longer = now.copy()
        longer[live] = (group + at - at[np.searchsorted(group, group)])[rank]
        same.append(longer)
        live, width = live[size[rank] > 1], width * 2
    longest = np.zeros(n, np.int64)
    order = repeated[np.argsort(same[-1][repeated])]
    a, b = order[:-1], order[1:]
    common = np.zeros(len(a), np.int64)
    for k in range(len(same) - 1, -1, -1):
        common += (same[k][np.minimum(a + common, n)] == same[k][np.minimum(b + common, n)]) * (1 << k)
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest


def _measure(texts: list[str], passage: int) -> list[tuple[int, ...]]:
    """The measures of each text."""
    split = [t.encode().split() for t in texts]
    starts = np.cumsum([0, *map(len, split)])
    symbols = np.empty(starts[-1], np.int64)
    number = count()
    for words, at in zip(split, starts, strict=False):
        symbols[at:at + len(words)] = np.fromiter(map(defaultdict(number.__next__).__getitem__, words), np.int64, len(words))
    longest = repeat_lengths(symbols)
    cover = np.zeros(len(symbols) + 1, np.int64)
    at = np.flatnonzero(longest >= passage)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + longest[at], -1)
    covered = np.concatenate(([0], np.cumsum(np.cumsum(cover[:-1]) > 0)))
    out = []
    for i, text in enumerate(texts):
        lines = [line for line in text.split("\n") if line.strip(SPACES)]
        out.append((len(split[i]), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
                    int(covered[starts[i + 1]] - covered[starts[i]]), int(longest[starts[i]:starts[i + 1]].max(initial=0))))
    return out


def judge(docs: DataFrame, passage: int = 5, most_covered: int = 20, longest: int = 50, fewest_words: int = 10) -> DataFrame:
    """Every row with its measures and verdict.

    Returns row (the input's columns), doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words (words in passages of ``passage`` or more words
    that occur twice or more), longest_repeat, base_failed and kept.  A text
    fails with fewer than ``fewest_words`` words or with over ``most_covered``
    percent of them in repeats, and is not kept either if a single passage of
    more than ``longest`` words repeats.  Null counts as empty.
    """
    @F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
    def measure(text: pa.Array) -> pa.Array:
        found, waiting, size = [], [], 0
        for t in text:
            waiting.append(t.as_py() or "")
            size += len(waiting[-1]) // 6 + 1
            if size >= BATCH_WORDS:
                found += _measure(waiting, passage)
                waiting, size = [], 0
        found += _measure(waiting, passage)
        return pa.StructArray.from_arrays([pa.array(c) for c in np.array(found, np.int64).reshape(-1, len(MEASURES)).T], MEASURES)

    measured = with_row(docs, doc_id=docs["doc_id"], found=measure(docs["text"])).select("row", "doc_id", "found.*")
    failed = (F.col("n_words") < fewest_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * most_covered)
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("longest_repeat") <= longest))


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps."""
    return judge(docs).where("kept").select("row.*")


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its measures, whether it fails the basic limits, and whether it is kept."""
    return judge(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")).drop("row")
