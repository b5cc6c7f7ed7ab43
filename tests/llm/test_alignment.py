"""Tokenizer alignment against a walk over both token lists, one document at a time."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from odd_rows import corpus, frame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marketlens.llm.alignment import _runs, aligned, byte_level, links, merged_counts, piece_level

FOLDER = os.environ["TOKENIZER_DIR"]
A, B = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
#: Texts made up to meet special tokens, control characters, other scripts and the piece that stands for a space.
ODD = ["<|endoftext|> and <s> are </s> plain", "a  b\t\tc\n\n d ", "▁ is a letter", "\0nul\r\n", "日本語 emoji 👩‍👩‍👧 é ß", "don't we'll  1234567", " ", "<0x41> <unk>"]


@pytest.fixture(scope="module")
def models():
    first = Tokenizer.from_file(A)
    first.encode_special_tokens = True
    return first, SentencePieceProcessor(model_file=B)


def _walk(a, b, a_bytes, b_bytes):
    """Links and groups of one document."""
    a_end, b_end, at, other = len(a_bytes[a[0]]), len(b_bytes[b[0]]), 0, 0
    found, groups, group = [], [], ([a[0]], [b[0]])
    while True:
        found.append((a[at], b[other]))
        step = (a_end <= b_end, b_end <= a_end)
        if all(step):
            groups.append("|".join(",".join(map(str, ids)) for ids in group))
            group = ([], [])
        if all(step) and at + 1 == len(a):
            return found, groups
        if step[0]:
            at += 1
            group[0].append(a[at])
            a_end += len(a_bytes[a[at]])
        if step[1]:
            other += 1
            group[1].append(b[other])
            b_end += len(b_bytes[b[other]])


def test_every_column_equals_a_walk_over_the_tokens(spark, models):
    rows = corpus() + [(100 + i, t, None, None, None, "r", i, None) for i, t in enumerate([*ODD, "▁ is a letter"])] + corpus()[5:7]
    a_bytes, b_bytes = byte_level(A)[1], piece_level(B)[1]
    walked, count = [], Counter()
    for doc_id, text, *_ in rows:
        a = models[0].encode(f" {text}", add_special_tokens=False).ids if text else []
        b = models[1].encode(text) if text else []
        if a and b"".join(a_bytes[i] for i in a) == f" {text}".encode() == b"".join(b_bytes[i] for i in b):
            walked.append((doc_id, len(a), len(b), *_walk(a, b, a_bytes, b_bytes)))
            count.update(walked[-1][3])
        else:
            walked.append((doc_id, 0, 0, [], []))
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    expected = [(doc_id, n_a, n_b, len(groups), len(found), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
                 sum(count[p] == most[p[1]] for p in found), sum(count[p] for p in found)) for doc_id, n_a, n_b, found, groups in walked]
    result = aligned(frame(spark, rows).repartition(3), A, B)
    assert result.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    assert sorted(map(tuple, result.collect())) == sorted(expected)
    assert [e[1] for e in expected if e[0] in (0, 1, 102)] == [0, 0, 0]


def test_links_are_the_overlapping_tokens():
    first, second = np.array([2, 3, 7, 9]), np.array([1, 3, 4, 9])
    a, b, a_shared, b_shared = links(first, second)
    assert list(zip(a.tolist(), b.tolist(), strict=True)) == [(0, 0), (0, 1), (1, 1), (2, 2), (2, 3), (3, 3)]
    assert a_shared.tolist() == [False, True, False, True] and b_shared.tolist() == [False, True, False, True]


def test_merged_runs_count_every_pair():
    draw, runs, total = np.random.default_rng(5), [], Counter()
    for _ in range(7):
        pairs, counts = np.unique((draw.integers(0, 5, 200) << 21) + draw.integers(0, 30, 200), return_counts=True)
        runs.append((pairs, counts))
        total.update(dict(zip(pairs.tolist(), counts.tolist(), strict=True)))
    found = merged_counts([_runs(*run)[0]["pairs"] for run in runs])
    for (pairs, _), worth in zip(runs, found, strict=True):
        best = [max(n for q, n in total.items() if q >> 21 == p >> 21) == total[p] for p in pairs.tolist()]
        assert worth.tolist() == [2 * total[p] + b for p, b in zip(pairs.tolist(), best, strict=True)]


def test_no_documents(spark):
    assert aligned(frame(spark, []), A, B).count() == 0
