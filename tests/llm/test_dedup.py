"""Exact copies, near copies and shared lines against brute force."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from odd_rows import corpus, frame, lowered

from marketlens.llm.components import components
from marketlens.llm.exact_dedup import _likely_members, mark_copies, without_copies
from marketlens.llm.line_dedup import LineRuns, without_common_lines
from marketlens.llm.simhash import BKForest, near_copies, near_links, without_near_copies

SPACES = b" \t\n\v\f\r"


def test_equal_texts(spark):
    # texts that only differ after a long common start need several levels
    rows = corpus() + [(100 + i, "p" * 3000 + x, None, "web", None, None, None, None) for i, x in enumerate("aAbB")]
    groups = defaultdict(list)
    for r in rows:
        groups[lowered(r[1])].append(r[0])
    found = {r["doc_id"]: r for r in mark_copies(frame(spark, rows)).collect()}
    assert len(found) == len(rows)
    for text, ids in groups.items():
        for i in ids:
            assert (found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (max(ids), len(ids), i == max(ids))
            assert found[i]["text_sha256"] == hashlib.sha256(text).hexdigest()
    kept = without_copies(frame(spark, rows))
    assert kept.columns == frame(spark, rows).columns
    assert {r["doc_id"] for r in kept.collect()} == {max(ids) for ids in groups.values()}


def test_repeated_and_nameless_rows_keep_one(spark):
    rows = [(1, "x", None, None, None, None, None, None)] * 3 + [(None, "x", None, None, None, None, None, None), (1, "y", None, None, None, None, None, None)]
    assert sorted((r["doc_id"], r["text"]) for r in without_copies(frame(spark, rows)).collect()) == [(1, "x"), (1, "y")]


def test_rows_without_a_group_stay_out_of_the_join(spark):
    rows = spark.range(20000).selectExpr("id AS a", "cast(concat('text ', id) AS binary) AS b")
    passed = {r["a"] for r in _likely_members(rows, rows.where("a % 100 = 0"), ["a", "b"]).collect()}
    assert passed >= set(range(0, 20000, 100)) and len(passed) < 220


def _fingerprint(text, words=3):
    parts = lowered(text).split()
    if not parts:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(parts[i:i + words]), 42) for i in range(max(1, len(parts) - words + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _least(ids, linked):
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_near_copies(spark):
    long = " ".join(f"word{i}" for i in range(400))
    rows = corpus() + [(200 + i, long + f" tail{i // 2}", None, "web", None, None, None, None) for i in range(8)]
    prints = {r[0]: _fingerprint(r[1]) for r in rows}
    ids = sorted(prints)
    expected = _least(ids, [(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= 2])
    found = {r["doc_id"]: r for r in near_copies(frame(spark, rows)).collect()}
    assert {i: r["fingerprint"] % (1 << 64) for i, r in found.items()} == prints
    assert {i: r["component_id"] for i, r in found.items()} == expected
    assert {r["doc_id"] for r in without_near_copies(frame(spark, rows)).collect()} == set(expected.values())


def test_texts_that_share_a_doc_id_are_documents_of_their_own(spark):
    texts = [(1, "red green blue"), (2, "red green blue"), (2, "one two three four"), (3, "seven eight nine ten"), (3, "five six")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert sorted(map(tuple, without_near_copies(docs).collect())) == sorted(t for t in texts if t != (2, "red green blue"))
    assert sorted(r["component_id"] for r in near_copies(docs).collect()) == [1, 1, 2, 3, 3]


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_links_join_all_close_fingerprints(spark, bits):
    draw = np.random.default_rng(bits)
    centres = draw.integers(0, 1 << 63, 12).tolist()
    values = sorted({c ^ sum(1 << int(b) for b in draw.integers(0, 64, draw.integers(0, 4))) for c in centres for _ in range(15)})
    ids = list(range(len(values)))
    expected = _least(ids, [(a, b) for a in ids for b in ids if a < b and (values[a] ^ values[b]).bit_count() <= bits])
    signed = [(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)]
    links = near_links(spark.createDataFrame(signed, "id long, fingerprint long"), bits).collect()
    assert _least(ids, [tuple(r) for r in links]) == expected


def test_tree_search_finds_every_pair():
    draw = np.random.default_rng(5)
    value = np.unique(draw.integers(0, 1 << 10, 300).astype(np.uint64))
    pairs = {tuple(sorted(p)) for a, b in BKForest(np.zeros(len(value)), value).links(2) for p in zip(a.tolist(), b.tolist(), strict=True)}
    assert pairs == {(i, j) for j in range(len(value)) for i in range(j) if int(value[i] ^ value[j]).bit_count() <= 2}


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(101, 100), (102, 100), (7, 7)]
    found = {r["id"]: r["component_id"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}


def test_shared_lines(spark):
    rows = corpus()
    lines = {r[0]: (r[1] or "").encode().split(b"\n") for r in rows}
    documents = Counter(k for x in lines.values() for k in {y.strip(SPACES).lower() for y in x})
    found = without_common_lines(frame(spark, rows)).collect()
    assert len(found) == len(rows) and sum(r["n_dropped"] for r in found) > 10
    for r in found:
        stay = [x for x in lines[r["doc_id"]] if not (k := x.strip(SPACES).lower()) or documents[k] < 10]
        assert (r["text"], r["n_lines"], r["n_dropped"]) == (b"\n".join(stay).decode(), len(lines[r["doc_id"]]), len(lines[r["doc_id"]]) - len(stay))


def test_batches_meet_line_runs_without_moving_them(spark):
    """Five batches: each merges with the runs where they lie, and lines settled by one run are not counted again."""
    runs, total = LineRuns(spark, min_documents=10), Counter()
    for batch in range(5):
        keys = [f"{k}".encode() for k in range(40) for _ in range((k * (batch + 1)) % 13)]
        frame = spark.createDataFrame([(k,) for k in keys], "key binary")
        plan = runs.unsettled(frame)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("SortMergeJoin") == sum(map(len, runs.levels)) and plan.count("Exchange") == 1
        total.update(keys)
        runs.add(frame)
    assert [len(level) for level in runs.levels] == [2, 1]
    assert {bytes(r["key"]) for r in runs.common().collect()} == {k for k, n in total.items() if n >= 10}
    runs.close()
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_run")]


@pytest.mark.parametrize("step", [mark_copies, without_copies, near_copies, without_near_copies, without_common_lines])
def test_empty_table(spark, step):
    assert step(frame(spark, [])).count() == 0
