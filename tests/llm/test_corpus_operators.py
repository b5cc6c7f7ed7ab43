"""Mixing, sharding, packing, quality, secrets, scoring and archives on small made-up corpora."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from odd_rows import corpus, frame, lowered
from pyspark.sql import functions as F

from marketlens.llm.mixing import mix_layout, mixed_documents, permuted, sized_documents, source_targets
from marketlens.llm.packing import best_fit, pack_windows
from marketlens.llm.quality import good_documents, judge, repeat_lengths
from marketlens.llm.scoring import score_documents
from marketlens.llm.secrets import BASE, find_secrets, trigram_query
from marketlens.llm.sharding import into_shards
from marketlens.llm.warc import read_archives, write_archives
from marketlens.session import materialize, run_dir


def _words(text):
    return (text or "").encode().split()


def test_targets_share_by_weight_up_to_twice_the_size(spark):
    sizes = {None: 50, "a": 10, "b": 100, "B": 400, "c": 0}
    found = {r["source"]: r["target"] for r in source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()}
    order = sorted((s for s in sizes if s is not None), key=str.encode) + [None]
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, expected = 1.5 * sum(sizes.values()), {}
    while True:
        rest = [s for s in order if s not in expected]
        level = left / sum(weights[s] for s in rest)
        full = [s for s in rest if level * weights[s] > 2 * sizes[s]]
        if not full:
            break
        expected |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
    expected |= {s: level * weights[s] for s in rest}
    assert found == pytest.approx(expected)


@pytest.mark.parametrize("n", [1, 2, 7, 64])
def test_permutation_is_one_to_one(spark, n):
    found = [r[0] for r in spark.range(n).select(permuted(F.col("id"), F.lit(n), F.lit(3))).collect()]
    assert sorted(found) == list(range(n))


def test_mix_takes_what_targets_ask(spark):
    docs = frame(spark, corpus() + corpus()[12:14])
    sized = sized_documents(docs)
    targets = source_targets(sized)
    layout = mix_layout(sized, targets, block_words=16, shard_slots=8)
    taken = {r[0]: r[1] for r in layout.groupBy("source_no").agg(F.sum("n")).collect()}
    for r in targets.where("source_size > 0").collect():
        assert abs(taken[r["source_no"]] - r["target"]) <= 1
    assert layout.groupBy("doc_id", "copy", "size").agg(F.sum("n").alias("n")).where("n > 2 * size").count() == 0
    assert sorted(layout.collect()) == sorted(mix_layout(sized, targets, block_words=16, shard_slots=8).collect())


def test_slots_are_not_broadcast(spark):
    sized = sized_documents(frame(spark, corpus()))
    layout = mix_layout(sized, materialize(source_targets(sized), "mix_targets"))
    plan, depths = layout._jdf.queryExecution().executedPlan().toString().splitlines(), []
    for line in plan:
        depth = len(re.match(r"[ :+-]*", line)[0])
        depths = [d for d in depths if d < depth] + [depth] * ("BroadcastExchange" in line)
        assert not (depths and "Generate explode" in line), "all slots or pieces would pass through the driver"


def test_mixed_documents_hold_the_words_taken(spark):
    rows = corpus()
    docs = frame(spark, rows)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    found, texts = mixed.collect(), {r[0]: _words(r[1]) for r in rows}
    total = sum(map(len, texts.values()))
    assert abs(sum(len(_words(r["text"])) for r in found) - 1.5 * total) <= 5
    times = Counter()
    for r in found:
        times[r["doc_id"]] += 1
        assert not Counter(_words(r["text"])) - Counter(texts[r["doc_id"]]) and r["n_chars"] == len(r["text"])
    assert max(times.values()) == 2


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    rows = corpus(600) + corpus(600)[:3]
    found = into_shards(frame(spark, rows), shards=5).collect()
    assert len(found) == len(rows)
    size, slots, texts = Counter(), defaultdict(list), dict((r[0], r[1] or "") for r in rows)
    for r in found:
        text = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 8, zlib.crc32(text))
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) - min(size.values()) <= 2 * max(r["size"] for r in found)


def test_one_text_in_all_rows_is_still_spread(spark):
    rows = [(i, "the same text", None, None, None, None, None, None) for i in range(1000)]
    counts = Counter(r["shard"] for r in into_shards(frame(spark, rows), shards=4).collect())
    assert max(counts.values()) - min(counts.values()) <= 5


def test_best_fit_takes_the_tightest_compatible_window():
    assert best_fit([6, 5, 4, 3], [0, 0, 0, 0], [0, 0, 0, 0], 10) == [[0, 2], [1, 3]]
    # the last item would fit the first window best, but shares a bit with it
    assert best_fit([7, 6, 3], [1, 0, 1], [0, 0, 0], 10) == [[0], [1, 2]]
    assert best_fit([7, 6, 3], [0, 0, 0], [2, 2, 2], 10) == [[0], [1], [2]]


def test_packed_windows_hold_every_word_once(spark):
    rows = corpus()
    texts, source = {r[0]: _words(r[1]) for r in rows}, {r[0]: r[3] for r in rows}
    taken = defaultdict(list)
    rest = [(source[i], len(x) % 100) for i, x in texts.items() if len(x) % 100]
    # a source is in a window more than once only if it has more documents than there would be full windows
    most = {s: math.ceil(n / math.ceil(sum(size for _, size in rest) / 100)) for s, n in Counter(s for s, _ in rest).items()}
    windows = pack_windows(frame(spark, rows), capacity=100).collect()
    for w in windows:
        parts = list(zip(w["doc_ids"], w["starts"], w["lengths"], strict=True))
        assert sum(n for _, _, n in parts) == w["n_words"] <= 100
        assert _words(w["text"]) == [x for i, at, n in parts for x in texts[i][at:at + n]]
        named = Counter(source[i] for i, _, _ in parts if source[i] is not None)
        assert all(n <= most[s] for s, n in named.items())
        for i, at, n in parts:
            taken[i] += range(at, at + n)
    assert {i: sorted(x) for i, x in taken.items()} == {i: list(range(len(x))) for i, x in texts.items() if x}
    assert len({w["window_id"] for w in windows}) == len(windows)


def test_windows_are_well_filled_when_one_source_dominates(spark):
    docs = frame(spark, [(i, f"w{i} " * (5 + i % 30), None, "web" if i % 10 else "books", None, "r", i, None) for i in range(600)])
    sizes = [r["n_words"] for r in pack_windows(docs, capacity=100).collect()]
    assert sum(sizes) / len(sizes) > 80


def test_large_ids_stay_exact_beside_a_null_one(spark):
    ids = [(1 << 60) + 1, (1 << 60) + 3, None]
    docs = frame(spark, [(i, f"text {n} here", None, None, None, "r", n, None) for n, i in enumerate(ids)])
    assert Counter(i for r in pack_windows(docs).collect() for i in r["doc_ids"]) == Counter(ids)


def test_repeat_lengths():
    draw = np.random.default_rng(1)
    for _ in range(60):
        w = draw.integers(0, draw.integers(1, 6) + 1, draw.integers(0, 30))
        same = lambda i, j: next((k for k in range(len(w)) if max(i, j) + k >= len(w) or w[i + k] != w[j + k]), 0)
        assert repeat_lengths(w).tolist() == [max((same(i, j) for j in range(len(w)) if j != i), default=0) for i in range(len(w))]


def test_quality_measures(spark):
    rows = corpus()
    found = {r["doc_id"]: r for r in judge(frame(spark, rows)).collect()}
    assert len(found) == len(rows)
    for i, text, *_ in rows:
        text = text or ""
        words, r = _words(text), found[i]
        windows = defaultdict(list)
        for k in range(len(words) - 4):
            windows[tuple(words[k:k + 5])].append(k)
        repeated = {k + j for at in windows.values() if len(at) > 1 for k in at for j in range(5)}
        lines = [x for x in text.split("\n") if x.strip(" \t\v\f\r")]
        assert (r["n_words"], r["word_chars"], r["n_symbols"]) == (len(words), len(re.sub(r"[\x20\x09-\x0D]", "", text)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r["n_dup_lines"], r["n_repeat_words"]) == (len(lines) - len(set(lines)), len(repeated))
        assert r["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert {r["doc_id"] for r in good_documents(frame(spark, rows)).collect()} == {i for i, r in found.items() if r["kept"]}


def test_secrets(spark):
    # all credentials are made up for this test
    texts = [None, "", "é password = hunter22 and Token:'abc' API_KEY=\"zz9-zz9\"", "secret: token: abcdefgh", "AKIA" + "A1B2" * 4 + " AKIASHORT",
             "AKIA" + "Q" * 20 + "AKIA" + "Z" * 20, "0123456789abcdef" * 3 + "g" + "a" * 23, "passwd=" + "0a" * 20 + " password=", "nothing here"]
    rows = [(i, t, None, None, None, None, None, None) for i, t in enumerate(texts)]
    plain = {"assign": BASE[0].pattern, "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}
    for r in find_secrets(frame(spark, rows)).collect():
        expected = [(m.start(), place, m.end(), kind) for place, (kind, (group, least)) in enumerate({"assign": (2, 6), "access": (0, 20), "hex": (0, 24)}.items())
                    for m in re.finditer(plain[kind], texts[r["doc_id"]] or "") if len(m[group]) >= least]
        assert [tuple(x) for x in r["found"]] == sorted(expected)


def test_places_of_many_secrets_in_one_text(spark):
    # made-up credentials, more than are added up together
    text = "".join(f"é token={'x' * (n % 9)}{n} " for n in range(5000))
    found = find_secrets(frame(spark, [(1, text, None, None, None, None, None, None)])).first()["found"]
    expected = [(m.start(), m.end()) for m in re.finditer(BASE[0].pattern, text) if len(m[2]) >= 6]
    assert [(x["start"], x["end"]) for x in found] == expected and len(expected) > 2000


def test_trigram_queries():
    assert trigram_query("ab?cde") == [{frozenset({"abc", "bcd", "cde"}), frozenset({"acd", "cde"})}]
    assert trigram_query("[0-9a-f]{24,}") == [] == trigram_query("ab.cd")
    assert trigram_query("(?i)KEY.*(one|two)") == [{frozenset({"key"})}, {frozenset({"one"}), frozenset({"two"})}]


def test_scores(spark):
    rows = corpus(300)
    found = {r["doc_id"]: r for r in score_documents(frame(spark, rows)).collect()}
    held = {r[0]: zlib.crc32(str(r[0]).encode()) % 10 == 0 for r in rows}
    tokens = {r[0]: [*lowered(r[1]).split(), None] for r in rows}
    counts = Counter(t for i, x in tokens.items() if not held[i] for t in x)
    total, kinds = sum(counts.values()), len(counts)
    for i, x in tokens.items():
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (kinds + 1))) for t in x)
        r = found[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held[i], len(x), sum(counts[t] > 0 for t in x), total)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0


def test_model_predicts_held_out_order(spark):
    """In a made-up language where each word settles the next, word pairs must beat single words on held-out texts."""
    rows = [(i, " ".join(f"w{(i * 7 + k) % 50}" for k in range(60)), None, None, None, None, None, None) for i in range(200)]
    held = [r for r in score_documents(frame(spark, rows)).collect() if r["held_out"]]
    assert held and sum(r["score"] for r in held) > 0.3 * sum(r["base_score"] for r in held)


def test_model_uses_three_words_of_context(spark):
    """In this made-up language three words settle the next one, and two leave it open.  A text's score does not
    depend on the texts beside it."""
    rows = [(i, " ".join("aaababbb"[(i + k) % 8] for k in range(60)), None, None, None, None, None, None) for i in range(400)]
    held = [r for r in score_documents(frame(spark, rows)).collect() if r["held_out"]]
    assert held and sum(r["score"] for r in held) > -0.15 * sum(r["n_tokens"] for r in held)
    assert len({(r["doc_id"] % 8, round(r["score"], 9)) for r in held}) == len({r["doc_id"] % 8 for r in held}) < len(held)


def test_archives_round_trip(spark):
    big = "<p>é</p>" * 40
    pages = [(3, "http://a/", big), (1, "http://b/\r\nX: 1%0A", big), (2, None, "small"), (4, "http://c/", "small"), (5, "u", None), (6, "v", "x" * 300_000),
             (None, "w", "<i>" * 50), (9, "z", "HTTP\r\n\r\nWARC/1.1\r\n" * 9)]
    path = run_dir(spark, "warc_test")
    manifest = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path, file_bytes=300).collect()
    assert sum(r["records"] for r in manifest) == len(pages)
    found = {r["page_id"]: r for r in read_archives(spark, path).collect()}
    for i, url, html in pages:
        payload = (html or "").encode()
        assert (found[i]["url"], found[i]["payload_bytes"], found[i]["payload_digest"]) == (url, len(payload), hashlib.sha256(payload).hexdigest())
        assert (found[i]["record_type"], found[i]["refers_to"], found[i]["payload"]) == (("revisit", 1, None) if i == 3 else ("response", None, html or ""))


def test_archives_are_reproducible(spark):
    pages = spark.createDataFrame([(i, f"http://{i}/", f"<p>{i % 7}</p>" * 30) for i in range(100)], "page_id long, url string, html string")
    first, second = (sorted(map(tuple, write_archives(p, run_dir(spark, "warc_test")).collect())) for p in (pages, pages.repartition(7)))
    assert first == second


def _interpolated(texts, order, rounds):
    """Log10 probability of every text under a deleted interpolation of n-gram estimates, one token at a time."""
    fold = {i: zlib.crc32(str(i).encode()) % 10 for i in texts}
    tokens = {i: [*lowered(t).split(), None] for i, t in texts.items()}

    def counted(keep):
        grams = Counter()
        for i, own in tokens.items():
            if keep(fold[i]):
                padded = ["start", *own]
                grams.update(tuple(padded[max(0, at - n + 1):at + 1]) for at in range(len(padded)) for n in range(1, order + 1) if at - n + 1 >= 0)
                grams[()] += len(own)
        return grams

    types = len({w for i, own in tokens.items() if fold[i] for w in own})

    def estimates(own, grams):
        padded = ["start", *own]
        for at in range(1, len(padded)):
            found = [1 / (types + 1)]
            for n in range(1, order + 1):
                context = tuple(padded[max(0, at - n + 1):at])
                times = grams[context]
                found.append(grams[(*context, padded[at])] / times if times else found[-1] if n > 1 else 0)
            yield int(math.log2(grams[tuple(padded[max(0, at - order + 1):at])] + 1)), found

    weights = np.full((64, order + 1), 1 / (order + 1))
    rest = counted(lambda f: f > 1)
    tuning = [e for i, own in tokens.items() if fold[i] == 1 for e in estimates(own, rest)]
    for _ in range(rounds):
        shares = np.ones_like(weights)
        for kind, found in tuning:
            shares[kind] += weights[kind] * found / (weights[kind] @ found)
        weights = shares / shares.sum(axis=1, keepdims=True)
    grams = counted(lambda f: f > 0)
    return {i: sum(math.log10(weights[kind] @ found) for kind, found in estimates(own, grams)) for i, own in tokens.items()}


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_equal_interpolation_token_by_token(spark, order):
    rows = corpus(150)
    expected = _interpolated({r[0]: r[1] for r in rows}, order, 4)
    found = {r["doc_id"]: r["score"] for r in score_documents(frame(spark, rows), order=order, rounds=4).collect()}
    assert found == pytest.approx(expected, rel=1e-4)


@pytest.mark.parametrize("step", [mixed_documents, into_shards, pack_windows, judge, find_secrets, score_documents])
def test_empty_table(spark, step):
    assert step(frame(spark, [])).count() == 0


def test_no_pages(spark):
    path = run_dir(spark, "warc_test")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_archives(spark, path).count() == 0
