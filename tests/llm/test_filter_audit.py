"""The filter audit against applying every order of the filters to the documents one by one."""

from collections import Counter, defaultdict
from itertools import permutations

from odd_rows import corpus, frame
from pyspark.sql import functions as F

from marketlens.llm.filter_audit import audit, failed_filters, outcomes, wide_counters

#: Made-up texts that stand on either side of each limit.
EDGES = [" ".join(f"w{i}" for i in range(n)) for n in (99, 100, 101)] + [" ".join(f"w{i % k}" for i in range(100)) for k in (79, 80)] + \
    ["A" + "b" * 9, "AA" + "b" * 9, "50% off", "a&b", "a^b", "ÀÉ" * 9]


def _failed(text):
    words = text.encode().split()
    yield "A", len(words) < 100
    yield "B", 100 * len(set(words)) < 80 * len(words)
    yield "C", 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text)
    yield "D", any(c in "#$%&*|" for c in text)


def test_equals_filtering_in_every_order(spark):
    rows = [*corpus(), *((100 + i, t, "en" if i % 2 else "de", None, None, "r", i, None) for i, t in enumerate(EDGES + EDGES[:4])), *corpus()[3:5]]
    labels = {i: (i % 3 == 0, i % 5 == 0) for i in range(0, 110, 2)}
    smallest = {}
    for doc_id, text, *_ in rows:
        smallest[text or ""] = min(doc_id, smallest.get(text or "", doc_id))
    docs = [(r[2] or "", {k for k, bad in _failed(r[1] or "") if bad} | ({"E"} if r[0] > smallest[r[1] or ""] else set()), *labels.get(r[0], (False, False))) for r in rows]
    expected = {}
    shapley = defaultdict(Counter)
    for order in map("".join, permutations("ABCDE")):
        for part in {d[0] for d in docs}:
            left = [d for d in docs if d[0] == part]
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                fails = [d for d in docs if d[0] == part and name in d[1]]
                shapley[part][name] += len(gone)
                expected[part, order, step] = (len(left), len(gone), len(fails) - len(gone), sum(d[1] == {name} for d in fails), sum(d[2] for d in gone), sum(d[3] for d in gone))
    masked = failed_filters(frame(spark, rows).select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("part")))
    labelled = spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, good boolean, toxic boolean")
    found = audit(masked.join(labelled, "doc_id", "left")).collect()
    assert len(found) == 600 * len({d[0] for d in docs})
    for r in found:
        assert tuple(r)[3:-1] == expected[r.part, r.filter_order, r.step]
        assert r.shapley == shapley[r.part][r.filter_order[r.step - 1]]


def test_counters_do_not_run_into_each_other():
    large = (1 << 62) - 1
    removed = outcomes([0b11, 0b10], [large, large], 2)
    assert removed.tolist() == [[large, large], [2 * large, 0]]
    assert len(wide_counters(5)[0]) == 120


def test_no_documents(spark):
    docs = frame(spark, []).withColumn("part", F.lit(""))
    assert audit(failed_filters(docs).withColumns({"good": F.lit(True), "toxic": F.lit(None).cast("boolean")})).count() == 0
