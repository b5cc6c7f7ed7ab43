"""Find credentials in documents through a trigram index.

From each rule's regular expression follows a Boolean query: which three-letter
sequences a text must hold to match.  An inverted index lists the documents of
every such trigram, the query intersects the lists, and only the documents left
are searched with the expression itself.  A rule that no trigram follows from is
tried on every document.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from re import _parser as regex_tree
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.text import with_row
from marketlens.session import materialize


class Rule(NamedTuple):
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: The kinds every report counts.
BASE = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Further kinds whose form alone gives them away.
RULES = BASE + (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("hosting_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)
#: Matches whose places are added up together; each costs a copy of the block's earlier ones, not of the text's.
BLOCK = 128
#: Spelled-out alternatives of one stretch of a pattern; more count as unknown.
ALTERNATIVES = 64

Query = list[set[frozenset[str]]]


def _spellings(node: tuple) -> set[str] | None:
    """All strings that a part of a pattern can match, or None if they are many."""
    kind, value = str(node[0]), node[1]
    if kind == "LITERAL":
        return {chr(value).lower()}
    if kind == "IN" and all(str(k) == "LITERAL" for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind in ("SUBPATTERN", "BRANCH", "MAX_REPEAT"):
        if kind == "MAX_REPEAT" and value[1] > 1:
            return None
        options = value[1] if kind == "BRANCH" else [value[-1]]
        found = set() if kind != "MAX_REPEAT" or value[0] else {""}
        for option in options:
            parts = [_spellings(x) for x in option]
            if None in parts:
                return None
            found |= {"".join(x) for x in product(*parts)}
        return found if len(found) <= ALTERNATIVES else None
    return None


def trigram_query(pattern: str) -> Query:
    """Trigrams that every match holds, lower-cased: all clauses must hold, a
    clause holds if all trigrams of one of its sets occur."""
    query, stretch = [], {""}
    for node in [*regex_tree.parse(pattern), None]:
        spelled = _spellings(node) if node else None
        if spelled is not None and len(stretch) * len(spelled) <= ALTERNATIVES:
            stretch = {a + b for a in stretch for b in spelled}
            continue
        sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in stretch}
        if frozenset() not in sets:
            query.append({s for s in sets if not any(other < s for other in sets)})
        stretch = spelled or {""}
        if node is None and spelled is None:
            break
    return query


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index of the given trigrams: trigram, doc_id."""
    lower = docs.select("doc_id", F.lower("text").alias("lower"))
    held = F.array_compact(F.array(*[F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lower.select("doc_id", F.explode(held).alias("trigram"))


def candidates(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Documents that can match each rule: doc_id, kinds."""
    def holds(query: Query) -> Column:
        every = [reduce(Column.__or__, [reduce(Column.__and__, [F.array_contains("trigrams", t) for t in sorted(s)]) for s in clause]) for clause in query]
        return reduce(Column.__and__, every)

    lists = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("trigrams"))
    kinds = F.array_compact(F.array(*[F.when(holds(q), F.lit(kind)) for kind, q in queries.items()]))
    return lists.select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def spans(text: Column, rule: Rule) -> Column:
    """Where a rule matches, from left to right without overlap: an array of start and end, in characters."""
    pattern = F.lit(rule.pattern)
    whole, part = F.regexp_extract_all(text, pattern, F.lit(0)), F.regexp_extract_all(text, pattern, F.lit(rule.group))
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), whole.alias("whole"), part.alias("part"))
    no_spans = F.expr("cast(array() AS array<struct<start: int, end: int>>)")

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["whole"]), F.lit(0))
        here = F.array(F.struct(start.alias("start"), end.alias("end")))
        found = F.when(F.length(x["part"]) >= rule.least, F.concat(done["found"], here)).otherwise(done["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    def block(done: Column, xs: Column) -> Column:
        within = F.aggregate(xs, F.struct(done["at"].alias("at"), no_spans.alias("found")), step)
        # an array of one, so that ``within`` is worked out once for both fields
        return F.transform(F.array(within), lambda w: F.struct(w["at"].alias("at"), F.concat(done["found"], F.array(w["found"])).alias("found")))[0]

    def blocks(parts: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(parts), F.lit(BLOCK)), lambda i: F.slice(parts, i, BLOCK))

    none = F.struct(F.lit(0).alias("at"), F.array(no_spans).alias("found"))
    return F.transform(F.array(parts), lambda p: F.aggregate(blocks(p), none, block, lambda done: F.flatten(done["found"])))[0]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every row with the secrets in it: row (the input's columns), doc_id, found.

    ``found`` lists kind, start and end (in characters, end exclusive) by start,
    then in the order of ``rules``.  Null counts as empty.  Rows that share a
    doc_id are searched for whatever one of them can hold, each by itself.
    """
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    trigrams = sorted({t for q in queries.values() for clause in q for s in clause for t in s})
    possible = candidates(materialize(postings(docs, trigrams), "trigram_postings"), queries).withColumnRenamed("doc_id", "of_id")
    rows = with_row(docs, doc_id=docs["doc_id"], text=docs["text"]).join(possible, F.col("doc_id").eqNullSafe(F.col("of_id")), "left")
    none = F.expr("cast(array() AS array<struct<start: int, place: int, end: int, kind: string>>)")

    def found(i: int, rule: Rule) -> Column:
        at = F.transform(spans(F.col("text"), rule), lambda s: F.struct(s["start"].alias("start"), F.lit(i).alias("place"), s["end"].alias("end"), F.lit(rule.kind).alias("kind")))
        test = F.col("text").rlike(rule.pattern)
        return F.when(F.array_contains("kinds", rule.kind) & test if rule.kind in queries else test, at).otherwise(none)

    every = F.array_sort(F.concat(*[found(i, r) for i, r in enumerate(rules)]))
    return rows.select("row", "doc_id", every.alias("found"))


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: secrets of each basic kind, a digest of where they are, and all spans found."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    kinds = [r.kind for r in BASE]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(listed(of(*kinds)), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
