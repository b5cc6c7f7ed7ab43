"""Mix sources to target weights.

Each source's words form one long stream, cut into blocks of fixed length.
Every source fills as many slots of the mixture as its target needs.  How many
of them fall into each output shard is drawn from a multinomial; a slot's
ordinal then goes through a pseudorandom permutation of the source's block
indices, and blocks are joined to slots by index.  A source whose target
exceeds its size goes through whole passes first, each with a permutation of
its own, so repeats of a document lie a pass apart.

Everything is DataFrame expressions.  No step gathers a source in one task:
stream offsets are running sums in hashed chunks of a source on top of chunk
totals, and slots and blocks are keyed by block index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketlens.llm.text import WORD, word_count
from marketlens.session import materialize

#: Rounds of the index permutation.
ROUNDS = 16
#: Chunks that a source's documents are hashed into for their stream offsets.
CHUNKS = 1024
#: Slots that one task draws and places, about.
TASK_SLOTS = 250_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   ceiling: float = 2.0) -> DataFrame:
    """Words each source should give: source, source_no, source_size, target.

    Sources in code-point order (null last) take the weights in turn and share
    ``share`` times all words.  No target exceeds ``ceiling`` times its source's
    size; what that cuts off is shared out again by weight.  With sources
    ordered by how soon they fill up, the level that the others reach is the
    highest of the levels that follow from filling the first k.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("source_no") % len(weights) + 1)
    ranked = (by_source.withColumn("source_no", number).withColumn("weight", weight)
              .withColumn("most", F.col("source_size") * ceiling))
    everything = W.partitionBy()
    before = W.orderBy(F.col("most") / F.col("weight"), "source_no").rowsBetween(W.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (ranked.withColumn("level", left / open_weight)
            .withColumn("target", F.least("most", F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_no", "source_size", "target"))


def permuted(index: Column, n: Column, *key: Column) -> Column:
    """``index`` under a pseudorandom permutation of 0 to n - 1 given by ``key``.

    Each round pairs x with (k - x) mod n for a k of its own and swaps the pair
    or not by a hash that both partners share, so every round is one-to-one.
    """
    def step(x: Column, i: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*key, i), n) + n - x, n)
        return F.when(F.xxhash64(*key, i, F.greatest(x, partner)) % 2 == 0, x).otherwise(partner)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index.cast("long"), step)


def sized_documents(docs: DataFrame) -> DataFrame:
    """doc_id, copy, source and size (words) of every row, written once.
    ``copy`` numbers rows that repeat a doc_id."""
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return materialize(sizes.withColumn("copy", _copy_number()), "mix_sizes")


def _copy_number(*ties: str) -> Column:
    return F.row_number().over(W.partitionBy("doc_id").orderBy("source", "size", *ties))


def _slots(targets: DataFrame, block_words: int, shard_slots: int, seed: int) -> DataFrame:
    """The mixture's slots: shard, source_no, pass, block and the words it takes
    of that block (all but a source's last slot take it whole)."""
    size, b = F.col("source_size"), F.lit(block_words)
    plan = (targets.where("source_size > 0")
            .withColumn("words", F.round("target").cast("long"))
            .withColumn("passes", F.expr("words div source_size"))
            .withColumn("rest", F.col("words") - F.col("passes") * size)
            .withColumn("full", F.expr(f"source_size div {block_words}"))
            .withColumn("blocks", F.ceil(size / b))
            .withColumn("slots", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / b))
            .withColumn("shards", F.ceil(F.sum("slots").over(W.partitionBy()) / shard_slots))
            .where("slots > 0"))
    run = 10_000
    # a short row grows into many slots, so their number sets the tasks and not the bytes shuffled
    tasks = 1 + int((targets.agg(F.sum("target")).first()[0] or 0) // (block_words * TASK_SLOTS))
    # rows carry their source's plan: joined afterwards, all slots would look small enough to broadcast
    of_source = ["source_no", "passes", "rest", "full", "blocks"]
    trials = (plan.select(*of_source, "slots", "shards", F.explode(F.expr(f"sequence(0, (slots - 1) div {run})")).alias("run"))
              .repartition(tasks, "source_no", "run")
              .select(*of_source, "shards", F.explode(F.expr(f"sequence(run * {run}, least(slots, (run + 1) * {run}) - 1)")).alias("trial")))
    draws = (trials.groupBy(*of_source, F.pmod(F.xxhash64(F.lit(seed), "source_no", "trial"), "shards").alias("shard"))
             .agg(F.count("*").alias("n")))
    start = F.sum("n").over(W.partitionBy("source_no").orderBy("shard")) - F.col("n")
    slots = (draws.withColumn("start", start).repartition(tasks, "source_no", "shard")
             .select(*of_source, "shard", F.explode(F.expr("sequence(start, start + n - 1)")).alias("slot"))
             .withColumn("pass", F.expr("slot div blocks")).withColumn("i", F.col("slot") % F.col("blocks")))
    block = F.when(F.col("i") < F.col("full"), permuted(F.col("i"), F.col("full"), F.lit(seed), F.col("source_no"), F.col("pass")))
    return slots.select("source_no", "shard", "slot", "pass", F.coalesce(block, F.col("full")).alias("block"),
                        F.when(F.col("pass") < F.col("passes"), b).otherwise(F.least(b, F.col("rest") - F.col("i") * b)).alias("takes"))


def mix_layout(sized: DataFrame, targets: DataFrame, block_words: int = 256, shard_slots: int = 4096,
               seed: int = 11) -> DataFrame:
    """The mixture: which words of which document stand in which slot of which shard.

    One row per slot and document in it: shard, source_no, slot, pass, doc_id,
    copy, size, at (first word, from 0) and n (words).
    """
    numbered = (sized.where("size > 0").join(targets.select("source", "source_no"), sized["source"].eqNullSafe(targets["source"]))
                .select("doc_id", "copy", "size", "source_no", F.pmod(F.xxhash64("doc_id", "copy"), F.lit(CHUNKS)).alias("chunk")))
    totals = numbered.groupBy("source_no", "chunk").agg(F.sum("size").alias("words"))
    starts = totals.select("source_no", "chunk", (F.sum("words").over(W.partitionBy("source_no").orderBy("chunk")) - F.col("words")).alias("start"))
    inside = W.partitionBy("source_no", "chunk").orderBy("doc_id", "copy")
    placed = (numbered.withColumn("inside", F.sum("size").over(inside) - F.col("size")).join(starts, ["source_no", "chunk"])
              .withColumn("offset", F.col("start") + F.col("inside")))
    first, last = f"offset div {block_words}", f"(offset + size - 1) div {block_words}"
    pieces = (placed.select("source_no", "doc_id", "copy", "size", "offset", F.explode(F.expr(f"sequence({first}, {last})")).alias("block"))
              .withColumn("from", F.greatest(F.col("offset"), F.col("block") * block_words))
              .withColumn("to", F.least(F.col("offset") + F.col("size"), (F.col("block") + 1) * block_words)))
    start_of_block = F.col("block") * block_words
    # both sides grow with the corpus, though the few rows that slots come from suggest a broadcast
    return (pieces.join(_slots(targets, block_words, shard_slots, seed).hint("merge"), ["source_no", "block"])
            .withColumn("n", F.least(F.col("to"), start_of_block + F.col("takes")) - F.col("from")).where("n > 0")
            .select("shard", "source_no", "slot", "pass", "doc_id", "copy", "size", (F.col("from") - F.col("offset")).alias("at"), "n"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mixture as documents, with the columns of ``docs``.

    A document comes once for every pass that takes words of it.  Its text is
    whole when the pass takes all of it, else the words taken, in order, with
    the white space that follows each; n_chars is that of the new text.
    Documents without words give nothing.  Rows that repeat a doc_id count as
    documents of their own; a null source is a source.
    """
    sized = sized_documents(docs)
    taken = (mix_layout(sized, materialize(source_targets(sized), "mix_targets")).groupBy("doc_id", "copy", "pass")
             .agg(F.sum("n").alias("taken"), F.sort_array(F.collect_list(F.struct("at", "n"))).alias("pieces"))
             .withColumnRenamed("doc_id", "taken_id").withColumnRenamed("copy", "taken_copy"))
    rows = (docs.select(F.struct("*").alias("row"), "doc_id", "source", "text", word_count(F.col("text")).alias("size"))
            .withColumn("copy", _copy_number("text")))
    both = rows.join(taken, F.col("doc_id").eqNullSafe(F.col("taken_id")) & (F.col("copy") == F.col("taken_copy")))
    words = F.regexp_extract_all("text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    cut = F.array_join(F.flatten(F.transform("pieces", lambda p: F.slice(words, (p["at"] + 1).cast("int"), p["n"].cast("int")))), "")
    text = F.when(F.col("taken") == F.col("size"), F.col("text")).otherwise(cut)
    mixed = both.select("row", text.alias("new_text"))
    changed = {"text": F.col("new_text"), "n_chars": F.length("new_text").cast("long")}
    return mixed.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def words_taken(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mixture takes of it."""
    sized = sized_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    targets = materialize(source_targets(sized), "mix_targets")
    taken = mix_layout(sized, targets).groupBy("doc_id", "copy").agg(F.sum("n").alias("taken"))
    sized = sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    return (sized.join(taken, sized["doc_id"].eqNullSafe(taken["doc_id"]) & (sized["copy"] == taken["copy"]), "left")
            .select(sized["doc_id"], "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))
