"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import materialize


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: id, component_id.

    ``links`` has long columns a and b; direction, repeats and self-links do
    not matter.  Alternates two steps until nothing changes: link every
    greater neighbour of a node to the node's least neighbour, then every
    lesser one.  Both only take minima, which combine before the shuffle, and
    keep at most one link per link, so nothing is gathered in one task and
    long chains shrink in about log(n) rounds.
    """
    a, b = F.greatest("a", "b"), F.least("a", "b")
    edges = materialize(links.where("a <> b").select(a.alias("a"), b.alias("b")).distinct(), "component_links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        joined = large.join(lowest, "a")
        small = joined.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(lowest.select("a", F.col("least").alias("b")))
        edges = materialize(small.distinct(), "component_links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())
        state = now
