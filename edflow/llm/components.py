"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edflow.llm.frames import stored


def _with_least(links: DataFrame) -> DataFrame:
    """Each link (a, b) with ``least``, the smaller of a and a's least neighbour."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a").withColumn("least", F.least("a", "least"))


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (long columns a, b): (node, component), the component being its least node.

    Alternates two steps until nothing changes: neighbours above a node, then those below it, are linked to the least
    neighbour.  The number of turns grows with the logarithm of the number of nodes; every turn is written to the
    shared checkpoint folder.  A node with very many links is pre-aggregated before its minimum is joined back.
    """
    now = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    before = None
    while True:
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _with_least(large)
        pulled = small.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a > b")
        now = stored(pulled.distinct(), "links")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
