"""Connected components of a graph given as links between numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringwatch.llm.storage import discard, saved


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node with a link.

    ``links`` has columns ``a`` and ``b``.  In each round every node passes
    its smallest neighbour on to its other ones, which shortens all paths;
    the work of a round is in proportion to the links, however many one node
    has.  Rounds grow with the logarithm of the longest path.
    """
    linked = saved(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
                   .distinct(), "links")
    state = None
    while True:
        both = linked.union(linked.select(F.col("component"), F.col("node")))
        least = both.groupBy("node").agg(F.least(F.min("component"), F.col("node")).alias("least"))
        upward = both.join(least, "node").where("component > node") \
            .select(F.col("component").alias("node"), F.col("least").alias("component"))
        least = upward.groupBy("node").agg(F.min("component").alias("least"))
        ends = F.explode(F.array("node", "component")).alias("node")
        used, linked = linked, saved(upward.join(least, "node").select(ends, "least").where("node <> least")
                                     .distinct().toDF("node", "component"), "links")
        discard(used)
        before, state = state, linked.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "component") % (1 << 40))).first()
        if state == before:
            return linked
