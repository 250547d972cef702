"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleswright.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """Give each node in ``links`` (``a``, ``b``) the ``root`` of its component.

    In every round each node joins the neighbour that a new random order puts
    first, and links between joined nodes are renamed, until none is left.
    That takes about as many rounds as the logarithm of the longest chain.
    """
    edges = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    roots = stored(edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node")), "roots")
    turn = 0
    while not edges.isEmpty():
        turn += 1
        order = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("rank"), c.alias("node"))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        best = both.groupBy("a").agg(F.min(order(F.col("b"))).alias("best"))
        joins = stored(best.select(F.col("a").alias("root"), F.least(F.col("best"), order(F.col("a")))["node"].alias("next")), "joins")
        to = lambda c: joins.select(F.col("root").alias(c), F.col("next").alias(f"{c}_next"))
        renamed = edges.join(to("a"), "a").join(to("b"), "b").select(F.col("a_next").alias("a"), F.col("b_next").alias("b"))
        edges = stored(renamed.where("a <> b").distinct(), "links")
        roots = stored(roots.join(joins, "root", "left").select("node", F.coalesce("next", "root").alias("root")), "roots")
    return roots
