"""Totals over all subtrees of a tree, by parallel tree contraction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleswright.llm.storage import stored


def _before(a: str, b: str) -> Column:
    """Whether ``a`` leaves a chain before its neighbour ``b``, if there is one.

    Depths that fewer powers of two divide go first, so that every second node
    of a chain can leave at once.
    """
    order = lambda depth: F.struct(F.expr(f"bit_count(({depth} & -{depth}) - 1)"), F.col(depth))
    return F.coalesce(order(a) < order(b), F.lit(True))


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """Sum ``values`` over the subtree of every node, the node included.

    ``nodes`` has ``node`` (unique), ``parent`` (null for a root) and ``depth``
    (a parent's is smaller). Returns ``node`` and the totals.

    Each round rakes all leaves, whose values go to their parents, and then
    compresses chains: a node with one child left hands its own values to its
    parent, which takes over the child. That takes about as many rounds as the
    logarithm of the number of nodes, however deep the tree. The compressed
    nodes are then expanded again, last first: each one's total is what it had
    when it left plus its child's total. Sums are combined before they are
    shuffled, and only unique nodes are joined, so a node may have any number
    of children.
    """
    sums = lambda when=F.lit(True): [F.sum(F.when(when, F.col(v)).otherwise(0)).alias(f"_{v}") for v in values]
    with_gains = [(F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values]
    active = stored(nodes.select("node", "parent", "depth", *values), "tree")
    finished, compressed = [], []
    while not active.isEmpty():
        parents = active.groupBy(F.col("parent").alias("node")).agg(F.lit(False).alias("_leaf")).where("node is not null")
        marked = stored(active.join(parents, "node", "left").withColumn("leaf", F.coalesce("_leaf", F.lit(True))).drop("_leaf"), "tree")
        finished.append(marked.where("leaf").select("node", *values))
        left = F.when(~F.col("leaf"), F.col("node"))
        gains = marked.groupBy(F.col("parent").alias("node")).agg(F.count(left).alias("children"), F.min(left).alias("child"), *sums(F.col("leaf")))
        raked = stored(marked.where("not leaf").join(gains, "node").select("node", "parent", "depth", "children", "child", *with_gains), "tree")

        chain = raked.where("children = 1 and parent is not null")
        above = chain.select(F.col("child").alias("node"), F.col("depth").alias("above"))
        below = chain.select(F.col("node").alias("child"), F.col("depth").alias("below"))
        leaving = chain.join(above, "node", "left").join(below, "child", "left").where(_before("depth", "above") & _before("depth", "below"))
        leaving = stored(leaving.select("node", "parent", "child", *values), "tree")
        compressed.append(leaving)

        moved = leaving.select(F.col("child").alias("node"), F.col("parent").alias("_parent"))
        gains = leaving.groupBy(F.col("parent").alias("node")).agg(*sums())
        rest = raked.join(leaving, "node", "left_anti").join(moved, "node", "left").join(gains, "node", "left")
        active = stored(rest.select("node", F.coalesce("_parent", "parent").alias("parent"), "depth", *with_gains), "tree")

    totals = reduce(DataFrame.unionByName, finished) if finished else active.select("node", *values)
    for leaving in reversed(compressed):
        of_child = totals.select(F.col("node").alias("child"), *[F.col(v).alias(f"_{v}") for v in values])
        totals = totals.unionByName(stored(leaving.join(of_child, "child").select("node", *with_gains), "tree"))
    return totals
