"""The tree of all beginnings that conversations share."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleswright.llm.storage import stored
from saleswright.llm.tree_totals import subtree_totals

#: Characters of a role and a text that order the rows of one turn.
_ORDER_ROLE, _ORDER_TEXT = 16, 64
#: Conversation ids are joined to text in runs of this many possible ids.
_RUN_BITS = 12


def _carried(rows: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """Add running sums per conversation over rows sorted across partitions.

    ``rows`` has ``conv_id``, ``part`` and ``row``. A conversation may span
    many partitions: each is summed on its own and starts with the sums of the
    earlier ones. At most one conversation continues into a partition, so that
    there are no more such sums than partitions.
    """
    within = Window.partitionBy("conv_id", "part").orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("conv_id", "part").agg(*[F.sum(c).alias(name) for name, c in sums.items()])
    before = totals.select("conv_id", "part", *[F.sum(name).over(earlier).alias(f"_{name}") for name in sums])
    before = F.broadcast(before.where(" and ".join(f"_{name} is not null" for name in sums)))
    running = rows.withColumns({name: F.sum(c).over(within) for name, c in sums.items()}).join(before, ["conv_id", "part"], "left")
    return running.withColumns({name: F.col(name) + F.coalesce(f"_{name}", F.lit(0)) for name in sums}).drop(*[f"_{name}" for name in sums])


def _numbered(conversations: DataFrame, *carried: Column) -> DataFrame:
    """``conv_id``, ``position`` from 1 and ``carried``, with the ``part`` and ``row`` they are stored in.

    Every row differs in the last sort key, so that a conversation, a turn or
    even repeated rows spread over partitions.
    """
    filled = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    keys = {
        "conv_id": F.col("conv_id"),
        "_turn": F.col("turn"),
        "_role": F.substring("role", 1, _ORDER_ROLE),
        "_text": F.substring("text", 1, _ORDER_TEXT),
        "_hash": F.xxhash64("role", "text"),
        "_tie": F.monotonically_increasing_id(),
    }
    keyed = conversations.select("conv_id", "turn", *filled).withColumns(keys)
    ordered = keyed.repartitionByRange(*keys).sortWithinPartitions(*keys).select("conv_id", *carried)
    ordered = stored(ordered.withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}), "turns")
    return _carried(ordered, {"position": F.lit(1)})


def turns_in_order(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``position``, ``role`` and ``text`` of every turn.

    Turns are counted from 1 in the order of ``turn``, null first; equal ones
    are ordered by role and text (their first characters, then a hash). Null
    roles and texts become empty. One conversation may hold any share of the
    rows.
    """
    return _numbered(conversations, F.col("role"), F.col("text")).select("conv_id", "position", "role", "text")


def _prefixes(conversations: DataFrame) -> DataFrame:
    """Per turn, its characters and keys of the conversation with and without it.

    A key comes from the sums of two 64-bit hashes over all turns and places.
    """
    said = [F.xxhash64(F.lit(seed), "role", "text").alias(f"said{seed}") for seed in (1, 2)]
    turns = _numbered(conversations, F.char_length("text").cast("long").alias("chars"), *said)
    one, two = (F.xxhash64("position", f"said{seed}").cast("decimal(20,0)") for seed in (1, 2))
    depth = F.col("position").cast("long")
    key = lambda a, b, at: F.struct(F.xxhash64(a, b, at).alias("x"), F.xxhash64(at, b, a).alias("y"))
    summed = _carried(turns, {"a": one, "b": two})
    return summed.select(
        "conv_id",
        depth.alias("depth"),
        "chars",
        key(F.col("a").cast("decimal(38,0)"), F.col("b").cast("decimal(38,0)"), depth).alias("key"),
        key((F.col("a") - one).cast("decimal(38,0)"), (F.col("b") - two).cast("decimal(38,0)"), depth - 1).alias("parent_key"),
    )


def _ends(last: DataFrame) -> DataFrame:
    """Per ``key``, a SHA-256 of the ascending conversation ids that end there.

    Ids are joined to text in short runs first; a task then hashes the runs of
    a key one after another, so that no list of ids is held whole.
    """
    runs = last.groupBy("key", F.shiftright("conv_id", _RUN_BITS).alias("run")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches):
        current, sha = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
                if key == current:
                    sha.update(b"," + ids.encode())
                    continue
                if sha is not None:
                    done.append((current, sha.hexdigest()))
                current, sha = key, hashlib.sha256(ids.encode())
            yield rows(done)
        if sha is not None:
            yield rows([(current, sha.hexdigest())])

    def rows(found):
        keys = pa.array([k for k, _ in found], pa.struct([("x", pa.int64()), ("y", pa.int64())]))
        return pa.RecordBatch.from_arrays([keys, pa.array([h for _, h in found], pa.string())], names=["key", "ends_sha256"])

    return runs.repartition("key").sortWithinPartitions("key", "run").mapInArrow(digest, "key struct<x:long,y:long>, ends_sha256 string")


def prefix_tree(conversations: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row for every different beginning of ``conversations``.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``, ordered
    as in :func:`turns_in_order`; ``conv_ids`` may name more of them, without
    turns. The node of ``depth`` d is a sequence of d turns, and its members
    are the conversations that start with it; the root has depth 0. Without
    conversations there are no nodes.

    Returns ``conv_id`` (the smallest member, which with the depth identifies
    the node), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``
    (members), ``n_children``, ``n_leaves`` (nodes without children in the
    subtree), ``saved_tokens`` (characters that the subtree's last turns repeat:
    members but one, times code points) and ``ends_sha256`` (of the ids of the
    conversations that end here, ascending and joined by commas).
    """
    prefixes = stored(_prefixes(conversations), "prefixes")
    ids = prefixes.select("conv_id").distinct()
    ids = ids if conv_ids is None else ids.union(conv_ids.select("conv_id")).distinct()
    no_turns = F.struct(F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"))
    above_first = F.when(F.col("depth") > 1, F.col("parent_key")).otherwise(no_turns).alias("parent_key")

    of_turns = prefixes.groupBy("key", "depth", above_first).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("chars").alias("chars"))
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.withColumns({"key": no_turns, "depth": F.lit(0).cast("long"), "parent_key": F.lit(None).cast("struct<x:long,y:long>"), "chars": F.lit(0).cast("long")})
    nodes = stored(of_turns.unionByName(root), "nodes")

    children = nodes.where("depth > 0").groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    last = prefixes.groupBy("conv_id").agg(F.max_by("key", "depth").alias("key"))
    last = ids.join(last, "conv_id", "left").select("conv_id", F.coalesce("key", no_turns).alias("key"))
    nodes = nodes.join(children, "key", "left").join(_ends(last), "key", "left").join(parents, "parent_key", "left")
    nodes = stored(nodes.withColumn("n_children", F.coalesce("n_children", F.lit(0))), "nodes")

    leaf, saved = (F.col("n_children") == 0).cast("long"), (F.col("n_convs") - 1) * F.col("chars")
    tree = nodes.select(F.col("key").alias("node"), F.col("parent_key").alias("parent"), "depth", leaf.alias("n_leaves"), saved.alias("saved_tokens"))
    totals = subtree_totals(tree, ["n_leaves", "saved_tokens"]).withColumnRenamed("node", "key")
    ends = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return nodes.join(totals, "key").select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", ends)
