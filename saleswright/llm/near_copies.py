"""Groups of nearly equal texts, found with SetSketch registers."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleswright.llm.components import components
from saleswright.llm.kept_rows import kept_rows, with_text_hash
from saleswright.llm.storage import stored
from saleswright.llm.words import shingles, slices, word_hashes

#: Registers of a sketch: bands of four. Two sets with similarity 0.85 agree
#: in no band once in about two million pairs.
BANDS, BAND_REGISTERS = 20, 4
REGISTERS = BANDS * BAND_REGISTERS
#: Bases of the exponential scale and rate, and largest value, of a register.
SCALE, RATE, TOP = 1.001, 20.0, 65534
#: Pairs are compared exactly unless the sketches put them this far below the
#: threshold (five standard errors).
MARGIN = 0.2
BLOCK = 512

_FACTORS = np.random.default_rng(11).integers(0, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SKETCHES = "doc_id long, text_hash long, n_shingles long, digest binary, registers binary"
_LINKS = "a long, b long"


def registers(items: np.ndarray) -> np.ndarray:
    """The SetSketch of a set of 64-bit hashes.

    Register ``i`` holds the smallest of exponential values drawn per item,
    on an exponential scale and truncated. The sketch of a union is the
    larger register of either set.
    """
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(items), 2048):
        drawn = items[start : start + 2048, None] * _FACTORS
        np.minimum(least, drawn.min(axis=0), out=least)
    value = -np.log1p(-(least.astype(float) + 0.5) / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(value) / np.log(SCALE)), 0, TOP).astype(np.uint16)


def likely_similarity(left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of every left with every right sketch.

    Uses how many registers are larger, smaller and equal, and the known set
    sizes; the best of evenly spaced similarities is returned.
    """
    more = np.stack([(row > right).sum(axis=1) for row in left]).astype(np.float32)
    less = np.stack([(row < right).sum(axis=1) for row in left]).astype(np.float32)
    share = (left_sizes[:, None] / (left_sizes[:, None] + right_sizes[None, :])).astype(np.float32)
    found, best = np.zeros_like(share), np.full_like(share, -np.inf)
    differs = lambda x: -np.log1p(-np.clip(x, 1e-6, 1) * (SCALE - 1) / SCALE) / np.log(SCALE)
    for similarity in np.arange(0, 1.01, 0.05, dtype=np.float32):
        up, down = differs(share - (1 - share) * similarity), differs(1 - share - share * similarity)
        fit = more * np.log(up) + less * np.log(down) + (REGISTERS - more - less) * np.log(np.clip(1 - up - down, 1e-6, 1))
        found, best = np.where(fit > best, similarity, found), np.maximum(fit, best)
    return found


def _sketch(words: int):
    def sketch(batches):
        for batch in batches:
            for part in slices(batch):
                hashes, bounds = word_hashes(part.column("text"))
                sets = [shingles(hashes[a:b], words) for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        part.column("text_hash"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([hashlib.md5(s.tobytes()).digest() for s in sets], pa.binary()),
                        pa.array([registers(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                    ],
                    names=["doc_id", "text_hash", "n_shingles", "digest", "registers"],
                )

    return sketch


def _full_sets(words: int):
    def collect(batches):
        for batch in batches:
            for part in slices(batch):
                hashes, bounds = word_hashes(part.column("text"))
                sets = [shingles(hashes[a:b], words).tobytes() for a, b in zip(bounds, bounds[1:])]
                digests = [hashlib.md5(s).digest() for s in sets]
                yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array(sets, pa.binary())], names=["digest", "items"])

    return collect


def _shared(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every left with every right set."""
    counts = np.zeros((len(left), len(right)), np.float32)
    flat = [np.concatenate(sets) for sets in (left, right)]
    owner = [np.repeat(np.arange(len(sets)), [len(s) for s in sets]) for sets in (left, right)]
    common = np.intersect1d(*flat)
    place = [np.searchsorted(common, f) for f in flat]
    hit = [np.flatnonzero((p < len(common)) & (common[np.minimum(p, len(common) - 1)] == f)) if len(common) else [] for p, f in zip(place, flat)]
    for start in range(0, len(common), 4096):
        matrices = []
        for sets, p, o, h in zip((left, right), place, owner, hit):
            inside = h[(p[h] >= start) & (p[h] < start + 4096)]
            matrix = np.zeros((len(sets), 4096), np.float32)
            matrix[o[inside], p[inside] - start] = 1
            matrices.append(matrix)
        counts += matrices[0] @ matrices[1].T
    return counts


def _find_links(percent: int):
    """Compare the asking texts of a block with its other texts, exactly.

    Returns enough links to connect what is similar, not every link.
    """

    def find(table: pa.Table) -> pa.Table:
        asks = np.array(table.column("asks").to_pylist(), bool)
        node = table.column("node").to_numpy()
        sketch = np.frombuffer(b"".join(table.column("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS)
        items = [np.frombuffer(s, np.uint64) for s in table.column("items").to_pylist()]
        size = np.array([len(s) for s in items])
        left, right = np.flatnonzero(asks), np.flatnonzero(~asks)
        links: list[tuple[int, int]] = []
        root = {int(n): int(n) for n in node}

        def top(n: int) -> int:
            while root[n] != n:
                root[n] = n = root[root[n]]
            return n

        for some in np.array_split(right, max(1, len(right) // BLOCK)):
            if not len(some) or not len(left):
                continue
            likely = likely_similarity(sketch[left], sketch[some], size[left], size[some]) >= percent / 100 - MARGIN
            rows, columns = left[likely.any(axis=1)], some[likely.any(axis=0)]
            if not len(rows):
                continue
            both = _shared([items[i] for i in rows], [items[i] for i in columns])
            union = size[rows][:, None] + size[columns][None, :] - both
            for i, j in zip(*np.nonzero(100 * both >= percent * union)):
                a, b = int(node[rows[i]]), int(node[columns[j]])
                if top(a) != top(b):
                    root[top(a)] = top(b)
                    links.append((a, b))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return find


def near_copy_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose sets of word runs have a similarity of ``percent``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Links are
    pairs of texts with ``100 * intersection >= percent * union``; a group is
    whatever links connect. Returns per row: ``doc_id``, ``n_shingles``,
    ``text_hash``, ``component_id`` (the group's smallest id) and ``kept``
    (true for one row of each group, with that id). Texts that are null or have no words are
    groups of their own. Null ids count as larger than all others.

    Equal sets are merged first. The others meet where a band of registers
    agrees. Everyone in such a bucket is compared with the member that shares
    most buckets; texts not connected that way are compared with all members,
    block by block. Candidates are confirmed on full sets.
    """
    texts = with_text_hash(docs.select("doc_id", "text"))
    sketches = stored(texts.mapInArrow(_sketch(words), _SKETCHES).withColumn("row", F.monotonically_increasing_id()), "sketches")
    nodes = stored(
        sketches.where("n_shingles > 0").groupBy("digest").agg(F.min("row").alias("node"), F.min("doc_id").alias("doc_id"), F.min("registers").alias("registers")),
        "distinct-sets",
    )
    band = [F.xxhash64(F.lit(i), F.substring("registers", 2 * BAND_REGISTERS * i + 1, 2 * BAND_REGISTERS)) for i in range(BANDS)]
    banded = nodes.select("node", F.explode(F.array(*band)).alias("bucket"))
    buckets = banded.groupBy("bucket").agg(F.count("*").alias("n"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("members"))
    distinct = buckets.where("n > 1").groupBy("n", "members").agg(F.min("bucket").alias("bucket"), F.count("*").alias("bands"))
    members = stored(banded.join(distinct, "bucket").select("bucket", "node", (F.col("n") * F.col("bands")).alias("met")), "buckets")
    reach = members.groupBy("node").agg(F.sum("met").alias("reach"))
    central = members.join(reach, "node").groupBy("bucket").agg(F.max(F.struct("reach", "node"))["node"].alias("center"))
    groups = stored(members.join(central, "bucket").select("center", "node").distinct(), "candidate-groups")

    wanted = nodes.join(groups.select("node").distinct(), "node").select("node", "doc_id", "digest", "registers")
    ids = wanted.select(F.col("doc_id").alias("wanted_id")).distinct()
    again = texts.select("doc_id", "text").join(ids, F.col("doc_id").eqNullSafe(F.col("wanted_id")), "left_semi")
    sets = again.mapInArrow(_full_sets(words), "digest binary, items binary").dropDuplicates(["digest"])
    sets = stored(sets.join(wanted.drop("doc_id"), "digest").drop("digest"), "full-sets")

    def links(rows: DataFrame) -> DataFrame:
        return rows.join(sets, "node").groupBy("center", "part", "ask_part").applyInArrow(_find_links(percent), _LINKS)

    def dealt(rows: DataFrame, n: str, part: str) -> DataFrame:
        return rows.withColumn(part, F.pmod(F.xxhash64("node"), F.ceil(F.col(n) / BLOCK)).cast("int"))

    sizes = groups.groupBy("center").agg(F.count("*").alias("n"))
    others = groups.where("node <> center").join(sizes, "center")
    answer = dealt(others, "n", "part").select("center", "part", F.lit(0).alias("ask_part"), "node", F.lit(False).alias("asks"))
    ask = answer.select("center", "part", "ask_part", F.col("center").alias("node"), F.lit(True).alias("asks")).distinct()
    found = stored(links(answer.unionByName(ask)), "center-links")

    roots = components(found)
    root = lambda c: roots.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root"))
    placed = groups.join(root("node"), "node", "left").join(root("center"), "center", "left")
    apart = F.coalesce("node_root", "node") != F.coalesce("center_root", "center")
    placed = stored(placed.select("center", "node", apart.alias("apart")), "connected-groups")
    open_groups = placed.groupBy("center").agg(F.count("*").alias("n"), F.count_if("apart").alias("n_apart")).where("n_apart > 0 and n > 2")
    rest = placed.join(open_groups, "center").where("node <> center")
    answer = dealt(rest, "n", "part").withColumn("ask_part", F.explode(F.expr(f"sequence(0, cast(ceil(n_apart / {BLOCK}) as int) - 1)")))
    ask = dealt(rest.where("apart"), "n_apart", "ask_part").withColumn("part", F.explode(F.expr(f"sequence(0, cast(ceil(n / {BLOCK}) as int) - 1)")))
    columns = ["center", "part", "ask_part", "node"]
    more = links(answer.select(*columns, F.lit(False).alias("asks")).unionByName(ask.select(*columns, F.lit(True).alias("asks"))))
    roots = components(found.unionByName(stored(more, "other-links")))

    named = sketches.join(nodes.select("digest", "node"), "digest", "left").join(roots, "node", "left")
    named = named.select("row", "doc_id", "text_hash", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("root", "node")).alias("root"))
    named = stored(named, "named-groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    firsts = named.where("root is not null").groupBy("root").agg(first.alias("first"))
    return named.join(firsts, "root", "left").select(
        "doc_id",
        "text_hash",
        "n_shingles",
        F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"),
    )


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near copies, with all columns."""
    return kept_rows(docs, near_copy_groups(docs, words, percent).select("doc_id", "text_hash", "kept"))
