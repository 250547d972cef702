"""Mixing document sources to target weights."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleswright.llm.storage import stored
from saleswright.llm.words import mixed

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BLOCK_WORDS = 64
SHARD_BLOCKS = 4096
_DOCS_PER_LANE = 50_000


def targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MAX_REPEATS) -> DataFrame:
    """Words that each source contributes to a mix as large as all sources.

    ``sizes`` has ``source`` and ``source_size``. Sources in code-point order,
    null last, take the weights in turn. A target stops at ``most`` times the
    source's size; what exceeds it is shared again by weight. Sources are
    capped in order of size per weight, so the final share is found from
    running sums, in one pass.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    weighed = sizes.withColumn("weight", weight).withColumn("limit", F.lit(float(most)) * F.col("source_size"))
    ranked = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = ranked.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    shared_by = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = weighed.withColumn("level", left / shared_by).withColumn("capped", F.col("limit") <= F.col("level") * F.col("weight"))
    common = F.max(F.when(~F.col("capped"), F.col("level"))).over(everything)
    return level.select(
        "source", "source_size", F.when(F.col("capped"), F.col("limit")).otherwise(common * F.col("weight")).alias("target")
    )


def permuted(index: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Where each ``index`` below ``size`` goes in the permutation of ``seed``.

    A Feistel network over the next even number of bits; results beyond
    ``size`` are sent through again.
    """
    size, seed, out = size.astype(np.uint64), seed.astype(np.uint64), index.astype(np.uint64)
    half = np.array([max(1, (int(s - 1).bit_length() + 1) // 2) for s in np.unique(size).tolist()], np.uint64)
    half = half[np.searchsorted(np.unique(size), size)]
    mask = (np.uint64(1) << half) - np.uint64(1)
    todo = np.arange(len(out))
    while len(todo):
        x, h, m, s = out[todo], half[todo], mask[todo], seed[todo]
        high, low = x >> h, x & m
        for turn in range(4):
            high, low = low, high ^ (mixed(low + s * np.uint64(0x9E3779B97F4A7C15) + np.uint64(turn)) & m)
        out[todo] = (high << h) | low
        todo = todo[out[todo] >= size[todo]]
    return out.astype(np.int64)


def _shard_counts(seed: int):
    """Per source, draw how many of its blocks each output shard takes."""

    def draw(frames):
        for frame in frames:
            for row in frame.itertuples(index=False):
                rng = np.random.default_rng([seed, row.source_key & (2**63 - 1)])
                first, left = 0, int(row.slots)
                for start in range(0, row.shards, SHARD_BLOCKS):
                    some = min(SHARD_BLOCKS, row.shards - start)
                    here = left if start + some == row.shards else rng.binomial(left, some / (row.shards - start))
                    counts = rng.multinomial(here, np.full(some, 1 / some))
                    firsts = first + np.cumsum(counts) - counts
                    first, left = first + here, left - here
                    yield pd.DataFrame(
                        {"source_key": row.source_key, "blocks": row.blocks, "shard": start + np.arange(some), "first": firsts, "n": counts}
                    )

    return draw


def _with_positions(docs: DataFrame) -> DataFrame:
    """Each document's first word within the word stream of its source.

    Documents are dealt into lanes by a hash, numbered within their lane, and
    the lanes laid end to end, so a large source is spread over many tasks.
    """
    lanes = max(1, docs.count() // _DOCS_PER_LANE)
    lane = ["source_key", "lane"]
    dealt = docs.withColumn("lane", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(lanes)))
    totals = dealt.groupBy(*lane).agg(F.sum("size").alias("lane_size"))
    by_source = Window.partitionBy("source_key")
    starts = totals.select(
        *lane,
        (F.sum("lane_size").over(by_source.orderBy("lane")) - F.col("lane_size")).alias("lane_start"),
        F.sum("lane_size").over(by_source).alias("source_size"),
    )
    within = F.sum("size").over(
        Window.partitionBy(*lane).orderBy("doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    placed = dealt.withColumn("end", within).join(starts, lane)
    return placed.withColumn("position", F.col("lane_start") + F.col("end") - F.col("size")).drop("lane", "lane_start", "end")


def _numbered(docs: DataFrame) -> DataFrame:
    return docs.withColumn("_row", F.monotonically_increasing_id())


def plan_mix(docs: DataFrame, seed: int = 0, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Draw a mix of all sources.

    Each source's words are packed end to end into blocks of ``block_words``.
    Every output shard draws its number of blocks per source; a source's draws
    walk through a pseudorandom permutation of its blocks, a new one for each
    pass. ``docs`` is numbered by ``_row``. Returns it with ``size``, ``source_size``, ``target`` and
    ``position``, and the blocks taken: ``source_key``, ``block``, ``pass``,
    ``shard``.
    """
    text = F.coalesce("text", F.lit(""))
    counted = docs.select(
        "_row",
        "doc_id",
        "source",
        F.xxhash64(F.coalesce("source", F.lit("\x00"))).alias("source_key"),
        F.xxhash64(text).alias("text_hash"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
    )
    placed = stored(_with_positions(stored(counted, "word-counts")), "word-positions")
    sizes = placed.groupBy("source", "source_key").agg(F.sum("size").alias("source_size"))
    goals = stored(targets(sizes).withColumn("source_key", F.xxhash64(F.coalesce("source", F.lit("\x00")))), "targets")
    blocks = F.ceil(F.col("source_size") / block_words)
    slots = F.round(F.col("target") * blocks / F.col("source_size")).cast("long")
    wanted = goals.where("source_size > 0").select("source_key", blocks.alias("blocks"), slots.alias("slots"))
    total = wanted.agg(F.sum("slots")).first()[0] or 0
    draws = wanted.withColumn("shards", F.lit(max(1, total // SHARD_BLOCKS))).mapInPandas(
        _shard_counts(seed), "source_key long, blocks long, shard long, first long, n long"
    )

    @F.pandas_udf("long")
    def chosen(key: pd.Series, index: pd.Series, size: pd.Series) -> pd.Series:
        turn = index // size
        seeds = mixed(key.to_numpy().astype(np.uint64) + mixed((turn + 1 + seed * 1000).to_numpy().astype(np.uint64)))
        return pd.Series(permuted((index % size).to_numpy(), size.to_numpy(), seeds))

    taken = (
        draws.where("n > 0")
        .repartition("source_key", "shard")
        .select("source_key", "shard", "blocks", F.explode(F.expr("sequence(first, first + n - 1)")).alias("slot"))
        .select("source_key", "shard", chosen("source_key", "slot", "blocks").alias("block"), F.expr("slot div blocks").alias("pass"))
    )
    # Stored, so that Spark plans the joins with its true size.
    return placed.join(goals.select("source_key", "target"), "source_key"), stored(taken, "blocks-taken")


def _parts(placed: DataFrame, block_words: int) -> DataFrame:
    """Each document's words by block: ``skip`` words in, ``words`` of them."""
    first, last = F.expr(f"position div {block_words}"), F.expr(f"(position + size - 1) div {block_words}")
    start = F.greatest("position", F.col("block") * block_words)
    end = F.least(F.col("position") + F.col("size"), (F.col("block") + 1) * block_words)
    return (
        placed.where("size > 0")
        .withColumn("block", F.explode(F.sequence(first, last)))
        .withColumns({"skip": start - F.col("position"), "words": end - start})
    )


def words_taken(docs: DataFrame, seed: int = 0, block_words: int = BLOCK_WORDS) -> DataFrame:
    """How many words of each document a mix takes, repeats counted.

    Returns, per row of ``docs``: ``doc_id``, ``size``, ``source_size``,
    ``target`` and ``taken``. Null texts and texts without words take nothing;
    null sources are one source. Equal input and seed give equal results.
    """
    placed, taken = plan_mix(_numbered(docs), seed, block_words)
    times = taken.groupBy("source_key", "block").agg(F.count("*").alias("times"))
    parts = _parts(placed, block_words).join(times, ["source_key", "block"])
    sums = parts.groupBy("_row").agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
    summed = placed.join(sums, "_row", "left").withColumn("taken", F.coalesce("taken", F.lit(0)))
    return summed.select("doc_id", "size", "source_size", "target", "taken")


def _cut(text: pd.Series, spans: pd.Series) -> pd.Series:
    """The words of each text that its spans (skipped words, words) name."""

    def cut(text: str, spans) -> str:
        words = [m.span() for m in re.finditer(WORD, text)]
        joined: list[list[int]] = []
        for span in spans:
            if joined and joined[-1][1] == span["skip"]:
                joined[-1][1] += span["words"]
            else:
                joined.append([span["skip"], span["skip"] + span["words"]])
        return "\n".join(text[words[a][0] : words[b - 1][1]] for a, b in joined)

    return pd.Series([cut(t, s) for t, s in zip(text, spans)], dtype=object)


def mix_documents(docs: DataFrame, seed: int = 0, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix itself, with the columns of ``docs``.

    A document appears once for every pass over its source that takes some of
    its words, with the words taken; whole texts stay as they are. ``n_chars``
    is counted anew where there is one. Texts without words never appear.
    """
    rows = stored(_numbered(docs), "mix-input")
    placed, taken = plan_mix(rows, seed, block_words)
    parts = _parts(placed, block_words).join(taken, ["source_key", "block"])
    spans = parts.groupBy("_row", "size", "pass").agg(
        F.sum("words").alias("_got"), F.array_sort(F.collect_list(F.struct("skip", "words"))).alias("_spans")
    )
    spans = spans.select("_row", (F.col("_got") == F.col("size")).alias("_whole"), "_spans")
    mix = rows.join(spans, "_row")
    whole = mix.where("_whole")
    cut = mix.where("not _whole").withColumn("text", F.pandas_udf(_cut, "string")("text", "_spans"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return whole.select(docs.columns).unionByName(cut.select(docs.columns))
