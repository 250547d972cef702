"""Exact copies of texts, found through an extendible-hash index."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleswright.llm.kept_rows import kept_rows, with_text_hash
from saleswright.llm.storage import stored

BUCKET_KEYS = 1_000_000


def _range_start(depth: int):
    """First hash of the key range that shares the first ``depth`` bits."""
    return F.shiftleft(F.shiftright("hash", 64 - depth), 64 - depth) if depth else F.lit(-(2**63))


def place_in_buckets(hashes: DataFrame, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """Add ``bucket`` to distinct hashes, by extendible hashing.

    A bucket is a range of hashes with common first bits. The directory
    doubles as long as a bucket holds more than ``bucket_keys`` hashes, and
    only such buckets are split.
    """
    placed, rest = [], hashes
    for depth in range(64):
        rest = rest.withColumn("bucket", _range_start(depth))
        overfull = rest.groupBy("bucket").count().where(F.col("count") > bucket_keys).select("bucket")
        if overfull.isEmpty():
            break
        overfull = stored(overfull, "overfull-buckets")
        placed.append(rest.join(overfull, "bucket", "left_anti"))
        rest = rest.join(overfull, "bucket", "left_semi")
    return reduce(DataFrame.unionByName, placed, rest)


def _judge(docs: DataFrame, bucket_keys: int) -> DataFrame:
    """:func:`mark_copies` with ``hash``, the texts' 64-bit hash."""
    texts = with_text_hash(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "hash")
    keys = stored(
        texts.select("doc_id", "hash", F.sha2("text", 256).alias("text_sha256"), F.monotonically_increasing_id().alias("row")),
        "text-hashes",
    )
    repeated = keys.groupBy("hash").count().where("count > 1").select("hash")
    index = stored(place_in_buckets(stored(repeated, "repeated-hashes"), bucket_keys), "hash-index")
    chains = (
        texts.join(index, "hash")
        .groupBy("bucket", "hash", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    same = ["hash", "text_sha256"]
    groups = (
        keys.join(stored(chains, "equal-texts"), same)
        .where(F.col("doc_id").eqNullSafe(F.col("keep_id")))
        .groupBy(*same, "keep_id", "group_size")
        .agg(F.min("row").alias("keep_row"))
    )
    return keys.join(groups, same, "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep_row"), F.lit(True)).alias("kept"),
        "text_sha256",
        "hash",
    )


def mark_copies(docs: DataFrame, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """Say for every row whether its text stays.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Texts are
    equal when their bytes are; null counts as empty. Of equal texts the row
    with the largest ``doc_id`` stays, and of repeated rows with that id one.
    Null ids are smaller than all others. Returns, per row, ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Hashes of all texts are written as an index. Only texts whose hash occurs
    again are read a second time: each bucket's chains are compared byte by
    byte, after copies within a task have been merged.
    """
    return _judge(docs, bucket_keys).drop("hash")


def drop_copies(docs: DataFrame, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """The rows of ``docs`` that :func:`mark_copies` keeps, with all columns."""
    return kept_rows(docs, _judge(docs, bucket_keys).select("doc_id", F.col("hash").alias("text_hash"), "kept"))
