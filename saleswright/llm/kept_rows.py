"""Filtering documents by verdicts on their ids and texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleswright.llm.storage import stored


def with_text_hash(docs: DataFrame, name: str = "text_hash") -> DataFrame:
    """Add a 64-bit hash of ``text``; null counts as empty."""
    return docs.withColumn(name, F.xxhash64(F.coalesce("text", F.lit(""))))


def kept_rows(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose verdict is ``kept``.

    ``verdicts`` has ``doc_id``, ``text_hash`` and ``kept`` for every row. Of
    rows with the same id and text at most one is kept, so one comes out. Only
    verdicts that change something are joined.
    """
    verdicts = verdicts.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    verdicts = verdicts.agg(F.max("kept").alias("_kept"), F.count("*").alias("_rows")).where("not _kept or _rows > 1")
    same = (F.col("_text_hash") == F.col("_hash")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    judged = with_text_hash(docs, "_text_hash").join(stored(verdicts, "verdicts"), same, "left")
    single = judged.where("_kept is null or (_kept and _rows = 1)")
    repeated = judged.where("_kept and _rows > 1").dropDuplicates(["_text_hash", "_id"])
    return single.unionByName(repeated).select(docs.columns)
