"""Bounded samples of labelled rows, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleswright.llm.storage import stored

_STEPS = 1_000_000


def sample_by_label(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of every label, or all if there are fewer.

    Rows are chosen by a hash of ``key``, so that the same table gives the
    same sample. ``stands_for`` is added: how many rows of the table each one
    stands for, so that a fit can keep to the true shares of the labels.
    """
    sizes = rows.groupBy(F.col(label).alias("_label")).agg(F.greatest(F.lit(1.0), F.count("*") / per_label).alias("stands_for"))
    chosen = rows.join(F.broadcast(sizes), F.col(label) == F.col("_label"))
    return chosen.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(_STEPS)) < _STEPS / F.col("stands_for")).drop("_label")


def sampled_texts(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """``text``, ``label`` and ``stands_for`` of about ``per_label`` documents of every label.

    The sample is drawn from ``labels`` (``doc_id`` and ``label``) alone. Its
    size is bounded, so it is broadcast to ``docs``, and only the texts chosen
    are moved and stored. Rows without a label or a document teach nothing; a
    document labelled twice counts twice.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias(label)).where(F.col(label).isNotNull())
    chosen = F.broadcast(stored(sample_by_label(known, label, "doc_id", per_label), "sample"))
    return stored(docs.select("doc_id", "text").join(chosen, "doc_id").select("text", label, "stands_for"), "sample-texts")
