"""From raw documents to packed training sequences, in five stages.

``STAGES`` names the stages in order. Each takes ``(spark, docs, folder)`` and
returns a table; all but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleswright.llm.exact_copies import drop_copies
from saleswright.llm.language_id import UNKNOWN, identify_languages, learn_languages
from saleswright.llm.mixing import mix_documents
from saleswright.llm.near_copies import drop_near_copies
from saleswright.llm.packing import pack_documents
from saleswright.llm.queries import vocabulary_file
from saleswright.session import new_work_dir

#: A text in a known language has most of its n-grams there.
LEAST_LANGUAGE_SCORE = 0.25


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and texts in none of the labelled languages."""
    others = F.struct(*[c for c in docs.columns if c != "text"])
    known = identify_languages(docs.select(others.alias("others"), "text"), learn_languages(docs))
    known = known.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return known.select(*[F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the row with the largest id of each text."""
    return drop_copies(docs)


def drop_similar_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one text of each group that shares 80 percent of five-word runs."""
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's words in proportion to its weight."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the mix into sequences of 2048 tokens; a row per piece."""
    return pack_documents(docs, vocabulary_file())


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_similar_texts),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, each written before the next reads."""
    work = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
