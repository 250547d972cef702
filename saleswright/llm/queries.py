"""The corpus operators on a folder of tables.

Every function takes ``(spark, folder)``, reads ``<name>.parquet`` there and
returns one row per result. Subword vocabularies are looked for in the folder
that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleswright.llm.exact_copies import mark_copies
from saleswright.llm.language_id import identify_languages, learn_languages
from saleswright.llm.mixing import words_taken
from saleswright.llm.near_copies import near_copy_groups
from saleswright.llm.packing import pack_documents
from saleswright.llm.page_text import main_texts
from saleswright.llm.quality import grade_quality, learn_quality
from saleswright.llm.search import most_similar
from saleswright.llm.text_model import learn_texts, score_texts
from saleswright.llm.token_store import read_documents, write_store
from saleswright.llm.toxicity import learn_toxicity, score_toxicity
from saleswright.session import new_work_dir

VOCABULARY = "word_bpe_49k.json"


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is left out of learning, by a checksum of its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds == fold


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labels to learn from; a fifth of the documents is held out."""
    return spark.read.parquet(f"{folder}/labels.parquet").where(~_held_out(5, 0))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; a row per piece."""
    pieces = pack_documents(_documents(spark, folder), vocabulary_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all sources to their target weights; words taken per document."""
    return words_taken(_documents(spark, folder))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return mark_copies(_documents(spark, folder))


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Grade every document from 0 to 2 and select the good ones.

    Grade 0 is bad text, 1 good but toxic, 2 good. ``selected`` is true where
    grade 1 or more is likelier than not.
    """
    docs, grade = _documents(spark, folder), F.col("quality") * (2 - F.col("toxic"))
    model = learn_quality(docs, _labels(spark, folder).withColumn("grade", grade))
    good = F.coalesce(F.try_element_at("tails", F.lit(1)), F.lit(0.0))
    graded = grade_quality(docs, model)
    return graded.select("doc_id", _held_out(5, 0).alias("held_out"), "expected_grade", good.alias("p_good"), "tails", (good >= 0.5).alias("selected"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_texts(spark.read.parquet(f"{folder}/pages.parquet"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to files and read them back by key."""
    store = new_work_dir(spark, "token-store")
    found = read_documents(write_store(_documents(spark, folder), store, vocabulary_file()), store)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; a third is held out of learning."""
    docs = _documents(spark, folder)
    predicted = identify_languages(docs.select("doc_id", "text"), learn_languages(docs.where(~_held_out(3, 1))))
    return predicted.select("doc_id", _held_out(3, 1).alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity; a fifth is held out of learning."""
    docs = _documents(spark, folder)
    scored = score_toxicity(docs, learn_toxicity(docs, _labels(spark, folder).withColumn("label", F.col("toxic"))))
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word runs."""
    return near_copy_groups(_documents(spark, folder), words=3, percent=85).select("doc_id", "n_shingles", "component_id", "kept")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches for every twentieth document among all."""
    return most_similar(_documents(spark, folder), F.col("doc_id") % 20 == 0)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a model of word pairs; a fifth is held out of learning."""
    docs = _documents(spark, folder)
    model = learn_texts(docs.where(~_held_out(5, 1)))
    scored = score_texts(docs, model).withColumns({"held_out": _held_out(5, 1), "train_tokens": F.lit(model.vocabulary.tokens).cast("long")})
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
