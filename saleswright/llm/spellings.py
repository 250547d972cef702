"""Spelling variants: rare words one edit away from a much more common one."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleswright.llm.storage import stored

#: Runs of basic Latin letters and of letters with accents.
LETTERS = "[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 6
LEAST_COUNT = 5
#: A word is a variant of one that is this many times as common.
TIMES_AS_COMMON = 5


def words_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of letters in the whole texts.

    A to Z become lower case, other letters stay as they are. A null text has
    no words.
    """
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    plain = F.octet_length("word") == F.char_length("word")
    lower = F.when(plain, F.lower("word")).otherwise(F.translate("word", string.ascii_uppercase, string.ascii_lowercase))
    return runs.select("doc_id", lower.alias("word"))


def _chunks(length: Column, word: Column) -> list[Column]:
    """The two halves of a word, without the last letter of an odd one."""
    half = F.floor(length / 2).cast("int")
    return [F.struct(length.alias("length"), F.lit(i).alias("half"), F.substring(word, i * half + 1, half).alias("letters")) for i in (0, 1)]


def _grams(length: Column, word: Column) -> list[Column]:
    """What a word's halves can look like within a word one edit away.

    Of all grams at all places only those are sent that lie where a half of an
    equally long word, or of one that is a letter shorter, can lie: in place,
    or one further when the additional letter comes before it.
    """
    found = []
    for other, shifts in ((length, (0,)), (length - 1, (0, 1))):
        half = F.floor(other / 2).cast("int")
        found += [
            F.struct(other.alias("length"), F.lit(i).alias("half"), F.substring(word, i * half + 1 + shift, half).alias("letters"))
            for i in (0, 1)
            for shift in shifts
        ]
    return found


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct ``word`` values that differ by exactly one inserted,
    deleted or replaced letter, as ``a`` and ``b``, each pair once.

    One edit spoils at most one of a word's two halves. So every word sends its
    halves, and every word sends the grams that can equal a half of another; the
    equal ones meet, and the whole words are compared.
    """
    length = F.char_length("word")
    halves = words.select(F.col("word").alias("a"), F.explode(F.array(*_chunks(length, F.col("word")))).alias("part"))
    grams = words.select(F.col("word").alias("b"), F.explode(F.array_distinct(F.array(*_grams(length, F.col("word"))))).alias("part"))
    in_order = (F.char_length("a") < F.char_length("b")) | (F.col("a") < F.col("b"))
    met = halves.select("a", "part.*").join(grams.select("b", "part.*"), ["length", "half", "letters"])
    return met.where(in_order & (F.levenshtein("a", "b", 1) == 1)).select("a", "b").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from every ``word`` to the last one, ``root``.

    Each round doubles the steps taken. A form is more common than its word,
    so that there are no circles and few steps.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = stored(roots.join(further, "root", "left").select("word", "root", "further"), "roots")
        if steps.where("further is not null").isEmpty():
            return roots
        roots = steps.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(
    words: DataFrame,
    least_letters: int = LEAST_LETTERS,
    least_count: int = LEAST_COUNT,
    times_as_common: int = TIMES_AS_COMMON,
) -> DataFrame:
    """Group the spellings in ``words``, which has a ``word`` per occurrence.

    Words of at least ``least_letters`` letters that occur at least
    ``least_count`` times count. A word's ``form`` is the most common word one
    edit away (ties: the smallest), if it is at least ``times_as_common`` times
    as common, else null.

    Returns ``word``, ``form``, ``root`` (the last of its forms, or itself),
    ``n`` (occurrences), ``n_near`` (words one edit away) and ``form_n``.
    """
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    counts = stored(counts.where((F.char_length("word") >= least_letters) & (F.col("n") >= least_count)), "words")
    pairs = stored(near_words(counts.select("word")), "near-words")
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near")).unionByName(pairs.select(F.col("b").alias("word"), F.col("a").alias("near")))
    near = both.join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    common_enough = -F.col("best.less") >= times_as_common * F.col("n")
    found = stored(
        counts.join(best, "word", "left").select(
            "word",
            F.when(common_enough, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(common_enough, -F.col("best.less")).alias("form_n"),
        ),
        "forms",
    )
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
