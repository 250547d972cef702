"""Held-out accuracy and odd texts of the three classifiers."""

import random

import numpy as np
from pyspark.sql import functions as F

from saleswright.llm.language_id import identify_languages, learn_languages
from saleswright.llm.ordinal import fit_ordinal
from saleswright.llm.quality import grade_quality, learn_quality
from saleswright.llm.toxicity import learn_toxicity, score_toxicity

# Made-up languages: words from different syllables.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "org", "ult"], "cc": ["eau", "oix", "ent", "ra"]}


def _text(rng, language, n=60):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(n))


def _split(rows):
    return rows.where("doc_id % 3 <> 1"), rows.where("doc_id % 3 = 1")


def test_languages(spark, table, odd_rows):
    rng = random.Random(1)
    rows = [(i, _text(rng, language := rng.choice(list(SYLLABLES))), language) for i in range(300)]
    known, other = _split(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    filters = learn_languages(known)
    found = identify_languages(other, filters).collect()
    assert all(r.lang == r.lang_pred and 0.5 < r.score <= 1 for r in found)
    odd = {r.doc_id: r for r in identify_languages(table(odd_rows), filters).collect()}
    assert [odd[i].lang_pred for i in (0, 1, 2)] == ["und"] * 3 and odd[5].lang_pred != "und"
    untaught = identify_languages(table(odd_rows), learn_languages(table([])))
    assert {r.lang_pred for r in untaught.collect()} == {"und"}


def test_toxicity(spark, table, odd_rows):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        words = _text(rng, "aa").split()
        if i % 4 == 0:
            words[rng.randrange(60)] = "nastyword"  # made up for the test
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    known, other = _split(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    model = learn_toxicity(known, known)
    scores = {r.doc_id: r.score for r in score_toxicity(other, model).collect()}
    assert all((scores[i] >= 0.5) == bool(label) for i, _, label in rows if i in scores)
    odd = score_toxicity(table(odd_rows), model).collect()
    assert len(odd) == len(odd_rows) and all(0 <= r.score <= 1 for r in odd)
    untaught = learn_toxicity(table([]), table([]).withColumn("label", F.lit(1)))
    assert score_toxicity(table(odd_rows), untaught).count() == len(odd_rows)


def test_quality(spark, table, odd_rows):
    rng = random.Random(3)
    ends = {0: "$$", 1: "!", 2: ""}
    rows = [(i, " ".join(w + (ends[i % 3] if rng.random() < 0.5 else "") for w in _text(rng, "aa").split()), i % 3) for i in range(400)]
    rated = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    known, other = rated.where("doc_id < 270"), rated.where("doc_id >= 270")
    model = learn_quality(known, known)
    grades = {r.doc_id: (r.expected_grade, r.tails) for r in grade_quality(other, model).collect()}
    truth = {r.doc_id: r.grade for r in other.collect()}
    assert np.mean([round(grades[i][0]) == grade for i, grade in truth.items()]) > 0.95
    assert all(tails[0] >= tails[1] for _, tails in grades.values())
    assert grade_quality(table(odd_rows), model).where("doc_id = 0").first().expected_grade >= 0
    assert grade_quality(table(odd_rows), learn_quality(table([]), table([]).withColumn("grade", F.lit(0)))).count() == len(odd_rows)


def test_samples_keep_the_true_shares(spark):
    """Where the text tells nothing, a text scores what its label's share is."""
    rows = spark.range(2000).selectExpr("id as doc_id", "'the same words' as text", "int(id % 10 = 0) as label", "int(id % 10 > 0) + int(id % 10 > 1) as grade")
    asked = rows.limit(1)
    toxic = score_toxicity(asked, learn_toxicity(rows, rows, docs_per_label=100)).first().score
    assert 0.07 < toxic < 0.14
    tails = grade_quality(asked, learn_quality(rows, rows, docs_per_grade=100)).first().tails
    assert 0.86 < tails[0] < 0.93 and 0.74 < tails[1] < 0.86


def test_ordinal_thresholds_are_ordered():
    rng = np.random.default_rng(0)
    x = rng.normal(size=900)
    grades = np.digitize(x + rng.logistic(size=900) * 0.2, [-1, 0, 1])
    model = fit_ordinal(np.arange(900), np.zeros(900, int), x, grades, 1, 1e-6)
    assert model.weights[0] > 1 and (np.diff(model.thresholds) > 0).all()
