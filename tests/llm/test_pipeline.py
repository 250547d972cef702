"""All five stages of the corpus pipeline over a small made-up corpus."""

import random
from collections import Counter

import numpy as np

import corpus_pipeline

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "org", "ult"]}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, others string, score double"


def _text(rng, lang, n=120):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=4)) for _ in range(n))


def test_every_stage(spark, scratch):
    rng = random.Random(6)
    rows = [(i, _text(rng, lang := rng.choice("ab") * 2), lang, f"s{i % 3}") for i in range(120)]
    rows += [(200 + i, rows[i][1], None, "s0") for i in range(20)]  # exact copies with larger ids
    rows += [(300 + i, rows[30 + i][1] + " kalomi", "aa", "s1") for i in range(10)]  # near copies
    rows += [(400, None, "aa", "s0"), (401, "", None, None), (402, "12 34 ??", "bb", "s1"), (403, "x" * 9 + " ωωω жжж ωωω жжж", None, "s2")]
    docs = spark.createDataFrame([(*r, len(r[1] or ""), "extra", 0.5) for r in rows], SCHEMA)
    docs.write.parquet(f"{scratch}/documents.parquet")

    kept, columns = {"": docs}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, list(kept.values())[-1], scratch).write.parquet(f"{scratch}/{name}")
        kept[name] = spark.read.parquet(f"{scratch}/{name}")
    assert all(t.columns == columns for name, t in kept.items() if name != "packing")
    ids = {name: {r.doc_id for r in t.select("doc_id").collect()} for name, t in kept.items()}
    assert ids[""] - ids["language_id"] == {400, 401, 402, 403}
    assert ids["language_id"] - ids["exact_dedup"] == set(range(20))
    near = ids["exact_dedup"] - ids["near_dedup"]
    assert len(near) == 10 and all((i in near) != (i + 270 in near) for i in range(30, 40))
    assert ids["mixing"] <= ids["near_dedup"]
    words = Counter()
    for r in kept["mixing"].collect():
        words[r.source] += len(r.text.split())
    shares = np.array([words[s] for s in ("s0", "s1", "s2")]) / sum(words.values())
    assert np.abs(shares - np.array([5, 2, 1]) / 8).max() < 0.1
    pieces = kept["packing"].groupBy("sequence_id").agg({"length": "sum"}).collect()
    assert pieces and all(r[1] <= 2048 for r in pieces)
    assert {r.doc_id for r in kept["packing"].collect()} == ids["mixing"]
