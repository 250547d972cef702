"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from saleswright.llm.spellings import LETTERS, near_words, spelling_variants, words_of


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts, times=5):
    rows = []
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word in counts:
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= times * counts[word] else None
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return sorted(rows)


def occurrences(spark, counts):
    return spark.createDataFrame([(w, "x") for w, n in counts.items() for _ in range(n)], "word string, length string")


def test_equals_all_pairs(spark):
    """Made-up words of few letters, so that many are close."""
    random.seed(4)
    words = {"".join(random.choice("abé") for _ in range(random.randint(5, 8))) for _ in range(400)}
    counts = {w: random.choice([1, 4, 5, 6, 30, 31, 160, 800]) for w in words}
    found = spelling_variants(occurrences(spark, counts))
    kept = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    rows = sorted(tuple(r) for r in found.collect())
    assert rows == plain_variants(kept)
    assert any(root != form for _, form, root, *_ in rows if form)


@pytest.mark.parametrize("length", [2, 3, 6, 7])
def test_finds_every_edit(spark, length):
    word = "abcdefg"[:length]
    others = {word[:i] + x + word[j:] for i in range(length + 1) for j in (i, i + 1) for x in ("", "z", "a") if j <= length}
    others.discard(word)
    pairs = near_words(spark.createDataFrame([(w,) for w in {word, *others} if len(w) > 1], "word string"))
    found = {tuple(sorted(r)) for r in pairs.collect()}
    expected = {tuple(sorted((a, b))) for a in {word, *others} for b in others if len(a) > 1 and len(b) > 1 and one_edit(a, b)}
    assert found == expected


def test_words_of_odd_texts(table, odd_rows):
    rows = odd_rows + [(50, "ÉCOLE über-GROSSß x×y İI", "s")]
    lower = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    expected = Counter((i, lower(w)) for i, t, _ in rows for w in re.findall(LETTERS, t or ""))
    assert Counter(tuple(r) for r in words_of(table(rows)).collect()) == expected


def test_without_words(table):
    assert spelling_variants(words_of(table([(1, None, "s")]))).count() == 0
