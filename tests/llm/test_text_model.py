"""Word-pair probabilities against a plain computation of the same model."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from saleswright.llm.text_model import _unmixed, discounts, learn_texts, score_texts
from saleswright.llm.words import mixed


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered) + [None]


def plain_scores(learned, asked):
    """The model written down with dictionaries."""
    counts, pairs = Counter(), Counter()
    for text in learned:
        found = words(text)
        counts.update(found)
        pairs.update(zip([None, *found], found))
    followers, leaders = defaultdict(list), Counter()
    for (before, word), n in pairs.items():
        followers[before].append(n)
        leaders[word] += 1
    levels = lambda values: np.array([sum(v == k for v in values) for k in range(1, 5)], float)
    by_pair, by_word = discounts(levels(pairs.values())), discounts(levels(leaders.values()))
    lent = sum(by_word[min(3, n)] for n in leaders.values())

    def alone(word):
        n = leaders[word]
        return (n - by_word[min(3, n)] + lent / (len(counts) + 1)) / len(pairs) if pairs else 1.0

    def chance(before, word):
        if not counts[before]:
            return alone(word)
        n = pairs[before, word]
        spare = sum(by_pair[min(3, n)] for n in followers[before])
        return (n - by_pair[min(3, n)] + spare * alone(word)) / counts[before]

    total = sum(counts.values()) + 0.5 * (len(counts) + 1)
    rows = []
    for text in asked:
        found = words(text)
        base = sum(math.log10((counts[w] + 0.5) / total) for w in found)
        rows.append((len(found), sum(counts[w] > 0 for w in found), base, sum(math.log10(chance(b, w)) for b, w in zip([None, *found], found))))
    return rows, counts, chance


def scored(docs, model):
    return sorted((tuple(r) for r in score_texts(docs, model).collect()), key=lambda r: (r[0] is None, r[0] or 0, r[1:]))


@pytest.mark.parametrize("shards", [1, 5])
def test_equals_a_plain_model(spark, table, odd_rows, shards):
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(rng.choice(list("abcdefghij"), rng.integers(1, 30), p=np.arange(10, 0, -1) / 55)), "s") for i in range(100, 160)]
    learned = rows[:40] + odd_rows
    model = learn_texts(table(learned), shards)
    asked = rows + odd_rows + [(999, "never seen words a b", "s")]
    expected, counts, chance = plain_scores([r[1] for r in learned], [r[1] for r in asked])
    expected = sorted(((r[0], *e) for r, e in zip(asked, expected)), key=lambda r: (r[0] is None, r[0] or 0, r[1:]))
    found = scored(table(asked), model)
    assert model.vocabulary.tokens == sum(counts.values()) and model.vocabulary.words == len(counts)
    assert [r[:3] for r in found] == [r[:3] for r in expected]
    np.testing.assert_allclose([r[3:] for r in found], [r[3:] for r in expected], rtol=1e-6)
    assert sum(chance("a", w) for w in [*counts, "unseen"]) == pytest.approx(1)


def test_without_training_rows(table):
    docs = table([(1, "two words", "s"), (2, None, "s")])
    model = learn_texts(docs.where("false"))
    assert scored(docs, model) == [(1, 3, 0, 0.0, 0.0), (2, 1, 0, 0.0, 0.0)]
    assert score_texts(docs.where("false"), model).count() == 0


def test_held_out_texts_are_likelier_than_by_word_counts(table):
    """Made-up sentences in which each word decides the next."""
    rng = np.random.default_rng(5)
    nexts = {w: rng.integers(0, 200, 3) for w in range(200)}

    def sentence():
        word, out = int(rng.integers(200)), []
        for _ in range(50):
            out.append(f"w{word}")
            word = int(rng.choice(nexts[word]))
        return " ".join(out)

    rows = [(i, sentence(), "s") for i in range(300)]
    found = scored(table(rows[200:]), learn_texts(table(rows[:200])))
    assert all(r[4] > 0.6 * r[3] for r in found)


def test_hashes_can_be_undone():
    numbers = np.random.default_rng(1).integers(0, 2**63, 1000, dtype=np.uint64)
    assert (_unmixed(mixed(numbers)) == numbers).all()
