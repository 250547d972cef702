"""A mix keeps to its targets, to the limit per document and to its seed."""

from collections import Counter, defaultdict

import numpy as np

from saleswright.llm.mixing import mix_documents, permuted, words_taken


def _rows():
    # Made-up texts whose words name their document; source a is tiny.
    return [(i, " ".join(f"d{i}w{k}" for k in range(50 + i % 90)), "a" if i < 9 else "bcd"[i % 3]) for i in range(600)]


def test_targets_and_limits(table):
    found = words_taken(table(_rows())).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, words_taken(table(_rows())).collect()))
    source = {i: s for i, _, s in _rows()}
    taken, targets = Counter(), {}
    for r in found:
        assert r.taken <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
        targets[source[r.doc_id]] = (r.target, r.source_size)
    assert targets["a"][0] == 3 * targets["a"][1]
    shares = {s: t for s, (t, _) in targets.items()}
    assert abs(sum(shares.values()) - sum(r.size for r in found)) < 1
    assert abs(shares["b"] / shares["c"] - 2) < 1e-6 and abs(shares["d"] / shares["b"] - 2.5) < 1e-6
    assert all(abs(taken[s] - t) <= 64 for s, t in shares.items())


def test_the_mix_holds_the_words_taken(table):
    docs = table(_rows())
    expected = {r.doc_id: r.taken for r in words_taken(docs).collect() if r.taken}
    words = defaultdict(int)
    for r in mix_documents(docs).collect():
        assert all(w.startswith(f"d{r.doc_id}w") for w in r.text.split()) and r.n_chars == len(r.text)
        words[r.doc_id] += len(r.text.split())
    assert words == expected


def test_odd_rows_and_empty_tables(table, odd_rows):
    assert words_taken(table(odd_rows)).count() == len(odd_rows)
    assert mix_documents(table(odd_rows)).columns == table(odd_rows).columns
    assert words_taken(table([])).count() == mix_documents(table([])).count() == 0


def test_permutations_are_one_to_one():
    for size in (1, 2, 3, 1000, 4097):
        for seed in (1, 2):
            got = permuted(np.arange(size), np.full(size, size), np.full(size, seed))
            assert sorted(got) == list(range(size))
