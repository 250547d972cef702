"""Exact and near copies against brute force."""

import hashlib
import random
import re

from saleswright.llm.exact_copies import drop_copies, mark_copies, place_in_buckets
from saleswright.llm.near_copies import drop_near_copies, near_copy_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _sets(text, words):
    found = WORD.findall((text or "").replace("H", "h"))
    size = min(words, len(found))
    return {tuple(found[i : i + size]) for i in range(len(found) - size + 1)} if found else set()


def _brute(rows, words, percent):
    sets = [_sets(t, words) for _, t in rows]
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[max(top(i), top(j))] = min(top(i), top(j))
    return {rows[i][0]: (len(sets[i]), rows[top(i)][0]) for i in range(len(rows))}


def test_exact_copies_of_odd_rows(table, odd_rows):
    found = mark_copies(table(odd_rows)).collect()
    assert len(found) == len(odd_rows)
    by_text = {}
    for doc_id, text, _ in odd_rows:
        by_text.setdefault(hashlib.sha256((text or "").encode()).hexdigest(), []).append(doc_id)
    for r in found:
        group = by_text[r.text_sha256]
        assert r.group_size == len(group)
        assert r.keep_id == max((i for i in group if i is not None), default=None)
    assert sum(r.kept for r in found) == len(by_text)
    assert drop_copies(table(odd_rows)).count() == len(by_text)
    assert drop_copies(table(odd_rows)).columns == table(odd_rows).columns


def test_buckets_split_until_they_fit(spark):
    hashes = spark.range(1000).selectExpr("xxhash64(id) as hash")
    placed = place_in_buckets(hashes, bucket_keys=100).collect()
    assert len({r.hash for r in placed}) == 1000
    starts = sorted({r.bucket for r in placed})
    sizes = [sum(r.bucket == s for r in placed) for s in starts]
    assert max(sizes) <= 100 and len(starts) > 8
    for r in placed:
        assert r.bucket == max(s for s in starts if s <= r.hash)


def test_near_copies_match_brute_force(table):
    rng = random.Random(4)
    rows = []
    # Made-up texts: copies with a few words changed, in one large and some small groups.
    for group, copies in enumerate([60, 1, 2, 3, 5, 8, 1, 1]):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([40, 90, 200]))]
        for _ in range(copies):
            changed = list(words)
            for _ in range(rng.randrange(4)):
                changed[rng.randrange(len(words))] = f"x{rng.randrange(5000)}"
            rows.append((len(rows), " ".join(changed)))
    rows += [(900, None), (901, ""), (902, "one two"), (903, "one  two"), (904, "one"), (905, "two one")]
    found = near_copy_groups(table([(i, t, "a") for i, t in rows]), words=3, percent=85).collect()
    expected = _brute(rows, 3, 85)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
    assert {r.doc_id for r in found if r.kept} == {root for _, root in expected.values()}


def test_near_copies_of_odd_rows_and_empty_tables(table, odd_rows):
    found = near_copy_groups(table(odd_rows)).collect()
    assert len(found) == len(odd_rows)
    hello = [r for r in found if r.n_shingles == 1 and r.component_id == 3]
    assert len(hello) == 4 and sum(r.kept for r in hello) == 1
    assert drop_near_copies(table(odd_rows)).count() == sum(r.kept for r in found)
    assert near_copy_groups(table([])).count() == 0
    assert mark_copies(table([])).count() == 0
