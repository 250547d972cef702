"""Trees of conversations against plain recursion."""

import hashlib
import random
from collections import defaultdict

from saleswright.llm.prefix_tree import prefix_tree, turns_in_order
from saleswright.llm.tree_totals import subtree_totals

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_tree(rows, more_ids=()):
    """Every prefix with its members, by dictionaries."""
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    said = {conv: tuple(t[2:] for t in sorted(found)) for conv, found in turns.items()} | {i: () for i in more_ids if i not in turns}
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(said):
        ends[said[conv]].append(conv)
        for d in range(len(said[conv]) + 1):
            members[said[conv][:d]].append(conv)
    children = defaultdict(list)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    totals = {}
    for prefix in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[prefix]]
        saved = (len(members[prefix]) - 1) * len(prefix[-1][1]) if prefix else 0
        totals[prefix] = (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))
    return sorted(
        (
            found[0], len(prefix), members[prefix[:-1]][0] if prefix else None, len(found), len(children[prefix]), *totals[prefix],
            hashlib.sha256(",".join(map(str, ends[prefix])).encode()).hexdigest(),
        )
        for prefix, found in members.items()
    )


def test_equals_plain_recursion(spark):
    """Made-up chats: shared openings, copies, one very long one, null and repeated turns."""
    random.seed(2)
    rows = [(c, t, "ab"[t % 2], random.choice(["hi", "no", "", "ça va 😀"]), "x") for c in range(60) for t in range(random.randint(1, 6))]
    rows += [(c, t, "user", f"same {t}", "x") for c in range(100, 5000, 49) for t in range(3)]
    rows += [(7000, t, None, f"t{t}", "x") for t in range(300)] + [(7001, t, "", f"t{t}", "x") for t in range(200)]
    rows += [(8000, None, None, None, "x"), (8000, None, "user", "b", "x"), (8000, 1, "user", "b", "x"), (8000, 1, "user", "b", "x"), (8000, 1, "user", "a", "x")]
    more = [9000, 9001, 100]
    random.shuffle(rows)
    found = prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(7), spark.createDataFrame([(i,) for i in more], "conv_id long"))
    assert sorted(tuple(r) for r in found.collect()) == plain_tree(rows, more)


def test_without_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_positions(spark):
    rows = [(1, 5, "b", "x", "z"), (1, None, "a", None, "z"), (1, 2, "a", "y", "z"), (2, 9, None, "q", "z")]
    found = turns_in_order(spark.createDataFrame(rows, SCHEMA)).orderBy("conv_id", "position").collect()
    assert [tuple(r) for r in found] == [(1, 1, "a", ""), (1, 2, "a", "y"), (1, 3, "b", "x"), (2, 1, "", "q")]


def test_totals_of_several_trees(spark):
    parents = {1: None, 2: 1, 3: 2, 4: 3, 5: 4, 6: 4, 7: 1, 8: None}
    depth = lambda n: 0 if parents[n] is None else depth(parents[n]) + 1
    nodes = spark.createDataFrame([(n, p, depth(n), 10**n) for n, p in parents.items()], "node long, parent long, depth long, size long")
    found = {r.node: r["size"] for r in subtree_totals(nodes, ["size"]).collect()}
    total = lambda n: 10**n + sum(total(c) for c, p in parents.items() if p == n)
    assert found == {n: total(n) for n in parents}
