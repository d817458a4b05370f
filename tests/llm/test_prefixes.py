"""The prefix tree of conversations against a plain tree. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from tidewater.llm import prefixes

TURNS = "conv_id long, turn int, role string, text string, node string, depth string"


def plain_tree(said, ids):
    """Rows (smallest member, depth, its parent's, members, children, leaves, saved characters, members that end here)."""
    members, below = defaultdict(list), defaultdict(set)
    for i in ids:
        turns = tuple(said.get(i, ()))
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(i)
            if depth:
                below[turns[:depth - 1]].add(turns[:depth])

    def subtree(node):
        sums = [subtree(child) for child in below[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        return sum(s[0] for s in sums) or 1, saved + sum(s[1] for s in sums)

    return sorted((min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), len(below[node]), *subtree(node),
                   tuple(sorted(i for i in m if tuple(said.get(i, ())) == node))) for node, m in list(members.items()))


@pytest.mark.parametrize("cells", [1 << 16, 8])
def test_tree_matches_a_plain_one(spark, monkeypatch, cells):
    for name in ("FEWEST_CELLS", "MOST_CELLS", "PIECE"):
        monkeypatch.setattr(prefixes, name, cells)
    rnd = random.Random(2)
    said = {i: [(rnd.choice("ab"), rnd.choice(["", "x", "hé", "ab"])) for _ in range(rnd.randrange(1, 6))] for i in range(60)}
    said |= {i: [("user", "same"), ("assistant", "answer"), ("user", "thanks")] for i in range(100, 140)}
    said[200] = [("user", f"turn {i}") for i in range(300)]
    rows = [(i, turn if turn else None, role, text or None, "clash", None) for i, turns in said.items() for turn, (role, text) in enumerate(turns)]
    rnd.shuffle(rows)
    every = [(i,) for i in [*said, 300, 301]]
    nodes, ends = prefixes.prefix_tree(spark.createDataFrame(rows, TURNS), spark.createDataFrame(every, "conv_id long"))
    ended = defaultdict(list)
    for r in ends.collect():
        ended[r.node].append(r.conv_id)
    got = sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves,
                  r.saved_tokens, tuple(sorted(ended[r.node]))) for r in nodes.collect())
    assert got == plain_tree(said, [i for i, in every])


def test_digests_of_ids(spark):
    groups = {"a": [5000, 4, 70_000, 11, 9], "b": [-3, 2], "c": [0]}
    rows = [(i, g) for g, ids in groups.items() for i in ids]
    got = dict(map(tuple, prefixes.id_digests(spark.createDataFrame(rows, "conv_id long, node string")).select("node", "digest").collect()))
    assert got == {g: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest() for g, ids in groups.items()}


def test_no_conversations(spark):
    nodes, ends = prefixes.prefix_tree(spark.createDataFrame([], TURNS))
    assert nodes.collect() == [] == ends.collect()
