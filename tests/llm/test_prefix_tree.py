"""The tree of shared beginnings against a tree built in plain Python. All conversations are made up."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from rainscape.llm.prefix_tree import tree_summary
from rainscape.llm.spilling import SpillingQueue

SCHEMA = "text string, conv_id long, turn int, role string, node string, depth int"


def by_hand(turns, conversations):
    said = {c: [] for c in conversations}
    for text, conv, turn, role, *_ in sorted(turns, key=lambda r: (r[1] is not None, r[1], r[2] is not None, r[2])):
        if conv is not None:
            said.setdefault(conv, []).append((role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv, steps in sorted(said.items()):
        ends[tuple(steps)].append(conv)
        for d in range(len(steps) + 1):
            members[tuple(steps[:d])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[node]]
        words = len(node[-1][1].split()) if node else 0
        totals[node] = (sum(b[0] for b in below) or 1, sum(b[1] for b in below) + (len(members[node]) - 1) * words)
    return sorted(
        (
            convs[0], len(node), members[node[:-1]][0] if node else -1, len(convs), len(children[node]), *totals[node],
            sha256(",".join(map(str, ends[node])).encode()).hexdigest(),
        )
        for node, convs in members.items()
    )


def rows(found):
    return sorted((*r[:2], -1 if r[2] is None else r[2], *r[3:]) for r in found.collect())


@pytest.mark.parametrize("shard, most", [(10_000, 200_000), (5, 3), (1, 2), (0, 2)])
def test_tree(spark, shard, most):
    rng = random.Random(1)
    turns = []
    for conv in range(120):
        for turn in range(rng.randrange(1, 7)):
            text = rng.choice(["yes", "no thanks", None]) if turn or conv % 3 else "the usual opening"
            turns.append((text, conv, turn or None, rng.choice(["user", None]) if turn > 2 else "user", "x", 1))
    turns += [(f"long talk {t}", c, t, "user", "x", 1) for c in (500, 501, 502) for t in range(300)]
    turns += [("no id", None, 1, "user", "x", 1), ("a b", 700, 3, "", "x", 1), ("a b", 700, 3, "", "x", 1)]
    silent = [900, 30, 901]
    table = spark.createDataFrame(turns, SCHEMA).repartition(4)
    convs = spark.createDataFrame([(c,) for c in [*silent, None, 900]], "conv_id long")
    assert rows(tree_summary(table, convs, shard, most)) == by_hand(turns, silent)


def test_tables_without_turns(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert tree_summary(turns).count() == 0
    convs = spark.createDataFrame([(12,), (9,)], "conv_id long")
    assert rows(tree_summary(turns, convs)) == by_hand([], [9, 12])


def test_queue_keeps_its_order(tmp_path):
    rng = random.Random(2)
    queue, want = SpillingQueue(str(tmp_path), most=10), []
    for i in range(500):
        message = (rng.randrange(2**40).to_bytes(24, "big"), i, -i)
        queue.push(message)
        want.append(message)
        if i % 3 == 0:
            assert queue.first() == min(want)[0]
            want.remove(queue.pop())
    assert queue.spilled > 3 and len(queue.waiting) <= 10
    assert [queue.pop() for _ in want] == sorted(want) and queue.first() is None
    assert not list(tmp_path.iterdir())
