"""Hard negatives against a comparison of all vectors. The vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rainscape.llm import hard_negatives as H
from rainscape.llm.split_tree import SplitTree, distances

SCHEMA = "embedding array<double>, label int, vec_id long, rank string, score int, leaf int"


def by_hand(rows):
    whole = {i: (label, [int(np.floor(256 * x)) for x in vec]) for vec, label, i in rows}
    score = lambda a, b: sum(x * y for x, y in zip(whole[a][1], whole[b][1]))
    found = []
    for a in (i for i in whole if i % 10 == 0):
        ranked = sorted((-score(a, b), b) for b in whole if b != a)
        for p, positive in [x for x in ranked if whole[x[1]][0] == whole[a][0]][:5]:
            fits = [(s, b) for s, b in ranked if whole[b][0] != whole[a][0] and 80 * -p <= 100 * -s <= 100 * -p]
            found += [(a, positive, rank, b, -p, -s) for rank, (s, b) in enumerate(fits[:5], 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [4096, 40])
def test_hard_negatives(spark, monkeypatch, block):
    monkeypatch.setattr(H, "BLOCK", block)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 12))
    rows = [((centres[i % 6] + rng.normal(size=12) * 0.4).tolist(), int(rng.integers(3)), i) for i in range(900)]
    rows += [(rows[7][0], i % 2, 1000 + i) for i in range(150)]  # one very common vector
    rows += [([0.5, 0.25], 1, 2000), ([], 2, 2010), ([0.0] * 12, 7, 2020)]
    nan, inf = float("nan"), float("inf")
    odd = [(None, 1, 3000), ([1.0], None, 3010), ([nan], 1, 3020), ([inf], 1, 3030), ([None, 1.0], 1, 3040), ([1.0], 1, None)]
    table = spark.createDataFrame([(*r, "x", 1, 1) for r in [*rows, *rows[:20], *odd]], SCHEMA).repartition(5)
    found = H.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == by_hand(rows)
    assert H.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_tree_rules_out_far_leaves():
    rng = np.random.default_rng(6)
    vectors = np.repeat(rng.normal(size=(20, 8)) * 10, 100, axis=0) + rng.normal(size=(2000, 8)) * 0.1
    tree = SplitTree(vectors[::2])
    leaf, ranges = tree.place(vectors)
    for r in ranges:
        tree.learn_range(*r)
    least, greatest = np.full((50, 1), 0.1), np.full((50, 1), 2.0)
    found = set(zip(*map(np.ndarray.tolist, tree.search(vectors[:50], least, greatest, 1e-9))))
    apart = distances(vectors[:50], vectors)
    assert {(q, leaf[v]) for q, v in zip(*np.nonzero((apart >= 0.1) & (apart <= 2)))} <= found
    assert len(found) < 50 * tree.leaves / 2
