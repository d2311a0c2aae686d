"""Storm tracks and rain cores against plain Python versions."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict

import pytest
from rainscape.plans import cores
from rainscape.plans.field import open_archive

AROUND = [(a, b) for a in (-1, 0, 1) for b in (-1, 0, 1) if a or b]


@pytest.fixture(scope="module")
def field(spark, sf0001):
    """Values from 0.1 mm/h on by product and time, as a map from pixel to value."""
    archive = open_archive(spark, sf0001)
    frames = defaultdict(dict)
    for r in archive.mask_pixels(0.1).collect():
        frames[r.product, r.time][r.i, r.j] = r.value
    return frames, {r.product: r.grid_cols for r in archive.grids.collect()}


def areas(cells):
    left, found = set(cells), []
    while left:
        todo = [left.pop()]
        area = set(todo)
        while todo:
            i, j = todo.pop()
            near = {(i + a, j + b) for a, b in AROUND} & left
            left -= near
            area |= near
            todo += near
        found.append(area)
    return found


def reached(cells, start, least, strictly=False):
    """Pixels that chains of values from ``least`` on join to ``start``."""
    inside = {c: v for c, v in cells.items() if v > least or v == least and not strictly}
    return next((a for a in areas(inside) if start in a), set())


def heaviest_by_hand(edges):
    edges = list(edges)
    best = 0.0
    for size in range(1, len(edges) + 1):
        for some in itertools.combinations(edges, size):
            if len({e[0] for e in some}) == len({e[1] for e in some}) == size:
                best = max(best, sum(e[2] for e in some))
    return best


def test_cores_equal_a_search_for_every_pixel(spark, sf0001, field):
    frames, width = field
    some = sorted(frames, key=lambda f: len(frames[f]))[:: len(frames) // 12]
    rng = random.Random(7)
    for k in range(3):  # made-up frames with few distinct values
        t = dt.datetime(2000, 1, 1 + k)
        frames["HFO", t] = {(i, j): rng.choice([0.1, 0.5, 2.0]) for i in range(9) for j in range(9) if rng.random() < 0.7}
        some.append(("HFO", t))
    want = set()
    for product, time in some:
        cells, w = frames[product, time], width[product]
        rank = lambda c: (-cells[c], c[0] * w + c[1])
        for area in areas(cells):
            for cell in area:
                higher = [c for c in area if rank(c) < rank(cell)]
                saddle = next((v for v in sorted(set(cells.values()), reverse=True) if v <= cells[cell] and reached(cells, cell, v) & set(higher)), None)
                if saddle == cells[cell]:
                    continue
                above = area if saddle is None else reached(cells, cell, saddle, strictly=True)
                parent = (None, None) if saddle is None else min(reached(cells, cell, saddle), key=rank)
                want.add((product, time, *cell, min(i * w + j for i, j in area), cells[cell], saddle, *parent, len(above)))
    rows = [(p, t, i, j, v) for p, t in some for (i, j), v in frames[p, t].items()]
    pixels = spark.createDataFrame(rows, "product string, time timestamp_ntz, i int, j int, value double").repartition(5)
    found = list(map(tuple, cores.nested_cores(pixels, open_archive(spark, sf0001).grids).collect()))
    assert len(found) == len(set(found)) > 30 and set(found) == want
