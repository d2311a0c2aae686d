"""Quantile summaries, catchments and availability breaks against plain Python versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from rainscape.plans import breaks, catchments, quantiles
from rainscape.plans.field import open_archive


def test_quantiles_from_monthly_summaries(spark):
    rng = random.Random(8)
    rows = []  # made-up series: one pixel with many values over three months, others with few
    for k in range(9000):
        rows.append(("HFO", dt.datetime(2021, 1, 1) + dt.timedelta(seconds=150 * 5 * k), 0, 0, round(rng.expovariate(0.5), 2)))
    rows += [("HFO", dt.datetime(2021, 6, d), d % 3, 1, v) for d in range(1, 20) for v in (0.05, float(d), None)]
    table = spark.createDataFrame(rows, "product string, time timestamp_ntz, i int, j int, value double").repartition(4)
    months = quantiles.monthly_summaries(table)
    found = quantiles.quantiles(months.unionByName(quantiles.merged(months, "all"))).collect()
    values = defaultdict(list)
    for _, time, i, j, v in rows:
        if v is not None and v >= 0.1:
            values[i, j, f"{time:%Y-%m}"].append(v)
            values[i, j, "all"].append(v)
    assert {(r.i, r.j, r.period) for r in found} == set(values) and len(found) == len(values)
    for r in found:
        x = np.array(values[r.i, r.j, r.period])
        assert r.n_wet == len(x) and x.min() <= r.q50 <= r.q90 <= r.q99 <= x.max()
        for share, q in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            assert (x < q).sum() <= (share + 0.01) * len(x) + 1 and (x <= q).sum() >= (share - 0.01) * len(x) - 1


def holds(corners, x, y):
    inside = False
    for (ax, ay), (bx, by) in zip(corners, [*corners[1:], corners[0]]):
        if (ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay):
            inside = not inside
    return inside


def test_catchments(spark, sf0001):
    archive = open_archive(spark, sf0001)
    grid = archive.catalog.first()
    west, south = grid.corner_x_km, grid.corner_y_km
    shapes = {
        "dented": [(1, 0), (14, 2), (12, 15), (7, 5)], "over the edge": [(-5.2, -3.1), (8.3, 4.2), (-6.4, 9.9)],
        "crossing": [(3.1, 3.2), (20.3, 18.1), (20.2, 3.3), (3.3, 18.4)], "outside": [(-9, -9), (-8, -9), (-8, -8)],
    }
    shapes["turned"] = [*shapes["dented"][2:], *shapes["dented"][:2]][::-1]
    shapes["closed"] = [*shapes["dented"], shapes["dented"][0]]
    rows = [(grid["product"], k, [(float(west + x), float(south + y)) for x, y in c]) for k, c in shapes.items()]
    polygons = spark.createDataFrame(rows, "product string, catchment string, corners array<struct<x: double, y: double>>")
    pixels = defaultdict(set)
    for r in catchments.pixels_inside(polygons, archive.catalog).collect():
        assert (r.i, r.j) not in pixels[r.catchment]
        pixels[r.catchment].add((r.i, r.j))
    for name, corners in shapes.items():
        assert pixels[name] == {
            (i, j) for i in range(grid.grid_rows) for j in range(grid.grid_cols) if holds(corners, j + 0.5, grid.grid_rows - i - 0.5)
        }
    assert pixels["dented"] == pixels["turned"] == pixels["closed"]

    listed, hours = defaultdict(list), {r.time.replace(minute=0, second=0) for r in archive.chosen.collect()}
    for r in archive.listed.collect():
        listed[r.time.replace(minute=0, second=0), r.i, r.j].append(r.value)
    found = {(r.catchment, r.hour): r for r in catchments.catchment_rainfall(archive, polygons).collect()}
    assert found.keys() == {(name, h) for name in shapes if name != "outside" for h in hours}
    for (name, hour), r in found.items():
        sums = [sum(v or 0 for v in listed[hour, *p]) * 150 / 3600 for p in pixels[name]]
        gone = sum(v is None for p in pixels[name] for v in listed[hour, *p])
        assert (r.n_pixels, r.n_missing) == (len(sums), gone)
        assert (r.rain_mm, r.max_mm) == pytest.approx((sum(sums) / len(sums), max(sums)))
    assert sum(r.n_missing for r in found.values())


def cost(n, k):
    return 10 - sum(x * math.log(x / n) for x in (k, n - k) if x)


def partitions(hours):
    if not hours:
        yield []
    for end in range(1, hours + 1):
        for rest in partitions(hours - end):
            yield [end, *(end + r for r in rest)]


def test_breaks_are_the_cheapest():
    rng = random.Random(9)
    for _ in range(60):
        n = np.array([24] * 9)
        k = np.array([rng.choice([0, 24, 24, 12, rng.randrange(25)]) for _ in n])
        priced = []
        for cuts in partitions(len(n)):
            priced.append((sum(cost(int(n[a:b].sum()), int(k[a:b].sum())) for a, b in zip([0, *cuts], cuts)), len(cuts), cuts))
        low = min(priced)[0]
        want = min((count, cuts) for total, count, cuts in priced if total <= low + 1e-6)[1]
        assert breaks.cheapest_stretches(n, k) == [0, *want]


def test_breaks_cover_every_hour(spark, sf0001):
    archive = open_archive(spark, sf0001)
    presence = {(r.radar, r.hour): (r.n, r.k) for r in breaks.hourly_presence(archive.frames).collect()}
    steps, heard = defaultdict(int), defaultdict(int)
    radars = {c.upper() for r in archive.frames.collect() for c in r.radar_names or "" if c.isascii() and c.isalpha()}
    for r in archive.frames.collect():
        hour = r.time.replace(minute=0, second=0)
        steps[hour] += 1
        for c in {c.upper() for c in r.radar_names or "" if c.isascii() and c.isalpha()}:
            heard[c, hour] += 1
    assert presence == {(c, h): (steps[h], heard[c, h]) for c in radars for h in steps}
    found = breaks.radar_breaks(spark, sf0001).collect()
    for radar in radars:
        own = sorted((r for r in found if r.radar == radar), key=lambda r: r.start)
        assert sum(r.n_steps for r in own) == sum(steps.values()) and sum(r.n_present for r in own) == sum(heard[radar, h] for h in steps)
        assert own[0].start == min(steps) and own[-1].end == max(steps)
        assert all(a.end < b.start for a, b in zip(own, own[1:]))
