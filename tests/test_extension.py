"""Extending the archive by fresh scans, against a plain Python version."""

from __future__ import annotations

import datetime as dt
import struct
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rainscape.plans.payloads import scan_payload_decode
from rainscape.sinks import extension
from rainscape.sinks.stores import archive_ingest_frames
from rainscape.sources import tables as S


def scan_time(member):
    """Time of a well-formed scan name on the 150-second grid, else None."""
    digits = member[3:12]
    if len(member) != 18 or member[14:] != ".801" or not digits.isdigit() or not (member[:3] + member[12:14]).isupper():
        return None
    try:
        day = dt.datetime.strptime(digits[:5], "%y%j")
        time = day.replace(hour=int(digits[5:7]), minute=int(digits[7:9]))
    except ValueError:
        return None
    if digits[8] in "27":
        time += dt.timedelta(seconds=30)
    return time if (time - day).total_seconds() % 150 == 0 else None


def letters(content):
    radars = b""
    for line in bytes(content).split(b"end_header")[0].split(b"\n"):
        if line.split(b"=")[0] == b"radar":
            radars = line.split(b"=")[1]
    return sum(chr(c).isalpha() and c < 128 for c in radars)


def test_new_days_are_added_once(spark, sf0001, tmp_path):
    store = f"{tmp_path}/store"
    found = {(r["product"], r.time): r for r in extension.archive_extend(spark, sf0001, store).collect()}

    fields = defaultdict(list)
    for r in scan_payload_decode(spark, sf0001).select("scan_id", "precip").collect():
        fields[r.scan_id].append(r.precip)
    old = {(r["product"], r.day) for r in archive_ingest_frames(spark, sf0001).select("product", "day").distinct().collect()}
    best = {}
    for r in S.fresh_scans(spark, sf0001).collect():
        time = scan_time(r.member or "")
        if time and r.scan_id in fields and (r.member[:3], time.date()) not in old:
            key = r.member[:3], time
            best[key] = min(best.get(key, (0, "~", 0)), (-letters(r.content), r.member, r.scan_id))
    assert best
    steps = {(p, dt.datetime.combine(t.date(), dt.time()) + dt.timedelta(seconds=150 * k)) for p, t in best for k in range(576)}
    assert found.keys() == steps
    for key, r in found.items():
        if key not in best:
            assert r.filled and r.scan_id is r.wet_pixels is r.null_pixels is r.mean_rain is None
            continue
        values = fields[best[key][2]]
        known = [v for v in values if v is not None]
        assert (r.scan_id, r.filled, r.null_pixels) == (best[key][2], False, len(values) - len(known))
        assert r.wet_pixels == sum(v >= 0.1 for v in known)
        assert r.mean_rain == (pytest.approx(sum(known) / len(known)) if known else None)

    # the series of the months that grew hold the new steps, with the same rain
    series = spark.read.parquet(f"{store}/series").select("product", F.explode("series").alias("s")).select("product", "s.*")
    sums = {(r["product"], r.time): r for r in series.groupBy("product", "time").agg(F.sum("precip").alias("rain"), F.count("precip").alias("n")).collect()}
    frames = spark.read.parquet(f"{store}/frames").select("product", "time").distinct()
    assert sums.keys() == {tuple(r) for r in frames.collect()}
    for key, r in found.items():
        assert sums[key].n == (0 if r.filled else sum(v is not None for v in fields[r.scan_id]))
        if r.mean_rain is not None:
            assert sums[key].rain / sums[key].n == pytest.approx(r.mean_rain)

    bad = spark.read.parquet(f"{store}/undecodable").collect()
    assert extension.archive_extend(spark, sf0001, store).isEmpty()
    assert sorted(spark.read.parquet(f"{store}/undecodable").collect()) == sorted(bad)
    assert frames.count() == len(sums)


def test_best_scan_and_odd_payloads(spark, sf0001, tmp_path):
    """Made-up scans for two far days: rivals for one time, a field without values, a cut payload, a bad name."""
    catalog = S.product_catalog(spark, sf0001)
    grid = catalog.first()
    product, size = grid["product"], grid.grid_rows * grid.grid_cols

    def scan(radar, code, cut=0):
        head = f"row={grid.grid_rows}\ncolumn={grid.grid_cols}\nradar={radar}\nend_header\n".encode()
        return bytearray(head + struct.pack(f"<{size}H", *[code] * size) + bytes(size))[: -cut or None]

    rows = [
        (1, f"{product}410010000AA.801", scan("A", 100)), (2, f"{product}410010000BB.801", scan("AB", 250)),
        (3, f"{product}410010002AA.801", scan("A", 65535)), (4, f"{product}410010005AA.801", scan("A", 5, cut=1)),
        (5, f"{product}41999.801", scan("A", 5)), (6, f"{product}410020001AA.801", scan("A", 5)),
    ]
    fresh = spark.createDataFrame(rows, "scan_id long, member string, content binary")
    store = f"{tmp_path}/store"
    extension.stores.build_daily_archive(S.scan_files(spark, sf0001), S.rain_cells(spark, sf0001), store)
    found = extension.extend_archive(fresh, catalog, store).orderBy("time").collect()
    assert len(found) == 576 and [r.filled for r in found[:3]] == [False, False, True]
    assert tuple(found[0])[2:] == (2, False, size, 0, pytest.approx(2.5))
    assert tuple(found[1])[2:] == (3, False, 0, size, None)
    bad = {(r.scan_id, r.error_class) for r in spark.read.parquet(f"{store}/undecodable").collect()}
    assert bad == {(4, "bad_payload"), (5, "bad_name")}
