"""Area and patch jobs on one frame drawn by hand, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from rainscape.plans import objects, patches

ROWS, COLS = 14, 16
#: Rain rates by pixel: a square, a diagonal, a single pixel and a missing value.
SQUARE = {(1, 1): 1.0, (1, 2): 2.0, (2, 1): 3.0, (2, 2): 4.0}
DIAGONAL = {(5, 5): 6.0, (6, 6): 7.0, (7, 7): 8.0}
SINGLE = {(1, 13): 9.0}
MISSING = {(3, 15): float("nan")}


@pytest.fixture(scope="module")
def drawn(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("drawn"))
    day = dt.date(2021, 1, 5)
    tables = {
        "product_catalog": (
            [("HFO", day, day, ROWS, COLS, 0, 0, 1000, "mm/h", 150, None)],
            "product string, first_day date, last_day date, grid_rows int, grid_cols int, corner_x_km int, "
            "corner_y_km int, pixel_m int, units string, step_seconds int, description string",
        ),
        "scan_files": (  # a made-up scan without payload
            [(7, "2021/21005/HFO21005.zip", "HFO210050000AA.801", dt.datetime(2021, 1, 6), bytearray(b"radar=A\nend_header\n"))],
            "file_id long, archive string, member string, landed_at timestamp_ntz, content binary",
        ),
        "rain_cells": (
            [(7, day, i, j, v, 0) for (i, j), v in (SQUARE | DIAGONAL | SINGLE | MISSING).items()],
            "file_id long, day date, i int, j int, precip double, mask byte",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_areas(spark, drawn):
    assert rows(objects.area_counts(spark, drawn), "area_id", "area") == {(17, 4), (85, 3), (29, 1)}
    assert rows(objects.area_filter(spark, drawn), "area_id", "area") == {(17, 4), (85, 3)}
    assert rows(objects.area_filter(spark, drawn, 1, 3), "area_id", "area") == {(85, 3), (29, 1)}


def test_labels(spark, drawn):
    want = {p: (n, len(area)) for n, area in enumerate((SQUARE, DIAGONAL, SINGLE), 1) for p in area}
    assert rows(objects.label_table(spark, drawn), "i", "j", "label", "area") == {(*p, *v) for p, v in want.items()}
    dense = {(r.i, r.j): (r.labels_area, r.in_area) for r in objects.dense_labels(spark, drawn).collect()}
    assert dense == {(i, j): (want.get((i, j), (0,))[0], (i, j) in want) for i in range(ROWS) for j in range(COLS)}


def test_wide_buffer_joins_square_and_diagonal(spark, drawn):
    found = rows(objects.buffered_areas_5x5(spark, drawn), "i", "j", "area_id", "area")
    assert found == {(*p, 0, 7) for p in SQUARE | DIAGONAL} | {(1, 13, 11, 1)}


def test_windows_and_keys(spark, drawn):
    windows = {(1, 0, 2, 2, 0, 8, 0, 8), (2, 0, 7, 7, 4, 12, 4, 12), (3, 0, 1, 13, 0, 8, 8, 16)}
    bounds = ["r0", "r1", "c0", "c1"]
    assert rows(patches.patch_windows(spark, drawn), "label", "tile_seq", "row", "col", *bounds) == windows
    areas = {1: 17, 2: 85, 3: 29}
    assert rows(patches.label_patches(spark, drawn), "label", "area_id", *bounds) == {(w[0], areas[w[0]], *w[4:]) for w in windows}
    keys = rows(patches.upper_left_keys(spark, drawn), "label", "key", "decoded_row", "decoded_col")
    assert keys == {(1, "0-0", 0, 0), (2, "4-4", 4, 4), (3, "0-8", 0, 8)}


def test_patch_pixels(spark, drawn):
    found = {(r.label, r.i, r.j): r.value for r in patches.patch_pixels(spark, drawn).collect()}
    inside = {1: SQUARE | DIAGONAL, 2: DIAGONAL, 3: SINGLE | {(3, 15): None}}
    corners = {1: (0, 0), 2: (4, 4), 3: (0, 8)}
    assert found == {
        (n, i, j): inside[n].get((i, j), 0.0) for n, (r, c) in corners.items() for i in range(r, r + 8) for j in range(c, c + 8)
    }


def test_daily_summary(spark, drawn):
    found = patches.patch_daily_summary(spark, drawn).collect()
    assert [tuple(r) for r in found] == [
        ("HFO", dt.date(2021, 1, 5), 3, 1, 9.0, pytest.approx((31 / 64 + 21 / 64 + 9 / 63) / 3), 1)
    ]
