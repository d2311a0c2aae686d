"""Packing cells by frame, on a few cells made up for the test."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from rainscape.operators import packed as packing
from rainscape.operators.packed import RUN_CELLS, _pack_runs, cells_of, pack_frames
from rainscape.session import written_from_short_rows


def test_cells_are_packed_once_per_frame(spark):
    nan, none = float("nan"), None
    cells = [
        (1, 2, 0, 5.0, 0), (2, 0, 0, 1.0, 0), (1, 0, 1, 3.0, 0), (1, 0, 1, 4.0, 0), (1, 0, 1, 2.0, 1),
        (1, 1, 1, nan, 0), (1, 1, 1, 9.0, 0), (1, 1, 2, none, 0), (1, 1, 2, 8.0, 0), (3, 0, 0, 7.0, 0), (1, none, 4, 6.0, 0),
    ]
    cells = spark.createDataFrame(cells, "file_id long, i int, j int, precip double, mask tinyint").repartition(3)
    day = dt.datetime(2021, 7, 1)
    frames = spark.createDataFrame([(1, day), (2, day), (4, day)], "file_id long, time timestamp_ntz")
    packed = pack_frames(frames, cells)
    assert sorted((r.file_id, len(r.i)) for r in packed.select("file_id", "i").collect()) == [(1, 5), (2, 1), (4, 0)]
    rows = cells_of(packed, ["file_id"]).select("file_id", "i", "j", "precip", F.col("mask").cast("int")).collect()
    assert set(map(tuple, rows)) == {
        (1, none, 4, 6.0, 0), (1, 0, 1, 2.0, 1), (1, 1, 1, none, 0), (1, 1, 2, 8.0, 0), (1, 2, 0, 5.0, 0), (2, 0, 0, 1.0, 0),
    }


def test_every_value_of_a_pixel_is_kept_once(spark):
    nan, none = float("nan"), None
    cells = [(1, 0, 1, 3.0, 0), (1, 0, 1, 4.0, 0), (1, 0, 1, 3.0, 0), (1, 0, 1, 3.0, 1), (1, 0, 2, nan, 0), (1, 0, 2, none, 0), (1, 0, 2, 5.0, none)]
    cells = spark.createDataFrame(cells, "file_id long, i int, j int, precip double, mask tinyint").repartition(3)
    frames = spark.createDataFrame([(1, dt.datetime(2021, 7, 1))], "file_id long, time timestamp_ntz")
    rows = cells_of(pack_frames(frames, cells, every_value=True), ["file_id"]).collect()
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, [
        (1, 0, 1, 3.0, 0), (1, 0, 1, 4.0, 0), (1, 0, 1, 3.0, 1), (1, 0, 2, none, 0), (1, 0, 2, 5.0, none),
    ]))


def test_tasks_grow_with_the_cells(spark, monkeypatch):
    monkeypatch.setattr(packing, "CELLS_A_TASK", 10)
    cells = spark.range(300).selectExpr("id % 50 as file_id", "int(id) i", "0 j", "1.5d precip", "tinyint(0) mask")
    frames = spark.range(50).selectExpr("id as file_id", "timestamp_ntz'2021-07-01 00:00:00' as time")
    packed = pack_frames(frames, cells)
    assert packed.rdd.getNumPartitions() == 30 > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert [r.n for r in packed.selectExpr("size(i) as n").collect()] == [6] * 50
    assert pack_frames(frames, cells, n_cells=1000).rdd.getNumPartitions() == 100


def test_cells_without_a_scan_number_are_packed_by_product_and_time(spark):
    day = dt.datetime(2021, 7, 1)
    later = day + dt.timedelta(minutes=5)
    cells = [("ABC", later, 1, 0, 2.0, 0), ("ABD", day, 0, 0, 3.0, 0), ("ABC", day, 0, 1, 4.0, 0), ("ABC", later, 0, 3, 5.0, 1), ("XYZ", day, 0, 0, 6.0, 0)]
    cells = spark.createDataFrame(cells, "product string, time timestamp_ntz, i int, j int, precip double, mask tinyint").repartition(3)
    frames = spark.createDataFrame([("ABC", day, 1), ("ABC", later, 2), ("ABD", day, 3), ("ABD", later, 4)], "product string, time timestamp_ntz, file_id long")
    packed = pack_frames(frames, cells, keys=["product", "time"])
    assert {r.file_id: (r.i, r.j, r.precip, r["mask"]) for r in packed.collect()} == {
        1: ([0], [1], [4.0], [0]), 2: ([0, 1], [3, 0], [5.0, 2.0], [1, 0]), 3: ([0], [0], [3.0], [0]), 4: ([], [], [], []),
    }


def test_cells_travel_in_short_rows():
    n = 2 * RUN_CELLS + 5
    scan = np.repeat([7, 8], [n, 3])
    at = np.arange(n + 3, dtype=np.int32)
    batch = pa.RecordBatch.from_arrays(
        [pa.array(scan), pa.array(at), pa.array(at), pa.array(at * 0.5), pa.array(at.astype(np.int16))], ["file_id", "i", "j", "precip", "rank"]
    )
    runs = next(_pack_runs(iter([batch])))
    assert runs.column("file_id").to_pylist() == [7, 7, 7, 8]
    assert runs.column("i").value_lengths().to_pylist() == [RUN_CELLS, RUN_CELLS, 5, 3]
    assert runs.column("precip").flatten().to_pylist() == (at * 0.5).tolist()


def test_writing_short_rows_leaves_the_session_as_it_was(spark):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key, None)
    assert written_from_short_rows(spark.range(3), "short-rows").count() == 3
    assert spark.conf.get(key, None) == before
