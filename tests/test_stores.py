"""Stores and calendar periods on small made-up frames and pixels."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from rainscape.operators import labelling, timeaxis
from rainscape.plans import ingest as I
from rainscape.sinks import stores
from rainscape.sources import tables as S


def axis(spark, start: str, end: str):
    return spark.sql(
        f"SELECT 'AAA' AS product, explode(sequence(TIMESTAMP_NTZ '{start}', TIMESTAMP_NTZ '{end}', INTERVAL 12 HOURS)) AS time,"
        " false AS filled"
    )


def test_whole_first_period_is_kept(spark):
    starts = lambda start: [
        r.period_start.month
        for r in timeaxis.periods(axis(spark, start, "2021-03-10 00:00:00"), complete_only=True).orderBy("period_start").collect()
    ]
    assert starts("2021-01-01 00:00:00") == [1, 2]
    assert starts("2021-01-01 12:00:00") == [2]


def test_half_months(spark):
    rows = timeaxis.periods(axis(spark, "2021-02-14 12:00:00", "2021-03-01 00:00:00"), freq="half_month")
    day = dt.datetime
    assert [tuple(r)[1:4] for r in rows.orderBy("period_start").collect()] == [
        (day(2021, 2, 1), day(2021, 2, 15), 1), (day(2021, 2, 15), day(2021, 3, 1), 28), (day(2021, 3, 1), day(2021, 3, 15), 1),
    ]


def series(spark, product, period, value):
    return spark.range(6).select(
        F.lit(product).alias("product"), F.lit(period).cast("date").alias("period"),
        (F.col("id") % 2).cast("int").alias("i"), F.col("id").cast("int").alias("j"), F.array(F.lit(value)).alias("series"),
    )


def test_rewriting_a_product_leaves_others(spark, tmp_path):
    path = f"{tmp_path}/store"
    for product, period, value in [("A", "2021-01-01", 1.0), ("B", "2021-01-01", 2.0), ("A", "2021-02-01", 3.0), ("A", "2021-01-01", 4.0)]:
        stores.write_pixel_major(series(spark, product, period, value), path)
    found = spark.read.parquet(path).groupBy("product", F.col("period").cast("string")).agg(F.count("*"), F.max("series")).collect()
    assert {tuple(r[:3]) + (r[3][0],) for r in found} == {
        ("A", "2021-01-01", 6, 4.0), ("B", "2021-01-01", 6, 2.0), ("A", "2021-02-01", 6, 3.0),
    }


def test_few_series_are_unpacked_at_once(spark, tmp_path):
    """A reader unpacks a row group's series together, so a group holds few of them."""
    rows = spark.range(1000).select(
        F.lit("A").alias("product"), F.lit("2021-01-01").cast("date").alias("period"), F.lit(0).alias("i"),
        F.col("id").cast("int").alias("j"), F.array_repeat(F.lit(0.0), 500).alias("series"),
    )
    stores.write_pixel_major(rows.coalesce(1), f"{tmp_path}/store")
    (file,) = tmp_path.glob("store/*/*/*.parquet")
    held = pq.ParquetFile(file).metadata
    assert held.num_rows == 1000
    assert max(held.row_group(k).num_rows for k in range(held.num_row_groups)) <= 100


def test_time_major_files_are_in_order(spark, tmp_path):
    pixels = axis(spark, "2021-01-01 00:00:00", "2021-01-09 00:00:00").crossJoin(spark.range(40)).select(
        "product", "time", F.to_date("time").alias("day"), (F.col("id") % 8).cast("int").alias("i"),
        F.col("id").cast("int").alias("j"), F.when(F.col("id") == 3, 700.0).otherwise(1.5).alias("precip"), F.lit(0).cast("tinyint").alias("mask"),
    )
    path = f"{tmp_path}/time-major"
    assert stores.write_time_major(pixels.orderBy(F.rand(1)), path, 3) == 17
    for file in spark.read.parquet(path).select(F.input_file_name()).distinct().collect():
        rows = spark.read.parquet(file[0]).coalesce(1).select("time", "i", "j").collect()
        assert rows == sorted(rows)


def test_only_a_missing_store_is_empty(spark, tmp_path):
    assert stores.written_days(spark, f"{tmp_path}/none").count() == 0
    with pytest.raises(Exception):
        (tmp_path / "broken.parquet").write_bytes(b"no parquet")
        stores.written_days(spark, f"{tmp_path}/broken.parquet").count()


def test_node_ids_hold_wide_grids(spark):
    pixels = spark.createDataFrame([(1, 0, 1_500_000), (1, 1, 451_424), (1, 1, 451_425)], "frame long, i int, j int")
    labelled = labelling.label_pixels(pixels, ["frame"])
    assert {tuple(r) for r in labelled.select("i", "j", "root_i", "root_j").collect()} == {
        (0, 1_500_000, 0, 1_500_000), (1, 451_424, 1, 451_424), (1, 451_425, 1, 451_424),
    }


def test_a_stopped_daily_build_is_finished_in_its_store(spark, sf0001, tmp_path):
    """A store that holds only the earlier deliveries' days gets the others; a further run changes nothing."""
    members, cells = S.scan_files(spark, sf0001), S.rain_cells(spark, sf0001)
    whole, store = f"{tmp_path}/whole", f"{tmp_path}/store"
    log = sorted(stores.build_daily_archive(members, cells, whole).collect(), key=str)
    half = I.frames_from_chosen(I.chosen_scans(members))
    days = sorted({r.day for r in half.select("day").distinct().collect()})
    stores.write_frames(half.where(F.col("day") <= days[0]), f"{store}/frames")
    stores._write_days(I.build_pixels(half.where(F.col("day") <= days[0]), cells), f"{store}/pixels")
    stores.build_daily_archive(members, cells, store)

    def rows(path):
        return {
            name: sorted(spark.read.parquet(f"{path}/{name}").collect(), key=str) for name in ("frames", "pixels")
        }

    assert rows(store) == rows(whole)
    assert sorted(stores.build_daily_archive(members, cells, whole).collect(), key=str) == log
    assert rows(store) == rows(whole)


def test_times_do_not_follow_the_session_zone(spark):
    """Hours, months and delays stay the same across a spring clock change of the session's zone."""
    times = spark.sql("SELECT TIMESTAMP_NTZ '2021-03-28 02:30:00' AS a, TIMESTAMP_NTZ '2021-03-29 03:00:00.25' AS b")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "Europe/Zurich"):
            spark.conf.set("spark.sql.session.timeZone", name)
            a, b = F.col("a"), F.col("b")
            found = times.select(
                timeaxis.hour_start(a).cast("string"), timeaxis.period_start(a).cast("string"),
                timeaxis.microseconds(b) - timeaxis.microseconds(a),
            ).first()
            assert tuple(found) == ("2021-03-28 02:00:00", "2021-03-01 00:00:00", 88_200_250_000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_ingest_jobs_store_their_days_and_run_again(spark, sf0001, tmp_path):
    """Each job writes by product and day, and gives the same rows when it runs on its store again."""
    for job in (stores.archive_ingest_frames, stores.archive_ingest_pixels, stores.quarantine_report):
        store = f"{tmp_path}/{job.__name__}"
        first = sorted(map(str, job(spark, sf0001, store).collect()))
        assert first and sorted(map(str, job(spark, sf0001, store).collect())) == first
        assert list((tmp_path / job.__name__).glob("**/product=*/day=*/*.parquet"))
