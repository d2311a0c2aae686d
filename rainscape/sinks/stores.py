"""Partitioned Parquet stores of the archive.

* daily frame store — partitioned by product and day, written with dynamic
  partition overwrite, so a rerun or an incremental run replaces exactly the
  product days it writes;
* daily archive — frames, pixels and quarantined members by product and day;
  a run adds only the days that are not there yet;
* time-major store — quantised 16-bit codes, partitioned by day, each file
  sorted by (time, i, j); range partitioning on (day, time) spreads a storm
  day over several tasks instead of one;
* pixel-major store — per product, calendar period and pixel the whole series
  of the period; partitioned by period and product, and rewriting a product's
  period replaces only that.

Store paths are arguments.  The ``(spark, folder)`` jobs write below the
session's checkpoint folder (a shared folder on a cluster) and read the
written store back.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rainscape.functions import codec as C
from rainscape.functions import names as N
from rainscape.operators.packed import cells_of, packing_tasks
from rainscape.operators.timeaxis import periods
from rainscape.plans import ingest as I
from rainscape.plans.field import open_archive
from rainscape.plans.rainfall import monthly_series
from rainscape.session import scratch_path, written, written_from_short_rows
from rainscape.sources import tables as S

FRAME_STORE_COLUMNS = [*I.FRAME_COLUMNS]
TIME_MAJOR_COLUMNS = ["product", "time", "day", "i", "j", "precip_code", "mask_code"]
#: Rows of a row group of pixel series, and the most files that a task writes side by side.
ROWS_OF_SERIES = 64
OPEN_FILES = 200


def _target_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


# ---- daily frame store ------------------------------------------------------


def write_frames(frames: DataFrame, path: str, extra: dict[str, object] | None = None) -> None:
    """Write frame rows partitioned by (product, day), replacing only those product days."""
    out = frames
    for name, value in (extra or {}).items():
        out = out.withColumn(name, F.lit(value))
    (
        out.repartition("product", "day")
        .sortWithinPartitions("time")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("product", "day")
        .parquet(path)
    )


def written_days(spark: SparkSession, path: str) -> DataFrame:
    """(product, day) groups already in a frame store; empty when the store does not exist."""
    days = "product string, day date"
    try:
        return spark.read.schema(days).parquet(path).distinct()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":  # an unreadable store is not an empty one
            raise
        return spark.createDataFrame([], days)


def build_new_days(spark: SparkSession, scan_files: DataFrame, path: str, run: int) -> None:
    """Build frames from ``scan_files`` and write only product days not yet in the store."""
    frames = I.build_frames(scan_files)
    new = frames.join(written_days(spark, path), ["product", "day"], "left_anti")
    write_frames(new, path, {"run": run})


def incremental_new_days(
    spark: SparkSession, folder: str, cutoff: dt.datetime = dt.datetime(2021, 7, 1), store: str | None = None
) -> DataFrame:
    """Two frame builds: rows landed before ``cutoff``, then all rows, skipping written days.

    The existing days of the second run come from the written store, and
    every write replaces only its own product-day partitions, so a run that is
    started again with the same ``store`` finishes the same table.  Without a
    ``store`` a new one is made.
    """
    path = store or scratch_path(spark, "frames-incremental")
    members = S.scan_files(spark, folder)
    build_new_days(spark, members.where(F.col("landed_at") < F.lit(cutoff.isoformat(" ")).cast("timestamp_ntz")), path, 1)
    build_new_days(spark, members, path, 2)
    return spark.read.parquet(path).select(*FRAME_STORE_COLUMNS, F.col("run").cast("int"))


# ---- daily archive: frames, pixels and quarantine ------------------------------

PIXEL_STORE_SCHEMA = "time timestamp_ntz, i int, j int, precip double, mask tinyint, product string, day date"
QUARANTINE_SCHEMA = "file_id long, archive string, member string, error_class string, product string, day date"


def _write_days(rows: DataFrame, path: str) -> None:
    """Write sorted rows by (product, day), replacing only the product days they hold."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("product", "day").parquet(path)


def _quarantined(parsed: DataFrame) -> DataFrame:
    """Scans that cannot be ingested, with the product and day of their archive."""
    return I.quarantine(parsed).withColumn("product", F.substring(N.archive_file_name(F.col("archive")), 1, 3))


def build_daily_archive(scan_files: DataFrame, rain_cells: DataFrame, path: str) -> DataFrame:
    """Add the product days not yet in the archive at ``path``; return the archive's log.

    ``pixels``, ``quarantine`` and ``frames`` are written below ``path`` by product
    and day.  Frames come last: a product day is done once they are there, so
    a stopped run leaves only days that the next one builds again, and days
    that are done never change.  Pixels are spread over tasks by time while they are
    still packed, so a storm day is no task's sole burden.
    """
    spark = scan_files.sparkSession
    parsed = written(I.latest_delivery(I.parse_members(scan_files)), "parsed-members")
    frames = I.frames_from_chosen(written(I.choose_scans(I.readable_scans(parsed)), "chosen-scans"))
    done = written(written_days(spark, f"{path}/frames"), "written-days")
    new = written(frames.join(done, ["product", "day"], "left_anti"), "new-frames")

    order = ["product", "day", "time"]
    packed = written_from_short_rows(I.packed_cells(new, rain_cells), "packed-frames")
    # a row per pixel takes several times the room of a packed cell when it is sorted
    tasks = packing_tasks(spark, 4 * rain_cells.count()) or _target_partitions(spark)
    pixels = cells_of(packed.repartitionByRange(tasks, *order), order).select(*I.PIXEL_COLUMNS)
    _write_days(pixels.sortWithinPartitions(*order, "i", "j"), f"{path}/pixels")
    _write_days(_quarantined(parsed).join(done, ["product", "day"], "left_anti").repartition("product", "day"), f"{path}/quarantine")
    write_frames(new, f"{path}/frames")
    return archive_log(spark, path)


def archive_log(spark: SparkSession, path: str) -> DataFrame:
    """Scans, gaps, pixels and quarantined members of every product day of a daily archive."""
    def stored(name: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{path}/{name}")

    counts = {
        "n_scans": stored("frames", "filled boolean, product string, day date").where(~F.col("filled")),
        "n_gaps": stored("frames", "filled boolean, product string, day date").where("filled"),
        "n_pixels": stored("pixels", PIXEL_STORE_SCHEMA),
        "n_quarantined": stored("quarantine", QUARANTINE_SCHEMA),
    }
    parts = [
        rows.groupBy("product", "day").agg(F.count(F.lit(1)).alias("_n")).withColumn("_of", F.lit(name))
        for name, rows in counts.items()
    ]
    log = functools.reduce(DataFrame.unionByName, parts).groupBy("product", "day").agg(*[
        F.coalesce(F.sum(F.when(F.col("_of") == name, F.col("_n"))), F.lit(0)).cast("bigint").alias(name) for name in counts
    ])
    return log.withColumn("written", F.col("n_scans") > 0)


def daily_archive_build(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Build the archive of frames, pixels and quarantined scans by day (a new one without ``store``); return its log."""
    path = store or scratch_path(spark, "daily-archive")
    return build_daily_archive(S.scan_files(spark, folder), S.rain_cells(spark, folder), path)


def archive_ingest_frames(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Clean frame table: one row per product and 2.5-minute step of every date with a scan.

    Frames and scans that cannot be ingested are written by day to ``store`` (a new one by
    default). A further run replaces their days by the same rows.
    """
    path = store or scratch_path(spark, "frame-archive")
    parsed = written(I.latest_delivery(I.parse_members(S.scan_files(spark, folder))), "parsed-members")
    _write_days(_quarantined(parsed).repartition("product", "day"), f"{path}/quarantine")
    frames = I.frames_from_chosen(written(I.choose_scans(I.readable_scans(parsed)), "chosen-scans"))
    write_frames(frames, f"{path}/frames")
    return spark.read.schema(frames.schema).parquet(f"{path}/frames").select(*FRAME_STORE_COLUMNS)


def archive_ingest_pixels(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Daily pixel table: the listed cells of every chosen scan, NaN as NULL.

    The table is part of a daily archive, sorted by time and pixel within each day; days that
    ``store`` has already are skipped.
    """
    path = store or scratch_path(spark, "daily-archive")
    build_daily_archive(S.scan_files(spark, folder), S.rain_cells(spark, folder), path)
    return spark.read.schema(PIXEL_STORE_SCHEMA).parquet(f"{path}/pixels").select(*I.PIXEL_COLUMNS)


def quarantine_report(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Scan members of current deliveries that cannot be ingested, with the reason, stored by day."""
    path = store or scratch_path(spark, "quarantine")
    parsed = I.latest_delivery(I.parse_members(S.scan_files(spark, folder)))
    _write_days(_quarantined(parsed).repartition("product", "day"), path)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path).select("file_id", "archive", "member", "day", "error_class")


# ---- time-major store -------------------------------------------------------


def time_major_codes(pixels: DataFrame) -> DataFrame:
    """Pixel rows with quantised codes: ``product, time, day, i, j, precip_code, mask_code``."""
    return pixels.select(
        "product", "time", "day", "i", "j",
        C.encode_precip(F.col("precip")).alias("precip_code"),
        C.encode_mask(F.col("mask")).alias("mask_code"),
    )


def write_time_major(pixels: DataFrame, path: str, partitions: int | None = None) -> int:
    """Overwrite the time-major store with the pixels' codes; return the out-of-range count.

    The count is gathered by an observation during the write, not by a
    second pass over the pixels. It stands after the shuffle, whose range
    sampling would otherwise count the rows a second time.
    """
    spark = pixels.sparkSession
    obs = Observation("precip_codes")
    n = partitions or _target_partitions(spark)
    ordered = pixels.repartitionByRange(n, "day", "time").sortWithinPartitions("day", "time", "i", "j")
    counted = ordered.observe(obs, F.count_if(C.precip_out_of_range(F.col("precip"))).alias("out_of_range"))
    time_major_codes(counted).write.mode("overwrite").partitionBy("day").parquet(path)
    return int(obs.get.get("out_of_range", 0))


def time_major_store(spark: SparkSession, folder: str) -> DataFrame:
    """The archive as 16-bit rain codes in time-major order (whole store replaced)."""
    path = scratch_path(spark, "time-major")
    write_time_major(open_archive(spark, folder).pixels, path)
    return spark.read.parquet(path).select(*TIME_MAJOR_COLUMNS)


# ---- pixel-major store ------------------------------------------------------


def write_pixel_major(series: DataFrame, path: str) -> None:
    """Write pixel series partitioned by period and product, replacing only those written.

    A task keeps a file open for each period and product it holds, since sorting the long
    series would write them to disk once more. Readers unpack a row group at a time, so few rows form one.
    """
    spark = series.sparkSession
    files = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(files)
    spark.conf.set(files, str(OPEN_FILES))
    try:
        (
            series.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "zstd")
            .option("parquet.block.row.count.limit", ROWS_OF_SERIES)
            .partitionBy("period", "product")
            .parquet(path)
        )
    finally:
        spark.conf.set(files, before)


def pixel_major_store(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, calendar month and pixel, the full rain series of the month."""
    path = scratch_path(spark, "pixel-major")
    write_pixel_major(monthly_series(open_archive(spark, folder)), path)
    return spark.read.parquet(path).select("product", "period", "i", "j", "series")


def half_month_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Half-month periods (from the 1st and the 15th) of each product, after storing the pixel series by them."""
    archive = open_archive(spark, folder)
    write_pixel_major(monthly_series(archive, "half_month"), scratch_path(spark, "pixel-major-half-months"))
    return periods(archive.frames, freq="half_month")


# ---------------------------------------------------------------------------
# SQL twins (DuckDB) of the store jobs' content, used by the tests.
# ---------------------------------------------------------------------------

TIME_MAJOR_STORE_SQL = "WITH " + I.FRAMES_CTES_SQL + "," + I.PIXELS_CTE_SQL + """,
c AS (SELECT *, round_even(precip / 0.01, 0) AS raw FROM pixels)
SELECT product, time, day, i, j,
       CAST(CASE WHEN raw IS NULL OR raw < 0 OR raw > 65534 THEN 65535 ELSE raw END AS INTEGER) AS precip_code,
       CAST(mask AS TINYINT) AS mask_code
FROM c"""

PIXEL_MAJOR_STORE_SQL = "WITH " + I.FRAMES_CTES_SQL + "," + I.PIXELS_CTE_SQL + """,
grid AS (
    SELECT product, CAST(i AS INTEGER) AS i, CAST(unnest(range(grid_cols)) AS INTEGER) AS j
    FROM (SELECT product, grid_cols, unnest(range(grid_rows)) AS i FROM product_catalog)
),
steps AS (
    SELECT g.product, g.i, g.j, f.time, CAST(date_trunc('month', f.time) AS DATE) AS period,
           CASE WHEN f.filled THEN NULL WHEN p.file_id IS NULL THEN 0.0 ELSE p.precip END AS precip
    FROM grid g JOIN frames f ON g.product = f.product
    LEFT JOIN pixels p ON p.file_id = f.file_id AND p.i = g.i AND p.j = g.j
)
SELECT product, period, i, j, list({'time': time, 'precip': precip} ORDER BY time) AS series
FROM steps GROUP BY product, period, i, j"""

INCREMENTAL_NEW_DAYS_SQL = """
WITH first_input AS (SELECT * FROM scan_files WHERE landed_at < TIMESTAMP '2021-07-01 00:00:00'),
run1 AS (
    SELECT * FROM (WITH """ + I.FRAMES_OF_SOURCE_SQL.replace("{source}", "first_input") + """
                   SELECT product, time, day, file_id, radar_availability, radar_names, radar_quality, filled
                   FROM frames)
),
run2 AS (
    SELECT * FROM (WITH """ + I.FRAMES_CTES_SQL + """
                   SELECT product, time, day, file_id, radar_availability, radar_names, radar_quality, filled
                   FROM frames)
)
SELECT *, 1 AS run FROM run1
UNION ALL
SELECT *, 2 AS run FROM run2
WHERE (product, day) NOT IN (SELECT DISTINCT product, day FROM run1)"""


QUARANTINE_REPORT_SQL = "WITH " + I.CURRENT_MEMBERS_SQL.replace("{source}", "scan_files") + "," \
    + I.PARSED_MEMBERS_SQL.replace("{members}", "current_members") + """,
classified AS (
    SELECT *, CASE WHEN NOT name_ok THEN 'bad_name'
                   WHEN header_status <> 'ok' THEN header_status END AS error_class
    FROM parsed WHERE is_scan IS DISTINCT FROM false
)
SELECT file_id, archive, member, """ + I.ARCHIVE_DAY_SQL + """ AS day, error_class
FROM classified WHERE error_class IS NOT NULL"""

DAILY_ARCHIVE_BUILD_SQL = "WITH " + I.FRAMES_CTES_SQL + "," + I.PIXELS_CTE_SQL + """,
bad AS (
    SELECT left(regexp_extract(archive, '[^/]*$'), 3) AS product, """ + I.ARCHIVE_DAY_SQL + """ AS day
    FROM parsed WHERE is_scan IS DISTINCT FROM false AND (NOT name_ok OR header_status <> 'ok')
),
counted AS (
    SELECT product, day, 1 - filled::INT AS scan, filled::INT AS gap, 0 AS pixel, 0 AS bad FROM frames
    UNION ALL SELECT product, day, 0, 0, 1, 0 FROM pixels
    UNION ALL SELECT product, day, 0, 0, 0, 1 FROM bad
)
SELECT product, day, CAST(sum(scan) AS BIGINT) AS n_scans, CAST(sum(gap) AS BIGINT) AS n_gaps,
       CAST(sum(pixel) AS BIGINT) AS n_pixels, CAST(sum(bad) AS BIGINT) AS n_quarantined, sum(scan) > 0 AS written
FROM counted GROUP BY product, day"""
