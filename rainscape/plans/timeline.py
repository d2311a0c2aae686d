"""Jobs over the frame table: outages, lateness, periods, completeness, bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rainscape.functions import names as N
from rainscape.operators import timeaxis as T
from rainscape.plans import ingest as I
from rainscape.plans.field import open_archive
from rainscape.sources import tables as S

STEPS_PER_DAY = 576


def outage_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive missing 2.5-minute steps per product."""
    return T.gap_runs(open_archive(spark, folder).frames).select("product", "start", "end", "n_steps")


def late_scans(spark: SparkSession, folder: str, late_hours: int = 24) -> DataFrame:
    """Chosen scans per product day, how many landed over ``late_hours`` after their time."""
    scans = I.chosen_scans(S.scan_files(spark, folder))
    return (
        scans.withColumn("_delay", T.microseconds(F.col("landed_at")) - T.microseconds(F.col("time")))
        .groupBy("product", F.to_date("time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_scans"),
            F.count_if(F.col("_delay") > F.lit(late_hours * 3600 * 1_000_000)).alias("n_late"),
            (F.max("_delay") / F.lit(3600.0 * 1_000_000)).alias("max_delay_hours"),
        )
    )


def month_periods(spark: SparkSession, folder: str, freq: str = "month", complete_only: bool = False) -> DataFrame:
    """Half-open calendar periods of each product's frame axis with step and gap counts."""
    return T.periods(open_archive(spark, folder).frames, "product", freq, complete_only)


def complete_day_select(spark: SparkSession, folder: str) -> DataFrame:
    """Product days whose every step has a scan, and the missing-step count of the others."""
    frames = open_archive(spark, folder).frames
    return (
        frames.groupBy("product", "day")
        .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("filled")).alias("missing_steps"))
        .select(
            "product", "day",
            ((F.col("missing_steps") == 0) & (F.col("_n") == STEPS_PER_DAY)).alias("complete"),
            "missing_steps",
        )
    )


def time_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """First and last frame time, step count, gap count and day count of each product."""
    frames = open_archive(spark, folder).frames
    return frames.groupBy("product").agg(
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.count(F.lit(1)).alias("n_steps"),
        F.count_if(F.col("filled")).alias("n_filled"),
        F.count_distinct("day").alias("n_days"),
    )


def first_frames_of(frames: DataFrame, n: int, steps_per_day: int = STEPS_PER_DAY) -> DataFrame:
    """The first ``n`` frames of each product by time, with their position.

    Every date on the axis holds ``steps_per_day`` rows, so the first ``n``
    frames lie in the product's first ``ceil(n / steps_per_day)`` dates: the
    dates are ranked first (one row per date), and only those dates' frames
    enter the row-number window.
    """
    k = -(-n // steps_per_day)
    days = frames.select("product", "day").distinct()
    first_days = days.withColumn(
        "_r", F.row_number().over(Window.partitionBy("product").orderBy("day"))
    ).where(F.col("_r") <= k).drop("_r")
    head = frames.join(first_days, ["product", "day"], "left_semi")
    pos = F.row_number().over(Window.partitionBy("product").orderBy("time")) - 1
    return head.withColumn("position", pos.cast("int")).where(F.col("position") < n)


def first_frames(spark: SparkSession, folder: str, n: int = 4) -> DataFrame:
    """The first ``n`` frames of each product's axis (gap steps included)."""
    frames = open_archive(spark, folder).frames
    return first_frames_of(frames, n).select("product", "time", "file_id", "filled", "position")


def frame_coord_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Scan attributes of the frame table as text columns; gaps keep NULL."""
    frames = open_archive(spark, folder).frames
    return frames.select(
        "product", "time",
        F.col("radar_availability").cast("string"),
        F.col("radar_names").cast("string"),
        F.col("radar_quality").cast("string"),
    )


def radar_availability_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Chosen scans per day by availability code and number of contributing radars."""
    frames = open_archive(spark, folder).frames.where(~F.col("filled"))
    return frames.groupBy(
        "product", "day", "radar_availability", N.radar_letters(F.col("radar_names")).alias("n_radars")
    ).agg(F.count(F.lit(1)).alias("n_scans"))


# ---------------------------------------------------------------------------
# SQL twins (DuckDB) of the frame-table jobs, used by the tests.
# ---------------------------------------------------------------------------

OUTAGE_RUNS_SQL = "WITH " + I.FRAMES_CTES_SQL + """,
gaps AS (
    SELECT product, time,
           epoch_ms(time) // 150000 - row_number() OVER (PARTITION BY product ORDER BY time) AS run
    FROM frames WHERE filled
)
SELECT product, min(time) AS start, max(time) AS "end", CAST(count(*) AS BIGINT) AS n_steps
FROM gaps GROUP BY product, run"""

LATE_SCANS_SQL = "WITH " + I.FRAMES_CTES_SQL + """
SELECT f.product, f.day, CAST(count(*) AS BIGINT) AS n_scans,
       CAST(count(*) FILTER (WHERE epoch_ms(s.landed_at) - epoch_ms(f.time) > 86400000) AS BIGINT) AS n_late,
       max(epoch_ms(s.landed_at) - epoch_ms(f.time)) / 3600000.0 AS max_delay_hours
FROM frames f JOIN scan_files s ON f.file_id = s.file_id
WHERE NOT f.filled
GROUP BY f.product, f.day"""

MONTH_PERIODS_SQL = "WITH " + I.FRAMES_CTES_SQL + """
SELECT product, CAST(date_trunc('month', time) AS TIMESTAMP) AS period_start,
       CAST(date_trunc('month', time) + INTERVAL 1 MONTH AS TIMESTAMP) AS period_end,
       CAST(count(*) AS BIGINT) AS n_steps, CAST(count(*) FILTER (WHERE filled) AS BIGINT) AS n_filled
FROM frames GROUP BY product, date_trunc('month', time)"""

COMPLETE_DAY_SELECT_SQL = "WITH " + I.FRAMES_CTES_SQL + """
SELECT product, day, count(*) FILTER (WHERE filled) = 0 AND count(*) = 576 AS complete,
       CAST(count(*) FILTER (WHERE filled) AS BIGINT) AS missing_steps
FROM frames GROUP BY product, day"""

TIME_BOUNDS_SQL = "WITH " + I.FRAMES_CTES_SQL + """
SELECT product, min(time) AS first_time, max(time) AS last_time, CAST(count(*) AS BIGINT) AS n_steps,
       CAST(count(*) FILTER (WHERE filled) AS BIGINT) AS n_filled, CAST(count(DISTINCT day) AS BIGINT) AS n_days
FROM frames GROUP BY product"""

FIRST_FRAMES_SQL = "WITH " + I.FRAMES_CTES_SQL + """
SELECT product, time, file_id, filled, position FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY product ORDER BY time) - 1 AS INTEGER) AS position FROM frames
) WHERE position < 4"""

FRAME_COORD_STRINGS_SQL = "WITH " + I.FRAMES_CTES_SQL + """
SELECT product, time, radar_availability, radar_names, radar_quality FROM frames"""

RADAR_AVAILABILITY_SUMMARY_SQL = "WITH " + I.FRAMES_CTES_SQL + """
SELECT product, day, radar_availability,
       CAST(length(regexp_replace(radar_names, '[^a-zA-Z]', '', 'g')) AS INTEGER) AS n_radars,
       CAST(count(*) AS BIGINT) AS n_scans
FROM frames WHERE NOT filled GROUP BY ALL"""
