"""Scan-level jobs: members, names, headers, pixels, duplicates and the time axis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainscape.functions import headers as H
from rainscape.functions import names as N
from rainscape.operators import timeaxis as T
from rainscape.operators.packed import cells_of, pack_frames
from rainscape.plans import ingest as I
from rainscape.sources import tables as S


def scan_members(spark: SparkSession, folder: str, start_year: int = 2016) -> DataFrame:
    """Scan members of current deliveries from ``start_year`` on, with archive year and day name."""
    members = I.latest_delivery(S.scan_files(spark, folder).drop("content"))
    year = F.substring_index(F.col("archive"), "/", 1).try_cast("int")
    name = N.archive_file_name(F.col("archive"))
    return members.where(
        F.col("archive").endswith(".zip") & (year >= start_year) & F.col("member").endswith(".801")
    ).select(
        "file_id", "archive", "member", year.alias("year"),
        F.substring(name, F.lit(1), F.length(name) - 4).alias("day_name"),
    )


def scan_header_map(spark: SparkSession, folder: str) -> DataFrame:
    """Header of every scan member as a key-value map (NULL when unreadable)."""
    sf = S.scan_files(spark, folder)
    scans = sf.where(N.is_scan_member(F.col("member"))).select("file_id", "content")
    return H.with_header_fields(scans, "content", map_column="header").select("file_id", "header")


def scan_name_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Product, scan time and availability code read from every scan member name."""
    sf = S.scan_files(spark, folder).drop("content")
    m = F.col("member")
    return sf.where(N.is_scan_member(m)).select(
        "file_id",
        N.scan_product(m).alias("product"),
        N.scan_time(m).alias("time"),
        N.scan_availability(m).alias("availability"),
    )


def concat_days(spark: SparkSession, folder: str) -> DataFrame:
    """Every dated scan member of every delivery on the time axis, duplicates kept."""
    sf = S.scan_files(spark, folder).drop("content")
    m = F.col("member")
    return (
        sf.where(N.is_scan_member(m))
        .select(
            "file_id",
            N.scan_product(m).alias("product"),
            N.scan_time(m).alias("time"),
            "archive",
            N.archive_day(F.col("archive")).alias("day"),
        )
        .where(F.col("time").isNotNull())
    )


def _readable_any_time(spark: SparkSession, folder: str) -> DataFrame:
    parsed = I.latest_delivery(I.parse_members(S.scan_files(spark, folder)))
    return I.readable_scans(parsed, on_grid=False)


def dedup_timesteps(spark: SparkSession, folder: str) -> DataFrame:
    """One readable scan per product and time (off-grid times too): the one with most radars."""
    chosen = I.choose_scans(_readable_any_time(spark, folder))
    return chosen.select("product", "time", "file_id", "member", "letters")


def regular_time_axis(spark: SparkSession, folder: str) -> DataFrame:
    """Kept scans on the regular axis from the first scan's date to the last one's, gaps filled."""
    chosen = I.choose_scans(_readable_any_time(spark, folder))
    axis = T.regular_axis(chosen, key="product", time_col="time", whole_range=True)
    filled = T.fill_axis(axis, chosen.select("product", "time", "file_id"))
    return filled.select(
        "product", "time", "file_id",
        # gaps carry the fill mask 0; a scan's mask lives in its pixel rows
        F.when(F.col("filled"), F.lit(0)).cast("tinyint").alias("mask"),
        "filled",
    )


def scan_pixels(spark: SparkSession, folder: str) -> DataFrame:
    """Every readable scan of every delivery with its listed cells, before duplicates are resolved."""
    parsed = I.parse_members(S.scan_files(spark, folder))
    scans = I.readable_scans(parsed, on_grid=False).select(
        "file_id", "product", "time", "availability", "radar_names"
    ).distinct()
    return cells_of(pack_frames(scans, S.rain_cells(spark, folder), every_value=True), scans.columns)


# ---------------------------------------------------------------------------
# SQL twins (DuckDB) of the scan-level jobs, used by the tests.
# ---------------------------------------------------------------------------

SCAN_MEMBERS_SQL = "WITH " + I.CURRENT_MEMBERS_SQL.replace("{source}", "scan_files") + """
SELECT file_id, archive, member,
       try_cast(split_part(archive, '/', 1) AS INTEGER) AS year,
       left(regexp_extract(archive, '[^/]*$'), length(regexp_extract(archive, '[^/]*$')) - 4) AS day_name
FROM current_members
WHERE suffix(archive, '.zip') AND suffix(member, '.801')
  AND try_cast(split_part(archive, '/', 1) AS INTEGER) >= 2016"""

SCAN_NAME_FIELDS_SQL = "WITH " + I.PARSED_MEMBERS_SQL.replace("{members}", "scan_files") + """
SELECT file_id, product, time, availability FROM parsed WHERE is_scan"""

SCAN_HEADER_MAP_SQL = "WITH " + I.PARSED_MEMBERS_SQL.replace("{members}", "scan_files") + """,
entries AS (
    SELECT file_id, header_status,
           [{'key': 'row', 'value': '0'}, {'key': 'column', 'value': '0'}]
           || list_transform(coalesce(text_lines, []::VARCHAR[]),
                             lambda l: {'key': split_part(l, '=', 1), 'value': split_part(l, '=', 2)}) AS e
    FROM texted WHERE is_scan
)
SELECT file_id,
       CASE WHEN header_status = 'ok' THEN map_from_entries(list_filter(e, lambda x, k:
            NOT list_contains(list_transform(list_slice(e, k + 1, len(e)), lambda y: y.key), x.key)))
       END AS header
FROM entries"""

CONCAT_DAYS_SQL = "WITH " + I.PARSED_MEMBERS_SQL.replace("{members}", "scan_files") + """
SELECT file_id, product, time, archive, """ + I.ARCHIVE_DAY_SQL + """ AS day
FROM parsed WHERE is_scan AND time IS NOT NULL"""

# Readable scans of the current deliveries at any time, best first per product and time.
_RANKED_ANY_TIME_SQL = "WITH " + I.FRAMES_CTES_SQL + """,
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product, time ORDER BY letters DESC, member, file_id) AS r
    FROM readable
)"""

DEDUP_TIMESTEPS_SQL = _RANKED_ANY_TIME_SQL + """
SELECT product, time, file_id, member, CAST(letters AS INTEGER) AS letters FROM ranked WHERE r = 1"""

REGULAR_TIME_AXIS_SQL = _RANKED_ANY_TIME_SQL + """,
kept AS (SELECT product, time, file_id FROM ranked WHERE r = 1),
span AS (SELECT product, CAST(min(time) AS DATE) AS d0, CAST(max(time) AS DATE) AS d1 FROM kept GROUP BY product),
whole_axis AS (
    SELECT product, unnest(generate_series(d0::TIMESTAMP, d1::TIMESTAMP + INTERVAL '23:57:30',
                                           INTERVAL 150 SECOND)) AS time
    FROM span
)
SELECT a.product, a.time, k.file_id,
       CAST(CASE WHEN k.file_id IS NULL THEN 0 END AS TINYINT) AS mask,
       k.file_id IS NULL AS filled
FROM whole_axis a LEFT JOIN kept k ON a.product = k.product AND a.time = k.time"""

SCAN_PIXELS_SQL = "WITH " + I.PARSED_MEMBERS_SQL.replace("{members}", "scan_files") + """
SELECT DISTINCT p.file_id, p.product, p.time, p.availability, p.radar_names, c.i, c.j,
       CASE WHEN CAST(c.precip AS VARCHAR) ILIKE '%nan' THEN NULL ELSE c.precip END AS precip,
       c.mask
FROM parsed p JOIN rain_cells c ON p.file_id = c.file_id
WHERE p.is_scan AND p.name_ok AND p.header_status = 'ok'"""
