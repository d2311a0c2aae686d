"""Jobs over the landing listing and deliveries: audit, expected-archive gaps, redeliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rainscape.functions import names as N
from rainscape.operators import timeaxis as T
from rainscape.plans import ingest as I
from rainscape.sources import tables as S

# <yyyy>/<yyddd>/<product><yyddd>.zip, with the same five digits twice
ARCHIVE_PATH = r"^([0-9]{4})/([0-9]{5})/([A-Z]{3})\2\.zip\z"


def audit_listing(listing: DataFrame) -> DataFrame:
    """Kind of every listed file, product and coded day of archives, and whether it is current."""
    path = F.col("path")
    folder_year = F.regexp_extract(path, ARCHIVE_PATH, 1)
    code = F.regexp_extract(path, ARCHIVE_PATH, 2)
    is_archive = path.rlike(ARCHIVE_PATH) & (
        folder_year.try_cast("int") == F.substring(code, 1, 2).try_cast("int") + 2000
    )
    kind = (
        F.when(is_archive, F.lit("archive"))
        .when(path.endswith(".zip.part"), F.lit("partial"))
        .otherwise(F.lit("other"))
    )
    latest = F.max("modified").over(Window.partitionBy("path"))
    out = listing.select("path", "modified", kind.alias("kind"), latest.alias("_latest"), code.alias("_code"))
    archive = F.col("kind") == "archive"
    return out.select(
        "path", "modified", "kind",
        F.when(archive, F.regexp_extract(path, ARCHIVE_PATH, 3)).alias("product"),
        F.when(archive, N.date_from_yyddd(F.substring("_code", 1, 2), F.substring("_code", 3, 3))).alias("day"),
        F.when(archive, F.col("modified") == F.col("_latest")).alias("current"),
    )


def archive_listing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every landing-area file classified as archive, unfinished upload or stray file."""
    return audit_listing(S.archive_files(spark, folder))


def expected_archives(catalog: DataFrame) -> DataFrame:
    """Expected daily archive of every catalogue product and day: ``product, day, path``."""
    days = catalog.select(
        "product", F.explode(T.days_between(F.col("first_day"), F.col("last_day"))).alias("day")
    )
    return days.select("product", "day", N.archive_path(F.col("product"), F.col("day")).alias("path"))


def expected_archive_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Expected daily archives that the landing listing does not hold (exact path match)."""
    expected = expected_archives(S.product_catalog(spark, folder))
    listed = S.archive_files(spark, folder).select("path")
    return expected.join(listed, "path", "left_anti").select("product", "day", "path")


def redeliveries(members: DataFrame) -> DataFrame:
    """Archives delivered more than once, with the scan members the last delivery added or dropped."""
    m = members.select("archive", "member", "landed_at")
    per_archive = m.groupBy("archive").agg(
        F.count_distinct("landed_at").alias("n_deliveries"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    ).where(F.col("n_deliveries") >= 2)
    scans = m.where(N.is_scan_member(F.col("member"))).join(
        per_archive.select("archive", "last_landed"), "archive"
    )
    in_last = F.col("landed_at") == F.col("last_landed")
    by_member = scans.groupBy("archive", "member").agg(
        F.max(in_last).alias("_last"), F.max(~in_last).alias("_earlier")
    )
    changes = by_member.groupBy("archive").agg(
        F.count_if(F.col("_last") & ~F.col("_earlier")).alias("members_added"),
        F.count_if(F.col("_earlier") & ~F.col("_last")).alias("members_dropped"),
    )
    return per_archive.join(changes, "archive", "left").select(
        "archive", "n_deliveries", "first_landed", "last_landed",
        F.coalesce(F.col("members_added"), F.lit(0)).cast("bigint").alias("members_added"),
        F.coalesce(F.col("members_dropped"), F.lit(0)).cast("bigint").alias("members_dropped"),
    )


def redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Archives delivered more than once and what the last delivery changed."""
    return redeliveries(S.scan_files(spark, folder).drop("content"))


# ---------------------------------------------------------------------------
# SQL twins (DuckDB) of the listing jobs, used by the tests.
# ---------------------------------------------------------------------------

ARCHIVE_LISTING_AUDIT_SQL = r"""
WITH classified AS (
    SELECT path, modified,
           CASE WHEN regexp_full_match(path, '[0-9]{4}/[0-9]{5}/[A-Z]{3}[0-9]{5}\.zip')
                 AND substr(path, 6, 5) = substr(path, 15, 5)
                 AND try_cast(substr(path, 1, 4) AS INTEGER) = 2000 + try_cast(substr(path, 6, 2) AS INTEGER)
                THEN 'archive'
                WHEN suffix(path, '.zip.part') THEN 'partial'
                ELSE 'other' END AS kind,
           max(modified) OVER (PARTITION BY path) AS latest
    FROM archive_files
)
SELECT path, modified, kind,
       CASE WHEN kind = 'archive' THEN substr(path, 12, 3) END AS product,
       CASE WHEN kind = 'archive' THEN """ + I.YYDDD_DATE_SQL.replace("{d}", "substr(path, 6, 5)") + r""" END AS day,
       CASE WHEN kind = 'archive' THEN modified = latest END AS current
FROM classified"""

EXPECTED_ARCHIVE_GAPS_SQL = r"""
WITH days AS (
    SELECT product, CAST(unnest(generate_series(first_day::TIMESTAMP, last_day::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS day
    FROM product_catalog
),
expected AS (
    SELECT product, day,
           strftime(day, '%Y') || '/' || strftime(day, '%y') || lpad(CAST(dayofyear(day) AS VARCHAR), 3, '0')
           || '/' || product || strftime(day, '%y') || lpad(CAST(dayofyear(day) AS VARCHAR), 3, '0') || '.zip' AS path
    FROM days
)
SELECT product, day, path FROM expected
WHERE path NOT IN (SELECT path FROM archive_files)"""

REDELIVERY_REPORT_SQL = r"""
WITH per_archive AS (
    SELECT archive, count(DISTINCT landed_at) AS n_deliveries,
           min(landed_at) AS first_landed, max(landed_at) AS last_landed
    FROM scan_files GROUP BY archive HAVING count(DISTINCT landed_at) >= 2
),
scans AS (
    SELECT s.archive, s.member, bool_or(s.landed_at = a.last_landed) AS in_last,
           bool_or(s.landed_at <> a.last_landed) AS in_earlier
    FROM scan_files s JOIN per_archive a ON s.archive = a.archive
    WHERE suffix(s.member, '.801')
    GROUP BY s.archive, s.member
)
SELECT a.archive, a.n_deliveries, a.first_landed, a.last_landed,
       CAST(count(*) FILTER (WHERE s.in_last AND NOT s.in_earlier) AS BIGINT) AS members_added,
       CAST(count(*) FILTER (WHERE s.in_earlier AND NOT s.in_last) AS BIGINT) AS members_dropped
FROM per_archive a LEFT JOIN scans s ON a.archive = s.archive
GROUP BY a.archive, a.n_deliveries, a.first_landed, a.last_landed"""
