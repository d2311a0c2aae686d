"""The archive build: scan members -> clean frame table and daily pixel table.

Lineage (one plan, no driver loops):

1. parse every member once, next to the Parquet scan: name fields, header
   status and the radar keys.  After this projection the binary content is
   dropped, so no shuffle ever carries it;
2. keep the current delivery of each archive (its latest ``landed_at``);
3. send bad members to quarantine, keep readable scans on the 150-s grid;
4. choose one scan per product and time (most radars, then smallest name);
5. lay the chosen scans on the regular axis of every date that holds one;
6. join the chosen scans with their decoded cells on ``file_id``.

``file_id`` is the pixel join key: a scan holds at most grid-size cells, so no
key can be hot however skewed the days are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainscape.functions import headers as H
from rainscape.functions import names as N
from rainscape.operators import timeaxis as T
from rainscape.operators.packed import cells_of, pack_frames
from rainscape.session import written

FRAME_COLUMNS = [
    "product", "time", "day", "file_id", "radar_availability", "radar_names",
    "radar_quality", "filled",
]
PIXEL_COLUMNS = ["product", "time", "day", "i", "j", "precip", "mask"]


def parse_members(scan_files: DataFrame) -> DataFrame:
    """Name and header fields of every member; the binary content is not kept."""
    member = F.col("member")
    named = scan_files.select(
        "file_id", "archive", "member", "landed_at", "content",
        N.scan_product(member).alias("product"),
        N.scan_time(member).alias("time"),
        N.scan_availability(member).alias("availability"),
        N.is_scan_member(member).alias("is_scan"),
    ).withColumn("name_ok", member.rlike(N.SCAN_NAME_PATTERN) & F.col("time").isNotNull())
    parsed = H.with_header_fields(named, "content", ("radar", "quality"))
    ok = F.col("header_status") == "ok"
    return parsed.select(
        "file_id", "archive", "member", "landed_at", "product", "time", "availability",
        "is_scan", "name_ok", "header_status",
        F.when(ok, F.coalesce(F.col("hdr_radar"), F.lit(""))).alias("radar_names"),
        F.when(ok, F.coalesce(F.col("hdr_quality"), F.lit(""))).alias("radar_quality"),
    ).withColumn("letters", N.radar_letters(F.col("radar_names")))


def latest_delivery(members: DataFrame) -> DataFrame:
    """Rows of the latest delivery of each archive (largest ``landed_at``).

    Apply it to parsed members, not to raw ones: these have no binary content,
    so the join stays narrow whether Spark broadcasts or shuffles.
    """
    latest = members.groupBy("archive").agg(F.max("landed_at").alias("landed_at"))
    return members.join(latest, ["archive", "landed_at"], "left_semi")


def error_class(parsed: DataFrame) -> F.Column:
    return (
        F.when(~F.col("name_ok"), F.lit("bad_name"))
        .when(F.col("header_status") != "ok", F.col("header_status"))
    )


def quarantine(parsed_current: DataFrame) -> DataFrame:
    """Scan members that cannot be ingested: ``bad_name``, ``unreadable`` or ``bad_text``.

    An archive that could not be opened, a row without a member, counts as unreadable.
    """
    return (
        parsed_current.where(F.coalesce(F.col("is_scan"), F.lit(True)))
        .withColumn("error_class", error_class(parsed_current))
        .where(F.col("error_class").isNotNull())
        .select(
            "file_id", "archive", "member",
            N.archive_day(F.col("archive")).alias("day"),
            "error_class",
        )
    )


def readable_scans(parsed: DataFrame, on_grid: bool = True) -> DataFrame:
    """Well-named, readable scans; with ``on_grid`` only those on the 150-s grid."""
    ok = F.col("is_scan") & F.col("name_ok") & (F.col("header_status") == "ok")
    if on_grid:
        ok = ok & T.on_step_grid(F.col("time"))
    return parsed.where(ok)


def choose_scans(scans: DataFrame) -> DataFrame:
    """One scan per product and time: most radar letters, then smallest member, then file_id."""
    return T.keep_most_radars(
        scans,
        keys=("product", "time"),
        letters="letters",
        tie_breakers=("member", "file_id"),
        carry=("availability", "radar_names", "radar_quality", "landed_at", "archive"),
    )


def frames_from_chosen(chosen: DataFrame) -> DataFrame:
    """Chosen scans on the regular axis of each date that holds one; gaps filled."""
    axis = T.regular_axis(chosen, key="product", time_col="time", whole_range=False)
    scans = chosen.select(
        "product", "time", "file_id",
        F.col("availability").alias("radar_availability"), "radar_names", "radar_quality",
    )
    return T.fill_axis(axis, scans).select(*FRAME_COLUMNS)


def chosen_scans(scan_files: DataFrame) -> DataFrame:
    """Chosen scans of the current deliveries (no gap rows)."""
    parsed = latest_delivery(parse_members(scan_files))
    return choose_scans(readable_scans(parsed))


def build_frames(scan_files: DataFrame) -> DataFrame:
    """The clean frame table: one row per product and 2.5-minute step of every scan date.

    The chosen scans, a narrow table without binary content, are written first:
    the axis and all later steps use them, and the content is read only once.
    """
    return frames_from_chosen(written(chosen_scans(scan_files), "chosen-scans"))


def packed_cells(frames: DataFrame, rain_cells: DataFrame) -> DataFrame:
    """The chosen scans with their decoded cells packed into arrays: ``product, time, day, file_id`` and the arrays."""
    return pack_frames(frames.where(~F.col("filled")).select("product", "time", "day", "file_id"), rain_cells)


def frame_cells(frames: DataFrame, rain_cells: DataFrame) -> DataFrame:
    """Decoded cells of the chosen scans, one row per scan and pixel.

    Repeated rows collapse; a pixel listed twice with different values keeps
    the larger mask, then the larger precip.  NaN becomes NULL (after the
    choice, so comparisons follow Spark's NaN ordering).  The cells are shuffled
    once, packed by scan; no key can be hot, since a scan holds at most one grid
    of cells.  Output keeps ``file_id`` for later joins.
    """
    return cells_of(packed_cells(frames, rain_cells), ["product", "time", "day", "file_id"])


def build_pixels(frames: DataFrame, rain_cells: DataFrame) -> DataFrame:
    return frame_cells(frames, rain_cells).select(*PIXEL_COLUMNS)


# ---------------------------------------------------------------------------
# SQL twins (DuckDB dialect) of the frame and pixel build, over the raw tables
# registered under their own names.  Tests compare the Spark jobs with them.
# NaN is tested through its text form: DuckDB may fold ``isnan`` to false
# from Parquet column statistics.  Header bytes are handled as upper-case hex so that every rule stays byte
# exact: each byte becomes a ``<XX>`` token, lines split at ``<0A>``.
# ---------------------------------------------------------------------------

# Parsed members of the relation named ``{members}``: name fields, header
# status and the radar keys.  Defines the CTE ``parsed``.
PARSED_MEMBERS_SQL = r"""
named AS (
    SELECT file_id, archive, member, landed_at, content,
           substr(member, 1, 3) AS product,
           CASE WHEN length(member) >= 14 THEN substr(member, 13, 2) END AS availability,
           suffix(member, '.801') AS is_scan,
           regexp_full_match(member, '[A-Z]{3}[0-9]{9}[A-Z]{2}\.801') AS well_formed,
           regexp_full_match(substr(member, 4, 9), '[0-9]{9}') AS digits_ok,
           2000 + try_cast(substr(member, 4, 2) AS INTEGER) AS yr,
           try_cast(substr(member, 6, 3) AS INTEGER) AS doy,
           try_cast(substr(member, 9, 2) AS INTEGER) AS hh,
           try_cast(substr(member, 11, 2) AS INTEGER) AS mi,
           hex(content) AS hx
    FROM {members}
),
timed AS (
    SELECT *,
           CASE WHEN digits_ok AND hh <= 23 AND mi <= 59 AND doy >= 1
                 AND doy <= CASE WHEN (yr % 4 = 0 AND yr % 100 <> 0) OR yr % 400 = 0 THEN 366 ELSE 365 END
                THEN make_timestamp(yr, 1, 1, 0, 0, 0) + to_days(doy - 1) + to_hours(hh) + to_minutes(mi)
                     + CASE WHEN substr(member, 12, 1) IN ('2', '7') THEN INTERVAL 30 SECOND ELSE INTERVAL 0 SECOND END
           END AS time,
           content IS NOT NULL AND octet_length(content) > 0
             AND regexp_matches(hx, '^(?:..)*?656E645F686561646572') AS has_mark,
           regexp_extract(regexp_extract(hx, '^((?:..)*?)656E645F686561646572', 1), '^((?:..)*0A)', 1) AS hdr_hex
    FROM named
),
split_lines AS (
    SELECT *,
           CASE WHEN hdr_hex = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(left(hdr_hex, length(hdr_hex) - 2), '(..)', '<\1>', 'g'), '<0A>')
           END AS hex_lines
    FROM timed
),
statused AS (
    SELECT *,
           CASE WHEN NOT has_mark THEN 'unreadable'
                WHEN len(list_filter(hex_lines, lambda l: NOT contains(l, '<3D>'))) > 0 THEN 'unreadable'
                WHEN try(decode(unhex(hdr_hex))) IS NULL THEN 'bad_text'
                ELSE 'ok' END AS header_status
    FROM split_lines
),
texted AS (
    SELECT *,
           CASE WHEN header_status = 'ok' AND hdr_hex <> '' THEN
                string_split(left(decode(unhex(hdr_hex)), length(decode(unhex(hdr_hex))) - 1), chr(10))
           END AS text_lines
    FROM statused
),
parsed AS (
    SELECT file_id, archive, member, landed_at, product, time, availability, is_scan,
           well_formed AND time IS NOT NULL AS name_ok, header_status,
           CASE WHEN header_status = 'ok' THEN coalesce(split_part(list_last(
                list_filter(text_lines, lambda l: split_part(l, '=', 1) = 'radar')), '=', 2), '') END AS radar_names,
           CASE WHEN header_status = 'ok' THEN coalesce(split_part(list_last(
                list_filter(text_lines, lambda l: split_part(l, '=', 1) = 'quality')), '=', 2), '') END AS radar_quality
    FROM texted
)"""

# Rows of the latest delivery of each archive of the relation ``{source}``.
# Defines ``current_members``.
CURRENT_MEMBERS_SQL = r"""
current_members AS (
    SELECT s.* FROM {source} s
    JOIN (SELECT archive, max(landed_at) AS last_landed FROM {source} GROUP BY archive) d
      ON s.archive = d.archive AND s.landed_at = d.last_landed
)"""

# From ``parsed``: readable well-named scans (``readable``), the chosen scan of
# every product and grid time (``chosen``) and the regular axis (``frames``).
CHOSEN_FRAMES_SQL = r"""
readable AS (
    SELECT *, length(regexp_replace(radar_names, '[^a-zA-Z]', '', 'g')) AS letters
    FROM parsed WHERE is_scan AND name_ok AND header_status = 'ok'
),
chosen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY product, time ORDER BY letters DESC, member, file_id) AS rn
        FROM readable WHERE epoch_ms(time) % 150000 = 0
    ) WHERE rn = 1
),
axis AS (
    SELECT product, unnest(generate_series(d::TIMESTAMP, d::TIMESTAMP + INTERVAL '23:57:30',
                                           INTERVAL 150 SECOND)) AS time
    FROM (SELECT DISTINCT product, CAST(time AS DATE) AS d FROM chosen)
),
frames AS (
    SELECT a.product, a.time, CAST(a.time AS DATE) AS day, c.file_id,
           c.availability AS radar_availability, c.radar_names, c.radar_quality,
           c.file_id IS NULL AS filled
    FROM axis a LEFT JOIN chosen c ON a.product = c.product AND a.time = c.time
)"""

# Frames of the current deliveries of ``{source}``: CTEs ending in ``frames``.
FRAMES_OF_SOURCE_SQL = (
    CURRENT_MEMBERS_SQL + "," + PARSED_MEMBERS_SQL.replace("{members}", "current_members")
    + "," + CHOSEN_FRAMES_SQL
)
# Frames of the current deliveries of the whole member table.
FRAMES_CTES_SQL = FRAMES_OF_SOURCE_SQL.replace("{source}", "scan_files")

# Listed cells of every chosen scan, one row per scan and pixel.  Needs ``frames``.
PIXELS_CTE_SQL = r"""
pixels AS (
    SELECT product, time, day, file_id, i, j,
           CASE WHEN CAST(precip AS VARCHAR) ILIKE '%nan' THEN NULL ELSE precip END AS precip, mask
    FROM (
        SELECT f.product, f.time, f.day, c.file_id, c.i, c.j, c.precip, c.mask,
               row_number() OVER (PARTITION BY c.file_id, c.i, c.j
                                  ORDER BY c.mask DESC, c.precip DESC NULLS LAST) AS rn
        FROM rain_cells c JOIN frames f ON c.file_id = f.file_id
    ) WHERE rn = 1
)"""

# The frame table of the archive.
ARCHIVE_FRAMES_SQL = "WITH " + FRAMES_CTES_SQL + """
SELECT product, time, day, file_id, radar_availability, radar_names, radar_quality, filled
FROM frames"""

# The daily pixel table of the archive.
ARCHIVE_PIXELS_SQL = "WITH " + FRAMES_CTES_SQL + "," + PIXELS_CTE_SQL + """
SELECT product, time, day, i, j, precip, CAST(mask AS TINYINT) AS mask FROM pixels"""


# Dense frame field: every non-gap frame and grid pixel of its product, with
# value = listed precip (NULL for NaN) or 0.0 when unlisted.  Needs ``pixels``.
FIELD_CTE_SQL = r"""
grid AS (
    SELECT product, CAST(i AS INTEGER) AS i, CAST(unnest(range(grid_cols)) AS INTEGER) AS j
    FROM (SELECT product, grid_cols, unnest(range(grid_rows)) AS i FROM product_catalog)
),
field AS (
    SELECT f.product, f.time, f.day, f.file_id, g.i, g.j,
           CASE WHEN p.file_id IS NULL THEN 0.0 ELSE p.precip END AS value,
           p.mask AS listed_mask
    FROM frames f
    JOIN grid g ON f.product = g.product
    LEFT JOIN pixels p ON p.file_id = f.file_id AND p.i = g.i AND p.j = g.j
    WHERE NOT f.filled
)"""

# Frames, pixels and the dense field, as one CTE list.
FIELD_CTES_SQL = FRAMES_CTES_SQL + "," + PIXELS_CTE_SQL + "," + FIELD_CTE_SQL

# Date coded ``yyddd`` in the five-character text ``{d}``; NULL when invalid.
YYDDD_DATE_SQL = r"""(CASE WHEN regexp_full_match({d}, '[0-9]{5}')
      AND try_cast(substr({d}, 3, 3) AS INTEGER) >= 1
      AND try_cast(substr({d}, 3, 3) AS INTEGER) <= CASE
          WHEN ((2000 + try_cast(substr({d}, 1, 2) AS INTEGER)) % 4 = 0
                AND (2000 + try_cast(substr({d}, 1, 2) AS INTEGER)) % 100 <> 0)
            OR (2000 + try_cast(substr({d}, 1, 2) AS INTEGER)) % 400 = 0 THEN 366 ELSE 365 END
    THEN make_date(2000 + try_cast(substr({d}, 1, 2) AS INTEGER), 1, 1)
         + (try_cast(substr({d}, 3, 3) AS INTEGER) - 1) END)"""

# Date coded in an archive path's file name ``<product><yyddd>.zip``.
ARCHIVE_DAY_SQL = YYDDD_DATE_SQL.replace(
    "{d}", r"regexp_extract(regexp_extract(archive, '[^/]*$'), '^[A-Z]{3}([0-9]{5})\.zip$', 1)"
)
