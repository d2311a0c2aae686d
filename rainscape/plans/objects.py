"""Rain areas of every frame: threshold, optional buffer, connect, count, filter, rank.

A frame's areas are worked out where its packed cells lie. ``area_pixels`` gives a row per
pixel and ``area_table`` one per area; the jobs are views of these two.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainscape.operators import labelling as L
from rainscape.operators.areas import find_areas, grown
from rainscape.operators.packed import map_fields
from rainscape.plans import ingest as I
from rainscape.plans.field import Archive, open_archive

FRAME = ["product", "time"]
INF = float("inf")
PIXEL_TYPES = {"i": "int", "j": "int", "value": "double", "area_id": "long", "area": "long", "label": "int"}
AREA_COLUMNS = "area_id long, area long, label int, r0 int, r1 int, c0 int, c1 int"


def dilated_pixels(
    archive: Archive,
    lo: float = 0.1,
    hi: float = INF,
    footprint: Sequence[tuple[int, int]] = L.SQUARE_3X3,
) -> DataFrame:
    """Mask grown by the footprint: ``product, time, i, j, native`` (native: the pixel itself was in the mask)."""
    def pixels(field: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        native = (field >= lo) & (field <= hi)
        frame, i, j = np.nonzero(grown(native, footprint))
        return frame, {"i": i, "j": j, "native": native[frame, i, j]}

    return map_fields(archive.packed, pixels, FRAME, "i int, j int, native boolean")


def area_pixels(
    archive: Archive,
    lo: float = 0.1,
    hi: float = INF,
    footprint: Sequence[tuple[int, int]] | None = None,
    columns: Sequence[str] = ("i", "j", "value", "area_id"),
) -> DataFrame:
    """Native mask pixels with their area: ``product, time, file_id``, then ``columns``.

    With a footprint the areas are found on the dilated mask (areas closer
    than the footprint merge) and then only native pixels are kept; the id is
    the smallest raster index over the connected dilated pixels. ``area`` counts an
    area's pixels, ``label`` numbers a frame's areas from the largest on.
    """
    def pixels(field: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        a = find_areas(field, lo, hi, footprint=footprint)
        return a.frame[a.of], {c: getattr(a, c) if c in ("i", "j", "value") else getattr(a, c)[a.of] for c in columns}

    return map_fields(archive.packed, pixels, [*FRAME, "file_id"], ", ".join(f"{c} {PIXEL_TYPES[c]}" for c in columns))


def area_table(archive: Archive, min_area: float = 1, max_area: float = INF, lo: float = 0.1, hi: float = INF) -> DataFrame:
    """One row per area of ``min_area`` to ``max_area`` pixels: ``product, time, area_id, area, label`` and its half-open box."""
    def table(field: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        a = find_areas(field, lo, hi, min_area, max_area)
        return a.frame, vars(a)

    return map_fields(archive.packed, table, FRAME, AREA_COLUMNS)


# ---- jobs -------------------------------------------------------------------


def dilated_mask(spark: SparkSession, folder: str) -> DataFrame:
    """Rain mask (>= 0.1 mm/h) of every frame grown by a 3x3 square footprint."""
    return dilated_pixels(open_archive(spark, folder))


def connected_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Area id of every rain pixel, 8-connected, id = smallest raster index of the area."""
    return area_pixels(open_archive(spark, folder), columns=["i", "j", "area_id"]).drop("file_id")


def buffered_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Areas after merging those within one pixel (3x3 buffer), native pixels only, with sizes."""
    return area_pixels(open_archive(spark, folder), footprint=L.SQUARE_3X3, columns=["i", "j", "area_id", "area"]).drop("file_id")


def buffered_areas_5x5(spark: SparkSession, folder: str) -> DataFrame:
    """Areas after merging those whose 5x5 buffers touch, native pixels only, with sizes."""
    return area_pixels(open_archive(spark, folder), footprint=L.SQUARE_5X5, columns=["i", "j", "area_id", "area"]).drop("file_id")


def area_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Pixel count of every rain area of every frame."""
    return area_table(open_archive(spark, folder)).select(*FRAME, "area_id", "area")


def area_filter(spark: SparkSession, folder: str, min_area: int = 3, max_area: int = 200) -> DataFrame:
    """Rain areas whose pixel count lies in [min_area, max_area]."""
    return area_table(open_archive(spark, folder), min_area, max_area).select(*FRAME, "area_id", "area")


def area_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Areas of each frame numbered 1..n from largest to smallest."""
    return area_table(open_archive(spark, folder)).select(*FRAME, "area_id", "area", "label")


def label_table(spark: SparkSession, folder: str) -> DataFrame:
    """One row per labelled pixel: threshold 0.1, no buffer, all sizes, labels by falling area."""
    return area_pixels(open_archive(spark, folder), columns=["i", "j", "label", "area"]).drop("file_id")


def dense_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every grid pixel of every chosen frame with its area label, 0 for background."""
    def pixels(field: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        a = find_areas(field, 0.1, INF)
        label = np.zeros(field.shape, np.int32)
        label[a.frame[a.of], a.i, a.j] = a.label[a.of]
        frame, i, j = (x.ravel() for x in np.indices(field.shape, np.int32))
        return frame, {"i": i, "j": j, "labels_area": label.ravel()}

    found = map_fields(open_archive(spark, folder).packed, pixels, FRAME, "i int, j int, labels_area int")
    return found.withColumn("in_area", F.col("labels_area") > 0)


def label_boxes(spark: SparkSession, folder: str) -> DataFrame:
    """Half-open bounding box, bounds and sizes of every labelled area."""
    r0, r1, c0, c1 = (F.col(c) for c in ("r0", "r1", "c0", "c1"))
    return area_table(open_archive(spark, folder)).select(
        *FRAME, "area_id", "label", "area", "r0", "r1", "c0", "c1",
        (r1 - 1).alias("r_last"), (c1 - 1).alias("c_last"), (r1 - r0).alias("height"), (c1 - c0).alias("width"),
    )


# ---------------------------------------------------------------------------
# SQL twins (DuckDB) of the area jobs, used by the tests.  Areas come from a
# recursive reachability closure: every pixel learns each smaller id it can
# reach through 8-neighbours, and its area id is the smallest of them.
# ---------------------------------------------------------------------------

# Native mask pixels with raster ids (``nat``) and their connected area ids
# (``areas``).  Start the statement with ``WITH RECURSIVE``.
AREAS_CTES_SQL = I.FIELD_CTES_SQL + """,
nat AS (
    SELECT f.product, f.time, f.i, f.j, CAST(f.i AS BIGINT) * c.grid_cols + f.j AS id
    FROM field f JOIN product_catalog c ON f.product = c.product
    WHERE f.value >= 0.1
),
edges AS (
    SELECT a.product, a.time, a.id AS src, b.id AS dst FROM nat a JOIN nat b
      ON a.product = b.product AND a.time = b.time AND b.i BETWEEN a.i - 1 AND a.i + 1
     AND b.j BETWEEN a.j - 1 AND a.j + 1 AND a.id <> b.id
),
reach(product, time, id, root) AS (
    SELECT product, time, id, id FROM nat
    UNION
    SELECT e.product, e.time, e.dst, r.root FROM reach r JOIN edges e
      ON r.product = e.product AND r.time = e.time AND r.id = e.src
    WHERE r.root < e.dst
),
areas AS (
    SELECT n.product, n.time, n.i, n.j, r.area_id
    FROM nat n JOIN (SELECT product, time, id, min(root) AS area_id FROM reach GROUP BY ALL) r
      ON n.product = r.product AND n.time = r.time AND n.id = r.id
),
counts AS (
    SELECT product, time, area_id, count(*) AS area FROM areas GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY product, time ORDER BY area DESC, area_id DESC) AS INTEGER) AS label
    FROM counts WHERE area >= 1
),
labels AS (
    SELECT a.product, a.time, a.i, a.j, r.label, r.area, r.area_id
    FROM areas a JOIN ranked r ON a.product = r.product AND a.time = r.time AND a.area_id = r.area_id
),
boxes AS (
    SELECT product, time, area_id, label, area, CAST(min(i) AS INTEGER) AS r0, CAST(max(i) + 1 AS INTEGER) AS r1,
           CAST(min(j) AS INTEGER) AS c0, CAST(max(j) + 1 AS INTEGER) AS c1
    FROM labels GROUP BY ALL
)"""

CONNECTED_AREAS_SQL = "WITH RECURSIVE " + AREAS_CTES_SQL + """
SELECT product, time, i, j, area_id FROM areas"""

AREA_COUNTS_SQL = "WITH RECURSIVE " + AREAS_CTES_SQL + """
SELECT product, time, area_id, CAST(area AS BIGINT) AS area FROM counts"""

AREA_FILTER_SQL = "WITH RECURSIVE " + AREAS_CTES_SQL + """
SELECT product, time, area_id, CAST(area AS BIGINT) AS area FROM counts WHERE area BETWEEN 3 AND 200"""

AREA_RANKS_SQL = "WITH RECURSIVE " + AREAS_CTES_SQL + """
SELECT product, time, area_id, CAST(area AS BIGINT) AS area, label FROM ranked"""

LABEL_AREAS_SQL = "WITH RECURSIVE " + AREAS_CTES_SQL + """
SELECT product, time, i, j, label, CAST(area AS BIGINT) AS area FROM labels"""

DENSE_LABELS_SQL = "WITH RECURSIVE " + AREAS_CTES_SQL + """
SELECT f.product, f.time, f.i, f.j, coalesce(l.label, 0) AS labels_area, coalesce(l.label, 0) > 0 AS in_area
FROM field f LEFT JOIN labels l ON f.product = l.product AND f.time = l.time AND f.i = l.i AND f.j = l.j"""

LABEL_BOXES_SQL = "WITH RECURSIVE " + AREAS_CTES_SQL + """
SELECT product, time, area_id, label, CAST(area AS BIGINT) AS area, r0, r1, c0, c1,
       r1 - 1 AS r_last, c1 - 1 AS c_last, r1 - r0 AS height, c1 - c0 AS width
FROM boxes"""

DILATED_MASK_SQL = "WITH " + I.FIELD_CTES_SQL + """,
nat AS (SELECT product, time, i, j FROM field WHERE value >= 0.1),
grown AS (
    SELECT DISTINCT n.product, n.time, n.i + di AS i, n.j + dj AS j
    FROM nat n, (SELECT unnest(range(-1, 2)) AS di), (SELECT unnest(range(-1, 2)) AS dj)
)
SELECT g.product, g.time, CAST(g.i AS INTEGER) AS i, CAST(g.j AS INTEGER) AS j,
       EXISTS (SELECT 1 FROM nat n WHERE n.product = g.product AND n.time = g.time AND n.i = g.i AND n.j = g.j) AS native
FROM grown g JOIN product_catalog c ON g.product = c.product
WHERE g.i >= 0 AND g.j >= 0 AND g.i < c.grid_rows AND g.j < c.grid_cols"""

BUFFERED_AREAS_SQL = "WITH RECURSIVE " + I.FIELD_CTES_SQL + """,
natv AS (SELECT product, time, i, j FROM field WHERE value >= 0.1),
grown AS (
    SELECT DISTINCT n.product, n.time, CAST(n.i + di AS INTEGER) AS i, CAST(n.j + dj AS INTEGER) AS j
    FROM natv n, (SELECT unnest(range(-1, 2)) AS di), (SELECT unnest(range(-1, 2)) AS dj)
),
nat AS (
    SELECT g.product, g.time, g.i, g.j, CAST(g.i AS BIGINT) * c.grid_cols + g.j AS id
    FROM grown g JOIN product_catalog c ON g.product = c.product
    WHERE g.i >= 0 AND g.j >= 0 AND g.i < c.grid_rows AND g.j < c.grid_cols
),
edges AS (
    SELECT a.product, a.time, a.id AS src, b.id AS dst FROM nat a JOIN nat b
      ON a.product = b.product AND a.time = b.time AND b.i BETWEEN a.i - 1 AND a.i + 1
     AND b.j BETWEEN a.j - 1 AND a.j + 1 AND a.id <> b.id
),
reach(product, time, id, root) AS (
    SELECT product, time, id, id FROM nat
    UNION
    SELECT e.product, e.time, e.dst, r.root FROM reach r JOIN edges e
      ON r.product = e.product AND r.time = e.time AND r.id = e.src
    WHERE r.root < e.dst
),
areas AS (
    SELECT n.product, n.time, n.i, n.j, r.area_id
    FROM nat n JOIN (SELECT product, time, id, min(root) AS area_id FROM reach GROUP BY ALL) r
      ON n.product = r.product AND n.time = r.time AND n.id = r.id
    JOIN natv v ON v.product = n.product AND v.time = n.time AND v.i = n.i AND v.j = n.j
)
SELECT product, time, i, j, area_id,
       CAST(count(*) OVER (PARTITION BY product, time, area_id) AS BIGINT) AS area
FROM areas"""
