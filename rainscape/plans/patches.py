"""Patch extraction over every frame: label areas, tile their boxes, centre a
fixed-size window on each kept tile, and describe the windows.

All of it happens where a frame's packed cells lie. ``map_patches`` is the reusable composition; the job functions below fix
the parameters of each published table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainscape.operators import patches as P
from rainscape.operators.areas import Areas, find_areas
from rainscape.operators.packed import map_fields, packed_column, packing_tasks
from rainscape.plans import objects as O
from rainscape.plans.field import Archive, open_archive
from rainscape.plans.objects import INF

KEY = ["file_id", "label", "tile_seq"]
OUT_KEY = ["product", "time", "label", "tile_seq"]
WINDOW_COLUMNS = "label int, tile_seq int, area_id long, row int, col int, r0 int, r1 int, c0 int, c1 int"
STAT_TYPES = (
    "max double, min double, mean double, sum double, area_ge_1 long, area_ge_5 long, area_ge_20 long, "
    "dry_wet_area_ratio double, patch_area long, has_nan boolean"
)


@dataclass(frozen=True)
class PatchParams:
    """Parameters of a patch extraction (defaults: the standard extraction)."""

    lo: float = 0.1
    hi: float = INF
    min_area: float = 1
    max_area: float = INF
    footprint: Sequence[tuple[int, int]] | None = None
    rows: int = 8
    cols: int = 8
    centered_on: str = "max"
    mask_value: float = 0.0
    clip: bool = False  # take a grid side shorter than the patch whole instead of failing


def _areas(field: np.ndarray, prm: PatchParams) -> Areas:
    return find_areas(field, prm.lo, prm.hi, prm.min_area, prm.max_area, prm.footprint)


def _kept_tiles(field: np.ndarray, prm: PatchParams) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Tiles with rain of their area: their frames, and their key, area, bounds and centre by name."""
    a = _areas(field, prm)
    t = P.tiles(a, prm.rows, prm.cols)
    kept, row, col = P.tile_centres(a, t, prm.rows, prm.cols, prm.centered_on, prm.mask_value)
    of = t.of[kept]
    bounds = {c: getattr(t, c)[kept] for c in ("tile_seq", "r0", "r1", "c0", "c1")}
    return a.frame[of], {"label": a.label[of], "area_id": a.area_id[of], "row": row, "col": col, **bounds}


def map_patches(
    archive: Archive,
    prm: PatchParams,
    columns: str,
    describe: Callable[[np.ndarray], tuple[np.ndarray, dict[str, np.ndarray]]] | None = None,
) -> DataFrame:
    """Patches of every chosen frame, one window per kept tile of every labelled area, with ``columns``.

    Equal windows of different tiles are all kept. ``columns`` may name ``label, tile_seq, area_id,
    row, col`` and the half-open window bounds ``r0, r1, c0, c1``. ``describe`` adds what it finds in
    the windows' values: for each row, the window's position and further columns.
    """
    P.check_patch_size(prm.rows, prm.cols)
    small = archive.grids.where((F.col("grid_rows") < prm.rows) | (F.col("grid_cols") < prm.cols))
    if not prm.clip and small.limit(1).count() > 0:
        raise ValueError("patch size is larger than a product grid")

    def patches(field: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        frame, found = _kept_tiles(field, prm)
        r0, c0 = P.window_starts(found["row"], found["col"], field.shape, prm.rows, prm.cols)
        r1, c1 = np.minimum(r0 + prm.rows, field.shape[1]), np.minimum(c0 + prm.cols, field.shape[2])
        found |= {"r0": r0, "r1": r1, "c0": c0, "c1": c1}
        if describe is None:
            return frame, found
        at, described = describe(P.window_values(field, frame, r0, c0, prm.rows, prm.cols))
        return frame[at], {name: x[at] for name, x in found.items()} | described

    return map_fields(archive.packed, patches, ["product", "time", "file_id"], columns)


def without_nan(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({c: F.nanvl(c, F.lit(None).cast("double")) for c in columns})


def extract_patches(archive: Archive, prm: PatchParams = PatchParams()) -> DataFrame:
    """One window per kept tile: ``product, time, file_id, label, tile_seq, area_id, row, col, r0, r1, c0, c1``."""
    return map_patches(archive, prm, WINDOW_COLUMNS)


def patch_statistics(archive: Archive, prm: PatchParams = PatchParams()) -> DataFrame:
    """Windows with the standard statistics and their upper-left key."""
    def stats(values: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        return np.arange(len(values)), P.window_stats(values)

    found = without_nan(map_patches(archive, prm, f"{WINDOW_COLUMNS}, {STAT_TYPES}", stats), "max", "min", "mean")
    return found.withColumn("upper_left_idx", P.upper_left_key(F.col("r0"), F.col("c0")))


def patch_custom(archive: Archive, stats: Sequence[Column], prm: PatchParams = PatchParams()) -> DataFrame:
    """Windows with user-supplied aggregate columns over their pixels' ``value``.

    Each statistic is an aggregate ``Column``, e.g. ``F.max("value").alias("wettest")``. A row
    stands for ``times`` pixels of one value (NaN NULL), so counts and sums take ``times`` into account, as in
    ``F.sum(F.col("value") * F.col("times"))``. With no statistics the windows are returned as they are.
    """
    if not stats:
        return extract_patches(archive, prm)

    def counts(values: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        window, value, times = P.value_counts(values)
        starts = np.searchsorted(window, np.arange(len(values) + 1))
        return np.arange(len(values)), {"value": packed_column(value, starts), "times": packed_column(times, starts)}

    # a window's values are dealt out as one row, so that the statistics need no further shuffle
    windows = map_patches(archive, prm, f"{WINDOW_COLUMNS}, value array<double>, times array<long>", counts)
    tasks = packing_tasks(windows.sparkSession, 4 * archive.n_cells)
    windows = windows.repartition("file_id") if tasks is None else windows.repartition(tasks, "file_id")
    keys = ["product", "time", *KEY]
    rest = [c for c in windows.columns if c not in (*keys, "value", "times")]
    values = without_nan(windows.select(*keys, *rest, F.inline(F.arrays_zip("value", "times"))), "value")
    return values.groupBy(*keys).agg(*[F.first(c).alias(c) for c in rest], *stats)


# ---- jobs -------------------------------------------------------------------

MAX_TILE = PatchParams(centered_on="max")
MASS = PatchParams(centered_on="center_of_mass")


def box_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Tiles of at most 8 x 8 of every labelled area's box, before any content test."""
    def tiles(field: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        a = _areas(field, MAX_TILE)
        t = P.tiles(a, MAX_TILE.rows, MAX_TILE.cols)
        return a.frame[t.of], {"label": a.label[t.of], **vars(t)}

    columns = "label int, tile_seq int, r0 int, r1 int, c0 int, c1 int"
    return map_fields(open_archive(spark, folder).packed, tiles, ["product", "time"], columns)


def masked_tiles(spark: SparkSession, folder: str, mask_value: float = 0.0) -> DataFrame:
    """Pixels of every kept tile, values outside the tile's own area replaced by ``mask_value``."""
    prm = replace(MAX_TILE, mask_value=mask_value)

    def pixels(field: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        a = _areas(field, prm)
        t = P.tiles(a, prm.rows, prm.cols)
        kept = np.bincount(P.tiles_of_pixels(a, t, prm.rows, prm.cols), minlength=len(t.of)) > 0
        width = t.c1 - t.c0
        size = np.where(kept, (t.r1 - t.r0) * width, 0)
        tile = np.repeat(np.arange(len(size)), size)
        place = np.arange(len(tile)) - np.repeat(np.cumsum(size) - size, size)
        i, j = t.r0[tile] + place // width[tile], t.c0[tile] + place % width[tile]
        label = np.zeros(field.shape, np.int64)
        label[a.frame[a.of], a.i, a.j] = a.label[a.of]
        frame, own = a.frame[t.of[tile]], a.label[t.of[tile]]
        masked = np.where(label[frame, i, j] == own, field[frame, i, j], mask_value)
        return frame, {"label": own, "tile_seq": t.tile_seq[tile], "i": i, "j": j, "masked": masked}

    columns = "label int, tile_seq int, i int, j int, masked double"
    return map_fields(open_archive(spark, folder).packed, pixels, ["product", "time"], columns)


def _centres(spark: SparkSession, folder: str, centered_on: str) -> DataFrame:
    prm = replace(MAX_TILE, centered_on=centered_on)
    columns = "label int, tile_seq int, row int, col int"
    return map_fields(open_archive(spark, folder).packed, lambda field: _kept_tiles(field, prm), ["product", "time"], columns)


def tile_centre_max(spark: SparkSession, folder: str) -> DataFrame:
    """Centre of every kept tile at its highest masked rain value."""
    return _centres(spark, folder, "max")


def tile_centre_min(spark: SparkSession, folder: str) -> DataFrame:
    """Centre of every kept tile at its lowest masked rain value."""
    return _centres(spark, folder, "min")


def tile_centre_centroid(spark: SparkSession, folder: str) -> DataFrame:
    """Centre of every kept tile at the middle of its box."""
    return _centres(spark, folder, "centroid")


def tile_centre_mass(spark: SparkSession, folder: str) -> DataFrame:
    """Centre of every kept tile at the unweighted centre of mass of its label's pixels."""
    return _centres(spark, folder, "center_of_mass")


def patch_windows(spark: SparkSession, folder: str) -> DataFrame:
    """8 x 8 window around every max-centred tile, shifted to stay inside the grid."""
    win = extract_patches(open_archive(spark, folder), MAX_TILE)
    return win.select(*OUT_KEY, "row", "col", "r0", "r1", "c0", "c1")


def label_patches(spark: SparkSession, folder: str) -> DataFrame:
    """Default patch extraction: one 8 x 8 window per kept tile, centred on the maximum."""
    win = extract_patches(open_archive(spark, folder), MAX_TILE)
    return win.select(*OUT_KEY, "area_id", "r0", "r1", "c0", "c1")


def patch_pixels(spark: SparkSession, folder: str) -> DataFrame:
    """Every pixel of every default patch window with its unmasked rain value."""
    def pixels(values: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        window, di, dj = (x.ravel() for x in np.indices(values.shape, np.int32))
        return window, {"di": di, "dj": dj, "value": values.ravel()}

    columns = "label int, tile_seq int, r0 int, c0 int, di int, dj int, value double"
    px = map_patches(open_archive(spark, folder), MAX_TILE, columns, pixels)
    return without_nan(px, "value").select(
        *OUT_KEY, (F.col("r0") + F.col("di")).alias("i"), (F.col("c0") + F.col("dj")).alias("j"), "value"
    )


def patch_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Standard statistics of every default patch window."""
    s = patch_statistics(open_archive(spark, folder), MAX_TILE)
    return s.select(*OUT_KEY, *P.STAT_COLUMNS, "upper_left_idx")


def median_low(col: str = "value", times: str = "times") -> Column:
    """Lower median of the non-null values, each of which counts ``times``: the ceil(n/2)-th smallest."""
    value, n = F.col(col), F.col(times)
    known = value.isNotNull()
    half = F.ceil(F.sum(F.when(known, n)) / 2).cast("bigint")
    ordered = F.sort_array(F.collect_list(F.when(known, F.struct(value.alias("v"), n.alias("n")))))
    return F.aggregate(
        ordered,
        F.struct(half.alias("left"), F.lit(None).cast("double").alias("found")),
        lambda s, x: F.struct(
            (s["left"] - x["n"]).alias("left"), F.when(s["left"] > 0, x["v"]).otherwise(s["found"]).alias("found")
        ),
        lambda s: s["found"],
    )


def patch_custom_stats(spark: SparkSession, folder: str) -> DataFrame:
    """User statistics of every default window: valid count, wettest, lower median, spread."""
    v = F.col("value")
    stats = [
        F.coalesce(F.sum(F.when(v.isNotNull(), F.col("times"))), F.lit(0)).alias("n_valid"),
        F.max(v).alias("wettest"),
        median_low().alias("median_low"),
        (F.max(v) - F.min(v)).alias("spread"),
    ]
    s = patch_custom(open_archive(spark, folder), stats, MAX_TILE)
    return s.select(*OUT_KEY, "n_valid", "wettest", "median_low", "spread")


def patch_info(spark: SparkSession, folder: str) -> DataFrame:
    """Patches of every chosen frame with statistics: threshold 0.1, 8 x 8, centre of mass."""
    s = patch_statistics(open_archive(spark, folder), MASS)
    return s.select(*OUT_KEY, "r0", "r1", "c0", "c1", *P.STAT_COLUMNS, "upper_left_idx")


def patch_info_min_area(spark: SparkSession, folder: str, min_area: int = 5, size: int = 16) -> DataFrame:
    """As ``patch_info``, with larger patches and without areas of fewer than ``min_area`` pixels."""
    prm = replace(MASS, min_area=min_area, rows=size, cols=size, clip=True)
    s = patch_statistics(open_archive(spark, folder), prm)
    return s.select(*OUT_KEY, "r0", "r1", "c0", "c1", *P.STAT_COLUMNS, "upper_left_idx")


# statistic names of the column-oriented JSON document, in the order they are written
JSON_NAMES = [
    ("Max", "max"), ("Min", "min"), ("Mean", "mean"), ("Sum", "sum"),
    ("Area >= 1", "area_ge_1"), ("Area >= 5", "area_ge_5"), ("Area >= 20", "area_ge_20"),
    ("Dry-Wet Area Ratio", "dry_wet_area_ratio"), ("Patch Area", "patch_area"),
    ("HasNaN", "has_nan"), ("upper_left_idx", "upper_left_idx"),
]


def patches_to_json(frames: DataFrame, stats: DataFrame) -> DataFrame:
    """One column-oriented JSON document per frame: ``{stat: {position: value}}``.

    Positions count the frame's patches in label, then tile order.  The list of
    a frame's patches is bounded by its tiles; frames without patches give
    ``{}``.
    """
    rows = stats.groupBy("file_id").agg(
        F.array_sort(F.collect_list(F.struct("label", "tile_seq", *[c for _, c in JSON_NAMES]))).alias("_p")
    )
    pos = F.transform(F.sequence(F.lit(0), F.size("_p") - 1), lambda k: k.cast("string"))

    def field_of(c):
        return lambda x: x[c]

    doc = F.to_json(
        F.struct(*[
            F.map_from_arrays(pos, F.transform(F.col("_p"), field_of(c))).alias(name)
            for name, c in JSON_NAMES
        ])
    )
    docs = rows.select("file_id", doc.alias("doc"))
    return frames.join(docs, "file_id", "left").select(
        "product", "time", F.coalesce(F.col("doc"), F.lit("{}")).alias("doc")
    )


def patch_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each chosen frame's patch statistics as one column-oriented JSON document."""
    archive = open_archive(spark, folder)
    return patches_to_json(archive.chosen, patch_statistics(archive, MASS))


def corners_of_documents(docs: DataFrame) -> DataFrame:
    """Upper-left corners of all patches of each JSON document, by patch position.

    Adds ``corners`` (array of row and column) and ``n_patches`` to the columns
    of ``docs`` but ``doc``; an empty document has an empty list.
    """
    keys = F.from_json("doc", "upper_left_idx map<string,string>")["upper_left_idx"]
    entries = F.transform(F.map_entries(keys), lambda e: F.struct(e["key"].cast("int").alias("at"), e["value"].alias("key")))
    ordered = F.coalesce(F.array_sort(entries)["key"], F.array().cast("array<string>"))
    return docs.select(
        *[c for c in docs.columns if c != "doc"], P.decode_upper_lefts(ordered).alias("corners")
    ).withColumn("n_patches", F.size("corners"))


def patch_json_corners(spark: SparkSession, folder: str) -> DataFrame:
    """Corners of each chosen frame's patches, read back from its JSON document."""
    return corners_of_documents(patch_json(spark, folder))


def upper_left_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Text key of every default patch's upper-left corner and its decoded row and column."""
    win = extract_patches(open_archive(spark, folder), MAX_TILE)
    key = P.upper_left_key(F.col("r0"), F.col("c0"))
    row, col = P.decode_upper_left(key)
    return win.select(*OUT_KEY, key.alias("key"), row.alias("decoded_row"), col.alias("decoded_col"))


def patch_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and day: patch count, frames with patches, largest max, mean of means, NaN patches."""
    s = patch_statistics(open_archive(spark, folder), MASS)
    return s.groupBy("product", F.to_date("time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_patches"),
        F.count_distinct("time").alias("n_frames"),
        F.max("max").alias("max_of_max"),
        F.avg("mean").alias("mean_of_mean"),
        F.count_if(F.col("has_nan")).alias("n_with_nan"),
    )


# ---------------------------------------------------------------------------
# SQL twins (DuckDB) of the tile and patch jobs, used by the tests.
# ---------------------------------------------------------------------------

TILES_CTES_SQL = O.AREAS_CTES_SQL + """,
row_pieces AS (
    SELECT product, time, label, r0, r1, c0, c1,
           CASE WHEN r1 - r0 <= {size} THEN 1 ELSE CAST(ceil((r1 - r0 - 1) / {size}.0) AS INTEGER) END AS nr,
           CASE WHEN c1 - c0 <= {size} THEN 1 ELSE CAST(ceil((c1 - c0 - 1) / {size}.0) AS INTEGER) END AS nc
    FROM boxes
),
tiles AS (
    SELECT product, time, label, CAST(kr * nc + kc AS INTEGER) AS tile_seq,
           CAST(r0 + kr * {size} AS INTEGER) AS r0,
           CAST(CASE WHEN kr = nr - 1 THEN r1 ELSE r0 + (kr + 1) * {size} END AS INTEGER) AS r1,
           CAST(c0 + kc * {size} AS INTEGER) AS c0,
           CAST(CASE WHEN kc = nc - 1 THEN c1 ELSE c0 + (kc + 1) * {size} END AS INTEGER) AS c1
    FROM (SELECT *, unnest(range(nr)) AS kr FROM row_pieces), LATERAL (SELECT unnest(range(nc)) AS kc)
),
tile_pixels AS (
    SELECT t.product, t.time, t.label, t.tile_seq, t.r0, t.r1, t.c0, t.c1, f.i, f.j,
           l.label IS NOT NULL AS own,
           CASE WHEN l.label IS NOT NULL THEN f.value ELSE 0.0 END AS masked
    FROM tiles t
    JOIN field f ON f.product = t.product AND f.time = t.time
     AND f.i >= t.r0 AND f.i < t.r1 AND f.j >= t.c0 AND f.j < t.c1
    LEFT JOIN labels l ON l.product = f.product AND l.time = f.time AND l.i = f.i AND l.j = f.j
     AND l.label = t.label
),
kept AS (
    SELECT product, time, label, tile_seq, r0, r1, c0, c1,
           max(masked) AS vmax, min(masked) AS vmin,
           avg(i - r0) FILTER (WHERE own) AS di, avg(j - c0) FILTER (WHERE own) AS dj
    FROM tile_pixels GROUP BY ALL
    HAVING count(*) FILTER (WHERE own AND masked IS NOT NULL) > 0
),
centres AS (
    SELECT k.product, k.time, k.label, k.tile_seq,
           CAST(CASE '{centre}'
               WHEN 'centroid' THEN floor((k.r0 + k.r1 - 1) / 2)
               WHEN 'center_of_mass' THEN k.r0 + trunc(k.di)
               ELSE (SELECT arg_min(p.i, p.i * 100000 + p.j) FROM tile_pixels p
                     WHERE p.product = k.product AND p.time = k.time AND p.label = k.label
                       AND p.tile_seq = k.tile_seq
                       AND p.masked = CASE '{centre}' WHEN 'min' THEN k.vmin ELSE k.vmax END) END AS INTEGER) AS row,
           CAST(CASE '{centre}'
               WHEN 'centroid' THEN floor((k.c0 + k.c1 - 1) / 2)
               WHEN 'center_of_mass' THEN k.c0 + trunc(k.dj)
               ELSE (SELECT arg_min(p.j, p.i * 100000 + p.j) FROM tile_pixels p
                     WHERE p.product = k.product AND p.time = k.time AND p.label = k.label
                       AND p.tile_seq = k.tile_seq
                       AND p.masked = CASE '{centre}' WHEN 'min' THEN k.vmin ELSE k.vmax END) END AS INTEGER) AS col
    FROM kept k
),
windows AS (
    SELECT c.product, c.time, c.label, c.tile_seq, c.row, c.col,
           CAST(greatest(least(c.row - {before}, g.grid_rows - {size}), 0) AS INTEGER) AS r0,
           CAST(least(greatest(least(c.row - {before}, g.grid_rows - {size}), 0) + {size}, g.grid_rows) AS INTEGER) AS r1,
           CAST(greatest(least(c.col - {before}, g.grid_cols - {size}), 0) AS INTEGER) AS c0,
           CAST(least(greatest(least(c.col - {before}, g.grid_cols - {size}), 0) + {size}, g.grid_cols) AS INTEGER) AS c1
    FROM centres c JOIN product_catalog g ON c.product = g.product
),
window_pixels AS (
    SELECT w.product, w.time, w.label, w.tile_seq, w.r0, w.r1, w.c0, w.c1, f.i, f.j, f.value
    FROM windows w JOIN field f ON f.product = w.product AND f.time = w.time
     AND f.i >= w.r0 AND f.i < w.r1 AND f.j >= w.c0 AND f.j < w.c1
),
stats AS (
    SELECT product, time, label, tile_seq, r0, r1, c0, c1,
           max(value) AS max, min(value) AS min, avg(value) AS mean, coalesce(sum(value), 0.0) AS sum,
           CAST(count(*) FILTER (WHERE value >= 1) AS BIGINT) AS area_ge_1,
           CAST(count(*) FILTER (WHERE value >= 5) AS BIGINT) AS area_ge_5,
           CAST(count(*) FILTER (WHERE value >= 20) AS BIGINT) AS area_ge_20,
           count(*) FILTER (WHERE value >= 0.1) / CAST((r1 - r0) * (c1 - c0) AS DOUBLE) AS dry_wet_area_ratio,
           CAST((r1 - r0) * (c1 - c0) AS BIGINT) AS patch_area,
           count(value) < count(*) AS has_nan,
           CAST(r0 AS VARCHAR) || '-' || CAST(c0 AS VARCHAR) AS upper_left_idx
    FROM window_pixels GROUP BY product, time, label, tile_seq, r0, r1, c0, c1
)"""


def tiles_ctes_sql(centre: str, size: int = 8, min_area: int = 1) -> str:
    """Tile, window and statistics CTEs of one centre rule, patch size and smallest area."""
    sql = TILES_CTES_SQL.replace("FROM counts WHERE area >= 1", f"FROM counts WHERE area >= {min_area}")
    return sql.replace("{centre}", centre).replace("{size}", str(size)).replace("{before}", str(size // 2 - 1))


_STAT_COLUMNS_SQL = ("max, min, mean, sum, area_ge_1, area_ge_5, area_ge_20, dry_wet_area_ratio, "
                     "patch_area, has_nan, upper_left_idx")

BOX_TILES_SQL = "WITH RECURSIVE " + tiles_ctes_sql("max") + """
SELECT product, time, label, tile_seq, r0, r1, c0, c1 FROM tiles"""

TILE_CENTRE_MAX_SQL = "WITH RECURSIVE " + tiles_ctes_sql("max") + """
SELECT product, time, label, tile_seq, row, col FROM centres"""

TILE_CENTRE_MIN_SQL = "WITH RECURSIVE " + tiles_ctes_sql("min") + """
SELECT product, time, label, tile_seq, row, col FROM centres"""

TILE_CENTRE_CENTROID_SQL = "WITH RECURSIVE " + tiles_ctes_sql("centroid") + """
SELECT product, time, label, tile_seq, row, col FROM centres"""

TILE_CENTRE_MASS_SQL = "WITH RECURSIVE " + tiles_ctes_sql("center_of_mass") + """
SELECT product, time, label, tile_seq, row, col FROM centres"""

MASKED_TILES_SQL = "WITH RECURSIVE " + tiles_ctes_sql("max") + """
SELECT p.product, p.time, p.label, p.tile_seq, p.i, p.j, p.masked
FROM tile_pixels p SEMI JOIN kept k
  ON p.product = k.product AND p.time = k.time AND p.label = k.label AND p.tile_seq = k.tile_seq"""

PATCH_WINDOWS_SQL = "WITH RECURSIVE " + tiles_ctes_sql("max") + """
SELECT product, time, label, tile_seq, row, col, r0, r1, c0, c1 FROM windows"""

LABEL_PATCHES_SQL = "WITH RECURSIVE " + tiles_ctes_sql("max") + """
SELECT w.product, w.time, w.label, w.tile_seq, b.area_id, w.r0, w.r1, w.c0, w.c1
FROM windows w JOIN boxes b ON w.product = b.product AND w.time = b.time AND w.label = b.label"""

UPPER_LEFT_KEYS_SQL = "WITH RECURSIVE " + tiles_ctes_sql("max") + """
SELECT product, time, label, tile_seq, CAST(r0 AS VARCHAR) || '-' || CAST(c0 AS VARCHAR) AS key,
       r0 AS decoded_row, c0 AS decoded_col
FROM windows"""

PATCH_PIXELS_SQL = "WITH RECURSIVE " + tiles_ctes_sql("max") + """
SELECT product, time, label, tile_seq, i, j, value FROM window_pixels"""

PATCH_STATS_SQL = "WITH RECURSIVE " + tiles_ctes_sql("max") + """
SELECT product, time, label, tile_seq, """ + _STAT_COLUMNS_SQL + """ FROM stats"""

PATCH_CUSTOM_STATS_SQL = "WITH RECURSIVE " + tiles_ctes_sql("max") + """
SELECT product, time, label, tile_seq, CAST(count(value) AS BIGINT) AS n_valid, max(value) AS wettest,
       quantile_disc(value, 0.5) AS median_low, max(value) - min(value) AS spread
FROM window_pixels GROUP BY product, time, label, tile_seq"""

PATCH_INFO_SQL = "WITH RECURSIVE " + tiles_ctes_sql("center_of_mass") + """
SELECT product, time, label, tile_seq, r0, r1, c0, c1, """ + _STAT_COLUMNS_SQL + """ FROM stats"""

PATCH_DAILY_SUMMARY_SQL = "WITH RECURSIVE " + tiles_ctes_sql("center_of_mass") + """
SELECT product, CAST(time AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_patches,
       CAST(count(DISTINCT time) AS BIGINT) AS n_frames, max(max) AS max_of_max, avg(mean) AS mean_of_mean,
       CAST(count(*) FILTER (WHERE has_nan) AS BIGINT) AS n_with_nan
FROM stats GROUP BY product, CAST(time AS DATE)"""

PATCH_INFO_MIN_AREA_SQL = "WITH RECURSIVE " + tiles_ctes_sql("center_of_mass", 16, 5) + """
SELECT product, time, label, tile_seq, r0, r1, c0, c1, """ + _STAT_COLUMNS_SQL + """ FROM stats"""

PATCH_JSON_CORNERS_SQL = "WITH RECURSIVE " + tiles_ctes_sql("center_of_mass") + """,
corners AS (
    SELECT product, time, list({'row': r0, 'col': c0} ORDER BY label, tile_seq) AS corners
    FROM windows GROUP BY product, time
)
SELECT f.product, f.time, coalesce(c.corners, []) AS corners, CAST(len(coalesce(c.corners, [])) AS INTEGER) AS n_patches
FROM frames f LEFT JOIN corners c ON f.product = c.product AND f.time = c.time WHERE NOT f.filled"""
