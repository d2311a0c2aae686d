"""Connected rain areas of every frame.

Pixels are 8-connected (diagonals count). Spark deals the pixels out by frame, and a
frame is at most one grid, so its areas are found where it lies, many frames at a
time: pixels of a row form horizontal runs, runs of neighbouring rows touch when their
columns overlap or meet diagonally, and each run takes on the first run of its area.

Areas that go on from frame to frame have no such bound. For them ``touching_runs``
finds the links by equi-joins on blocks of columns, and ``star_roots`` joins them with
the alternating large-star / small-star algorithm (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from rainscape.operators.whole_frames import map_groups, starts_of_groups
from rainscape.session import remove_scratch, write_scratch, written

# bits of the column in a node id
NODE_SHIFT = 32
BLOCK = 32

# offsets of the 3 x 3 footprint, row then column
SQUARE_3X3 = [(-1, -1), (-1, 0), (-1, 1), (0, -1), (0, 0), (0, 1), (1, -1), (1, 0), (1, 1)]

SQUARE_5X5 = [(i, j) for i in range(-2, 3) for j in range(-2, 3)]


def node_id(i: Column, j: Column) -> Column:
    return F.shiftleft(i.cast("bigint"), NODE_SHIFT) + j.cast("bigint")


def pixel_runs(pixels: DataFrame, keys: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Each pixel with the run it belongs to: ``keys, i, j, carry..., node, j0``.

    A run starts at a pixel whose left neighbour is not in the mask; ``j0``
    is the running maximum of run starts along the row.  Both windows share
    one partitioning (frame, row) and one order (j), so the pixels are
    sorted once, and a window partition holds at most one grid row.
    ``pixels`` must hold distinct (keys, i, j).
    """
    keys = list(keys)
    row = Window.partitionBy(*keys, "i").orderBy("j")
    upto = row.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("j").over(row)
    start = F.when(prev.isNull() | (prev != F.col("j") - 1), F.col("j"))
    return (
        pixels.select(*keys, "i", "j", *carry)
        .withColumn("_start", start)
        .withColumn("j0", F.max("_start").over(upto))
        .withColumn("node", node_id(F.col("i"), F.col("j0")))
        .drop("_start")
    )


def touching_runs(above: DataFrame, below: DataFrame, keys: Sequence[str], block: int = BLOCK) -> DataFrame:
    """Pairs of runs with equal ``keys`` whose columns overlap or touch diagonally.

    Both sides hold ``keys, node, j0, j1``; output: ``keys, a, b`` (nodes), with
    a pair once for each block of columns that its runs share.
    """
    def blocks(lo: Column, hi: Column) -> Column:
        return F.explode(F.sequence(F.floor(lo / block), F.floor(hi / block)))

    upper = above.select(
        *keys, F.col("node").alias("a"), (F.col("j0") - 1).alias("lo"), (F.col("j1") + 1).alias("hi")
    ).withColumn("_blk", blocks(F.col("lo"), F.col("hi")))
    lower = below.select(
        *keys, F.col("node").alias("b"), F.col("j0").alias("b0"), F.col("j1").alias("b1")
    ).withColumn("_blk", blocks(F.col("b0"), F.col("b1")))
    return upper.join(lower, [*keys, "_blk"]).where(
        (F.col("b0") <= F.col("hi")) & (F.col("b1") >= F.col("lo"))
    ).select(*keys, "a", "b")


def _large_star(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbourhood member."""
    low = edges.groupBy(*keys, "big").agg(F.min("small").alias("m")).withColumnRenamed("big", "small")
    # duplicates are left to the small-star step, which removes them
    return edges.join(low, [*keys, "small"], "left").select(
        *keys, "big", F.coalesce(F.col("m"), F.col("small")).alias("small")
    )


def _small_star(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Link a node and all its smaller neighbours to the smallest of them."""
    low = edges.groupBy(*keys, "big").agg(F.min("small").alias("m"))
    joined = edges.join(low, [*keys, "big"])
    moved = joined.where(F.col("small") != F.col("m")).select(
        *keys, F.col("small").alias("big"), F.col("m").alias("small")
    )
    own = joined.select(*keys, "big", F.col("m").alias("small"))
    return moved.unionByName(own).distinct()


def _is_star_forest(edges: DataFrame, keys: list[str]) -> bool:
    """True when every node points to a root that points nowhere."""
    fanout = edges.groupBy(*keys, "big").count().where(F.col("count") > 1).select(*keys, "big")
    chained = (
        edges.select(*keys, F.col("small").alias("big"))
        .join(edges.select(*keys, "big"), [*keys, "big"], "left_semi")
    )
    return fanout.unionByName(chained).limit(1).count() == 0


def star_roots(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Smallest node of the component of every node but the smallest itself: ``keys, node, root``.

    ``edges`` holds distinct ``keys, big, small``.  Each round's edge set is written
    to the checkpoint folder and read back before its star check; the round
    before it is removed then.
    """
    keys = list(keys)
    spark = edges.sparkSession
    path = write_scratch(edges, "cc-edges")
    edges = spark.read.schema(edges.schema).parquet(path)
    while not _is_star_forest(edges, keys):
        following = write_scratch(_small_star(_large_star(edges, keys), keys), "cc-edges")
        remove_scratch(spark, path)
        path, edges = following, spark.read.schema(edges.schema).parquet(following)
    return edges.select(*keys, F.col("big").alias("node"), F.col("small").alias("root"))


def area_starts(frame: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each pixel, the position of the first pixel of its area.

    Pixels are sorted by ``frame``, ``i`` and ``j``; ``frame`` numbers the frames from 0.
    """
    width, height = int(j.max()) + 3, int(i.max()) + 2
    # rows of all frames on one line, with a gap after each row and each frame
    at = (frame * height + i) * width + j
    starts = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    ends = np.append(starts[1:], len(at)) - 1
    first, last = at[starts], at[ends]
    low = np.searchsorted(last, first + width - 1)
    high = np.searchsorted(first, last + width + 1, side="right")
    touched = np.maximum(high - low, 0)
    upper = np.repeat(np.arange(len(starts)), touched)
    lower = np.arange(touched.sum()) - np.repeat(np.cumsum(touched) - touched, touched) + np.repeat(low, touched)
    root = np.arange(len(starts))
    while True:
        a, b = root[upper], root[lower]
        apart = a != b
        if not apart.any():
            break
        upper, lower, a, b = upper[apart], lower[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (further := root[root] != root).any():
            root[further] = root[root[further]]
    return np.repeat(starts[root], np.diff(np.append(starts, len(at))))


def label_pixels(pixels: DataFrame, keys: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """8-connected areas of each frame's pixels.

    Input: distinct ``keys, i, j`` plus ``carry`` columns, which stay on every row.
    Output: ``keys, i, j, carry..., root_i, root_j``, where (root_i, root_j) is the
    area's first pixel in raster order. The result is written once, since sizes,
    ranks and boxes all read it.
    """
    keys = list(keys)
    rows = pixels.select(*keys, "i", "j", *carry)
    schema = StructType(rows.schema.fields).add("root_i", IntegerType()).add("root_j", IntegerType())

    def label(batch: pa.RecordBatch) -> pa.RecordBatch:
        frame = np.zeros(batch.num_rows, np.int64)
        frame[starts_of_groups(batch, keys)[1:]] = 1
        i, j = (batch.column(c).to_numpy().astype(np.int64) for c in ("i", "j"))
        first = area_starts(np.cumsum(frame), i, j)
        roots = [pa.array(x[first].astype(np.int32)) for x in (i, j)]
        return pa.RecordBatch.from_arrays([*batch.columns, *roots], schema.names)

    return written(map_groups(rows, keys, ["i", "j"], label, schema), "labelled-pixels")


def dilate(
    pixels: DataFrame,
    keys: Sequence[str],
    footprint: Sequence[tuple[int, int]] = SQUARE_3X3,
    value_col: str | None = None,
) -> DataFrame:
    """Binary dilation of each frame's pixels by a footprint of (di, dj) offsets.

    ``pixels`` holds ``keys, i, j, grid_rows, grid_cols``; output ``keys, i, j,
    native`` (native: the pixel itself was in the input), clipped to the grid;
    with ``value_col`` the native pixels keep that column (NULL elsewhere).
    The offsets are a literal array exploded per pixel — no join — and a
    grouped ``max`` merges the copies with map-side partial aggregation.
    """
    keys = list(keys)
    rows = {di for di, _ in footprint}
    cols = {dj for _, dj in footprint}
    if (0, 0) not in footprint or rows != {-r for r in rows} or cols != {-c for c in cols}:
        raise ValueError("footprint must be symmetric around its centre (odd-sided)")
    offsets = F.array(*[F.struct(F.lit(di).alias("di"), F.lit(dj).alias("dj")) for di, dj in footprint])
    value = F.col(value_col) if value_col else F.lit(None).cast("double")
    grown = (
        pixels.select(
            *keys, "i", "j", "grid_rows", "grid_cols", value.alias("_v"), F.explode(offsets).alias("_o")
        )
        .select(
            *keys,
            (F.col("i") + F.col("_o.di")).alias("i"),
            (F.col("j") + F.col("_o.dj")).alias("j"),
            "grid_rows", "grid_cols",
            ((F.col("_o.di") == 0) & (F.col("_o.dj") == 0)).alias("native"),
            "_v",
        )
        .where(
            (F.col("i") >= 0) & (F.col("j") >= 0)
            & (F.col("i") < F.col("grid_rows")) & (F.col("j") < F.col("grid_cols"))
        )
    )
    out = grown.groupBy(*keys, "i", "j").agg(
        F.max("native").alias("native"), F.max(F.when(F.col("native"), F.col("_v"))).alias("_v")
    )
    return out.withColumnRenamed("_v", value_col) if value_col else out.drop("_v")
