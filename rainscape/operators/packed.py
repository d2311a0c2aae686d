"""Frames with their listed cells packed into arrays, one row per frame.

Millions of cells then travel and are stored as a few arrays per scan, and what a job
works out within a frame needs no further shuffle. Cells of one scan that lie together in
the input leave the reading task together; others are merged just the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rainscape.operators.whole_frames import map_groups, starts_of_groups

PACKED = "i array<int>, j array<int>, precip array<double>, mask array<smallint>"
#: stands for a missing pixel index
NOWHERE = -(1 << 31)
PIXELS_AT_ONCE = 1 << 20
#: Cells in a row on the way to their frame. Such rows stay short on any grid, so a batch may be bounded by rows alone.
RUN_CELLS = 256
#: Cells that one task sorts and packs, about: few enough to be sorted in memory.
CELLS_A_TASK = 1 << 21


def packed_column(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    """Values as lists; ``starts`` holds each list's first position and, last, the number of values."""
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values))


def unpacked(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False)


def row_of_cells(batch: pa.RecordBatch, column: str = "i") -> np.ndarray:
    """For each packed cell, the row of the batch that holds it."""
    sizes = batch.column(column).value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(batch.num_rows), sizes)


def _out_of_order(scan: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Scans in which a pixel doesn't come after the one before; ``scan`` itself is sorted."""
    after = (scan[1:] > scan[:-1]) | (i[1:] > i[:-1]) | ((i[1:] == i[:-1]) & (j[1:] > j[:-1]))
    return scan[1:][~after]


def _pack_runs(batches: Iterator[pa.RecordBatch], keys: Sequence[str] = ("file_id",)) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            starts = starts_of_groups(batch, keys)
            rows = -(-np.diff(np.append(starts, batch.num_rows)) // RUN_CELLS)
            starts = np.repeat(starts, rows) + RUN_CELLS * (np.arange(rows.sum()) - np.repeat(np.cumsum(rows) - rows, rows))
            offsets = np.append(starts, batch.num_rows)
            lists = [packed_column(batch.column(c).to_numpy(), offsets) for c in ("i", "j", "precip", "rank")]
            first = pa.array(starts)
            yield pa.RecordBatch.from_arrays([*(batch.column(k).take(first) for k in keys), *lists], [*keys, "i", "j", "precip", "rank"])


def packing_tasks(spark: SparkSession, n_cells: int) -> int | None:
    """Tasks that pack so many cells without spilling; None if Spark's own number of shuffle partitions will do."""
    tasks = -(-n_cells // CELLS_A_TASK)
    return tasks if tasks > int(spark.conf.get("spark.sql.shuffle.partitions", "200")) else None


def pack_frames(
    frames: DataFrame, rain_cells: DataFrame, every_value: bool = False, n_cells: int | None = None, keys: Sequence[str] = ("file_id",)
) -> DataFrame:
    """One row per frame with its cells in raster order: the columns of ``frames``, then ``i, j, precip, mask``.

    ``frames`` holds ``time`` and more; cells belong to the frame with the same ``keys``. A pixel listed twice keeps the larger
    mask, then the larger precip, of which NaN is the largest. Missing values are NaN, a missing mask -1.
    With ``every_value`` a pixel keeps all its different pairs of precip and mask instead.
    The number of tasks grows with the cells; ``n_cells``, at least their number, saves counting them.
    """
    tasks = packing_tasks(frames.sparkSession, rain_cells.count() if n_cells is None else n_cells)
    rank = F.coalesce(F.col("mask"), F.lit(-1)).cast("smallint") * F.lit(2).cast("smallint")
    known = F.col("precip").isNotNull() & (~F.isnan("precip") if every_value else F.col("mask").isNotNull())
    cells = rain_cells.select(
        *keys, *[F.coalesce(c, F.lit(NOWHERE)).alias(c) for c in ("i", "j")],
        F.when(known, F.col("precip")).otherwise(float("nan")).alias("precip"),
        (rank + known.cast("smallint")).cast("smallint").alias("rank"),
    )
    arrays = StructType.fromDDL("i array<int>, j array<int>, precip array<double>, rank array<smallint>")
    runs = cells.mapInArrow(lambda batches: _pack_runs(batches, keys), StructType([cells.schema[k] for k in keys] + arrays.fields))
    names = frames.columns
    schema = StructType(frames.schema.fields + StructType.fromDDL(PACKED).fields)

    def merge(batch: pa.RecordBatch) -> pa.RecordBatch:
        scan = np.zeros(batch.num_rows, np.int64)
        scan[starts_of_groups(batch, keys)[1:]] = 1
        scan = np.cumsum(scan)
        timed, listed = (batch.column(c).is_valid().to_numpy(zero_copy_only=False) for c in ("time", "i"))
        at = np.flatnonzero(timed & ~listed)
        of = scan[row_of_cells(batch)]
        i, j, precip, order = (unpacked(batch, c) for c in ("i", "j", "precip", "rank"))
        wanted = np.isin(np.arange(scan[-1] + 1), scan[at])[of]
        if not wanted.all():
            of, i, j, precip, order = (x[wanted] for x in (of, i, j, precip, order))
        unsorted = np.isin(np.arange(scan[-1] + 1), _out_of_order(of, i, j))[of]
        if unsorted.any():
            part = [x[unsorted] for x in (precip, order, j, i, of)]
            by = np.lexsort(part)
            precip, order, j, i = (x.copy() for x in (precip, order, j, i))
            for x, sorted_part in zip((precip, order, j, i), part):
                x[unsorted] = sorted_part[by]
            last = np.ones(len(of), bool)
            last[:-1] = (of[1:] != of[:-1]) | (i[1:] != i[:-1]) | (j[1:] != j[:-1])
            if every_value:
                last[:-1] |= (order[1:] != order[:-1]) | ((precip[1:] != precip[:-1]) & (order[1:] & 1 == 1))
            of, i, j, precip, order = (x[last] for x in (of, i, j, precip, order))
        starts = np.searchsorted(of, np.arange(scan[-1] + 2))
        lists = [packed_column(x, starts).take(pa.array(scan[at])) for x in (i, j, precip, order >> 1)]
        return pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(at)) for c in names), *lists], schema.names)

    return map_groups(frames.unionByName(runs, allowMissingColumns=True), keys, ["i", "j"], merge, schema, tasks)


def cells_of(packed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """A row per cell with the frame's ``columns``: ``i, j, precip, mask``, with NULL for what is missing."""
    def known(name: str, missing: Column) -> Column:
        return F.when(~missing, F.col(name)).alias(name)

    return packed.select(*columns, F.inline(F.arrays_zip("i", "j", "precip", "mask"))).select(
        *columns, known("i", F.col("i") == NOWHERE), known("j", F.col("j") == NOWHERE),
        known("precip", F.isnan("precip")), known("mask", F.col("mask") < 0).cast("tinyint").alias("mask"),
    )


def _column(values: np.ndarray | pa.Array, type_: pa.DataType) -> pa.Array:
    """A column of Spark's type; the rows of a table become lists, and lists stay as they are."""
    if isinstance(values, pa.Array):
        return values.cast(type_)
    if values.ndim == 2:
        values = packed_column(values.ravel(), np.arange(len(values) + 1) * values.shape[1])
    return pa.array(values).cast(type_)


def fields(batch: pa.RecordBatch, shape: tuple[int, int]) -> np.ndarray:
    """Rain rates of packed frames of one grid size, by frame, row and column: unlisted 0.0, missing NaN."""
    frame, i, j, precip = row_of_cells(batch), *(unpacked(batch, c) for c in ("i", "j", "precip"))
    inside = (i >= 0) & (j >= 0) & (i < shape[0]) & (j < shape[1])
    if not inside.all():
        frame, i, j, precip = (x[inside] for x in (frame, i, j, precip))
    field = np.zeros((batch.num_rows, *shape))
    field[frame, i, j] = precip
    return field


def map_fields(
    packed: DataFrame, function: Callable[[np.ndarray], tuple[np.ndarray, dict[str, np.ndarray]]], keys: Sequence[str], columns: str
) -> DataFrame:
    """What ``function`` finds in each frame: the frame's ``keys``, then ``columns``.

    ``function`` gets rain rates as :func:`fields` gives them and returns, for each row it
    found, the number of its frame and the values of all columns. ``packed`` holds
    ``grid_rows`` and ``grid_cols``; about a million pixels, but one frame at least, are unpacked at once.
    """
    found = StructType.fromDDL(columns)
    schema = StructType([packed.schema[k] for k in keys] + found.fields)
    types = [t.type for t in to_arrow_schema(found)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, cols = (batch.column(c).to_numpy().astype(np.int64) for c in ("grid_rows", "grid_cols"))
            for shape in sorted(set(zip(rows.tolist(), cols.tolist()))):
                of_shape = np.flatnonzero((rows == shape[0]) & (cols == shape[1]))
                at_once = max(1, PIXELS_AT_ONCE // max(shape[0] * shape[1], 1))
                for start in range(0, len(of_shape), at_once):
                    part = batch.take(pa.array(of_shape[start:start + at_once]))
                    frame, values = function(fields(part, shape))
                    for at in range(0, len(frame), PIXELS_AT_ONCE):
                        rows_at = slice(at, at + PIXELS_AT_ONCE)
                        index = pa.array(frame[rows_at])
                        arrays = [part.column(k).take(index) for k in keys]
                        arrays += [_column(values[c][rows_at], t) for c, t in zip(found.names, types)]
                        yield pa.RecordBatch.from_arrays(arrays, schema.names)

    return packed.where("grid_rows is not null").mapInArrow(run, schema)
