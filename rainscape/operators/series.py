"""Rain series of pixels, turned from packed frames.

Values other than 0.0 leave their frames by squares of the grid, so one sparse shuffle brings
a square's whole period together. Its series are filled in a few pixels at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rainscape.operators import timeaxis as T
from rainscape.operators.packed import PIXELS_AT_ONCE, packed_column, row_of_cells, unpacked
from rainscape.operators.whole_frames import starts_of_groups, whole_groups

SQUARE = 16
FRAMES_AT_ONCE = 1000
STEPS_A_DAY = T.DAY_SECONDS // T.DEFAULT_STEP_SECONDS
GROUP = ["period", "product", "bi", "bj"]
CELLS = "bi int, bj int, steps array<int>, places array<smallint>, rain array<double>"
SERIES = "i int, j int, series array<struct<time: timestamp_ntz, precip: double>>, n_missing long"


def _by_squares(frames: pa.RecordBatch) -> pa.RecordBatch:
    """The cells of packed frames that aren't 0.0: a row for each product, period and square."""
    frame, i, j, rain = row_of_cells(frames), *(unpacked(frames, c) for c in ("i", "j", "precip"))
    rows, cols, step = (frames.column(c).to_numpy() for c in ("grid_rows", "grid_cols", "step"))
    kept = (i >= 0) & (j >= 0) & (i < rows[frame]) & (j < cols[frame]) & (rain != 0)
    frame, i, j, rain = (x[kept] for x in (frame, i, j, rain))
    product, period = (frames.column(c).dictionary_encode().indices.to_numpy().astype(np.int64) for c in ("product", "period"))
    wide = int(cols.max()) // SQUARE + 1
    square = (product * (period.max() + 1) + period)[frame] * (int(rows.max()) // SQUARE + 1) * wide + i // SQUARE * wide + j // SQUARE
    by = np.lexsort([step[frame], square])
    frame, i, j, rain, square = (x[by] for x in (frame, i, j, rain, square))
    starts = np.flatnonzero(np.append(True, square[1:] != square[:-1])[:len(square)])
    lists = (step[frame].astype(np.int32), (i % SQUARE * SQUARE + j % SQUARE).astype(np.int16), rain)
    offsets = np.append(starts, len(square))
    first = pa.array(frame[starts])
    return pa.RecordBatch.from_arrays(
        [*(frames.column(c).take(first) for c in ("product", "period")), pa.array(i[starts] // SQUARE), pa.array(j[starts] // SQUARE),
         *(packed_column(x, offsets) for x in lists)],
        ["product", "period", "bi", "bj", "steps", "places", "rain"],
    )


def _series_of_square(square: pa.RecordBatch, names: list[str]) -> Iterator[pa.RecordBatch]:
    head = int(np.flatnonzero(square.column("days").is_valid().to_numpy(zero_copy_only=False))[0])
    days, gaps = (square.column(c)[head].values.to_numpy() for c in ("days", "gaps"))

    def position(step: np.ndarray) -> np.ndarray:
        return np.searchsorted(days, step // STEPS_A_DAY) * STEPS_A_DAY + step % STEPS_A_DAY

    n, gaps = len(days) * STEPS_A_DAY, position(gaps)
    steps = (days.astype(np.int64)[:, None] * STEPS_A_DAY + np.arange(STEPS_A_DAY)).ravel()
    times = steps * (T.DEFAULT_STEP_SECONDS * 1_000_000)
    at, places, rain = position(unpacked(square, "steps")), unpacked(square, "places"), unpacked(square, "rain")
    by = np.argsort(places, kind="stable")
    at, places, rain = at[by], places[by], rain[by]
    i0, j0, rows, cols = (square.column(c)[head].as_py() for c in ("bi", "bj", "grid_rows", "grid_cols"))
    i0, j0 = i0 * SQUARE, j0 * SQUARE
    di, dj = (x.ravel() for x in np.indices((min(SQUARE, rows - i0), min(SQUARE, cols - j0))))
    pixels = di * SQUARE + dj
    at_once = max(1, PIXELS_AT_ONCE // n)
    for start in range(0, len(pixels), at_once):
        part = pixels[start:start + at_once]
        lo, hi = np.searchsorted(places, [part[0], part[-1] + 1])
        field = np.zeros((len(part), n))
        field[np.searchsorted(part, places[lo:hi]), at[lo:hi]] = rain[lo:hi]
        field[:, gaps] = np.nan
        elements = pa.StructArray.from_arrays(
            [pa.array(np.tile(times, len(part))).cast(pa.timestamp("us")), pa.array(field.ravel(), from_pandas=True)], ["time", "precip"]
        )
        series = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1) * n, pa.int32()), elements)
        same = pa.array(np.full(len(part), head))
        yield pa.RecordBatch.from_arrays(
            [*(square.column(c).take(same) for c in ("product", "period")), pa.array((i0 + di[start:start + at_once]).astype(np.int32)),
             pa.array((j0 + dj[start:start + at_once]).astype(np.int32)), series, pa.array(np.isnan(field).sum(axis=1))],
            names,
        )


def pixel_series_of(packed: DataFrame, axis: DataFrame, partitions: int) -> DataFrame:
    """Per product, period and grid pixel, the whole series in time order: ``product, period, i, j, series, n_missing``.

    ``packed`` holds packed frames (see ``pack_frames``) with their ``period``. ``axis`` has, for each
    product and period, the grid size, the sorted ``days`` whose steps make up the series, counted from 1970, and
    ``gaps``, the numbers of the steps without a frame. A series has 0.0 where a frame doesn't list the pixel
    and NULL for gaps and missing values. ``partitions`` is fixed, since few bytes here become long series.
    """
    keys = StructType([packed.schema[c] for c in ("product", "period")])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, FRAMES_AT_ONCE):
                yield _by_squares(batch.slice(start, FRAMES_AT_ONCE))

    frames = packed.where("grid_rows is not null").select(
        "product", "period", T.step_number(F.col("time")).alias("step"), "grid_rows", "grid_cols", "i", "j", "precip"
    )
    cells = frames.mapInArrow(split, StructType(keys.fields + StructType.fromDDL(CELLS).fields))
    squares = axis.withColumn("bi", F.explode(F.sequence(F.lit(0), ((F.col("grid_rows") - 1) / SQUARE).cast("int")))).withColumn(
        "bj", F.explode(F.sequence(F.lit(0), ((F.col("grid_cols") - 1) / SQUARE).cast("int")))
    )
    together = squares.unionByName(cells, allowMissingColumns=True).repartition(partitions, *GROUP).sortWithinPartitions(*GROUP)
    schema = StructType(keys.fields + StructType.fromDDL(SERIES).fields)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in whole_groups(batches, GROUP):
            edges = [*starts_of_groups(groups, GROUP).tolist(), groups.num_rows]
            for start, end in zip(edges, edges[1:]):
                yield from _series_of_square(groups.slice(start, end - start), schema.names)

    return together.mapInArrow(fill, schema)
