"""Rain cores: the peaks nested inside each rain area, and the level at which each joins a stronger one.

Pixels of a frame are taken from the wettest down, so areas grow and meet. A peak
that meets a stronger one ends there: the rain rate at that moment is its saddle. All
pixels of one rain rate count as one step, so equal values don't depend on an order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rainscape.operators.whole_frames import map_groups, starts_of_groups
from rainscape.plans.field import open_archive

SCHEMA = (
    "product string, time timestamp_ntz, i int, j int, area_id long, peak double, saddle double, "
    "parent_i int, parent_j int, core_area long"
)


def frame_cores(cells: list[int], values: list[float], around: list[int]) -> list[tuple]:
    """Cores of one frame: ``peak, saddle, parent, size, first`` as positions in the given lists.

    ``cells`` are pixel numbers, sorted by falling value, then by number; ``around`` holds
    the differences between a pixel's number and its neighbours'. ``first`` is the
    least pixel number of the whole area. Saddle and parent are None for an area's highest peak.
    """
    top = list(range(len(cells)))  # towards the strongest pixel that each one has met
    size, first = [1] * len(cells), list(cells)
    before: dict[int, int] = {}  # sizes at the start of this step, of what has grown in it
    place: dict[int, int] = {}
    ended: dict[int, tuple[float, int]] = {}
    parents: dict[int, int] = {}

    def strongest(k: int) -> int:
        while top[k] != k:
            top[k] = top[top[k]]
            k = top[k]
        return k

    met: list[int] = []
    for k, (cell, value) in enumerate(zip(cells, values)):
        place[cell] = k
        for step in around:
            near = place.get(cell + step)
            if near is None:
                continue
            a, b = strongest(near), strongest(k)
            if a == b:
                continue
            if a > b:
                a, b = b, a
            if values[b] > value:
                ended[b] = value, before.get(b, size[b])
                met.append(b)
            before.setdefault(a, size[a])
            top[b] = a
            size[a] += size[b]
            first[a] = min(first[a], first[b])
        if k + 1 == len(cells) or values[k + 1] < value:
            for b in met:
                parents[b] = strongest(b)
            met, before = [], {}
    found = [(b, saddle, parents[b], area, first[strongest(b)]) for b, (saddle, area) in ended.items()]
    return found + [(k, None, None, size[k], first[k]) for k in range(len(cells)) if top[k] == k]


def nested_cores(pixels: DataFrame, grids: DataFrame) -> DataFrame:
    """Cores of the rain areas of all frames.

    ``pixels`` holds ``product, time, i, j, value`` without repetitions, ``grids`` the
    products' sizes. Each area has one core without saddle; the others name the stronger
    one that they join there.
    """
    def cores(batch: pa.RecordBatch) -> pa.RecordBatch:
        i, j, value, width = (batch.column(c).to_numpy() for c in ("i", "j", "value", "grid_cols"))
        rows: list[tuple] = []
        edges = [*starts_of_groups(batch, ["product", "time"]).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            # two columns between the rows, so that neighbours never lie across an edge
            across = int(width[a]) + 2
            cell = i[a:b].astype(np.int64) * across + j[a:b]
            order = np.lexsort((cell, -value[a:b]))
            around = [-across - 1, -across, 1 - across, -1, 1, across - 1, across, across + 1]
            place = (order + a).tolist()
            for k, saddle, parent, size, first in frame_cores(cell[order].tolist(), value[a:b][order].tolist(), around):
                area = first // across * int(width[a]) + first % across
                rows.append((place[k], area, saddle, None if parent is None else place[parent], size))
        at, area, saddle, parent, size = zip(*rows)
        peaks, parents = batch.take(pa.array(at)), batch.take(pa.array(parent, pa.int64()))
        return pa.RecordBatch.from_arrays(
            [
                *(peaks.column(c) for c in ("product", "time", "i", "j")), pa.array(area, pa.int64()), peaks.column("value"),
                pa.array(saddle, pa.float64()), parents.column("i"), parents.column("j"), pa.array(size, pa.int64()),
            ],
            ["product", "time", "i", "j", "area_id", "peak", "saddle", "parent_i", "parent_j", "core_area"],
        )

    rows = pixels.join(grids.select("product", "grid_cols"), "product").select("product", "time", "i", "j", "value", "grid_cols")
    return map_groups(rows, ["product", "time"], [], cores, SCHEMA)


def nested_rain_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Cores of every rain area (0.1 mm/h and more), with saddle, stronger neighbour and size."""
    archive = open_archive(spark, folder)
    return nested_cores(archive.mask_pixels(0.1), archive.grids)
