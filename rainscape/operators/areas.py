"""Rain areas within frames: growing a mask, finding areas, counting, filtering and ranking them.

Frames come as arrays by frame, row and column, so a task finds the areas of many at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from rainscape.operators.labelling import area_starts


@dataclass(frozen=True)
class Areas:
    """Areas by frame, each frame's by rising ``area_id``, with half-open boxes; and their pixels in raster order.

    ``of`` is each pixel's position in the list of areas.
    """

    frame: np.ndarray
    area_id: np.ndarray
    area: np.ndarray
    label: np.ndarray
    r0: np.ndarray
    r1: np.ndarray
    c0: np.ndarray
    c1: np.ndarray
    i: np.ndarray
    j: np.ndarray
    value: np.ndarray
    of: np.ndarray


def grown(mask: np.ndarray, footprint: Sequence[tuple[int, int]]) -> np.ndarray:
    """Binary dilation of each frame's mask by a symmetric footprint of (di, dj) offsets, clipped to the grid."""
    rows, cols = {di for di, _ in footprint}, {dj for _, dj in footprint}
    if (0, 0) not in footprint or rows != {-r for r in rows} or cols != {-c for c in cols}:
        raise ValueError("footprint must be symmetric around its centre (odd-sided)")
    out = np.zeros_like(mask)
    height, width = mask.shape[1:]

    def sides(shift: int, size: int) -> tuple[slice, slice]:
        """Where a shifted axis lies on the grid, and what lies there."""
        kept = max(size - abs(shift), 0)
        to, source = max(shift, 0), max(-shift, 0)
        return slice(to, to + kept), slice(source, source + kept)

    for di, dj in footprint:
        (to_i, from_i), (to_j, from_j) = sides(di, height), sides(dj, width)
        out[:, to_i, to_j] |= mask[:, from_i, from_j]
    return out


def numbered(frame: np.ndarray, area: np.ndarray, area_id: np.ndarray) -> np.ndarray:
    """Labels 1..n within each frame by falling area; equal areas: larger area_id first."""
    order = np.lexsort((-area_id, -area, frame))
    label = np.empty(len(frame), np.int64)
    label[order] = np.arange(len(frame)) - np.searchsorted(frame[order], frame[order]) + 1
    return label


def find_areas(
    field: np.ndarray,
    lo: float,
    hi: float,
    min_area: float = 1,
    max_area: float = float("inf"),
    footprint: Sequence[tuple[int, int]] | None = None,
) -> Areas:
    """8-connected areas of the pixels in ``[lo, hi]`` whose pixel count lies in ``[min_area, max_area]``.

    With a footprint areas are found on the grown mask, so those nearby merge, and only
    native pixels are kept and counted. ``area_id`` is the raster index of the first (grown) pixel.
    """
    native = (field >= lo) & (field <= hi)
    frame, i, j = np.nonzero(native if footprint is None else grown(native, footprint))
    first = area_starts(frame, i, j) if len(frame) else np.zeros(0, np.int64)
    area_id = i[first] * field.shape[2] + j[first]
    if footprint is not None:
        own = native[frame, i, j]
        frame, i, j, first, area_id = (x[own] for x in (frame, i, j, first, area_id))
    size = np.bincount(first, minlength=1)
    kept = (size > 0) & (size >= min_area) & (size <= max_area)
    if not kept[first].all():
        frame, i, j, first, area_id = (x[kept[first]] for x in (frame, i, j, first, area_id))
    of = (np.cumsum(kept) - 1)[first]

    # pixels of an area side by side, for its frame, id and box
    order = np.argsort(of, kind="stable")
    start = np.flatnonzero(np.diff(of[order], prepend=-1))

    def least(x: np.ndarray) -> np.ndarray:
        return np.minimum.reduceat(x[order], start) if len(start) else x

    of_frame, ids, area = frame[order][start], area_id[order][start], size[kept]
    return Areas(
        of_frame, ids, area, numbered(of_frame, area, ids),
        least(i), 1 - least(-i), least(j), 1 - least(-j), i, j, field[frame, i, j], of,
    )
