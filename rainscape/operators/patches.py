"""Patch operators: tiles of rain areas, tile centres, fixed-size windows and their statistics.

They work on the arrays of whole frames (by frame, row and column, missing values NaN), so a
task cuts and describes the patches of many frames at once. All frames of an array have one grid size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from rainscape.operators.areas import Areas

CENTRES = ("max", "min", "centroid", "center_of_mass")
STAT_COLUMNS = [
    "max", "min", "mean", "sum", "area_ge_1", "area_ge_5", "area_ge_20",
    "dry_wet_area_ratio", "patch_area", "has_nan",
]


def check_patch_size(rows: int, cols: int) -> None:
    if rows <= 2 or cols <= 2:
        raise ValueError("patch size must be at least 3 along each axis")


@dataclass(frozen=True)
class Tiles:
    """Half-open tiles of area boxes; ``of`` is each tile's position in the list of areas."""

    of: np.ndarray
    tile_seq: np.ndarray
    r0: np.ndarray
    r1: np.ndarray
    c0: np.ndarray
    c1: np.ndarray


def _pieces(length: np.ndarray, p: int) -> np.ndarray:
    """Number of pieces of a side: ceil((L - 1) / p) when L > p, else 1."""
    return np.where(length > p, -((1 - length) // p), 1)


def _bounds(k: np.ndarray, n: np.ndarray, start: np.ndarray, end: np.ndarray, p: int) -> tuple[np.ndarray, np.ndarray]:
    """Piece ``k`` of ``n``: it starts at ``start + k * p``, and the last one runs to the end."""
    return start + k * p, np.where(k == n - 1, end, start + (k + 1) * p)


def tiles(a: Areas, p_rows: int, p_cols: int) -> Tiles:
    """Split each area's box into tiles of at most the patch size, short tails folded in."""
    check_patch_size(p_rows, p_cols)
    n_r, n_c = _pieces(a.r1 - a.r0, p_rows), _pieces(a.c1 - a.c0, p_cols)
    n = n_r * n_c
    of = np.repeat(np.arange(len(n)), n)
    seq = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
    rows = _bounds(seq // n_c[of], n_r[of], a.r0[of], a.r1[of], p_rows)
    return Tiles(of, seq, *rows, *_bounds(seq % n_c[of], n_c[of], a.c0[of], a.c1[of], p_cols))


def tiles_of_pixels(a: Areas, t: Tiles, p_rows: int, p_cols: int) -> np.ndarray:
    """For each pixel of the areas, the position of its own area's tile that holds it."""
    n_r, n_c = _pieces(a.r1 - a.r0, p_rows)[a.of], _pieces(a.c1 - a.c0, p_cols)[a.of]
    k_r = np.minimum((a.i - a.r0[a.of]) // p_rows, n_r - 1)
    k_c = np.minimum((a.j - a.c0[a.of]) // p_cols, n_c - 1)
    return np.searchsorted(t.of, np.arange(len(a.area)))[a.of] + k_r * n_c + k_c


def tile_centres(
    a: Areas, t: Tiles, p_rows: int, p_cols: int, centered_on: str = "max", mask_value: float = 0.0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the kept tiles, those that hold a pixel of their area, and their centres' rows and columns.

    In the masked tile, pixels outside the area take ``mask_value``:

    * ``max`` / ``min`` — first pixel in row-major order whose masked value is
      the tile's max / min: the area's best pixel competes with the first
      pixel of the tile that the area leaves free;
    * ``centroid`` — middle of the tile box;
    * ``center_of_mass`` — tile start plus the truncated mean offset of the
      area's pixels in the tile (values do not weigh).
    """
    if centered_on not in CENTRES:
        raise ValueError(f"centered_on must be one of {CENTRES}")
    tile = tiles_of_pixels(a, t, p_rows, p_cols)
    order = np.argsort(tile, kind="stable")  # a tile's pixels stay in row-major order
    tile, i, j, value = tile[order], a.i[order], a.j[order], a.value[order]
    start = np.flatnonzero(np.diff(tile, prepend=-1))
    kept = tile[start]
    if not len(kept):
        return kept, kept, kept
    r0, r1, c0, c1 = t.r0[kept], t.r1[kept], t.c0[kept], t.c1[kept]
    n = np.diff(np.append(start, len(tile)))
    if centered_on == "centroid":
        return kept, (r0 + r1 - 1) // 2, (c0 + c1 - 1) // 2
    if centered_on == "center_of_mass":
        return kept, r0 + np.add.reduceat(i - t.r0[tile], start) // n, c0 + np.add.reduceat(j - t.c0[tile], start) // n
    width, far = c1 - c0, np.iinfo(np.int64).max
    place = (i - t.r0[tile]) * np.repeat(width, n) + j - t.c0[tile]
    number = np.arange(len(tile)) - np.repeat(start, n)
    free = np.minimum(np.minimum.reduceat(np.where(place != number, number, far), start), n)
    signed, outside = (value, mask_value) if centered_on == "max" else (-value, -mask_value)
    best = np.maximum.reduceat(signed, start)
    at = np.minimum.reduceat(np.where(signed == np.repeat(best, n), place, far), start)
    has_free = n < (r1 - r0) * width
    at = np.where(has_free & (outside > best), free, np.where(has_free & (outside == best), np.minimum(free, at), at))
    return kept, r0 + at // width, c0 + at % width


def window_starts(row: np.ndarray, col: np.ndarray, shape: tuple[int, ...], p_rows: int, p_cols: int) -> tuple[np.ndarray, np.ndarray]:
    """First row and column of the window around each centre, shifted to stay inside the grid."""
    return tuple(
        np.maximum(np.minimum(x - (p // 2 - 1), size - p), 0) for x, p, size in zip((row, col), (p_rows, p_cols), shape[-2:])
    )


def window_values(field: np.ndarray, frame: np.ndarray, r0: np.ndarray, c0: np.ndarray, p_rows: int, p_cols: int) -> np.ndarray:
    """The unmasked values of each window, by window, row and column; a grid side shorter than the window is taken whole."""
    rows, cols = np.arange(min(p_rows, field.shape[1])), np.arange(min(p_cols, field.shape[2]))
    return field[frame[:, None, None], (r0[:, None] + rows)[:, :, None], (c0[:, None] + cols)[:, None, :]]


def _flat(values: np.ndarray) -> np.ndarray:
    """A row per window, also when there is none."""
    return values.reshape(len(values), values.shape[1] * values.shape[2])


def window_stats(values: np.ndarray) -> dict[str, np.ndarray]:
    """Standard statistics of every window.

    Max, min, mean and sum skip missing values; counts of values >= 1, 5, 20; the wet
    ratio counts values >= 0.1 over the window area; ``has_nan`` when a value is missing.
    """
    flat = _flat(values)
    missing = np.isnan(flat)
    known = flat.shape[1] - missing.sum(axis=1)
    total = np.where(missing, 0.0, flat).sum(axis=1)
    return {
        "max": np.fmax.reduce(flat, axis=1), "min": np.fmin.reduce(flat, axis=1),
        "mean": np.where(known > 0, total / np.maximum(known, 1), np.nan), "sum": total,
        **{f"area_ge_{v}": (flat >= v).sum(axis=1) for v in (1, 5, 20)},
        "dry_wet_area_ratio": (flat >= 0.1).sum(axis=1) / flat.shape[1],
        "patch_area": np.full(len(flat), flat.shape[1]), "has_nan": missing.any(axis=1),
    }


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct values of every window: the window's position, the value and how often it occurs."""
    flat = np.sort(_flat(values), axis=1)
    new = np.ones(flat.shape, bool)
    new[:, 1:] = (flat[:, 1:] != flat[:, :-1]) & ~np.isnan(flat[:, :-1])
    start = np.flatnonzero(new)
    return start // max(flat.shape[1], 1), flat.ravel()[start], np.diff(np.append(start, flat.size))


def upper_left_key(r0: Column, c0: Column) -> Column:
    """Text key of a patch corner: ``'<row>-<col>'`` in decimal."""
    return F.concat_ws("-", r0.cast("string"), c0.cast("string"))


def decode_upper_left(key: Column) -> tuple[Column, Column]:
    """Row and column from the first two ``-``-separated parts of a key."""
    parts = F.split(key, "-")
    return parts.getItem(0).try_cast("int"), parts.getItem(1).try_cast("int")


def decode_upper_lefts(keys: Column) -> Column:
    """Array of ``(row, col)`` pairs of an array of corner keys, in the same order."""
    def pair(key: Column) -> Column:
        row, col = decode_upper_left(key)
        return F.struct(row.alias("row"), col.alias("col"))

    return F.transform(keys, pair)
