"""The frame field: the rain-rate grid of every chosen (non-gap) frame.

The field is kept sparse: ``rain_cells`` lists only rainy or masked pixels, and
an unlisted pixel of a chosen frame means 0.0.  Jobs read the listed cells and
account for the implicit zeros arithmetically; a dense grid is generated (frame by
frame from its packed cells, never by a join) only where a result needs one row
per grid pixel.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainscape.operators.packed import cells_of, map_fields, pack_frames
from rainscape.plans import ingest as I
from rainscape.session import written_from_short_rows
from rainscape.sources import tables as S


@dataclass
class Archive:
    """The raw tables of one archive folder and the cleaned tables derived from them.

    Derived tables are lazy DataFrames built once per instance, so one job can
    reuse the same frame and pixel plans.
    """

    spark: SparkSession
    folder: str
    _cache: dict = field(default_factory=dict, repr=False)

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def catalog(self) -> DataFrame:
        return self._get("catalog", lambda: S.product_catalog(self.spark, self.folder))

    @property
    def grids(self) -> DataFrame:
        """``product, grid_rows, grid_cols``."""
        return self._get("grids", lambda: self.catalog.select("product", "grid_rows", "grid_cols"))

    @property
    def scan_files(self) -> DataFrame:
        return self._get("scan_files", lambda: S.scan_files(self.spark, self.folder))

    @property
    def archive_files(self) -> DataFrame:
        return self._get("archive_files", lambda: S.archive_files(self.spark, self.folder))

    @property
    def rain_cells(self) -> DataFrame:
        return self._get("rain_cells", lambda: S.rain_cells(self.spark, self.folder))

    @property
    def n_cells(self) -> int:
        """The number of listed cells, or a larger one."""
        return self._get("n_cells", self.rain_cells.count)

    @property
    def frames(self) -> DataFrame:
        return self._get("frames", lambda: I.build_frames(self.scan_files))

    @property
    def chosen(self) -> DataFrame:
        """Non-gap frames: ``product, time, day, file_id``."""
        return self._get(
            "chosen",
            lambda: self.frames.where(~F.col("filled")).select("product", "time", "day", "file_id"),
        )

    @property
    def packed(self) -> DataFrame:
        """One row per chosen frame with its grid size and its listed cells in arrays (see ``pack_frames``).

        It is written once, so whatever reads the cells of whole frames needs no shuffle.
        """
        return self._get(
            "packed",
            lambda: written_from_short_rows(
                pack_frames(
                    self.chosen.join(self.grids, "product", "left"), self.rain_cells,
                    n_cells=self.n_cells, keys=self._cache.get("keys", ["file_id"]),
                ),
                "packed-frames",
            ),
        )

    @property
    def cells(self) -> DataFrame:
        """Listed cells of the chosen scans: ``product, time, day, file_id, i, j, precip, mask``."""
        return self._get("cells", lambda: cells_of(self.packed, ["product", "time", "day", "file_id"]))

    @property
    def pixels(self) -> DataFrame:
        return self._get("pixels", lambda: self.cells.select(*I.PIXEL_COLUMNS))

    @property
    def listed(self) -> DataFrame:
        """Listed field values inside the product grid: ``product, time, day, file_id, i, j, value, mask``.

        ``value`` is NULL where the cell held NaN.
        """
        def build() -> DataFrame:
            inside = (
                (F.col("i") >= 0) & (F.col("j") >= 0)
                & (F.col("i") < F.col("grid_rows")) & (F.col("j") < F.col("grid_cols"))
            )
            cells = cells_of(self.packed, ["product", "time", "day", "file_id", "grid_rows", "grid_cols"])
            return cells.where(inside).select(
                "product", "time", "day", "file_id", "i", "j", F.col("precip").alias("value"), "mask"
            )

        return self._get("listed", build)

    def dense_field(self) -> DataFrame:
        """Every grid pixel of every chosen frame, ``product, time, file_id, i, j, value``: unlisted 0.0, NaN NULL."""
        def pixels(field: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
            frame, i, j = (x.ravel() for x in np.indices(field.shape, np.int32))
            return frame, {"i": i, "j": j, "value": field.ravel()}

        found = map_fields(self.packed, pixels, ["product", "time", "file_id"], "i int, j int, value double")
        return found.withColumn("value", F.nanvl("value", F.lit(None).cast("double")))

    def mask_pixels(self, lo: float = 0.1, hi: float = float("inf")) -> DataFrame:
        """Pixels with ``lo <= value <= hi`` (NULL never): ``product, time, file_id, i, j, value``.

        Only when the range holds 0.0, so that unlisted pixels qualify too, are all pixels generated.
        """
        pixels = self.dense_field() if lo <= 0.0 <= hi else self.listed
        return pixels.where(F.col("value").between(lo, hi)).select("product", "time", "file_id", "i", "j", "value")


def open_archive(spark: SparkSession, folder: str) -> Archive:
    return Archive(spark, folder)


def archive_of(
    frames: DataFrame, cells: DataFrame, catalog: DataFrame, keys: Sequence[str] = ("file_id",), n_cells: int | None = None
) -> Archive:
    """An archive whose frames and listed cells are already there, such as those read from a store.

    Cells belong to the frame with the same ``keys``. ``n_cells``, at least their number, saves counting them.
    """
    known = {"frames": frames, "rain_cells": cells, "catalog": catalog, "keys": keys}
    if n_cells is not None:
        known["n_cells"] = n_cells
    return Archive(frames.sparkSession, "", known)
