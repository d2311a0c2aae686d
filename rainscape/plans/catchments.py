"""Rainfall of catchments: areas that polygons on the map enclose.

Each polygon is cut along the centre lines of the grid's rows. Between the crossings
of a row with the polygon's edges lie the pixels it holds, so the work follows a
polygon's outline and content, never the whole grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainscape.functions import geo as G
from rainscape.operators import timeaxis as T
from rainscape.plans.field import Archive
from rainscape.session import written


def pixels_inside(polygons: DataFrame, catalog: DataFrame) -> DataFrame:
    """Grid pixels whose centres lie inside each polygon: ``product, catchment, i, j``.

    ``polygons`` holds ``product, catchment, corners``, an array of ``x, y`` in km on the
    map. The first corner may be repeated at the end; direction and start don't matter, and a
    polygon that crosses itself holds what its outline encloses an odd number of times.
    """
    grids = catalog.select("product", "grid_rows", "grid_cols", "corner_x_km", "corner_y_km")
    n = F.size("corners")
    edges = polygons.select(
        "product", "catchment", F.posexplode("corners").alias("k", "a"), F.get("corners", (F.col("k") + 1) % n).alias("b")
    ).join(grids, "product")
    # row i lies at y = top - i; an edge counts for rows from its lower end on, without its upper end
    top = G.y_km(F.col("corner_y_km"), F.col("grid_rows"), F.lit(0))
    low, high = F.least("a.y", "b.y"), F.greatest("a.y", "b.y")
    first = F.greatest(F.floor(top - high).cast("int") + 1, F.lit(0))
    last = F.least(F.floor(top - low).cast("int"), F.col("grid_rows") - 1)
    rows = edges.where(first <= last).withColumn("i", F.explode(F.sequence(first, last)))
    y = G.y_km(F.col("corner_y_km"), F.col("grid_rows"), F.col("i"))
    across = F.col("a.x") + (y - F.col("a.y")) * (F.col("b.x") - F.col("a.x")) / (F.col("b.y") - F.col("a.y"))
    lines = rows.groupBy("product", "catchment", "i", "grid_cols", "corner_x_km").agg(F.sort_array(F.collect_list(across)).alias("x"))
    spans = lines.withColumn("s", F.explode(F.sequence(F.lit(0), F.size("x") - 2, F.lit(2))))
    # column j lies at x = west + j
    west = G.x_km(F.col("corner_x_km"), F.lit(0))
    left = F.greatest(F.ceil(F.get("x", F.col("s")) - west).cast("int"), F.lit(0))
    right = F.least(F.ceil(F.get("x", F.col("s") + 1) - west).cast("int") - 1, F.col("grid_cols") - 1)
    inside = spans.withColumns({"left": left, "right": right}).where("left <= right")
    return inside.select("product", "catchment", "i", F.explode(F.sequence("left", "right")).alias("j"))


def catchment_rainfall(archive: Archive, polygons: DataFrame) -> DataFrame:
    """Hourly rainfall of each polygon that holds a pixel: mean and largest pixel sum in mm, and missing values.

    Output: ``product, catchment, hour, n_pixels, rain_mm, max_mm, n_missing``, a row for
    every hour with a frame. Missing values count as no rain.
    """
    pixels = written(pixels_inside(polygons, archive.catalog), "catchment-pixels")
    sizes = pixels.groupBy("product", "catchment").agg(F.count(F.lit(1)).alias("n_pixels"))
    hour = T.hour_start(F.col("time")).alias("hour")
    hours = archive.chosen.select("product", hour).distinct()
    # summed up before the join, so that a pixel's hour meets its catchments as one row
    sums = archive.listed.groupBy("product", hour, "i", "j").agg(
        (F.coalesce(F.sum("value"), F.lit(0.0)) * T.DEFAULT_STEP_SECONDS / 3600).alias("mm"), F.count_if(F.col("value").isNull()).alias("gone")
    )
    rain = sums.join(pixels, ["product", "i", "j"]).groupBy("product", "catchment", "hour").agg(
        F.sum("mm").alias("mm"), F.max("mm").alias("top"), F.sum("gone").alias("gone")
    )
    dry = F.lit(0.0)
    return sizes.join(hours, "product").join(rain, ["product", "catchment", "hour"], "left").select(
        "product", "catchment", "hour", "n_pixels", (F.coalesce("mm", dry) / F.col("n_pixels")).alias("rain_mm"),
        F.coalesce("top", dry).alias("max_mm"), F.coalesce("gone", F.lit(0)).cast("long").alias("n_missing"),
    )
