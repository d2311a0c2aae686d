"""Extending a daily archive by newly received scans that are not decoded yet.

The store is the one that ``build_daily_archive`` writes, with two more folders: ``series``
holds the pixel-major series by month and product, ``undecodable`` the scans that gave
no field. Frames are written last, so a day counts as done only when all else is there;
a stopped run is finished by the next one, and a further run finds nothing to do.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainscape.operators import timeaxis as T
from rainscape.plans import ingest as I
from rainscape.plans.field import archive_of
from rainscape.plans.payloads import decode_payloads, scan_payloads
from rainscape.plans.rainfall import monthly_series
from rainscape.session import scratch_path, written
from rainscape.sinks import stores
from rainscape.sources import tables as S

UNDECODABLE_SCHEMA = "scan_id long, member string, error_class string"
STEP = ["product", "time"]


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of a store, none where it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _set_aside(parsed: DataFrame, payloads: DataFrame, path: str) -> None:
    """Add the scans with bad names, headers or payloads that are not in the quarantine yet."""
    reason = F.coalesce(F.when(~F.col("name_ok"), F.lit("bad_name")), F.col("error_class"))
    names = parsed.where(F.coalesce("is_scan", F.lit(True))).select("file_id", "name_ok").distinct()
    bad = (
        payloads.select("scan_id", "member", "error_class").distinct()
        .join(names, F.col("scan_id") == F.col("file_id"))
        .select("scan_id", "member", reason.alias("error_class"))
        .where(F.col("error_class").isNotNull())
    )
    known = written(_stored(parsed.sparkSession, path, UNDECODABLE_SCHEMA).select("scan_id").distinct(), "known-undecodable")
    bad.join(known, "scan_id", "left_anti").write.mode("append").parquet(path)


def _extend_series(path: str, catalog: DataFrame, new: DataFrame, pixels: DataFrame) -> None:
    """Rewrite the months that get new days, and write those that have no series yet."""
    spark = catalog.sparkSession
    frames = spark.read.parquet(f"{path}/frames").select(new.columns).unionByName(new)
    month = T.period_start(F.col("time"), "month").cast("date").alias("period")
    done = _stored(spark, f"{path}/series", "product string, period date").distinct()
    todo = frames.select("product", month).distinct().join(done, ["product", "period"], "left_anti")
    todo = written(todo.union(new.select("product", month)).distinct(), "series-months")

    frames = frames.withColumn("period", month).join(todo, ["product", "period"], "left_semi").drop("period")
    frames = written(frames, "series-frames")
    # the few months are joined, not the scans, so cells are shuffled only once they are packed
    cells = pixels.withColumn("period", month).join(todo, ["product", "period"], "left_semi").select(*STEP, "i", "j", "precip", "mask")
    archive = archive_of(frames, cells, catalog, STEP, pixels.count())
    stores.write_pixel_major(monthly_series(archive), f"{path}/series")


def extend_archive(fresh: DataFrame, catalog: DataFrame, path: str) -> DataFrame:
    """Decode new scans and add their product days to the daily archive at ``path``.

    Of several good scans for one product and time the one with most radars stays. Days
    that the archive has are left as they are, whatever arrives for them. Returns a row for
    each step of the added days: ``product, time, scan_id, filled, wet_pixels, null_pixels,
    mean_rain``; steps without a scan are ``filled``.
    """
    spark = fresh.sparkSession
    members = fresh.select(
        F.col("scan_id").alias("file_id"), F.lit(None).cast("string").alias("archive"), "member",
        F.lit(None).cast("timestamp_ntz").alias("landed_at"), "content",
    )
    parsed = written(I.parse_members(members), "parsed-scans")
    payloads = scan_payloads(fresh)
    sizes = written(payloads.select("scan_id", "member", "error_class", "n_rows", "n_cols"), "payload-sizes")
    _set_aside(parsed, sizes, f"{path}/undecodable")

    good = sizes.where(F.col("error_class").isNull()).select(F.col("scan_id").alias("file_id"), "member")
    chosen = written(I.choose_scans(I.readable_scans(parsed).join(good, ["file_id", "member"], "left_semi")), "chosen-scans")
    done = written(stores.written_days(spark, f"{path}/frames"), "written-days")
    new = written(I.frames_from_chosen(chosen).join(done, ["product", "day"], "left_anti"), "new-frames")
    if new.isEmpty():
        added = spark.createDataFrame([], stores.PIXEL_STORE_SCHEMA)
    else:
        scans = new.where(~F.col("filled")).join(chosen.select("file_id", "member"), "file_id")
        scans = scans.select(F.col("file_id").alias("scan_id"), "member", *STEP, "day")
        decoded = decode_payloads(payloads.join(scans, ["scan_id", "member"], "left_semi").dropDuplicates(["scan_id"]))
        # as everywhere in the archive, pixels that are not listed are dry
        listed = decoded.where("precip is null or precip <> 0 or mask = 1").join(scans, "scan_id")
        order = ["product", "day", "time"]
        pixels = listed.select("time", "i", "j", "precip", "mask", "product", "day").repartitionByRange(*order)
        stores._write_days(pixels.sortWithinPartitions(*order, "i", "j"), f"{path}/pixels")
        stored = spark.read.schema(stores.PIXEL_STORE_SCHEMA).parquet(f"{path}/pixels")
        added = stored.join(new.select("product", "day").distinct(), ["product", "day"], "left_semi")
        _extend_series(path, catalog, new, stored)
        stores.write_frames(new, f"{path}/frames")

    rain = added.groupBy(*STEP).agg(
        F.count_if(F.col("precip") >= 0.1).alias("wet"), F.count_if(F.col("precip").isNull()).alias("gone"), F.sum("precip").alias("rain")
    )
    size = sizes.groupBy(F.col("scan_id").alias("file_id")).agg(F.max(F.col("n_rows") * F.col("n_cols")).alias("size"))
    gone, zero = F.coalesce("gone", F.lit(0)), F.lit(0).cast("long")
    measured = F.col("size") - gone
    return new.join(rain, STEP, "left").join(size, "file_id", "left").select(
        *STEP, F.col("file_id").alias("scan_id"), "filled",
        F.when(~F.col("filled"), F.coalesce("wet", zero)).alias("wet_pixels"),
        F.when(~F.col("filled"), gone.cast("long")).alias("null_pixels"),
        F.when(~F.col("filled") & (measured > 0), F.coalesce("rain", F.lit(0.0)) / measured).alias("mean_rain"),
    )


def archive_extend(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Bring the daily archive up to date, then extend it by the newly received scans; return the added steps.

    Without a ``store`` a new archive is made. On a second run with the same one nothing is added.
    """
    path = store or scratch_path(spark, "daily-archive")
    stores.build_daily_archive(S.scan_files(spark, folder), S.rain_cells(spark, folder), path)
    return extend_archive(S.fresh_scans(spark, folder), S.product_catalog(spark, folder), path)
