"""Structured Streaming form of the frame build.

Scan members arrive as Parquet files in a landing folder, in landing order.
Each micro-batch (``foreachBatch``):

1. parses its members once and appends them, without their content, to the
   *seen* table, partitioned by scan day and batch id; a small *reach* index
   keeps which product days each delivery of an archive holds.  A batch replayed
   after a restart rewrites the same partitions, so no member is lost or
   counted twice;
2. finds the product days it touches from the index: every day that any
   delivery of its archives reaches (a new delivery replaces the whole archive);
3. rebuilds those product days from the seen scans of their dates alone, with
   the batch rules of the frame build;
4. replaces them in the frame table (partitioned by product and day, dynamic
   partition overwrite) and writes the batch's bad members to quarantine.

A product day that a redelivery leaves without scans is replaced by one row
without a time, which :func:`read_frames` leaves out: no folder is ever deleted.

The checkpoint location keeps the stream's progress; the frame table after
the last batch equals the batch build over all members.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainscape.plans import ingest as I
from rainscape.session import scratch_path, written
from rainscape.sinks.stores import write_frames

MEMBER_SCHEMA = "file_id long, archive string, member string, landed_at timestamp_ntz, content binary"
# Stored tables, read back with fixed types so partition values are never re-typed.
SEEN_SCHEMA = (
    "file_id long, archive string, member string, landed_at timestamp_ntz, product string, time timestamp_ntz,"
    " availability string, is_scan boolean, name_ok boolean, header_status string, radar_names string,"
    " radar_quality string, letters int, day date, batch int"
)
REACH_SCHEMA = "archive string, landed_at timestamp_ntz, product string, day date, batch int"
FRAMES_SCHEMA = (
    "time timestamp_ntz, file_id long, radar_availability string, radar_names string, radar_quality string,"
    " filled boolean, product string, day date"
)


def _write_batch_partitions(df: DataFrame, path: str, batch_id: int, by: tuple[str, ...] = ()) -> None:
    (
        df.withColumn("batch", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by, "batch")
        .parquet(path)
    )


def read_frames(spark: SparkSession, frames_path: str) -> DataFrame:
    """The frame table that the stream keeps."""
    stored = spark.read.schema(FRAMES_SCHEMA).parquet(frames_path)
    return stored.where(F.col("time").isNotNull()).select(*I.FRAME_COLUMNS)


def process_batch(batch: DataFrame, batch_id: int, seen_path: str, frames_path: str, quarantine_path: str) -> None:
    spark = batch.sparkSession
    reach_path = f"{seen_path.rstrip('/')}-reach"
    parsed = I.parse_members(batch).withColumn("day", F.to_date("time"))
    _write_batch_partitions(parsed.repartition("day"), seen_path, batch_id, ("day",))
    seen = spark.read.schema(SEEN_SCHEMA).parquet(seen_path)
    new = seen.where(F.col("batch") == batch_id)
    dated = F.col("is_scan") & F.col("day").isNotNull()
    reached = new.select(
        "archive", "landed_at", F.when(dated, F.col("product")).alias("product"), F.when(dated, F.col("day")).alias("day")
    )
    _write_batch_partitions(reached.distinct(), reach_path, batch_id)

    reach = spark.read.schema(REACH_SCHEMA).parquet(reach_path)
    latest = reach.groupBy("archive").agg(F.max("landed_at").alias("landed_at"))
    touched = written(
        reach.where(F.col("day").isNotNull())
        .join(new.select("archive").distinct(), "archive", "left_semi")
        .select("product", "day").distinct(),
        "touched-days",
    )
    # calendar dates, never more than the archive's age in days: they prune the folders to read
    dates = [r.day for r in touched.select("day").distinct().collect()]
    current = (
        seen.where(F.col("day").isin(dates))
        .join(touched, ["product", "day"], "left_semi")
        .join(latest, ["archive", "landed_at"], "left_semi")
    )
    frames = I.frames_from_chosen(written(I.choose_scans(I.readable_scans(current)), "chosen-scans"))
    emptied = touched.join(frames.select("product", "day").distinct(), ["product", "day"], "left_anti")
    write_frames(frames.unionByName(emptied, allowMissingColumns=True), frames_path)
    _write_batch_partitions(
        I.quarantine(new.join(latest, ["archive", "landed_at"], "left_semi")), quarantine_path, batch_id
    )


def run_frame_stream(
    spark: SparkSession,
    source_dir: str,
    frames_path: str,
    seen_path: str,
    quarantine_path: str,
    checkpoint_location: str,
    files_per_batch: int | None = 1,
) -> None:
    """Process every member file now in ``source_dir`` (available-now trigger) and stop.

    Without ``files_per_batch``, all files that are new since the last run form one
    micro-batch.
    """
    reader = spark.readStream.schema(MEMBER_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (
        reader.parquet(source_dir).writeStream.foreachBatch(
            lambda df, bid: process_batch(df, bid, seen_path, frames_path, quarantine_path)
        )
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_frames(spark: SparkSession, source_dir: str, deliveries: Iterable[DataFrame]) -> DataFrame:
    """Land each delivery's members in ``source_dir``, stream them into fresh stores, and return the frame table.

    A delivery is written by as many tasks as it has partitions; all its files form one micro-batch.
    """
    base = scratch_path(spark, "frames-stream")
    frames_path = f"{base}/frames"
    for members in deliveries:
        members.write.mode("append").parquet(source_dir)
        run_frame_stream(
            spark, source_dir, frames_path, f"{base}/seen", f"{base}/quarantine", f"{base}/checkpoint", None
        )
    return read_frames(spark, frames_path)
