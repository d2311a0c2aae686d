"""Alerts for radars that fall silent, kept current while scans arrive.

A radar's history is kept as runs: stretches in which it was heard again and again
without a long pause. A silence is what lies between two runs, or after the last one.
New scans extend, join or begin runs, whether they come in order, late or twice, so the
runs depend on the scans alone and stay few however long the stream goes on.

Each micro-batch reads the runs of the one before and writes its own, with the alerts
and what has changed in them, under its number. A batch repeated after a restart thus
writes the same rows in the same place: no alert is lost, none comes twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rainscape.operators import timeaxis as T
from rainscape.plans import ingest as I

SCAN_SCHEMA = "scan_id long, member string, received timestamp_ntz, content binary"
RUNS_SCHEMA = "product string, radar string, first timestamp_ntz, last timestamp_ntz, batch long, slot int"
ALERTS_SCHEMA = (
    "product string, radar string, last_heard timestamp_ntz, heard_again timestamp_ntz, minutes double, batch long, slot int"
)
ALERT = ["product", "radar", "last_heard"]
#: Runs and alerts of so many batches are kept, so a reader of the latest ones isn't disturbed by the next.
SLOTS = 4
#: Stands for all radars of a product: its runs tell when the latest scan was made.
ANY = ""


def heard(scans: DataFrame) -> DataFrame:
    """When each radar was heard: ``product, radar, first, last``, a run for each time; ``ANY`` stands for the scan itself."""
    members = scans.select(
        F.col("scan_id").alias("file_id"), F.lit(None).cast("string").alias("archive"), "member",
        F.col("received").alias("landed_at"), "content",
    )
    good = I.readable_scans(I.parse_members(members), on_grid=False)
    letters = F.split(F.upper(F.regexp_replace("radar_names", "[^A-Za-z]", "")), "")
    radars = F.array_distinct(F.array_append(letters, F.lit(ANY)))
    return good.select("product", F.explode(radars).alias("radar"), F.col("time").alias("first"), F.col("time").alias("last")).distinct()


def join_runs(runs: DataFrame, pause_seconds: int) -> DataFrame:
    """Runs of a radar that lie no more than ``pause_seconds`` apart become one."""
    order = Window.partitionBy("product", "radar").orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = T.microseconds(F.col("first")) - T.microseconds(before) > pause_seconds * 1_000_000
    begun = runs.withColumn("_new", F.when(before.isNull() | apart, 1).otherwise(0))
    numbered = begun.withColumn("_run", F.sum("_new").over(order))
    return numbered.groupBy("product", "radar", "_run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_run")


def silences(runs: DataFrame, pause_seconds: int) -> DataFrame:
    """``product, radar, last_heard, heard_again, minutes``; a radar that is still silent has no ``heard_again``."""
    latest = runs.where(F.col("radar") == ANY).groupBy("product").agg(F.max("last").alias("_latest"))
    following = F.lead("first").over(Window.partitionBy("product", "radar").orderBy("first"))
    after = runs.where(F.col("radar") != ANY).withColumn("heard_again", following).join(latest, "product")
    micros = T.microseconds(F.coalesce("heard_again", "_latest")) - T.microseconds(F.col("last"))
    return after.where(micros > pause_seconds * 1_000_000).select(
        "product", "radar", F.col("last").alias("last_heard"), "heard_again", (micros / 60_000_000).alias("minutes")
    )


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What a batch has changed: alerts ``raised``, ``ended`` (the radar is heard again), ``moved`` or ``withdrawn``."""
    old = before.select(*ALERT, F.col("heard_again").alias("_again"), F.lit(True).alias("_old"))
    new = after.select(*ALERT, "heard_again", F.lit(True).alias("_new"))
    event = (
        F.when(F.col("_old").isNull(), "raised").when(F.col("_new").isNull(), "withdrawn")
        .when(F.col("_again").isNull() & F.col("heard_again").isNotNull(), "ended")
        .when(~F.col("_again").eqNullSafe(F.col("heard_again")), "moved")
    )
    return old.join(new, ALERT, "full").withColumn("event", event).where("event is not null").select(*ALERT, "heard_again", "event")


def _write(df: DataFrame, path: str, batch_id: int, slots: int | None) -> None:
    slot = batch_id % slots if slots else batch_id
    df.withColumns({"batch": F.lit(batch_id).cast("long"), "slot": F.lit(slot)}).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("slot").parquet(path)


def process_batch(batch: DataFrame, batch_id: int, store: str, pause_seconds: int = 600) -> None:
    """Take one batch of scans into the runs, alerts and changes below ``store``."""
    spark = batch.sparkSession

    def of_batch(name: str, schema: str, number: int) -> DataFrame:
        if number < 0:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{store}/{name}").where(
            (F.col("slot") == number % SLOTS) & (F.col("batch") == number)
        )

    known = of_batch("runs", RUNS_SCHEMA, batch_id - 1).select("product", "radar", "first", "last")
    _write(join_runs(known.unionByName(heard(batch)), pause_seconds).coalesce(1), f"{store}/runs", batch_id, SLOTS)
    alerts = silences(of_batch("runs", RUNS_SCHEMA, batch_id), pause_seconds)
    _write(alerts.coalesce(1), f"{store}/alerts", batch_id, SLOTS)
    changed = changes(of_batch("alerts", ALERTS_SCHEMA, batch_id - 1), of_batch("alerts", ALERTS_SCHEMA, batch_id))
    _write(changed.coalesce(1), f"{store}/changes", batch_id, None)


def watch_radars(
    spark: SparkSession, source: str, store: str, checkpoint: str, files_per_batch: int = 1, pause_seconds: int = 600
) -> None:
    """Take all scan files that are new in ``source`` into the alerts below ``store``, then stop."""
    reader = spark.readStream.schema(SCAN_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    query = (
        reader.parquet(source).writeStream.foreachBatch(lambda df, number: process_batch(df, number, store, pause_seconds))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def read_alerts(spark: SparkSession, store: str) -> DataFrame:
    """All silences as of the latest batch."""
    alerts = spark.read.schema(ALERTS_SCHEMA).parquet(f"{store}/alerts")
    latest = spark.read.schema(RUNS_SCHEMA).parquet(f"{store}/runs").agg(F.max("batch").alias("batch"))
    return alerts.join(latest, "batch").select(*ALERT, "heard_again", "minutes")
