"""Session helpers: building a session for local runs and finding the
checkpoint folder that iterative jobs use to cut their lineage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


_made: set[str] = set()  # scratch folders written by this process


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "rainscape") -> SparkSession:
    """A local session with the settings the jobs are tuned for (AQE on, UI off, UTC)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder comes from the SparkContext (set by ``spark.checkpoint.dir`` or
    ``setCheckpointDir``).  Only a local-mode session without one gets a fresh
    temporary folder; a cluster session without one is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rainscape-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a shared folder: iterative jobs checkpoint there"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint folder for written intermediates."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


def write_scratch(df: DataFrame, name: str) -> str:
    """Write ``df`` as Parquet to a new folder below the session's checkpoint folder; return the folder."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    _made.add(path)
    return path


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`write_scratch` made in this process and nothing reads any more."""
    _made.remove(path)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the session's checkpoint folder and read it back.

    This cuts the lineage: what was computed once is not computed again, also
    not when an executor is lost, and later joins know the table's real size.
    """
    return df.sparkSession.read.schema(df.schema).parquet(write_scratch(df, name))


def written_from_short_rows(df: DataFrame, name: str) -> DataFrame:
    """As :func:`written`, for a table that Python makes from many rows of at most a few kilobytes each.

    Spark weighs a batch for Python anew with every row, which takes longer than handing
    short rows over. While this table is written, only the number of rows ends a batch.
    """
    conf, key = df.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    before = conf.get(key, None)
    conf.set(key, str((1 << 31) - 1))
    try:
        return written(df, name)
    finally:
        if before is None:
            conf.unset(key)
        else:
            conf.set(key, before)
