"""Readers of the raw archive tables.

All raw tables are Parquet files named ``<name>.parquet`` in one folder:

* ``product_catalog`` — one row per radar product (grid size, corner, step).
* ``archive_files``   — the landing-area listing of daily ZIP archives.
* ``scan_files``      — one row per member of every delivered archive.
* ``rain_cells``      — decoded pixel values of every readable scan member,
  sparse: only rainy (precip >= 0.1) or masked pixels are listed.
* ``fresh_scans``     — newly received scan files, their payload not decoded yet.

Readers only name the columns a job needs, so Parquet column pruning keeps the
binary ``content`` column out of every scan that does not parse it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_catalog").select(
        F.col("product").cast("string"),
        F.col("first_day").cast("date"),
        F.col("last_day").cast("date"),
        F.col("grid_rows").cast("int"),
        F.col("grid_cols").cast("int"),
        F.col("corner_x_km").cast("int"),
        F.col("corner_y_km").cast("int"),
        F.col("pixel_m").cast("int"),
        F.col("units").cast("string"),
        F.col("step_seconds").cast("int"),
        F.col("description").cast("string"),
    )


def archive_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "archive_files").select(
        F.col("path").cast("string"),
        F.col("size_bytes").cast("bigint"),
        F.col("modified").cast("timestamp_ntz"),
    )


def scan_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scan_files").select(
        F.col("file_id").cast("bigint"),
        F.col("archive").cast("string"),
        F.col("member").cast("string"),
        F.col("landed_at").cast("timestamp_ntz"),
        F.col("content").cast("binary"),
    )


def rain_cells(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rain_cells").select(
        F.col("file_id").cast("bigint"),
        F.col("day").cast("date"),
        F.col("i").cast("int"),
        F.col("j").cast("int"),
        F.col("precip").cast("double"),
        F.col("mask").cast("tinyint"),
    )


def fresh_scans(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fresh_scans").select(
        F.col("scan_id").cast("bigint"),
        F.col("member").cast("string"),
        F.col("content").cast("binary"),
    )
