"""Decoding of newly received scans: binary payload -> rain-rate grid and mask.

After its text header a scan holds one unsigned 16-bit code per grid pixel (low
byte first, row by row from the north-west corner) and then one mask byte per
pixel.  Headers are read by JVM expressions; the payload bytes are turned into
rows by numpy inside the tasks, in blocks, so memory is bounded by one scan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainscape.functions import codec as C
from rainscape.functions import headers as H
from rainscape.session import scratch_path
from rainscape.sources import tables as S

PIXEL_SCHEMA = "scan_id long, i int, j int, code int, mask tinyint"
BLOCK_PIXELS = 1 << 18


def _grid_side(value: Column) -> Column:
    """Grid rows or columns from header text: an integer, white space around it ignored."""
    return F.regexp_extract(F.coalesce(value, F.lit("0")), r"^\s*([+-]?[0-9]+)\s*\z", 1).try_cast("bigint")


def scan_payloads(scans: DataFrame) -> DataFrame:
    """Payload and grid size of every scan, and why it cannot be decoded.

    Output: ``scan_id, member, payload, n_rows, n_cols, error_class``.  The error is
    ``unreadable`` or ``bad_text`` (header), ``bad_size`` (rows or columns are no
    integers) or ``bad_payload`` (another number of bytes than the grid needs);
    NULL for a good scan.
    """
    latin = F.decode(F.col("content"), "ISO-8859-1")
    line_end = F.position(F.lit("\n"), latin, F.greatest(F.instr(latin, H.END_MARK), F.lit(1)))
    start = F.when(line_end > 0, line_end + 1).otherwise(F.length("content") + 1)
    sized = H.with_header_fields(scans, keys=("row", "column")).select(
        "scan_id", "member", "header_status",
        F.substring(F.col("content"), start, F.length("content")).alias("payload"),
        _grid_side(F.col("hdr_row")).alias("n_rows"),
        _grid_side(F.col("hdr_column")).alias("n_cols"),
    )
    need = F.try_multiply(F.try_multiply("n_rows", "n_cols"), F.lit(3))
    bad_size = F.col("n_rows").isNull() | F.col("n_cols").isNull() | (F.least("n_rows", "n_cols") < 0)
    error = (
        F.when(F.col("header_status") != "ok", F.col("header_status"))
        .when(bad_size, F.lit("bad_size"))
        .when(~need.eqNullSafe(F.length("payload").cast("bigint")), F.lit("bad_payload"))
    )
    return sized.withColumn("error_class", error).drop("header_status")


def _pixels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for scan_id, payload, cols in zip(batch["scan_id"], batch["payload"], batch["n_cols"]):
            n = len(payload) // 3
            codes = np.frombuffer(payload, "<u2", n)
            masks = np.frombuffer(payload, np.uint8, n, 2 * n)
            for at in range(0, n, BLOCK_PIXELS):
                pixel = np.arange(at, min(at + BLOCK_PIXELS, n))
                yield pd.DataFrame({
                    "scan_id": scan_id, "i": pixel // cols, "j": pixel % cols,
                    "code": codes[pixel].astype(np.int32), "mask": (masks[pixel] != 0).astype(np.int8),
                })


def decode_payloads(payloads: DataFrame) -> DataFrame:
    """One row per pixel of every good scan: ``scan_id, i, j, precip, mask``."""
    good = payloads.where(F.col("error_class").isNull()).select("scan_id", "payload", "n_cols")
    return good.mapInPandas(_pixels, PIXEL_SCHEMA).select(
        "scan_id", "i", "j", C.decode_precip(F.col("code")).alias("precip"), "mask"
    )


def scan_payload_decode(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Rain-rate grid and mask of every newly received scan.

    Scans that cannot be decoded are written with their reason to ``quarantine``
    (a new scratch folder by default), replacing what the last run wrote there.
    """
    payloads = scan_payloads(S.fresh_scans(spark, folder))
    bad = payloads.where(F.col("error_class").isNotNull()).select("scan_id", "member", "error_class")
    bad.write.mode("overwrite").parquet(quarantine or scratch_path(spark, "undecodable-scans"))
    return decode_payloads(payloads)
