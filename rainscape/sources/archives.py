"""Reader of the landing area itself: daily ZIP archives → one row per member.

The landing area holds ``<root>/<yyyy>/<yyddd>/<product><yyddd>.zip``.  The
reader produces the ``scan_files`` table that every ingest job starts from:

* ``binaryFile`` with a ``*.zip`` glob lists and reads the archives in
  parallel; the year folder is parsed from the path and archives before
  ``start_year`` are filtered before any archive is opened;
* ``mapInPandas`` opens each archive on the executors and emits one row per
  member (its bytes stay in Arrow batches; nothing reaches the driver).  A
  task holds the archives of one input split, which ``maxPartitionBytes``
  bounds, so a large day never meets the whole archive in one task;
* ``file_id`` is a 64-bit hash of (archive, member, landed_at), so a rerun
  gives the same ids and a redelivery gets new ones.

A file that is not a readable ZIP yields no members and one row with a NULL
member, and a damaged member keeps its name with NULL content: both are
quarantined downstream as unreadable instead of failing the job.
"""

from __future__ import annotations

import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# archive path relative to the landing root: <yyyy>/<yyddd>/<file>.zip
RELATIVE_ARCHIVE = r"([0-9]{4}/[0-9]{5}/[^/]+\.zip)$"

MEMBER_ROWS_SCHEMA = "archive string, member string, landed_at timestamp_ntz, content binary"


# what reading a broken, encrypted or unknown ZIP archive or member raises
DAMAGED = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, OSError, EOFError, RuntimeError)


def _content(zf: zipfile.ZipFile, info: zipfile.ZipInfo) -> bytes | None:
    try:
        return zf.read(info)
    except DAMAGED:
        return None


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Unpack every archive of every batch into member rows."""
    for batch in batches:
        rows = []
        for archive, landed_at, data in zip(batch["archive"], batch["landed_at"], batch["content"]):
            try:
                zf = zipfile.ZipFile(io.BytesIO(data))
            except DAMAGED:
                rows.append((archive, None, landed_at, None))
                continue
            for info in zf.infolist():
                if not info.is_dir():
                    rows.append((archive, info.filename, landed_at, _content(zf, info)))
        yield pd.DataFrame(rows, columns=["archive", "member", "landed_at", "content"])


def _utc(instant: Column) -> Column:
    """An instant as zone-free UTC time, the same in every session time zone."""
    seconds = (F.unix_micros(instant) / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def read_archives(spark: SparkSession, root: str, start_year: int = 2016) -> DataFrame:
    """Members of the daily ZIP archives under ``root`` from ``start_year`` on.

    Output columns are those of ``scan_files``: ``file_id, archive, member,
    landed_at, content``; ``archive`` is the path relative to ``root``.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.zip")
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    archive = F.regexp_extract(F.col("path"), RELATIVE_ARCHIVE, 1)
    year = F.substring_index(archive, "/", 1).try_cast("int")
    listed = files.select(
        archive.alias("archive"),
        _utc(F.col("modificationTime")).alias("landed_at"),
        "content",
    ).where((F.col("archive") != "") & (year >= start_year))
    members = listed.mapInPandas(_members, MEMBER_ROWS_SCHEMA)
    return members.select(
        F.xxhash64("archive", "member", "landed_at").alias("file_id"),
        "archive", "member", "landed_at", "content",
    )
