"""Small DataFrame helpers of the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainscape.session import scratch_path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the session's shared checkpoint folder and read it back.

    Later steps then depend on files that survive the loss of executors, and
    what was computed once is not computed again.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text`` (null texts become empty), whatever else ``docs`` holds."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text")
    )


def one_row_per_document(docs: DataFrame) -> DataFrame:
    """One row for each ``doc_id`` of a narrow table; repeated rows count once."""
    return docs.dropDuplicates(["doc_id"])


def in_every_third(column: str = "doc_id") -> Column:
    """True for the rows held out of training: crc32 of the id's digits leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """A string column of an Arrow batch as UTF-8 bytes; nulls become empty."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def pieces(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that long texts are unpacked few at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
