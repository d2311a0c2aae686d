"""Lines that stand in several documents: kept in the first one, dropped from the others.

Lines are normalised and hashed inside the tasks, and each document passes on every
hash once. Counting the documents of a hash combines before it shuffles, so a line
that most documents share costs no more than any other. Only hashes travel; the
texts meet the hashes that their documents lose in one join at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainscape.llm.frames import id_and_text, pieces, texts_of, written

WHITE_SPACE = b" \t\n\v\f\r"


def line_hashes(text: bytes, min_chars: int) -> list[bytes | None]:
    """A hash for each line by its position; none for lines of fewer than ``min_chars`` characters.

    White space at both ends doesn't count, and A-Z count as a-z.
    """
    hashes: list[bytes | None] = []
    for line in text.split(b"\n"):
        key = line.strip(WHITE_SPACE).lower()
        # a character takes at most four bytes
        long = len(key) >= 4 * min_chars or len(key) >= min_chars and len(key.decode()) >= min_chars
        hashes.append(blake2b(key, digest_size=16).digest() if long else None)
    return hashes


def _explode(min_chars: int):
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = [set(line_hashes(text, min_chars)) - {None} for text in texts_of(batch)]
            ids = [i for i, hashes in zip(batch.column("doc_id").to_pylist(), found) for _ in hashes]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([h for hashes in found for h in hashes], pa.binary())], ["doc_id", "line"]
            )

    return explode


def _reassemble(min_chars: int):
    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = []
            for text, lost in zip(texts_of(batch), batch.column("lost").to_pylist()):
                lines = text.split(b"\n")
                n_lines = len(lines)
                if lost:
                    gone = set(lost)
                    lines = [line for line, h in zip(lines, line_hashes(text, min_chars)) if h not in gone]
                rows.append((n_lines, n_lines - len(lines), b"\n".join(lines)))
            n_lines, n_dropped, texts = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()),
                    pa.array(texts, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "n_lines", "n_dropped", "text"],
            )

    return reassemble


def drop_repeated_lines(docs: DataFrame, min_docs: int = 2, min_chars: int = 10) -> DataFrame:
    """Drop lines that stand in ``min_docs`` documents or more from all of them but the one with the least id.

    Returns ``doc_id, n_lines, n_dropped, text``, a row for each row of ``docs``.
    Lines are compared without white space at their ends and with A-Z as a-z;
    those of fewer than ``min_chars`` characters always stay, and so do all others,
    in their order. The document that keeps a line keeps every repetition of it.

    A null or empty text is one empty line. Rows with the same id count as one
    document. Rows without an id neither count nor lose lines. An empty table
    gives an empty one.
    """
    texts = id_and_text(docs)
    held = written(
        texts.where(F.col("doc_id").isNotNull()).mapInArrow(_explode(min_chars), "doc_id long, line binary"), "line-hashes"
    )
    # Written, so that Spark can split the rows of a frequent line when they meet this table.
    repeated = written(
        held.groupBy("line")
        .agg(F.count_distinct("doc_id").alias("n_docs"), F.min("doc_id").alias("first"))
        .where(F.col("n_docs") >= min_docs).select("line", "first"),
        "repeated-lines",
    )
    lost = (
        held.join(repeated, "line").where(F.col("doc_id") > F.col("first"))
        .groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("line").alias("lost"))
    )
    return texts.join(lost, F.col("doc_id") == F.col("id"), "left").select("doc_id", "text", "lost").mapInArrow(
        _reassemble(min_chars), "doc_id long, n_lines long, n_dropped long, text string"
    )
