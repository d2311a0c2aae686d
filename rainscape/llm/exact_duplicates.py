"""Exact duplicates by composable polynomial fingerprints.

Each text is cut into chunks whose polynomial hashes are computed independently
and combined by length-shifted arithmetic: H(AB) = H(A) * x^|B| + H(B) modulo a
prime. Texts with equal fingerprints are then compared chunk by chunk: within a
group, the smallest and the largest chunk at each place must be the same bytes.
That comparison is an aggregate, so the copies of one text are reduced where
they are read, however many there are. Groups that fail it (colliding
fingerprints) are split by their whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainscape.llm.frames import id_and_text, pieces, texts_of, written

#: Bytes hashed as one chunk, and bytes compared at a time.
CHUNK_BYTES = 1 << 16
#: Two primes below 2^31: products fit 64 bits, and both together give 62-bit fingerprints.
PRIMES = (2147483647, 2147483629)
BASES = (1103515245, 1664525)


def _descending_powers(base: int, prime: int) -> np.ndarray:
    out = [1]
    for _ in range(CHUNK_BYTES - 1):
        out.append(out[-1] * base % prime)
    return np.array(out[::-1], np.uint64)


def combine(left: int, right: int, right_length: int, base: int, prime: int) -> int:
    """Hash of two texts after one another, from their hashes and the second one's length."""
    return (left * pow(base, right_length, prime) + right) % prime


class Fingerprint:
    """Polynomial fingerprint of byte strings: one 62-bit number each."""

    def __init__(self) -> None:
        self.powers = [_descending_powers(b, p) for b, p in zip(BASES, PRIMES)]

    def chunk(self, data: np.ndarray, which: int) -> int:
        """Hash of at most one chunk; bytes count from 1, so that zero bytes matter."""
        terms = (data.astype(np.uint64) + np.uint64(1)) * self.powers[which][CHUNK_BYTES - len(data) :]
        return int(terms.sum() % np.uint64(PRIMES[which]))

    def __call__(self, text: bytes) -> int:
        data, value = np.frombuffer(text, np.uint8), 0
        for which, (base, prime) in enumerate(zip(BASES, PRIMES)):
            total = 0
            for at in range(0, len(data), CHUNK_BYTES):
                part = data[at : at + CHUNK_BYTES]
                total = combine(total, self.chunk(part, which), len(part), base, prime)
            value = (value << 31) | total
        return value


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fingerprint = Fingerprint()
    for batch in pieces(batches):
        texts = texts_of(batch)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array([fingerprint(t) for t in texts], pa.int64()),
                pa.array([len(t) for t in texts], pa.int64()),
            ],
            ["doc_id", "print", "bytes"],
        )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group the documents with identical texts; the largest ``doc_id`` of a group stays.

    Returns ``doc_id, keep_id, group_size, kept``, one row per ``doc_id``.
    A null text equals an empty one. Rows with the same id count as one document;
    if their texts differ, one of them stands for it. Rows without an id form one
    such document. Other columns are not looked at. Empty tables give no rows.
    """
    texts = id_and_text(docs)
    key = ["print", "bytes"]
    prints = written(
        texts.mapInArrow(_fingerprints, "doc_id long, print long, bytes long")
        .groupBy("doc_id")
        .agg(F.min(F.struct(*key)).alias("key"))
        .select("doc_id", "key.*"),
        "fingerprints",
    )
    # Written, so that Spark can split a large group's rows when they meet this table.
    groups = written(
        prints.groupBy(*key).agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")),
        "fingerprint-groups",
    )
    shared = groups.where("group_size > 1").select(*key)
    candidates = prints.join(shared, key).select(F.col("doc_id").alias("id"), *key)
    chunks = (
        texts.join(candidates, texts.doc_id.eqNullSafe(candidates.id))
        .where(F.octet_length("text") == F.col("bytes"))
        .select(*key, F.col("text").cast("binary").alias("data"))
        .select(*key, "data", F.explode(F.sequence(F.lit(0), F.col("bytes"), F.lit(CHUNK_BYTES))).alias("at"))
        .select(*key, "at", F.expr(f"substring(data, cast(at as int) + 1, {CHUNK_BYTES})").alias("chunk"))
    )
    colliding = written(
        chunks.groupBy(*key, "at")
        .agg(F.min("chunk").alias("least"), F.max("chunk").alias("most"))
        .where("least <> most")
        .select(*key)
        .distinct(),
        "colliding-fingerprints",
    )
    verdicts = prints.join(groups, key).select("doc_id", *key, "keep_id", "group_size")
    if not colliding.isEmpty():
        verdicts = _split_collisions(texts, prints, verdicts, colliding, key)
    return verdicts.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    )


def _split_collisions(
    texts: DataFrame, prints: DataFrame, verdicts: DataFrame, colliding: DataFrame, key: list[str]
) -> DataFrame:
    """Regroup by their whole texts the few documents whose fingerprints collide."""
    ids = prints.join(colliding, key).select(F.col("doc_id").alias("id"), *key)
    own = texts.join(ids, texts.doc_id.eqNullSafe(ids.id)).select("doc_id", "text", *key).dropDuplicates(["doc_id"])
    groups = own.groupBy(*key, "text").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    split = own.join(groups, [*key, "text"]).select("doc_id", *key, "keep_id", "group_size")
    return verdicts.join(colliding, key, "left_anti").unionByName(split)
