"""Removal of passages that stand earlier in the corpus, by level-wise doubling.

Only windows of words that are repeated at one length are extended to twice that
length. Below the full length it is enough to look at samples: of the short
windows inside each full one, the one with the least hash. Equal passages choose
equal samples, so no repeat is lost, and most of the corpus drops out after a
shuffle of a few sampled hashes. At the full length each surviving window looks
up the first document that holds it.

Windows are compared by 64-bit hashes. With n distinct windows in the corpus, a
window is mistaken for a repeat with a chance of n in 2^64.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainscape.llm.frames import id_and_text, pieces, texts_of, written
from rainscape.llm.words import SPACED, hash_texts, mix, text_groups, windows


def _least(values: np.ndarray, count: int) -> np.ndarray:
    """The least of each ``count`` neighbouring values."""
    size = 1
    while 2 * size <= count:
        values = np.minimum(values[: max(0, len(values) - size)], values[size:])
        size *= 2
    rest = count - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if 0 < rest < len(values) else values[: max(0, len(values) - rest)]


def _word_hashes(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray]]:
    """Number and word hashes of each text."""
    for first, end in text_groups(texts):
        hashes, starts = hash_texts(texts[first:end], SPACED)
        for i in range(first, end):
            yield i, hashes[starts[i - first] : starts[i - first + 1]]


def _samples(words: np.ndarray, level: int, length: int) -> np.ndarray:
    """For each window of ``length`` words, the least hash of the ``level``-word windows inside."""
    return _least(mix(windows(words, level)), length - level + 1)


def _emit(level: int, previous: int | None, length: int) -> Callable:
    """Rows ``hash, doc_id, start`` of a level: distinct in each document."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            if previous:
                batch = batch.filter(batch.column("survivors").is_valid())
            hashes, docs, starts = [], [], []
            for i, words in _word_hashes(texts_of(batch)):
                if len(words) < length:
                    continue
                values = _samples(words, level, length)
                at = np.arange(len(values))
                if previous:
                    survivors = batch.column("survivors")[i].values.to_numpy().view(np.uint64)
                    at = np.flatnonzero(np.isin(_samples(words, previous, length), survivors))
                own, first = np.unique(values[at], return_index=True)
                hashes.append(own.view(np.int64))
                starts.append(at[first].astype(np.int32))
                docs.append(np.full(len(own), batch.column("doc_id")[i].as_py()))
            if hashes:
                columns = [pa.array(np.concatenate(c)) for c in (hashes, docs, starts)]
                yield pa.RecordBatch.from_arrays(columns, ["hash", "doc_id", "start"])

    return emit


def _level(texts: DataFrame, survivors: DataFrame | None, level: int, previous: int | None, length: int) -> DataFrame:
    """The rows of a level. The texts meet the survivors in a left join, like the starts at
    the end, so that Spark shuffles the texts once and reuses that for all these joins."""
    if survivors is None:
        source = texts.where(F.col("doc_id").isNotNull())
    else:
        source = texts.join(survivors, "doc_id", "left")
    return source.mapInArrow(_emit(level, previous, length), "hash long, doc_id long, start int")


def _whole_copies(texts: DataFrame) -> DataFrame:
    """``doc_id`` of documents whose words are those of a document with a smaller id."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            keys = [hashlib.blake2b(b" ".join(t.split()), digest_size=16).digest() for t in texts_of(batch)]
            halves = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy())], ["doc_id", "a", "b"]
            )

    keys = texts.mapInArrow(digest, "doc_id long, a long, b long")
    first = keys.groupBy("a", "b").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    # Written, like the repeated hashes below, so that Spark can split the rows of a frequent one over tasks.
    first = written(first.where("first < last"), "first-copies")
    return keys.join(first, ["a", "b"]).where("doc_id > first").select("doc_id").distinct()


def _remover(length: int) -> Callable:
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts = texts_of(batch)
            totals, removed, kept = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64), [""] * len(texts)
            for i, hashes in _word_hashes(texts):
                words = texts[i].split()
                totals[i] = len(words)
                if len(words) >= length:
                    covered = np.zeros(len(words) + 1, np.int32)
                    if batch.column("copy")[i].as_py():
                        covered[0], covered[-1] = 1, -1
                    else:
                        own = windows(hashes, length)
                        repeated = np.ones(len(own), bool)
                        repeated[np.unique(own, return_index=True)[1]] = False
                        starts = batch.column("starts")[i].values
                        if starts is not None:
                            repeated[starts.to_numpy()] = True
                        at = np.flatnonzero(repeated)
                        np.add.at(covered, at, 1)
                        np.add.at(covered, at + length, -1)
                    gone = np.cumsum(covered[:-1]) > 0
                    removed[i] = gone.sum()
                    if removed[i]:
                        words = [w for w, g in zip(words, gone.tolist()) if not g]
                kept[i] = b" ".join(words)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(totals), pa.array(removed),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    return remove


def remove_repeats(docs: DataFrame, length: int = 20, shortest: int | None = None) -> DataFrame:
    """Remove every word that a repeated window of ``length`` words covers.

    A window is repeated if the same words also start earlier: in a document with
    a smaller ``doc_id``, or earlier in the same one. The first one stays. Windows
    are judged on the input, not on what is left. ``shortest`` is the first level's
    length, by default half of ``length``; doubled some times, it must give ``length``.

    Returns ``doc_id, n_words, n_removed, text``, a row for each row; ``text``
    holds the kept words, joined by single spaces. Null texts have no words.
    Rows with the same id are not compared with one another, and rows without an
    id only with themselves.
    """
    texts = id_and_text(docs)
    copies = written(_whole_copies(texts.where(F.col("doc_id").isNotNull())), "whole-copies")
    level, previous, survivors = shortest or max(1, length // 2), None, None
    while True:
        rows = _level(texts, survivors, level, previous, length)
        repeated = (
            rows.groupBy("hash")
            .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
            .where("first < last")
        )
        if level >= length:
            break
        # not at the full length, where this would shuffle the texts once more
        repeated = written(repeated, "repeated-hashes")
        survivors = written(
            rows.join(repeated, "hash").groupBy("doc_id").agg(F.collect_list("hash").alias("survivors")),
            "repeated-samples",
        ).join(copies, "doc_id", "left_anti")
        level, previous = 2 * level, level
    starts = (
        rows.join(repeated, "hash").where("doc_id > first").groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    )
    return (
        texts.join(starts, "doc_id", "left")
        .join(copies.withColumn("copy", F.lit(True)), "doc_id", "left")
        .select("doc_id", "text", "starts", "copy")
        .mapInArrow(_remover(length), "doc_id long, n_words long, n_removed long, text string")
    )
