"""Text quality: logistic regression over hashed word n-grams.

The weights are learned with follow-the-regularised-leader (FTRL-proximal)
updates, one labelled text at a time, which leaves the weights of uninformative
n-grams at zero. A score is the sparse dot product of the weights and the
text's n-gram shares.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainscape.llm.frames import id_and_text, pieces, texts_of
from rainscape.llm.sampling import class_sample
from rainscape.llm.words import FOLD_ASCII, WORDS_AND_SIGNS, double, hash_texts, text_groups

#: Hash buckets of the n-grams; the last weight is the intercept's.
DIMENSIONS = 1 << 16
#: A text's n-gram shares add up to this.
SCALE = 20.0
_REPEAT = DIMENSIONS - 1


def buckets(texts: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For groups of texts, the buckets of their word 1- and 2-grams and where each text's start.

    All pairs of one word repeated share a bucket.
    """
    for first, end in text_groups(texts):
        hashes, starts = hash_texts([t.translate(FOLD_ASCII) for t in texts[first:end]], WORDS_AND_SIGNS)
        both = np.full((len(hashes), 2), _REPEAT, np.int64)
        both[:, 0] = hashes >> np.uint64(49)
        pairs = (double(hashes, 1)[0] >> np.uint64(49)).astype(np.int64) + DIMENSIONS // 2
        pairs[pairs == _REPEAT] -= 1
        both[:-1, 1] = np.where(hashes[1:] == hashes[:-1], _REPEAT, pairs)
        last = starts[1:][starts[1:] > starts[:-1]] - 1
        both[last, 1] = both[last, 0]  # a text's last word has no successor
        yield both.ravel(), starts * 2


def train(examples: Sequence[np.ndarray], labels: Sequence[int], passes: int = 4,
          rate: float = 0.3, smoothing: float = 1.0, l1: float = 0.3, l2: float = 1.0) -> np.ndarray:
    """FTRL-proximal weights for examples given as arrays of buckets, in an order fixed by a seed."""
    total, squares = np.zeros(DIMENSIONS + 1), np.zeros(DIMENSIONS + 1)
    features = []
    for example in examples:
        at, counts = np.unique(example, return_counts=True)
        shares = counts * (SCALE / max(1, len(example)))
        features.append((np.append(at, DIMENSIONS).astype(np.int64), np.append(shares, 1.0)))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((smoothing + np.sqrt(n)) / rate + l2))

    rng = np.random.default_rng(3)
    for _ in range(passes):
        for i in rng.permutation(len(features)):
            at, shares = features[i]
            z, n = total[at], squares[at]
            w = weights(z, n)
            gradient = (1 / (1 + np.exp(-np.clip(w @ shares, -30, 30))) - labels[i]) * shares
            grown = n + gradient**2
            total[at] = z + gradient - (np.sqrt(grown) - np.sqrt(n)) / rate * w
            squares[at] = grown
    return weights(total, squares).astype(np.float32)


def learn(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 3000) -> np.ndarray:
    """Weights learned from about ``per_class`` labelled rows of each class (0 and 1).

    Only the n-gram buckets of that bounded sample reach the driver. Without
    labelled texts all weights are zero, and every score is 0.5.
    """
    known = labels.where(F.col(label).isin(0, 1))
    chosen = class_sample(known, label, per_class).select(F.col("doc_id").alias("id"), F.col(label).alias("label"))

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = [
                at[starts[i] : starts[i + 1]].astype(np.uint16).tobytes()
                for at, starts in buckets(texts_of(batch))
                for i in range(len(starts) - 1)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array(rows, pa.binary())],
                ["doc_id", "label", "buckets"],
            )

    texts = id_and_text(docs)
    rows = (
        texts.join(F.broadcast(chosen), texts.doc_id == F.col("id"))
        .select("doc_id", "text", F.col("label").cast("int").alias("label"))
        .mapInArrow(examples, "doc_id long, label int, buckets binary")
        .toPandas()
        .sort_values("doc_id")
    )
    return train([np.frombuffer(x, np.uint16) for x in rows.buckets], list(rows.label))


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id, score``: the probability of label 1 for each row's whole text.

    Empty and null texts get what the intercept alone gives. Every row is scored
    by itself: repeated rows and rows without an id stay.
    """
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            values = []
            for at, starts in buckets(texts_of(batch)):
                sums = np.concatenate(([0.0], np.cumsum(weights.take(at), dtype=np.float64)))
                shares = SCALE / np.maximum(1, np.diff(starts))
                values.append((sums[starts[1:]] - sums[starts[:-1]]) * shares)
            margin = np.clip(np.concatenate([*values, []]) + weights[DIMENSIONS], -30, 30)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(1 / (1 + np.exp(-margin)))], ["doc_id", "score"]
            )

    return id_and_text(docs).mapInArrow(scores, "doc_id long, score double")
