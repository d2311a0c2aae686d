"""Language identification with error-correcting output codes.

Every language gets a codeword of +1 and -1. One binary classifier over hashed
character n-grams predicts each position of the codeword. A text gets the
language whose codeword fits the predicted margins best; each position's loss
counts by how reliably its classifier predicts that language's bit. Texts that
fit two codewords nearly equally well are flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainscape.llm.frames import id_and_text, pieces
from rainscape.llm.sampling import class_sample
from rainscape.llm.words import ALPHANUMERIC, text_groups

#: Hash buckets of the character n-grams.
DIMENSIONS = 1 << 12
UNKNOWN = "und"
_DIGITS = np.frombuffer(b"0123456789", np.uint8)
#: Letters keep their byte, everything else becomes a space.
_LETTERS = np.where(ALPHANUMERIC == 1, np.arange(256), 32).astype(np.uint8)
_LETTERS[_DIGITS] = 32


def ngram_shares(texts: Sequence[str]) -> np.ndarray:
    """Square roots of the shares of each text's hashed 1- to 3-byte sequences, one row a text."""
    rows = [t.lower().encode() for t in texts]
    out = np.zeros((len(rows), DIMENSIONS), np.float32)
    for first, end in text_groups(rows):
        data = _LETTERS.take(np.frombuffer(b" ".join(rows[first:end]), np.uint8))
        row = np.repeat(np.arange(end - first), [len(t) + 1 for t in rows[first:end]])[: len(data)]
        code = np.zeros(len(data), np.uint32)
        for length in (1, 2, 3):
            grown = code[: len(data) - length + 1] * np.uint32(256) + data[length - 1 :]
            code = grown
            bucket = (grown + np.uint32(length << 24)) * np.uint32(2654435761) >> np.uint32(20)
            letters = data[: len(grown)] != 32
            at = row[: len(grown)][letters] * DIMENSIONS + bucket[letters]
            out[first:end] += np.bincount(at, minlength=(end - first) * DIMENSIONS).reshape(-1, DIMENSIONS)
    return np.sqrt(out / np.maximum(out.sum(axis=1, keepdims=True), 1))


def codewords(classes: int, length_factor: int = 10, seed: int = 11) -> np.ndarray:
    """One row of +1 and -1 a class: all distinct splits of up to 7 classes, else well-separated random ones."""
    if classes <= 7:
        splits = np.arange(max(0, 2 ** (classes - 1) - 1))
        rest = (splits[None, :] >> np.arange(max(0, classes - 1))[:, None]) & 1
        return np.vstack([np.ones((1, len(splits))), 2 * rest - 1]).astype(np.float32)[:classes]
    rng, length = np.random.default_rng(seed), length_factor * int(np.ceil(np.log2(classes)))
    draws = [rng.choice([-1.0, 1.0], (classes, length)) for _ in range(50)]
    closest = [(d @ d.T - 2 * length * np.eye(classes)).max() for d in draws]
    return draws[int(np.argmin(closest))].astype(np.float32)


@dataclass
class LanguageModel:
    """Binary classifiers, codewords and reliabilities of the learned languages."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def decode(self, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the best-fitting language and a score from 0.5 (a tie) to 1, row by row."""
        if len(self.languages) == 1:
            return np.zeros(len(shares), int), np.ones(len(shares))
        margins = np.clip(shares @ self.weights, -4, 4)
        loss = np.exp(-margins[:, None, :] * self.codes[None]) * self.reliability[None]
        total = loss.sum(axis=2)
        order = np.argsort(total, axis=1, kind="stable")
        best, second = (np.take_along_axis(total, order[:, i : i + 1], 1)[:, 0] for i in (0, 1))
        return order[:, 0], second / (best + second)


def fit(shares: np.ndarray, labels: Sequence[str], ridge: float = 0.05) -> LanguageModel:
    """Fit one regularised least-squares classifier for each codeword position."""
    languages = sorted(set(labels))
    codes = codewords(len(languages))
    own = np.array([languages.index(x) for x in labels])
    targets = codes[own]
    balance = np.sqrt(len(own) / np.bincount(own)[own])[:, None].astype(np.float32)
    weighted = shares * balance
    inner = weighted @ weighted.T + ridge * np.eye(len(own), dtype=np.float32)
    weights = weighted.T @ np.linalg.solve(inner, targets * balance)
    right = (np.sign(shares @ weights) == targets).astype(np.float32)
    reliability = np.vstack([right[own == i].mean(axis=0) for i in range(len(languages))]) + 1e-3
    return LanguageModel(
        languages, codes, weights.astype(np.float32), reliability / reliability.sum(axis=1, keepdims=True)
    )


def learn(docs: DataFrame, per_language: int = 600) -> LanguageModel | None:
    """Learn from about ``per_language`` rows of each ``lang`` of ``docs``; None without any.

    Only the n-gram shares of that bounded sample reach the driver.
    """
    chosen = class_sample(docs, "lang", per_language).select(F.col("doc_id").alias("id"), "lang")

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = ngram_shares(batch.column("text").to_pylist()).astype(np.float16)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"), pa.array([r.tobytes() for r in rows], pa.binary())],
                ["doc_id", "lang", "shares"],
            )

    texts = id_and_text(docs)
    rows = (
        texts.join(F.broadcast(chosen), texts.doc_id == F.col("id"))
        .select("doc_id", "text", "lang")
        .mapInArrow(shares, "doc_id long, lang string, shares binary")
        .toPandas()
        .sort_values("doc_id")
    )
    if rows.empty:
        return None
    return fit(np.vstack([np.frombuffer(x, np.float16) for x in rows.shares]).astype(np.float32), list(rows.lang))


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _predictor(model: LanguageModel | None, certainty: float) -> Callable:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 500):
            texts = batch.column("text").to_pylist()
            known = np.array([model is not None and _has_letter(t) for t in texts], bool)
            names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if known.any():
                best, score = model.decode(ngram_shares([t for t, k in zip(texts, known) if k]))
                names[known], scores[known] = np.array(model.languages, object)[best], score
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(names, pa.string()),
                    pa.array(scores),
                    pa.array(known & (scores < certainty)),
                ],
                ["doc_id", "lang_pred", "score", "ambiguous"],
            )

    return predict


def identify(docs: DataFrame, model: LanguageModel | None, certainty: float = 0.505) -> DataFrame:
    """Language of each row's whole text: ``doc_id, lang_pred, score, ambiguous``.

    Texts without any letter, null texts, and all texts if there is no model
    give ``und`` with score 0. A text is ambiguous if its score, 0.5 at a tie,
    is below ``certainty``. Every row is answered by itself: repeated rows and
    rows without an id stay.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _predictor(model, certainty), "doc_id long, lang_pred string, score double, ambiguous boolean"
    )


def keep_identified(docs: DataFrame, model: LanguageModel | None, certainty: float = 0.505) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text has a language and isn't ambiguous."""
    predict = _predictor(model, certainty)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 500):
            rows = pa.RecordBatch.from_arrays(
                [pa.nulls(batch.num_rows, pa.int64()), batch.column("text")], ["doc_id", "text"]
            )
            for found in predict([rows]):
                names, unsure = (found.column(c).to_pylist() for c in ("lang_pred", "ambiguous"))
                yield batch.filter(pa.array([n != UNKNOWN and not u for n, u in zip(names, unsure)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
