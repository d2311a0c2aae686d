"""Removal of benchmark passages from training texts.

The words of the benchmark items form a generalised suffix automaton. Each
training text is streamed through it, tracking the longest run of words ending
at each place that also stands in an item. Runs of at least ``window`` words,
and whole items shorter than that, are contamination.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainscape.llm.frames import pieces, texts_of
from rainscape.llm.words import ALPHANUMERIC, FOLD_ASCII, hash_texts, hash_words

#: Benchmark words in one automaton; larger benchmarks are searched for in several passes.
BLOCK_WORDS = 100_000
SPANS = "array<struct<first_word:int,end_word:int,first_byte:int,end_byte:int>>"
_SPAN_TYPE = pa.list_(
    pa.struct([(n, pa.int32()) for n in ("first_word", "end_word", "first_byte", "end_byte")])
)


class SuffixAutomaton:
    """All runs of words of a set of items, with the items in which a full window stands."""

    def __init__(self, window: int) -> None:
        self.window = window
        self.following: list[dict[int, int]] = [{}]
        self.shorter = [-1]
        self.longest = [0]
        self.items: dict[tuple[int, ...], set[str]] = {}
        self.short_lengths: dict[int, list[int]] = {}

    def _state(self, longest: int, following: dict[int, int], shorter: int) -> int:
        self.longest.append(longest)
        self.following.append(following)
        self.shorter.append(shorter)
        return len(self.longest) - 1

    def _split(self, before: int, word: int) -> int:
        """The state reached from ``before`` by ``word``, holding nothing longer than that run."""
        state = self.following[before][word]
        if self.longest[state] == self.longest[before] + 1:
            return state
        own = self._state(self.longest[before] + 1, dict(self.following[state]), self.shorter[state])
        self.shorter[state] = own
        while before >= 0 and self.following[before].get(word) == state:
            self.following[before][word] = own
            before = self.shorter[before]
        return own

    def add(self, words: Sequence[int], item: str | None) -> None:
        """Add an item; one without a name marks words but is never listed."""
        at = 0
        for word in words:
            if word in self.following[at]:
                at = self._split(at, word)
                continue
            new, before = self._state(self.longest[at] + 1, {}, 0), at
            while before >= 0 and word not in self.following[before]:
                self.following[before][word] = new
                before = self.shorter[before]
            if before >= 0:
                self.shorter[new] = self._split(before, word)
            at = new
        length = min(self.window, len(words))
        for i in range(len(words) - length + 1) if length else ():
            self.items.setdefault(tuple(words[i : i + length]), set()).update([item] if item is not None else [])

    def finish(self) -> SuffixAutomaton:
        """Note at each state the lengths of short whole items that end there."""
        ends: dict[int, list[int]] = {}
        for words in self.items:
            if len(words) < self.window:
                at = 0
                for word in words:
                    at = self.following[at][word]
                ends.setdefault(at, []).append(len(words))
        for state in sorted(range(len(self.longest)), key=self.longest.__getitem__) if ends else ():
            lengths = ends.get(state, []) + self.short_lengths.get(self.shorter[state], [])
            if lengths:
                self.short_lengths[state] = lengths
        self.vocabulary = np.array(sorted({w for words in self.items for w in words}), np.uint64)
        self.least = min(map(len, self.items), default=self.window)
        return self

    def search(self, words: Sequence[int], offset: int, hit: np.ndarray, found: set[str]) -> None:
        """Mark in ``hit`` the words (from ``offset`` on) that stand in a full window; add its items."""
        at = length = 0
        for i, word in enumerate(words):
            while at and word not in self.following[at]:
                at = self.shorter[at]
                length = self.longest[at]
            if word not in self.following[at]:
                continue
            at, length = self.following[at][word], length + 1
            full = [self.window] if length >= self.window else []
            for n in full + [n for n in self.short_lengths.get(at, ()) if n <= length]:
                hit[offset + i + 1 - n : offset + i + 1] = True
                found |= self.items[tuple(words[i + 1 - n : i + 1])]


def automata(benchmark: DataFrame, window: int) -> Iterator[SuffixAutomaton]:
    """Automata of ``benchmark`` (``item_id``, ``text``), each of about ``BLOCK_WORDS`` words."""
    current, size = SuffixAutomaton(window), 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        hashes, _ = hash_texts([(row.text or "").encode().translate(FOLD_ASCII)], ALPHANUMERIC)
        current.add(hashes.tolist(), row.item_id)
        size += len(hashes)
        if size >= BLOCK_WORDS:
            yield current.finish()
            current, size = SuffixAutomaton(window), 0
    if size:
        yield current.finish()


def _marker(automaton: SuffixAutomaton) -> Callable:
    vocabulary, likely = automaton.vocabulary, np.zeros(1 << 16, bool)
    likely[vocabulary >> np.uint64(48)] = True

    def mark(text: bytes, spans: list[dict], found: set[str]) -> tuple[int, list[dict]]:
        starts, ends, hashes = hash_words(text.translate(FOLD_ASCII), ALPHANUMERIC)
        known = likely[hashes >> np.uint64(48)]
        at = np.flatnonzero(known)
        places = np.minimum(np.searchsorted(vocabulary, hashes[at]), len(vocabulary) - 1)
        known[at] = vocabulary[places] == hashes[at]
        edges = np.flatnonzero(np.diff(np.concatenate(([0], known, [0])))).reshape(-1, 2)
        hit = np.zeros(len(hashes) + 2, bool)
        for first, end in edges[edges[:, 1] - edges[:, 0] >= automaton.least].tolist():
            automaton.search(hashes[first:end].tolist(), first, hit[1:], found)
        if not hit.any():
            return len(hashes), spans
        for s in spans:
            hit[1 + s["first_word"] : 1 + s["end_word"]] = True
        runs = np.flatnonzero(hit[1:] != hit[:-1]).reshape(-1, 2)
        return len(hashes), [
            {"first_word": a, "end_word": b, "first_byte": int(starts[a]), "end_byte": int(ends[b - 1])}
            for a, b in runs.tolist()
        ]

    return mark


def _search(df: DataFrame, automaton: SuffixAutomaton) -> DataFrame:
    """Add one automaton's finds to the columns ``row, text, n_words, spans, items``."""
    shared = df.sparkSession.sparkContext.broadcast(automaton)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mark = _marker(shared.value)
        for batch in pieces(batches):
            counts, spans, items = [], [], []
            for text, old, names in zip(
                texts_of(batch), batch.column("spans").to_pylist(), batch.column("items").to_pylist()
            ):
                found = set(names)
                count, own = mark(text, old, found)
                counts.append(count)
                spans.append(own)
                items.append(sorted(found))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"), batch.column("text"), pa.array(counts, pa.int64()),
                    pa.array(spans, _SPAN_TYPE), pa.array(items, pa.list_(pa.string())),
                ],
                ["row", "text", "n_words", "spans", "items"],
            )

    return df.mapInArrow(search, df.schema)


def _found(rows: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Search the ``text`` of ``rows`` (``row``, ``text``) for all items of the benchmark."""
    found = rows.select(
        "row", "text", F.lit(0).cast("long").alias("n_words"),
        F.expr(f"cast(array() as {SPANS})").alias("spans"), F.expr("cast(array() as array<string>)").alias("items"),
    )
    blocks = automata(benchmark, window)
    found = _search(found, next(blocks, SuffixAutomaton(window).finish()))
    for automaton in blocks:
        found = _search(found, automaton)
    return found.withColumn("n_hit", F.expr("aggregate(spans, 0L, (n, s) -> n + s.end_word - s.first_word)"))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Where benchmark items stand in each row's whole text.

    Returns ``doc_id, n_words, n_hit, items, spans`` (positions in words and in
    UTF-8 bytes). A-Z count as a-z; words are runs of letters, digits and
    non-ASCII characters. Null texts have no words. Every row is answered by
    itself: repeated rows and rows without an id stay.
    """
    rows = docs.select(F.struct(F.col("doc_id").cast("long").alias("doc_id")).alias("row"), "text")
    return _found(rows, benchmark, window).select("row.doc_id", "n_words", "n_hit", "items", "spans")


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, most_share: float = 0.5
) -> DataFrame:
    """``docs`` without benchmark passages.

    Contaminated spans are cut out of the text. Rows of which more than
    ``most_share`` of the words are contaminated go altogether. All columns
    stay; ``n_chars``, if there, follows the text. Other rows stay as they are.
    """
    columns = docs.columns
    found = _found(docs.select(F.struct(*[docs[c] for c in columns]).alias("row"), "text"), benchmark, window)
    kept = found.where(F.col("n_hit") <= most_share * F.col("n_words"))
    # spans begin and end with words, so cutting there never parts a character
    data, n = F.col("text").cast("binary"), F.size("spans")
    start = lambda i: F.when(i == 0, 0).otherwise(F.get("spans", i - 1)["end_byte"]).cast("int")
    end = lambda i: F.when(i == n, F.length(data)).otherwise(F.get("spans", i)["first_byte"]).cast("int")
    parts = F.transform(F.sequence(F.lit(0), n), lambda i: F.substring(data, start(i) + 1, end(i) - start(i)).cast("string"))
    done = kept.select("row", F.when(n > 0, F.array_join(parts, "")).otherwise(F.col("text")).alias("text"))
    changed = {"text": F.col("text")}
    if "n_chars" in columns:
        changed["n_chars"] = F.when(
            F.col("text").eqNullSafe(F.col("row.text")), F.col("row.n_chars")
        ).otherwise(F.length("text").cast(docs.schema["n_chars"].dataType))
    return done.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in columns])
