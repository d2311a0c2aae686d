"""Packing of token sequences into as few fixed-size training sequences as possible.

There are never more distinct lengths than a sequence has places, so the packing
is planned on the counts of the lengths alone, however many documents there are:

1. Linear grouping: the large lengths are cut into groups of equally many pieces,
   each rounded up to its group's largest length.
2. The best mix of configurations of those few sizes is a linear programme,
   solved by column generation.
3. Real lengths take the places of the rounded ones, but for each configuration's
   smallest. What is left, small lengths above all, goes by best fit into the
   gaps, which makes good what the rounding wasted.

Spark then gives every piece its rank among the pieces of its length, and the
plan gives every rank its sequence and offset.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainscape.llm.encoding import encoder
from rainscape.llm.frames import pieces as smaller
from rainscape.llm.frames import written

#: Groups of rounded lengths, and the share of a sequence from which a length is large.
GROUPS = 64
LARGE_SHARE = 1 / 3

Bins = list[tuple[int, tuple[int, ...]]]


def _best_configuration(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """How often to take each size so that the prices add up to most within the capacity."""
    worth, steps = np.zeros(capacity + 1), []
    for _ in range(capacity // int(sizes.min())):  # one more piece each time
        best, taken = worth.copy(), np.full(capacity + 1, -1)
        for i, (size, price) in enumerate(zip(sizes.tolist(), prices.tolist())):
            total = worth[: capacity + 1 - size] + price
            better = total > best[size:]
            best[size:][better] = total[better]
            taken[size:][better] = i
        if (taken < 0).all():
            break
        worth = best
        steps.append(taken)
    counts, room = np.zeros(len(sizes)), capacity
    for taken in reversed(steps):
        if taken[room] >= 0:
            counts[taken[room]] += 1
            room -= sizes[taken[room]]
    return counts


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """How many sequences to fill with which configuration of ``sizes``, rounded down to whole ones."""
    basis = np.diag(capacity // sizes).astype(float)
    amounts = demand / np.diag(basis)
    for _ in range(60 * len(sizes)):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        column = _best_configuration(sizes, prices, capacity)
        if prices @ column <= 1 + 1e-7:
            break
        change = np.linalg.solve(basis, column)
        ratios = np.full(len(sizes), np.inf)
        np.divide(amounts, change, out=ratios, where=change > 1e-9)
        leaves = int(np.argmin(ratios))
        amounts = np.maximum(0, amounts - ratios[leaves] * change)
        amounts[leaves], basis[:, leaves] = ratios[leaves], column
    return [(int(n + 1e-6), basis[:, j].round().astype(int)) for j, n in enumerate(amounts) if n >= 1]


def _group(counts: Mapping[int, int], groups: int) -> list[list[list[int]]]:
    """Lengths in falling order, cut into groups of equally many pieces: lists of [length, count]."""
    share = max(1, -(-sum(counts.values()) // groups))
    out: list[list[list[int]]] = [[]]
    room = share
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            n = min(left, room)
            out[-1].append([length, n])
            left, room = left - n, room - n
            if not room:
                out.append([])
                room = share
    return [g for g in out if g]


def _take(group: list[list[int]], wanted: int) -> list[list[int]]:
    """Remove the longest ``wanted`` pieces from a group, or as many as there are."""
    out = []
    while wanted and group:
        n = min(wanted, group[0][1])
        out.append([group[0][0], n])
        group[0][1] -= n
        wanted -= n
        if not group[0][1]:
            group.pop(0)
    return out


def _fill(count: int, slots: list[list[list[int]]]) -> Bins:
    """Sequences made of one piece from each slot; slots may run short."""
    bins: Bins = []
    while count:
        slots = [s for s in slots if s]
        if not slots:
            break
        n = min([count, *(s[0][1] for s in slots)])
        bins.append((n, tuple(s[0][0] for s in slots)))
        for s in slots:
            s[0][1] -= n
            if not s[0][1]:
                s.pop(0)
        count -= n
    return bins


def _best_fit(bins: Bins, counts: Mapping[int, int], capacity: int) -> Bins:
    """Put the counted lengths, longest first, into the fullest sequences that have room."""
    by_room: dict[int, Bins] = defaultdict(list)
    rooms: list[int] = []

    def put(count: int, lengths: tuple[int, ...]) -> None:
        room = capacity - sum(lengths)
        if not by_room[room]:
            insort(rooms, room)
        by_room[room].append((count, lengths))

    for count, lengths in bins:
        put(count, lengths)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                count, lengths = by_room[room].pop()
                if not by_room[room]:
                    rooms.pop(at)
            else:
                room, count, lengths = capacity, left, ()
            times = min(room // length, left)
            used = min(count, left // times)
            put(used, lengths + (length,) * times)
            if used < count and lengths:
                put(count - used, lengths)
            left -= used * times
    return [b for room in sorted(by_room) for b in by_room[room]]


def plan(counts: Mapping[int, int], capacity: int) -> Bins:
    """Sequences for ``counts`` pieces of each length: how many of them hold which lengths."""
    large = {n: c for n, c in counts.items() if capacity * LARGE_SHARE < n < capacity}
    rest = defaultdict(int, {n: c for n, c in counts.items() if n not in large})
    bins: Bins = [(rest.pop(capacity), (capacity,))] if rest.get(capacity) else []
    if large:
        groups = _group(large, GROUPS)
        rounded = np.array([g[0][0] for g in groups])
        sizes, of = np.unique(rounded, return_inverse=True)
        merged = [sum((g for g, k in zip(groups, of) if k == i), []) for i in range(len(sizes))]
        demand = np.array([sum(n for _, n in g) for g in merged], float)
        for count, chosen in configurations(sizes, demand, capacity):
            pieces = np.repeat(np.arange(len(sizes)), chosen)
            bins += _fill(count, [_take(merged[i], count) for i in pieces[min(1, len(pieces) - 1) :]])
        for group in merged:
            for length, n in group:
                rest[length] += n
    return _best_fit(bins, rest, capacity)


def _places(bins: Bins) -> dict[str, np.ndarray]:
    """For each length, from which rank on its pieces go to which sequence and offset."""
    used: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for count, lengths in bins:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], sequence, offset))
            used[length] += count
            offset += length
        sequence += count
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return {"key": (table[:, 0] << 44) + table[:, 1], "rank": table[:, 1], "sequence": table[:, 2], "offset": table[:, 3]}


def encode_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int = 0) -> DataFrame:
    """Token pieces of every row: ``doc_id, piece, start, length, ids_crc32, task, place``.

    Each text is encoded whole by the tokenizer file and followed by ``end_id``;
    only what is longer than ``size`` is cut. ``task`` and ``place`` number the
    pieces of each length within the task that made them. Null texts are empty.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end = encoder(tokenizer), end_id.to_bytes(4, "little")
        task, seen = TaskContext.get().partitionId(), defaultdict(int)
        for batch in smaller(batches):
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = memoryview(ids_of(text or "") + end)
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    length = len(part) // 4
                    rows.append((doc, piece, at // 4, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
            columns = list(zip(*rows)) or [[]] * 7
            kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 5]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "task", "place"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, piece int, start long, length long, ids_crc32 long, task long, place long"
    )


def pack(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack the tokens of all rows into sequences of at most ``size``.

    Returns a row for each piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``. Pieces stand in a sequence without gaps. Every row is
    packed, repeated ones and those without an id too; an empty text takes one
    place, that of its ``end_id``.
    """
    rows = written(encode_pieces(docs, tokenizer, size, end_id), "token-pieces")
    counts = rows.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    by_length = counts.groupBy("length").agg(F.sum("n")).collect()  # at most ``size`` rows
    places = rows.sparkSession.sparkContext.broadcast(_places(plan({r[0]: r[1] for r in by_length}, size)))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = rows.join(before, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("place")).alias("rank")
    )

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = places.value
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(table["key"], (length << 44) + rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:5],
                    pa.array(table["sequence"][at] + rank - table["rank"][at]),
                    pa.array(table["offset"][at]),
                ],
                [*batch.schema.names[:5], "sequence_id", "offset"],
            )

    return ranked.mapInArrow(
        locate,
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )
