"""Hard negatives for contrastive training: similar vectors that bear another label.

Vectors are scored by their inner product. An additional coordinate gives all of them
one length, which turns inner products into distances: a window of scores becomes a
window of distances, and the split tree rules out whole leaves for it. What is
left is compared exactly, leaf by leaf: a leaf's vectors are loaded in blocks of bounded
size, and the queries that may find something there stream past.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainscape.llm.frames import pieces, written
from rainscape.llm.split_tree import SplitTree

#: Vectors on which the tree's splits are fitted, about. All vectors are indexed.
SAMPLE = 4000
#: Most vectors of a leaf that are compared in one block, about.
BLOCK = 4096
#: Stand for a window without a limit.
LOWEST, HIGHEST = -(2**62), 2**62


def _matrix(column: pa.Array, width: int, end: int = 0) -> np.ndarray:
    """Lists of numbers as the rows of a matrix; shorter ones go on with ``end``."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy()
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    matrix = np.full((len(sizes), width), end, values.dtype)
    matrix[np.arange(width) < sizes[:, None]] = values
    return matrix


class _Index:
    """The split tree over vectors of one length, and how many blocks each of its leaves has."""

    def __init__(self, vectors: DataFrame) -> None:
        """``vectors`` holds ``vec_id, label, vec`` and ``norm``, the squared length."""
        n, width, longest = vectors.agg(F.count("*"), F.max(F.size("vec")), F.max("norm")).first()
        self.width, self.longest = width or 0, float(longest or 0)
        share = min(1.0, SAMPLE / max(n, 1))
        place = F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(1 << 30)) / float(1 << 30)
        sample = vectors.where(place < share).orderBy("vec_id").select("vec").toArrow().column("vec").combine_chunks()
        tree = SplitTree(self.lifted(_matrix(sample, self.width)))

        def place_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches, 2000):
                leaf, _ = tree.place(self.lifted(_matrix(batch.column("vec"), self.width)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], [*batch.schema.names, "leaf"])

        def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches, 2000):
                _, found = tree.place(self.lifted(_matrix(batch.column("vec"), self.width)))
                if found:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found))), ["split", "point", "way", "least", "greatest"])

        members = written(
            vectors.select("vec_id", "label", "vec").mapInArrow(place_all, "vec_id long, label long, vec array<long>, leaf long"),
            "placed-vectors",
        )
        spans = members.mapInArrow(ranges, "split long, point long, way long, least double, greatest double")
        for row in spans.groupBy("split", "point", "way").agg(F.min("least"), F.max("greatest")).collect():
            tree.learn_range(*row)
        sizes = dict(members.groupBy("leaf").count().collect())  # as many as the sample's leaves
        self.tree = tree
        self.blocks = [-(-sizes.get(leaf, 0) // BLOCK) for leaf in range(tree.leaves)]
        counts = F.array(*map(F.lit, self.blocks))
        self.members = members.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.get(counts, F.col("leaf").cast("int"))))

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors with the coordinate that gives all of them the length of the longest."""
        vectors = vectors.astype(float)
        return np.column_stack([vectors, np.sqrt(np.maximum(self.longest - (vectors**2).sum(axis=1), 0))])

    def route(self, queries: DataFrame) -> DataFrame:
        """``queries`` (with ``lows`` and ``highs``, their windows of scores) for each block that may hold an answer."""
        tree, longest, width, blocks = self.tree, self.longest, self.width, self.blocks

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches, 500):
                flat = _matrix(batch.column("vec"), width).astype(float)
                lows, highs = _windows(batch)
                reach = (flat**2).sum(axis=1)[:, None] + longest
                greatest, least = (np.sqrt(np.maximum(reach - 2.0 * scores, 0)) for scores in (lows, highs))
                greatest[lows > highs] = -np.inf
                query = np.column_stack([flat, np.zeros(len(flat))])
                rows, leaves = tree.search(query, least, greatest, 1e-6 * (1 + longest**0.5))
                count = np.array(blocks)[leaves]
                block = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                found = batch.take(pa.array(np.repeat(rows, count)))
                yield pa.RecordBatch.from_arrays(
                    [*found.columns, pa.array(np.repeat(leaves, count)), pa.array(block)], [*batch.schema.names, "leaf", "block"]
                )

        return queries.mapInArrow(
            route, "anchor_id long, label long, vec array<long>, lows array<long>, highs array<long>, leaf long, block long"
        )

    def best(self, routed: DataFrame, count: int, same_label: bool) -> DataFrame:
        """The ``count`` best scores of each query and window, among vectors of the same or of other labels.

        Each query is compared with the blocks to which it was routed. Returns ``anchor_id, window, vec_id, score, rank``; equal scores are ranked by ``vec_id``.
        """
        nothing = F.lit(None).cast("array<long>")
        both = self.members.select(
            "leaf", "block", F.lit(0).alias("asks"), F.col("vec_id").alias("id"), "label", "vec", nothing.alias("lows"), nothing.alias("highs")
        ).unionByName(routed.withColumnRenamed("anchor_id", "id").withColumn("asks", F.lit(1)))
        found = both.repartition("leaf", "block").sortWithinPartitions("leaf", "block", "asks", "id").mapInArrow(
            _comparer(self.width, self.longest, count, same_label), "anchor_id long, window int, vec_id long, score long"
        )
        order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _windows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The queries' windows of scores, least and greatest; where a query has fewer, they hold nothing."""
    width = int(np.diff(batch.column("lows").offsets.to_numpy()).max(initial=0))
    return _matrix(batch.column("lows"), width, 1), _matrix(batch.column("highs"), width, 0)


def _comparer(width: int, longest: float, count: int, same_label: bool):
    # below 2^53 doubles hold all sums exactly
    number = np.float64 if longest < 2**53 else np.int64

    def compare(members: pa.RecordBatch, vectors: np.ndarray, queries: pa.RecordBatch) -> pa.RecordBatch | None:
        ids, labels = (members.column(c).to_numpy() for c in ("id", "label"))
        asking, wanted = (queries.column(c).to_numpy() for c in ("id", "label"))
        scores = (_matrix(queries.column("vec"), width).astype(number) @ vectors.T).astype(np.int64)
        fits = (wanted[:, None] == labels) == same_label
        fits &= asking[:, None] != ids
        lows, highs = _windows(queries)
        parts = []
        for window in range(lows.shape[1]):
            inside = fits & (scores >= lows[:, window, None]) & (scores <= highs[:, window, None])
            if len(ids) > count:
                last = np.partition(np.where(inside, scores, LOWEST - 1), -count, axis=1)[:, -count]
                inside &= scores >= last[:, None]
            row, at = np.nonzero(inside)
            order = np.lexsort((ids[at], -scores[row, at], row))
            row, at = row[order], at[order]
            first = np.searchsorted(row, row)
            top = np.arange(len(row)) - first < count
            row, at = row[top], at[top]
            parts.append((asking[row], np.full(len(row), window, np.int32), ids[at], scores[row, at]))
        columns = [np.concatenate(c) for c in zip(*parts)]
        if columns and len(columns[0]):
            return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["anchor_id", "window", "vec_id", "score"])
        return None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, parts, members, vectors = None, [], None, None
        for batch in pieces(batches, 250):
            key = np.column_stack([batch.column(c).to_numpy() for c in ("leaf", "block", "asks")])
            edges = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1).tolist(), len(key)]
            for a, b in zip(edges, edges[1:]):
                if a == b:
                    continue
                *here, asks = key[a].tolist()
                if here != cell:
                    cell, parts, members = here, [], None
                if not asks:
                    parts.append(batch.slice(a, b - a))
                    continue
                if members is None:
                    table = pa.Table.from_batches(parts, batch.schema).combine_chunks()
                    members = table.to_batches()[0] if table.num_rows else batch.slice(0, 0)
                    vectors = _matrix(members.column("vec"), width).astype(number)
                if members.num_rows and (found := compare(members, vectors, batch.slice(a, b - a))):
                    yield found

    return run


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256
) -> DataFrame:
    """For every anchor and each of its nearest rows of the same label, the nearest rows of other labels.

    ``vectors`` holds ``vec_id, label, embedding``; ``anchors`` is a condition on
    ``vec_id``. Components become floor(``scale`` * x), and scores are integer inner
    products. An anchor's positives are its best other rows of the same label; the
    negatives of a positive score at least ``least_percent`` percent of it, and no more
    than it. Equal scores are ranked by ``vec_id``. Returns ``anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score``; a positive without negatives
    gives no row, and neither does one with a score below zero.

    Rows without an id, label or vector take no part, nor do those with a component that
    is null or not finite. Shorter vectors end in zeros. Of rows with the same id the
    one with the least label and vector counts. Squared lengths must stay below 2^62.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & sound).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vec")).alias("row")
    )
    rows = written(
        rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.vec").withColumn(
            "norm", F.aggregate("vec", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
        ),
        "vectors",
    )
    index = _Index(rows)
    lowest, highest = (F.lit(x).cast("long") for x in (LOWEST, HIGHEST))
    asking = index.members.where(anchors).withColumnRenamed("vec_id", "anchor_id")
    # What stands in an anchor's own block gives a first limit for the search through all others.
    near = index.best(asking.withColumns({"lows": F.array(lowest), "highs": F.array(highest)}), positives, True)
    limits = near.where(F.col("rank") == positives).select("anchor_id", F.col("score").alias("limit"))
    asking = asking.drop("leaf", "block")
    wide = asking.join(limits, "anchor_id", "left").select(
        *asking.columns, F.array(F.coalesce("limit", lowest)).alias("lows"), F.array(highest).alias("highs")
    )
    alike = written(index.best(index.route(wide), positives, True).drop("window"), "positives")
    # In whole numbers: rounded up, and above the score itself where that is negative.
    least = F.expr(f"(score * {int(least_percent)} + 99) div 100")
    windows = alike.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", least.alias("low"), "score"))).alias("w"))
    narrow = asking.join(windows, "anchor_id").select(
        *asking.columns, F.col("w.low").alias("lows"), F.col("w.score").alias("highs")
    )
    other = index.best(index.route(narrow), negatives, False).select(
        "anchor_id", (F.col("window") + 1).alias("nth"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    own = alike.select(
        "anchor_id", F.col("rank").alias("nth"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    return own.join(other, ["anchor_id", "nth"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
