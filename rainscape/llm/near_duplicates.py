"""Near duplicates: a join on the Jaccard similarity of word n-grams.

Documents with the same set of n-grams form one class and go on as one. MinHash
banding proposes similar classes: each tree hashes a prefix of its own signature
into one key, and classes that share a key meet. All prefixes have one length, the
longest at which pairs at the similarity limit meet with the wanted probability.
Every proposed pair is then verified on the n-grams of the texts.

Classes that share a prefix are compared block against block, each pair of
blocks in its own group, so no task holds a whole large prefix. A pair counts in
the first tree in which it meets. Groups return no pairs: for each class only its
number of links and the least id to which links connect it there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainscape.llm.components import components
from rainscape.llm.frames import id_and_text, pieces, texts_of, written
from rainscape.llm.words import ALPHANUMERIC, FOLD_ASCII, hash_texts, mix, text_groups, windows

TREES = 16
DEPTH = 8
#: Most classes, and about most n-grams, in one of the blocks that are compared.
BLOCK_CLASSES = 512
BLOCK_NGRAMS = 500_000
#: N-grams compared in one matrix product.
_COLUMNS = 4096


def prefix_length(similarity: float, recall: float) -> int:
    """The longest prefix at which pairs of this similarity meet in some tree with probability ``recall``."""
    for length in range(DEPTH, 1, -1):
        if 1 - (1 - similarity**length) ** TREES >= recall:
            return length
    return 1


def ngram_sets(texts: list[bytes], n: int) -> Iterator[np.ndarray]:
    """The distinct hashed word n-grams of each text; a shorter text is one n-gram, an empty one has none."""
    for first, end in text_groups(texts):
        hashes, starts = hash_texts([t.translate(FOLD_ASCII) for t in texts[first:end]], ALPHANUMERIC)
        for a, b in zip(starts.tolist(), starts[1:].tolist()):
            yield np.unique(mix(windows(hashes[a:b], min(n, b - a)))) if b > a else hashes[:0]


def _signer(n: int, prefix: int):
    factors = np.random.default_rng(5).integers(0, 2**63, (TREES, prefix), np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 500):
            sets = list(ngram_sets(texts_of(batch), n))
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            if not len(full):
                continue
            grams = np.concatenate(sets)
            starts = np.concatenate(([0], np.cumsum(sizes[full])[:-1]))
            keys = np.zeros((len(full), TREES), np.uint64)
            for tree in range(TREES):
                for factor in factors[tree]:
                    keys[:, tree] = mix(keys[:, tree] + np.minimum.reduceat(grams * factor, starts))
            sums = [np.add.reduceat(g, starts).view(np.int64) for g in (mix(grams), mix(grams ^ np.uint64(0x5BD1E995)))]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(full)), pa.array(sizes[full]), *map(pa.array, sums),
                    pa.array(list(keys.view(np.int64)), pa.list_(pa.int64())),
                ],
                ["doc_id", "n_grams", "print_a", "print_b", "keys"],
            )

    return sign


def _links(texts: list[bytes], n: int, similarity: float) -> np.ndarray:
    """Matrix of which texts are at least so similar, from the exact sizes of their n-gram sets' overlaps."""
    sets = list(ngram_sets(texts, n))
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    grams, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    column = (np.cumsum(shared) - 1)[column][shared[column]], row[shared[column]]
    order = np.argsort(column[0], kind="stable")
    column, row = column[0][order], column[1][order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(shared.sum()), _COLUMNS):
        a, b = np.searchsorted(column, (low, low + _COLUMNS))
        part = np.zeros((len(sets), _COLUMNS), np.float32)
        part[row[a:b], column[a:b] - low] = 1
        common += part @ part.T
    union = sizes[:, None] + sizes[None, :] - common
    return common >= similarity * union - 1e-3


def _roots(links: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The least id among the texts to which each one is connected by links, directly or through others."""
    roots, left = ids.copy(), links.any(axis=1)
    for start in np.argsort(ids):
        reached = np.array([start])[left[[start]]]
        while len(reached):
            left[reached] = False
            roots[reached] = ids[start]
            reached = np.flatnonzero(links[reached].any(axis=0) & left)
    return roots


def _verifier(n: int, similarity: float):
    def compare(rows: pa.Table) -> pa.RecordBatch | None:
        rows = rows.combine_chunks()
        tree, low, high = (rows.column(c)[0].as_py() for c in ("tree", "low", "high"))
        ids, copies, block = (rows.column(c).to_numpy() for c in ("doc_id", "copies", "block"))
        keys = np.array(rows.column("keys").to_pylist(), np.int64).reshape(len(ids), -1)
        links = _links([t or b"" for t in rows.column("text").cast(pa.binary()).to_pylist()], n, similarity)
        links &= keys[:, None, tree] == keys[None, :, tree]
        for earlier in range(tree):
            links &= keys[:, None, earlier] != keys[None, :, earlier]
        if low != high:
            links &= block[:, None] != block[None, :]
        np.fill_diagonal(links, False)
        linked = np.flatnonzero(links.any(axis=1))
        if not len(linked):
            return None
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[linked]), pa.array(_roots(links, ids)[linked]), pa.array((links @ copies)[linked])],
            ["doc_id", "near", "n_links"],
        )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        group = None
        for batch in batches:
            cells = batch.column("cell").to_numpy()
            edges = [0, *(np.flatnonzero(cells[1:] != cells[:-1]) + 1).tolist(), len(cells)]
            for a, b in zip(edges, edges[1:]):
                if a == b:
                    continue
                if waiting and cells[a] != group:
                    if found := compare(pa.Table.from_batches(waiting)):
                        yield found
                    waiting = []
                group = cells[a]
                waiting.append(batch.slice(a, b - a))
        if waiting and (found := compare(pa.Table.from_batches(waiting))):
            yield found

    return verify


def near_duplicates(
    docs: DataFrame, similarity: float = 0.8, n: int = 5, recall: float = 0.995
) -> DataFrame:
    """Link documents whose sets of ``n`` words in a row have at least this Jaccard similarity.

    Returns ``doc_id, class_id, n_links``, one row per ``doc_id``: all documents
    connected by links share the least id among them, and ``n_links`` counts the
    documents to which one is linked directly. ``recall`` is the chance of finding
    a link at the very limit; closer ones are found more surely. A-Z count as a-z.
    Texts of fewer words count as one n-gram; empty and null texts are linked to
    nothing. Rows with the same id count once. Rows without an id are left out.
    """
    texts = id_and_text(docs).where(F.col("doc_id").isNotNull())
    prints = ["print_a", "print_b"]
    signed = written(
        texts.mapInArrow(
            _signer(n, prefix_length(similarity, recall)),
            "doc_id long, n_grams long, print_a long, print_b long, keys array<long>",
        ),
        "signatures",
    )
    # Written, like ``near`` below, so that Spark can split a large class's rows when they meet this table.
    classes = written(
        signed.groupBy(*prints).agg(F.min("doc_id").alias("first"), F.count_distinct("doc_id").alias("copies")),
        "classes",
    )
    members = signed.select("doc_id", *prints).distinct().join(classes, prints).select("doc_id", "first", "copies")
    single = signed.join(classes, prints).where("doc_id = first").select("doc_id", "n_grams", "copies", "keys").dropDuplicates(["doc_id"])
    met = single.select("doc_id", "n_grams", F.posexplode("keys").alias("tree", "key"))
    prefixes = (
        met.groupBy("tree", "key")
        .agg(F.count("*").alias("size"), F.sum("n_grams").alias("n_grams"), F.bit_xor(F.xxhash64("doc_id")).alias("who"))
        .where("size > 1")
    )
    # The same classes may share a prefix in several trees: the first one will do.
    first = prefixes.groupBy("who", "size").agg(F.min("tree").alias("tree"))
    blocks = prefixes.join(first, ["who", "size", "tree"]).select(
        "tree", "key",
        F.greatest(F.ceil(F.col("size") / BLOCK_CLASSES), F.ceil(F.col("n_grams") / BLOCK_NGRAMS)).alias("blocks"),
    )
    block = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("blocks"))
    cells = (
        met.join(blocks, ["tree", "key"])
        .select("doc_id", "tree", "key", block.alias("block"), F.explode(F.expr("sequence(0L, blocks - 1)")).alias("other"))
        .select("doc_id", "tree", "key", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .withColumn("cell", F.xxhash64("tree", "key", "low", "high"))
    )
    found = written(
        texts.dropDuplicates(["doc_id"])
        .join(cells, "doc_id")
        .join(single.select("doc_id", "copies", "keys"), "doc_id")
        .select("cell", "tree", "low", "high", "block", "doc_id", "copies", "keys", "text")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(_verifier(n, similarity), "doc_id long, near long, n_links long"),
        "near-duplicates",
    )
    roots = components(found.select(F.col("doc_id").alias("a"), F.col("near").alias("b")))
    totals = found.groupBy("doc_id").agg(F.sum("n_links").alias("others"))
    near = written(
        totals.join(roots, totals.doc_id == roots.node).select(F.col("doc_id").alias("first"), "root", "others"),
        "linked-classes",
    )
    linked = members.join(near, "first", "left").select(
        F.col("doc_id").alias("id"),
        F.coalesce("root", "first").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
    )
    ids = texts.select("doc_id").distinct()
    return ids.join(linked, ids.doc_id == linked.id, "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
