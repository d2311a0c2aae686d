"""The tree of shared beginnings of conversations, with totals for every subtree.

A node stands for the first turns of a conversation, and its id is a hash chained
over them, so equal beginnings meet by an ordinary grouping. Totals go from the
leaves to the root by time-forward processing: nodes are sorted by falling depth,
and each one sends its totals to its parent through a priority queue that is
sorted in the same way, so they arrive just when the parent's turn comes.

The tree is cut into shards below every node that more than ``shard`` conversations
share. All shards are processed side by side; what their topmost nodes send is summed
up for each parent, and the same step then runs over the few nodes above the cuts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainscape.llm.frames import written
from rainscape.llm.spilling import SpillingQueue
from rainscape.session import scratch_path

WORD = r"[^\x20\x09-\x0D]+"
ROOT = bytes(16)
#: Conversations that may share a node within a shard; this also bounds the messages that wait there.
SHARD = 10_000

PREFIXES = "conv_id long, depth long, node binary, parent binary, opening binary, words long, last boolean"
TOTALS = "node binary, n_children long, n_leaves long, saved_tokens long"


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chain the turns' hashes; the rows of one conversation follow one another."""
    names = [field.split()[0] for field in PREFIXES.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    held = None  # the latest turn, until the next one tells whether it was its conversation's last
    for batch in batches:
        rows = []
        for conv, turn, words in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "hash", "words"))):
            follows = held is not None and held[0] == conv
            if held is not None:
                rows.append((*held, not follows))
            depth, parent = (held[1] + 1, held[2]) if follows else (1, ROOT)
            node = blake2b(parent + turn, digest_size=16).digest()
            held = (conv, depth, node, parent, held[4] if follows else node, words)
        if rows:
            yield table(rows)
    if held is not None:
        yield table([(*held, True)])


def _pass_up(folder: str, most: int):
    """Task function: totals of every node, from rows sorted by shard, falling depth and node."""
    def key(depth: int, node: bytes) -> bytes:
        return (2**63 - depth).to_bytes(8, "big") + node

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue, shard = SpillingQueue(folder, most), None
        for batch in batches:
            rows = []
            columns = (batch.column(c).to_pylist() for c in ("shard", "node", "parent", "depth", "children", "leaves", "saved"))
            for top, node, parent, depth, children, leaves, saved in zip(*columns):
                if top != shard:
                    assert queue.first() is None, "a node sent its totals to a parent outside its shard"
                    shard = top
                own = key(depth, node)
                while queue.first() == own:
                    _, more_leaves, more_saved = queue.pop()
                    children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
                leaves = leaves if children else 1
                rows.append((node, children, leaves, saved))
                if node != shard:
                    queue.push((key(depth - 1, parent), leaves, saved))
            kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 4, kinds)],
                ["node", "n_children", "n_leaves", "saved_tokens"],
            )

    return run


def _with_totals(nodes: DataFrame, children: Column, leaves: Column, saved: Column, most: int) -> DataFrame:
    """Rows of ``nodes`` (with their ``shard``) and the totals of their subtrees, given what comes from outside the shard."""
    own = (F.col("n_convs") - 1) * F.col("words")
    ready = nodes.select(
        "shard", "node", "parent", "depth", children.alias("children"), leaves.alias("leaves"), (own + saved).alias("saved")
    )
    totals = ready.repartition("shard").sortWithinPartitions("shard", F.desc("depth"), "node").mapInArrow(
        _pass_up(scratch_path(nodes.sparkSession, "waiting-totals"), most), TOTALS
    )
    return nodes.join(totals, "node")


def prefix_tree(
    turns: DataFrame, conversations: DataFrame | None = None, shard: int = SHARD, most: int = 200_000
) -> tuple[DataFrame, DataFrame]:
    """Every distinct beginning of the conversations, from no turn at all to whole conversations.

    ``turns`` holds ``conv_id, turn, role, text``; ``conversations`` may list further
    ``conv_id``, such as those without a turn. Returns two tables:

    * nodes: ``node, conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves,
      saved_tokens``. ``conv_id`` is the least conversation that begins so. ``n_leaves``
      counts the nodes without children in the subtree, and ``saved_tokens`` sums up
      there the words that needn't be read again because another conversation begins alike.
    * ends: ``node, conv_id``, the node that stands for the whole of each conversation.

    Turns are ordered by ``turn``, nulls first, and equal ones by a hash of what they
    say; a repeated row is a further turn. Null roles and texts are empty. Rows without
    ``conv_id`` are left out. Without conversations there are no nodes. ``most`` is how
    many totals wait in a task's memory; further ones wait in files.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    steps = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.substring(F.unhex(F.sha2(said.cast("binary"), 256)), 1, 16).alias("hash"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    prefixes = written(
        steps.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "hash")
        .select("conv_id", "hash", "words").mapInArrow(_prefixes, PREFIXES),
        "conversation-prefixes",
    )
    # Written, so that Spark can split the rows of a node that many conversations or children share.
    nodes = written(
        prefixes.groupBy("node").agg(
            F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
            *(F.any_value(c).alias(c) for c in ("depth", "parent", "opening", "words")),
        ),
        "conversation-nodes",
    )
    shared = F.col("n_convs") > shard
    below = prefixes.join(nodes.where(shared).select("node"), "node", "left_anti")
    tops = below.groupBy("conv_id").agg(F.min(F.struct("depth", "node")).alias("top")).select("conv_id", F.col("top.node").alias("shard"))
    none = F.lit(0).cast("long")
    low = written(_with_totals(nodes.where(~shared).join(tops, "conv_id"), none, none, none, most), "low-nodes")
    sent = low.where(F.col("node") == F.col("shard")).groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("c"), F.sum("n_leaves").alias("l"), F.sum("saved_tokens").alias("s")
    )
    high = nodes.where(shared).join(sent, "node", "left").withColumn("shard", F.col("opening"))
    high = _with_totals(high, *(F.coalesce(c, none) for c in ("c", "l", "s")), most)
    columns = ["node", "conv_id", "depth", "parent", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    found = written(low.select(columns).unionByName(high.select(columns)), "conversation-tree")

    everyone = prefixes.where("last").select("conv_id", "node")
    if conversations is not None:
        silent = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        silent = silent.join(everyone, "conv_id", "left_anti").withColumn("node", F.lit(ROOT))
        everyone = written(everyone.unionByName(silent), "conversation-ends")
    whole = everyone.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    openings = found.where("depth = 1").agg(
        F.count(F.lit(1)).alias("n_children"), F.coalesce(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"),
        F.coalesce(F.sum("saved_tokens"), none).alias("saved_tokens"),
    )
    root = whole.join(openings).select(  # one row each
        F.lit(ROOT).alias("node"), "conv_id", none.alias("depth"), F.lit(None).cast("binary").alias("parent"),
        "n_convs", "n_children", "n_leaves", "saved_tokens",
    )
    tree = found.unionByName(root)
    parents = nodes.select("node", "conv_id").unionByName(root.select("node", "conv_id")).select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")
    )
    linked = tree.join(parents, "parent", "left")
    return linked.select(*columns[:3], "parent_conv_id", *columns[4:]), everyone


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's conversations, comma-joined; rows come sorted by both."""
    node, digest = None, None
    for batch in batches:
        done = []
        for at, conv in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
            if at == node:
                digest.update(b",%d" % conv)
            else:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = at, sha256(b"%d" % conv)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["node", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: a digest of the conversations that end at each node, in ascending order.

    Ids go through the digest one by one, so a node where many end takes time but no memory.
    """
    return ends.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(
        _digests, "node binary, ends_sha256 string"
    )


def tree_summary(turns: DataFrame, conversations: DataFrame | None = None, shard: int = SHARD, most: int = 200_000) -> DataFrame:
    """The nodes of :func:`prefix_tree` with a digest of the conversations that end at each one."""
    nodes, ends = prefix_tree(turns, conversations, shard, most)
    return nodes.join(end_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"),
    )
