"""The trie of conversation starts: who shares which first turns, and what that saves.

Conversations that begin with the same turns share a path of the trie. Totals over
subtrees are rolled up by centroid decomposition: a component of the trie is cut
at its centroid, the total below the centroid goes to the centroid and to every
node on its way to the component's top, and the parts, each of half the size at
most, are cut again. So a deep trie takes few rounds.

Tasks get parts of bounded size. The nodes that few conversations share hang in
small subtrees, which are rolled up first; the busy nodes above them follow.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.ranking import global_row_number
from marketlens.runtime import run_folder

BLOCK_TURNS = 4_096  # of a conversation, hashed together
PART_NODES = 1 << 17  # of the trie in one task, or more in very large tries
CHUNK_KEYS = 1 << 16  # of a node's conversations, joined to one text

WORD = r"[^\x20\x09-\x0D]+"


def numbered_turns(conversations: DataFrame, key: str = "conv_id", turn: str = "turn") -> DataFrame:
    """key, position (from 1 within each conversation), role and text.

    Turns are ordered by ``turn``, nulls first, then by role and text; null
    roles and texts become empty. Rows with a null key are left out. A long
    conversation is numbered by several tasks.
    """
    turns = conversations.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.col(turn).alias("turn"),
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")],
    )
    rows = global_row_number(turns, ["key", "turn", "role", "text"])
    first = rows.groupBy("key").agg(F.min("row_number").alias("first"))
    return rows.join(first, "key").select(
        F.col("key").alias(key), (F.col("row_number") - F.col("first") + 1).alias("position"), "role", "text"
    )


def subtree_totals(parent: np.ndarray, depth: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Each node's sum of ``values`` (a row for each node) over its subtree.

    ``parent`` has the row of each node's parent, or -1; rows go by rising depth.
    """
    n = len(parent)
    up, left = parent.copy(), np.ones(n, bool)
    totals = np.zeros_like(values)
    levels = np.split(np.arange(n), np.flatnonzero(np.diff(depth)) + 1)
    while left.any():
        # Sizes and sums below each node, and the top of each node's component.
        size, below, top = left.astype(np.int64), np.where(left[:, None], values, 0), np.arange(n)
        for rows in reversed(levels):
            rows = rows[up[rows] >= 0]
            np.add.at(size, up[rows], size[rows])
            np.add.at(below, up[rows], below[rows])
        for rows in levels:
            rows = rows[up[rows] >= 0]
            top[rows] = top[up[rows]]
        # The nodes with half of their component below them lie on one path;
        # its last node is the centroid.
        heavy = np.flatnonzero(left & (2 * size >= size[top]))
        last = np.full(n, -1)
        last[top[heavy]] = heavy
        centroids = last[last >= 0]
        totals[centroids] += below[centroids]
        at, sums = up[centroids], below[centroids]
        while len(at):
            inside = at >= 0
            at, sums = at[inside], sums[inside]
            totals[at] += sums
            at = up[at]
        left[centroids] = False
        up[(up >= 0) & ~left[up]] = -1
        up[centroids] = -1
    return totals


def _roll_up(table: pa.Table) -> pa.Table:
    """The rows of a forest with ``n_leaves`` and ``saved`` summed over subtrees."""
    depth = table["depth"].to_numpy()
    order = np.argsort(depth, kind="stable")
    table, depth = table.take(order), depth[order]
    ids, parents = (table[c].to_numpy() for c in ("id", "parent_id"))
    by_id = np.argsort(ids)
    place = np.minimum(np.searchsorted(ids, parents, sorter=by_id), len(ids) - 1)
    parent = np.where((ids[by_id[place]] == parents) & (depth > 0), by_id[place], -1)
    values = np.stack([table["n_leaves"].to_numpy(), table["saved"].to_numpy()], axis=1)
    totals = subtree_totals(parent, depth, values)
    return pa.table({"node": table["node"], "n_leaves": totals[:, 0], "saved": totals[:, 1]})


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _starts(turns: DataFrame, key: str) -> DataFrame:
    """key, depth, words, node and parent for every turn: ``node`` stands for all
    turns up to it, ``parent`` for those before it.

    Turns are hashed with their position, and a start is the exclusive or of its
    turns' hashes, 128 bits wide. So blocks of a long conversation can be hashed
    apart and joined.
    """
    own = {h: F.xxhash64(F.lit(i), F.col("position").cast("long"), "role", "text") for i, h in enumerate("ab")}
    block = F.floor((F.col("position") - 1) / BLOCK_TURNS)
    turns = turns.select(
        F.col(key).alias("key"), F.col("position").cast("long").alias("depth"), block.alias("block"),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"), *[h.alias(c) for c, h in own.items()],
    )
    whole = turns.groupBy("key", "block").agg(*[F.bit_xor(h).alias(f"{h}_before") for h in "ab"])
    earlier = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = whole.select("key", "block", *[F.bit_xor(f"{h}_before").over(earlier).alias(f"{h}_before") for h in "ab"])
    so_far = Window.partitionBy("key", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    within = turns.select("*", *[F.bit_xor(h).over(so_far).alias(f"{h}_within") for h in "ab"])
    joined = within.join(before.where("block > 0"), ["key", "block"], "left")
    ends = {h: F.col(f"{h}_within").bitwiseXOR(F.coalesce(f"{h}_before", F.lit(0))) for h in "ab"}
    return joined.select(
        "key", "depth", "words",
        F.struct(*[x.alias(h) for h, x in ends.items()]).alias("node"),
        F.struct(*[x.bitwiseXOR(F.col(h)).alias(h) for h, x in ends.items()]).alias("parent"),
    )


def _joined_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows of one node as one text of their keys."""
    for batch in batches:
        a, b = (batch["node"].field(i).to_numpy() for i in (0, 1))
        keys = batch["key"].to_numpy()
        cuts = np.flatnonzero((np.diff(a) != 0) | (np.diff(b) != 0)) + 1
        cuts = np.unique(np.concatenate([[0], cuts, np.arange(0, len(a), CHUNK_KEYS)]))[: len(a)]
        texts = [",".join(map(str, part.tolist())) for part in np.split(keys, cuts[1:])] if len(a) else []
        yield pa.RecordBatch.from_arrays(
            [batch["node"].take(pa.array(cuts)), pa.array(keys[cuts]), pa.array(texts, pa.string())], ["node", "first", "keys"]
        )


def _hashed_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One checksum for each node from its texts, which arrive in order."""
    kind, node, digest = None, None, None
    for batch in batches:
        kind, nodes, sums = batch.schema.field("node").type, [], []
        for own, keys in zip(batch["node"].to_pylist(), batch["keys"].to_pylist(), strict=True):
            if own == node:
                digest.update(f",{keys}".encode())
                continue
            if node is not None:
                nodes.append(node)
                sums.append(digest.hexdigest())
            node, digest = own, hashlib.sha256(keys.encode())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, kind), pa.array(sums, pa.string())], ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], kind), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def _end_checksums(ends: DataFrame) -> DataFrame:
    """node and the checksum of the keys (rising, comma-joined) that end there.

    Keys are joined where they lie in order, so a node with very many takes few
    rows to the task that hashes them.
    """
    kind = "node struct<a:bigint,b:bigint>"
    chunks = ends.repartitionByRange("node", "key").sortWithinPartitions("node", "key").mapInArrow(
        _joined_keys, f"{kind}, first bigint, keys string"
    )
    return chunks.repartition("node").sortWithinPartitions("node", "first").mapInArrow(
        _hashed_keys, f"{kind}, ends_sha256 string"
    )


def conversation_trie(turns: DataFrame, keys: DataFrame | None = None, key: str = "conv_id") -> DataFrame:
    """One row for each different start of the conversations in ``turns``.

    ``turns`` has a conversation's turns with positions from 1 without gaps, as
    ``numbered_turns`` gives them; ``keys`` (a column ``key``, repeats allowed)
    adds conversations without turns. Keys are whole numbers. Columns:

    * ``key``: the smallest key of the conversations that start so, its members
    * ``depth``: the number of turns; 0 for the root, which all share
    * ``parent_<key>``: the smallest member of the start one turn shorter
    * ``n_convs``, ``n_children``, ``n_leaves``: members, starts one turn longer,
      and starts in the subtree that nothing continues
    * ``saved_tokens``: words that need not be stored again, in the subtree
    * ``ends_sha256``: checksum of the members that end here

    Without conversations there are no rows.
    """
    starts = _stored(_starts(turns, key), "conversation_starts")
    root = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    ends = starts.groupBy("key").agg(F.max_by("node", "depth").alias("node"))
    if keys is not None:
        more = keys.select(F.col(key).alias("key")).where("key is not null").distinct()
        ends = ends.union(more.join(ends, "key", "left_anti").select("key", root.alias("node")))
    ends = _stored(ends, "conversation_ends")

    counted = (F.count("*").alias("n_convs"), F.min("key").alias("key"))
    top = ends.agg(*counted).where("n_convs > 0").select(
        root.alias("node"), root.alias("parent"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("words"), "n_convs", "key"
    )
    nodes = starts.groupBy("node", "parent", "depth", "words").agg(*counted).unionByName(top)
    nodes = _stored(nodes, "trie_nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    above = nodes.select(F.col("node").alias("parent"), F.col("key").alias("parent_key"), F.col("n_convs").alias("parent_convs"))
    nodes = _stored(
        nodes.join(children, "node", "left").join(above, "parent")
        .withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long")),
        "trie_edges",
    )
    totals = _totals(nodes, starts)
    sums = _end_checksums(ends)
    nothing = hashlib.sha256(b"").hexdigest()
    return nodes.join(totals, "node", "left").join(sums, "node", "left").select(
        F.col("key").alias(key), "depth",
        F.when(F.col("depth") > 0, F.col("parent_key")).alias(f"parent_{key}"),
        "n_convs", "n_children",
        # A start that one conversation has goes on to one end and saves nothing.
        F.coalesce("n_leaves", F.lit(1)).cast("long").alias("n_leaves"),
        F.coalesce("saved", F.lit(0)).cast("long").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"),
    )


def _totals(nodes: DataFrame, starts: DataFrame) -> DataFrame:
    """node, n_leaves and saved over the subtrees of all starts that several
    conversations share, and of those that leave them.

    Below a node lie at most as many nodes as its members times the levels that
    are left. Where that is within the size of a part, the node and what is below
    it are one part. The others are few: both a part and their number stay within
    the square root of all shared turns times levels, or ``PART_NODES``.
    """
    spread = nodes.where("parent_convs > 1 or depth = 0")
    size = spread.agg(F.count("*").alias("n"), F.sum("n_convs").alias("turns"), F.max("depth").alias("levels")).first()
    levels = 1 + (size["levels"] or 0)
    part = max(PART_NODES, math.isqrt((size["turns"] or 0) * levels))

    def small(members: str, depth: Column) -> Column:
        return (depth > 0) & (F.col(members) * (levels - depth) <= part)

    leaf = F.when((F.col("n_children") == 0) | (F.col("n_convs") == 1), 1).otherwise(0).cast("long")
    spread = spread.select(
        "node", F.col("node.a").alias("id"), "parent", F.col("parent.a").alias("parent_id"), "depth", "key",
        leaf.alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
        small("n_convs", F.col("depth")).alias("small"),
        (~small("parent_convs", F.col("depth") - 1)).alias("first"),
    )
    spread = _stored(spread, "trie_parts")
    tops = spread.where("small and first").select("node")
    part_of = starts.join(tops, "node").select("key", F.col("node.a").alias("part"))
    parts = max(1, -(-size["n"] // PART_NODES))
    schema = "node struct<a:bigint,b:bigint>, n_leaves bigint, saved bigint"
    below = _stored(
        spread.where("small").join(part_of, "key").withColumn("task", F.pmod(F.xxhash64("part"), F.lit(parts)))
        .select("task", "node", "id", "parent_id", "depth", "n_leaves", "saved").groupBy("task").applyInArrow(_roll_up, schema),
        "trie_totals",
    )
    hanging = below.join(spread.where("small and first").select("node", "parent"), "node")
    hanging = hanging.groupBy(F.col("parent").alias("node")).agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    busy = spread.where("not small").join(hanging, "node", "left").select(
        F.lit(0).alias("task"), "node", "id", "parent_id", "depth",
        (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"),
    )
    return below.unionByName(busy.groupBy("task").applyInArrow(_roll_up, schema))
