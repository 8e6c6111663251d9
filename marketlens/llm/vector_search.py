"""Exact top-k search by inner product with a KD-tree per shard.

Vectors are dealt into shards of bounded size. Each shard splits its vectors
at medians into leaves with tight bounding boxes. A box and a query give an
upper bound on the scores inside, so a query visits its most promising leaf
first and skips leaves whose bound lies below its kth score there. Of the other
leaves only scores that reach it are kept and ranked. Queries first
search one shard; the kth score they find there goes with them to the others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 16_384
BLOCK_QUERIES = 4_096
LEAF_ROWS = 256
AT_ONCE = 256  # queries scored together
LARGE = 2.0**46  # scores from here on leave no room for the ranks of ids beside them
LOWEST = -(2**63)

_FOUND = "query_id long, vec_id long, score long"


def scaled_components(vector: Column, scale: int = 64) -> Column:
    """Components as floor(scale * x); null where any is null or not finite."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(sound, F.transform(vector, lambda x: F.floor(scale * x.cast("double"))))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of components, shorter vectors filled up with zeros."""
    vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def leaves_of(vectors: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Row numbers of each leaf: median splits along the widest side."""
    if len(rows) <= LEAF_ROWS:
        return [rows]
    own = vectors[rows]
    side = own[:, np.argmax(np.ptp(own, axis=0))]
    order = np.argpartition(side, len(rows) // 2)
    return leaves_of(vectors, rows[order[: len(rows) // 2]]) + leaves_of(vectors, rows[order[len(rows) // 2 :]])


def search_shard(
    vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query numbers, vector ids and scores of each query's ``k`` best vectors
    (ties to smaller ids), those scoring below ``floor`` left out."""
    leaves = leaves_of(vectors, np.arange(len(ids)))
    order = np.concatenate(leaves)
    ends = np.cumsum([len(leaf) for leaf in leaves])
    leaves = [slice(end - len(leaf), end) for end, leaf in zip(ends, leaves, strict=True)]
    n = len(ids)
    place = np.empty(n, np.int64)  # breaks ties: a smaller id counts as more
    place[np.argsort(ids, kind="stable")] = n - 1 - np.arange(n)
    vectors, ids, place = vectors[order], ids[order], place[order]
    low = np.array([vectors[leaf].min(axis=0) for leaf in leaves])
    high = np.array([vectors[leaf].max(axis=0) for leaf in leaves])
    nothing, found = -(2**62), []
    for first in range(0, len(queries), AT_ONCE):
        q, asker = queries[first : first + AT_ONCE], own[first : first + AT_ONCE, None]
        bound = np.maximum(q, 0) @ high.T + np.minimum(q, 0) @ low.T
        kth = floor[first : first + AT_ONCE].astype(q.dtype)
        best = bound.argmax(axis=1)
        for at in np.unique(best):  # the most promising leaf says what the others have to reach
            rows, leaf = np.flatnonzero(best == at), leaves[at]
            if leaf.stop - leaf.start > k:
                scores = np.where(asker[rows] == ids[leaf], -np.inf, q[rows] @ vectors[leaf].T)
                kth[rows] = np.maximum(kth[rows], np.partition(scores, -k, axis=1)[:, -k])
        row, at, key = [], [], []
        for leaf, reach in zip(leaves, bound.T, strict=True):
            rows = np.flatnonzero(reach >= kth)
            scores = q[rows] @ vectors[leaf].T
            hit = (scores >= kth[rows, None]) & (asker[rows] != ids[leaf])
            crowded = np.flatnonzero(hit.sum(axis=1) > k)
            if len(crowded):
                keys = np.where(hit[crowded], scores[crowded].astype(np.int64) * n + place[leaf], nothing)
                hit[crowded] = keys >= np.partition(keys, -k, axis=1)[:, -k, None]
            r, c = np.nonzero(hit)
            row.append(rows[r])
            at.append(c + leaf.start)
            key.append(scores[r, c].astype(np.int64) * n + place[leaf][c])
        row, at, key = (np.concatenate(x) for x in (row, at, key))
        ranked = np.lexsort((-key, row))
        row, at, key = row[ranked], at[ranked], key[ranked]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append((row[kept] + first, ids[at[kept]], key[kept] // n))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def search_large(
    vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same for components whose products a double can't hold exactly: all
    scores of the shard, in whole numbers."""
    found = []
    for first in range(0, len(queries), AT_ONCE // 8):
        scores = queries[first : first + AT_ONCE // 8] @ vectors.T
        for row, (each, query, least) in enumerate(zip(scores, own[first:], floor[first:]), first):
            some = np.flatnonzero((ids != query) & (each >= least))
            best = some[np.lexsort((ids[some], ~each[some]))[:k]]
            found.append((np.full(len(best), row), ids[best], each[best]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", components: str = "components"
) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` vectors with the
    highest inner product for every query, ties to smaller ids.

    Both sides hold whole-numbered ``components`` whose scores fit a long; a
    query's own id is no answer. Rows with null ids or components take no part,
    and shorter vectors count as filled up with zeros. Repeated rows of one id
    are separate answers, but one query: the one whose components sort first.
    Shards with products from 2^46 on are searched whole instead of by tree.
    """
    vectors, queries = (
        df.select(F.col(key).cast("long").alias("id"), F.col(components).alias("v")).dropna()
        for df in (vectors, queries)
    )
    queries = queries.groupBy("id").agg(F.min("v").alias("v"))
    size = vectors.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("width")).first()
    shards = max(1, -(-size["n"] // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    width = size["width"] or 0
    # Both sides need keys of one type: equal numbers of other types go to other partitions.
    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    block = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"query_id": [], "vec_id": [], "score": []}, schema)
        own, ids = right["id"].to_numpy(), left["id"].to_numpy()
        floor = right["floor"].to_numpy()
        held, asked = _matrix(left["v"], width), _matrix(right["v"], width)
        largest = np.abs(held.astype(float)).max(initial=0) * np.abs(asked.astype(float)).max(initial=0) * width
        if largest < LARGE:
            exact = np.float32 if largest < 2**24 else np.float64  # holds every sum of products
            q, found, scores = search_shard(held.astype(exact), ids, asked.astype(exact), own, floor, k)
        else:
            q, found, scores = search_large(held, ids, asked, own, floor, k)
        return pa.table({"query_id": own[q], "vec_id": found, "score": scores}, schema)

    schema = pa.schema([(c, pa.int64()) for c in ("query_id", "vec_id", "score")])
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    held = vectors.withColumn("shard", shard).withColumn("block", every_block).groupBy("shard", "block")

    def searched(asked: DataFrame) -> DataFrame:
        return held.cogroup(asked.groupBy("shard", "block")).applyInArrow(search, _FOUND)

    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    asked = queries.withColumn("block", block)
    home = searched(asked.withColumn("shard", shard).withColumn("floor", F.lit(LOWEST)))
    found = home
    if shards > 1:
        kth = home.groupBy("query_id").agg(F.min("score").alias("floor"), F.count("*").alias("n"))
        floor = F.coalesce(F.when(F.col("n") >= k, F.col("floor")), F.lit(LOWEST))
        others = F.explode(F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != shard))
        rest = (
            asked.join(kth, F.col("id") == F.col("query_id"), "left")
            .select("id", "v", "block", others.alias("shard"), floor.alias("floor"))
        )
        found = home.unionByName(searched(rest))
    return (
        found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
