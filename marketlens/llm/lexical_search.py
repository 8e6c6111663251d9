"""Ranked word search: exact inner products of sparse vectors with ball trees.

A document is a sparse vector with one weight for each search word it has: high
for words that fill much of a short text. A query is the vector of its words'
rarities, and the inner product ranks the documents. All weights are whole
numbers, so scores are exact and ties are real.

Each task deals its documents into shards and splits each shard into a tree of
balls. A ball's centroid and radius give an upper bound of the scores inside
(``q.c + |q| r``), so a query opens the most promising balls first and stops
where no bound reaches its kth score. That score goes on to the next shard.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.arrow_text import row_blocks, utf8_buffer
from marketlens.runtime import run_folder

SHARD_DOCS = 8_192
SHARD_ENTRIES = 4_000_000  # words of a shard's documents that queries have
LEAF_DOCS = 128
QUERY_BYTES = 256 << 10  # query text searched for in one pass
MERGE_GROUPS = 64  # of tasks whose results are ranked before all are

# Bytes of terms as they are, capitals A-Z as small letters, the rest as spaces.
_CLEAN = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)
_CLEAN[65:91] += 32


def terms_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All texts' terms in one array, and each text's number of terms.

    Terms are runs of ASCII letters and digits and of any other characters
    beyond ASCII. Null texts have none.
    """
    data, offsets = utf8_buffer(texts)
    clean = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(_CLEAN[data]))
    words = pc.ascii_split_whitespace(clean)
    flat, row = words.flatten(), np.repeat(np.arange(len(texts)), words.value_lengths().to_numpy(zero_copy_only=False))
    full = pc.greater(pc.binary_length(flat), 0)
    return flat.filter(full), np.bincount(row[full.to_numpy(zero_copy_only=False)], minlength=len(texts))


def _vectors(words: pa.Array):
    """A function for ``mapInArrow`` from keys and texts to the number of terms
    and those of ``words`` (by position) with how often each occurs."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in row_blocks(batch["text"]):
                flat, n = terms_of(texts)
                found = pc.index_in(flat, value_set=words)
                row = np.repeat(np.arange(len(texts)), n)
                known = found.is_valid().to_numpy(zero_copy_only=False)
                place = row[known] * len(words) + found.drop_null().to_numpy()
                place, times = np.unique(place, return_counts=True)
                cuts = np.searchsorted(place, np.arange(len(texts) + 1) * len(words)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].slice(done, len(texts)),
                        pa.array(n, pa.int64()),
                        pa.ListArray.from_arrays(cuts, pa.array(place % max(1, len(words)), pa.int32())),
                        pa.ListArray.from_arrays(cuts, pa.array(times, pa.int32())),
                    ],
                    ["id", "n", "words", "times"],
                )
                done += len(texts)

    return convert


@dataclass
class Sparse:
    """Rows of (column, value) entries; ``starts`` has one more item than rows."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def rows(self, rows: np.ndarray) -> Sparse:
        sizes = self.starts[rows + 1] - self.starts[rows]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(starts[-1]) + np.repeat(self.starts[rows] - starts[:-1], sizes)
        return Sparse(starts, self.columns[at], self.values[at])

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Inner products of all rows, none of which is empty, with ``vector``."""
        return np.add.reduceat(vector[self.columns] * self.values, self.starts[:-1])


@dataclass
class BallTree:
    """Balls with centroid and radius. Ball ``i`` has the balls ``below[i]``, or
    is a leaf with the documents ``leaves[i]``."""

    centroids: np.ndarray
    radii: np.ndarray
    below: list[tuple[int, int] | None]
    leaves: list[tuple[np.ndarray, Sparse] | None]


def ball_tree(ids: np.ndarray, vectors: Sparse, width: int) -> BallTree:
    """Halve the documents again and again between two that are far apart."""
    centroids, radii, below, leaves = [], [], [], []

    def add(rows: np.ndarray) -> int:
        own = vectors.rows(rows)
        centroid = np.bincount(own.columns, own.values, width) / len(rows)
        squares = np.add.reduceat(own.values.astype(float) ** 2, own.starts[:-1])
        away = squares - 2 * own.times(centroid) + centroid @ centroid
        # Room for what the subtraction and the 32-bit centroid round off.
        norm = float(centroid @ centroid)
        ball = len(radii)
        centroids.append(centroid.astype(np.float32))
        radii.append(math.sqrt(max(0.0, away.max()) + 1e-9 * (squares.max() + norm)) + 1e-7 * math.sqrt(norm))
        below.append(None)
        leaves.append((ids[rows], own) if len(rows) <= LEAF_DOCS else None)
        if len(rows) > LEAF_DOCS:
            far = own.rows(np.array([np.argmax(away)]))
            axis = np.bincount(far.columns, far.values, width) - centroid
            half = np.argpartition(own.times(axis), len(rows) // 2)
            below[ball] = (add(rows[half[: len(rows) // 2]]), add(rows[half[len(rows) // 2 :]]))
        return ball

    add(np.arange(len(ids)))
    return BallTree(np.array(centroids), np.array(radii), below, leaves)


@dataclass
class Best:
    """A query's best documents so far: scores falling, ties by rising id."""

    k: int
    ids: np.ndarray
    scores: np.ndarray

    @property
    def least(self) -> int:
        """What a further document must reach."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        enough = scores >= self.least
        if enough.any():
            ids, scores = np.concatenate([self.ids, ids[enough]]), np.concatenate([self.scores, scores[enough]])
            order = np.lexsort((ids, -scores))[: self.k]
            self.ids, self.scores = ids[order], scores[order]


def search_tree(tree: BallTree, columns: np.ndarray, weights: np.ndarray, width: int, best: Best) -> int:
    """Add the tree's documents to a query's ``best``; returns the leaves read.

    Bounds are rounded up by more than their arithmetic can lose, and balls
    whose bound equals the kth score are opened, as they may hold ties.
    """
    length = math.sqrt(float(weights @ weights))
    bounds = tree.centroids[:, columns].astype(float) @ weights + length * tree.radii
    bounds = bounds * (1 + 1e-6) + 1
    query = np.zeros(width, np.int64)
    query[columns] = weights
    opened, read = [(-bounds[0], 0)], 0
    while opened and -opened[0][0] >= best.least:
        _, ball = heapq.heappop(opened)
        if tree.leaves[ball]:
            ids, vectors = tree.leaves[ball]
            best.add(ids, vectors.times(query))
            read += 1
        else:
            for part in tree.below[ball]:
                heapq.heappush(opened, (-bounds[part], part))
    return read


def document_weights(times: np.ndarray, n: np.ndarray, docs: int, terms: int) -> np.ndarray:
    """Weight of a word that occurs ``times`` times among a document's ``n``
    terms: it levels off, sooner in texts shorter than the average."""
    lengths, at = np.unique(n, return_inverse=True)
    norm = np.array([50 + 50 * int(x) * docs // max(1, terms) for x in lengths], np.int64)
    return 1_000_000_000 * times // (1000 * times + 20 * norm[at])


def rarity(df: int, docs: int) -> int:
    """Weight of a word that ``df`` of ``docs`` documents have."""
    return math.floor(1000 * math.log((2 * docs + 2) / (2 * df + 1)))


def _searcher(queries: list[tuple[int, np.ndarray, np.ndarray]], width: int, k: int, docs: int, terms: int):
    """A function for ``mapInArrow`` from document vectors to the ``k`` best
    documents of each query among those of the task."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, np.int64)
        found = [Best(k, nothing, nothing) for _ in queries]
        for ids, n, sizes, words, times in _shards(batches):
            values = document_weights(times.astype(np.int64), np.repeat(n, sizes), docs, terms)
            vectors = Sparse(np.concatenate([[0], np.cumsum(sizes)]), words, values)
            tree = ball_tree(ids, vectors, width)
            for (_, columns, weights), best in zip(queries, found, strict=True):
                if len(columns):
                    search_tree(tree, columns, weights, width, best)
        names = np.repeat(np.array([q for q, _, _ in queries], np.int64), [len(best.ids) for best in found])
        columns = [names, *(np.concatenate([nothing, *x]) for x in ([b.ids for b in found], [b.scores for b in found]))]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["query", "id", "score"])

    return search


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Ids, lengths, numbers of entries, words and times of so many documents
    that the shard's bounds hold; documents without a word of any query are left out."""
    held, docs, entries = [], 0, 0
    for batch in batches:
        for first in range(0, batch.num_rows, LEAF_DOCS):
            part = batch.slice(first, LEAF_DOCS)
            sizes = part["words"].value_lengths().to_numpy(zero_copy_only=False)
            some = sizes > 0
            held.append([
                part["id"].to_numpy()[some], part["n"].to_numpy()[some], sizes[some],
                part["words"].flatten().to_numpy(), part["times"].flatten().to_numpy(),
            ])
            docs, entries = docs + int(some.sum()), entries + int(sizes.sum())
            if docs >= SHARD_DOCS or entries >= SHARD_ENTRIES:
                yield tuple(np.concatenate(x) for x in zip(*held, strict=True))
                held, docs, entries = [], 0, 0
    if docs:
        yield tuple(np.concatenate(x) for x in zip(*held, strict=True))


def rank_documents(
    docs: DataFrame, queries: DataFrame, k: int = 50, key: str = "doc_id", query_key: str = "item_id", text: str = "text"
) -> DataFrame:
    """query_key, rank (from 1), key and score of the ``k`` documents that score
    highest for every query, ties to smaller keys; documents scoring 0 are left out.

    Keys are whole numbers. Queries and documents with a null key are left out;
    a null text has no words. Repeated rows of ``docs`` are documents of their
    own. A query key on several rows stands for the text that sorts first.
    Other columns play no part. Queries are searched in passes of about 256 KB
    of text, so what is sent to the tasks stays bounded.
    """
    spark = docs.sparkSession
    asked = queries.select(F.col(query_key).cast("long").alias("query"), F.col(text).alias("text"))
    asked = asked.where("query is not null").groupBy("query").agg(F.min("text").alias("text"))
    size = asked.agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("bytes")).first()
    passes = max(1, -(-(size["bytes"] or 0) // QUERY_BYTES))
    documents = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    found = None
    for number in range(passes):
        some = asked.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == number).toArrow()
        part = _search(documents, some, k)
        found = part if found is None else found.unionByName(part)
    path = run_folder(spark, "ranked_documents")
    found.write.parquet(path)
    order = (F.desc("score"), "id")
    among = F.row_number().over(Window.partitionBy("query", "group").orderBy(*order))
    best = spark.read.parquet(path).withColumn("place", among).where(F.col("place") <= k)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(*order))
    return best.select(
        F.col("query").alias(query_key), rank.alias("rank"), F.col("id").alias(key), "score"
    ).where(F.col("rank") <= k)


def _search(documents: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Each task's best documents for each of a bounded set of queries."""
    spark = documents.sparkSession
    flat, n = terms_of(queries["text"].combine_chunks())
    words = flat.unique()
    path = run_folder(spark, "word_vectors")
    documents.mapInArrow(_vectors(words), "id long, n long, words array<int>, times array<int>").where("n > 0").write.parquet(path)
    vectors = spark.read.parquet(path)
    total = vectors.agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    having = vectors.select(F.explode("words").alias("word")).groupBy("word").count().toArrow()
    df = np.zeros(len(words), np.int64)
    df[having["word"].to_numpy()] = having["count"].to_numpy()
    weights = np.array([rarity(int(x), total["docs"]) for x in df], np.int64)
    places = pc.index_in(flat, value_set=words).to_numpy(zero_copy_only=False)
    own = [np.unique(x).astype(np.int64) for x in np.split(places, np.cumsum(n)[:-1])] if len(n) else []
    asked = [(q, columns, weights[columns]) for q, columns in zip(queries["query"].to_pylist(), own, strict=True)]
    search = _searcher(asked, len(words), k, total["docs"], total["terms"])
    group = F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("group")
    return vectors.mapInArrow(search, "query long, id long, score long").select("*", group)
