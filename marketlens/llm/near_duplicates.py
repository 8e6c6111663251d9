"""Near-duplicate documents: an exact Jaccard join on word 5-grams.

Documents are sets of hashed 5-word shingles; equal sets are one class. Two
classes link when they share at least 80 % of their union. The global order of
the hashes is cut into fragments: overlaps are counted within each fragment
and summed per pair.

Candidates come from prefixes in the global order. If two sets link, the
``0.2 n + l`` smallest hashes of both have ``l`` in common, so classes with too
few recurring hashes in their prefix link with nothing and leave early. In
what is left, each hash first pairs its classes with one leader only, which
joins large groups of near copies by few pairs; further pairs are formed only
between classes that are still apart. So no group is expanded into all its
pairs, and no link between two components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.arrow_text import row_blocks, utf8_buffer
from marketlens.runtime import run_folder

SHINGLE = 5
FRAGMENTS = 4  # ranges of the global order
PARITY_WORDS = 8  # of 64 bits
BROADCAST_ROWS = 1_000_000  # of one number each, 16 MB

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(5).integers(1, 2**63, 256, np.uint64)
_BYTES[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2^64, and of its inverse."""
    inverse = np.uint64(pow(int(_ODD), -1, 2**64))
    return tuple(np.cumprod(np.full(1 << bits, x, np.uint64)) for x in (_ODD, inverse))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Each text's distinct shingle hashes in the global order.

    Words lie between ASCII white space, A-Z in lower case. A text of fewer
    than five words has one shingle of them all; one without words has none.
    """
    data, offsets = utf8_buffer(texts)
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = _SPACE[data]
    inner = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    start = ~space[1:-1] & space[:-2]
    end = ~space[1:-1] & space[2:]
    start[inner] = ~space[1:-1][inner]
    end[inner - 1] = ~space[1:-1][inner - 1]
    start, end = np.flatnonzero(start), np.flatnonzero(end)
    power, inverse = _powers(max(16, int(len(data)).bit_length()))
    total = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[data] * power[: len(data)])])
    words = _mixed((total[end + 1] - total[start]) * inverse[start] + (end - start).astype(np.uint64))
    first = np.searchsorted(start, offsets)
    runs = np.pad(words, (0, SHINGLE))
    joined = np.zeros(len(words), np.uint64)
    for j in range(SHINGLE):
        joined = joined * _ODD + runs[j : j + len(words)]
    joined = _mixed(joined)
    out = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= SHINGLE:
            out.append(np.unique(joined[a : b - SHINGLE + 1].view(np.int64)))
        else:
            whole = np.full(1, b - a, np.uint64)
            for word in words[a:b]:
                whole = _mixed(whole * _ODD + word)
            out.append(whole[: b - a].view(np.int64))
    return out


def _hashed(struct: str, fields):
    """An Arrow UDF from texts to ``struct``, whose values ``fields`` takes from a set.

    It counts as not deterministic, so that Spark doesn't run it again for each
    filter on its result, nor before the join that leaves few texts.
    """

    @F.arrow_udf(struct)
    def convert(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in row_blocks(batch, most_bytes=1 << 20):
                yield fields(shingle_sets(block))

    return convert.asNondeterministic()


def _prints(sets: list[np.ndarray]) -> pa.Array:
    """A fingerprint of each set."""
    return pa.array([int(_mixed(s.view(np.uint64)).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64())


def _summaries(sets: list[np.ndarray]) -> pa.Array:
    """Size, fingerprint, prefix (20 % of the set, one, and another 10 %), and
    for each of 512 bins whether it has an odd number of the hashes."""
    sizes = np.array([len(s) for s in sets], np.int64)
    prefixes = [s[: len(s) * 20 // 100 + 1 + len(s) * 10 // 100] for s in sets]
    bins = 64 * PARITY_WORDS
    odd = [np.packbits(np.bincount(s & (bins - 1), minlength=bins) & 1).view(np.int64) for s in sets]
    hashes = pa.list_(pa.int64())
    return pa.StructArray.from_arrays(
        [pa.array(sizes), _prints(sets), pa.array(prefixes, hashes), pa.array(odd, hashes)],
        ["n", "print", "prefix", "parity"],
    )


def _fragments(sets: list[np.ndarray]) -> pa.Array:
    cuts = np.linspace(-(2.0**63), 2.0**63, FRAGMENTS + 1)[1:-1]
    parts = pa.array([np.split(s, np.searchsorted(s, cuts)) for s in sets], pa.list_(pa.list_(pa.int64())))
    return pa.StructArray.from_arrays([_prints(sets), parts], ["print", "parts"])


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back: later steps and lost
    tasks start from the files."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """id and component (the smallest id reachable) for every end of a link.

    ``links`` has the columns a and b. Each round, labels move along links and
    then jump to their label's label, so long chains take few rounds.
    """
    both = _stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    labels = _stored(labels, "labels")
    while True:
        near = (
            both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("near"))
        )
        moved = labels.join(near, F.col("id") == F.col("a")).select(
            "id", F.col("component").alias("old"), F.least("component", "near").alias("via")
        )
        jump = labels.select(F.col("id").alias("via"), F.col("component").alias("jumped"))
        new = _stored(
            moved.join(jump, "via").select("id", "old", F.least("via", "jumped").alias("component")), "labels"
        )
        if not new.where("old != component").limit(1).count():
            return new.select("id", "component")
        labels = new.select("id", "component")


def _linked(pairs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose overlaps, summed over the fragments,
    reach ``percent`` of the union."""
    left = fragments.select(F.col("id").alias("a"), "fragment", F.col("hashes").alias("ha"), F.col("n").alias("na"))
    right = fragments.select(F.col("id").alias("b"), "fragment", F.col("hashes").alias("hb"), F.col("n").alias("nb"))
    counted = (
        pairs.join(left, "a").join(right, ["b", "fragment"])
        .groupBy("a", "b", "na", "nb").agg(F.sum(F.size(F.array_intersect("ha", "hb"))).alias("both"))
    )
    return counted.where(100 * F.col("both") >= percent * (F.col("na") + F.col("nb") - F.col("both"))).select("a", "b")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, n_shingles and component_id of every row of ``docs``.

    ``component_id`` is the smallest key reachable by links of at least 80 %,
    the row's own key included. Rows without words link with nothing. Keys have
    an order; rows of one key are documents of their own with that key.
    """
    percent = 80
    summary = _hashed("struct<n:bigint,print:bigint,prefix:array<bigint>,parity:array<bigint>>", _summaries)
    sets = docs.select(F.col(key).alias("key"), summary(F.col(text)).alias("s")).select("key", "s.*")
    sets = _stored(sets, "shingle_sets")
    classes = sets.where("n > 0").groupBy("print").agg(
        F.min("key").alias("key"), F.first("n").alias("n"), F.first("prefix").alias("prefix"),
        F.first("parity").alias("parity"),
    ).withColumnRenamed("print", "id")

    # Hashes that other classes' prefixes have too, and classes with enough of them.
    own = Window.partitionBy("hash")
    shared = (
        classes.select("id", "n", F.explode("prefix").alias("hash"))
        .withColumn("df", F.count("*").over(own)).where("df > 1")
    )
    enough = 1 + F.floor(F.ceil(F.col("n") * percent / 100) / 10)
    shared = _stored(shared.withColumn("held", F.count("*").over(Window.partitionBy("id"))).where(F.col("held") >= enough), "shared")
    # Of the held hashes, the rarest are enough to meet every partner.
    rare = F.row_number().over(Window.partitionBy("id").orderBy("df", "hash"))
    met = _stored(shared.withColumn("place", rare).where(F.col("place") <= F.col("held") - enough + 1), "met")

    # Each class is read from one row. Where its key has several, they may be
    # other texts, which the fingerprint tells, or repeat the text.
    keys = sets.where("n > 0").groupBy("key").agg((F.count("*") > 1).alias("repeated"))
    ids = met.select("id", "n").distinct().join(classes.select("id", "key"), "id").join(keys, "key")
    ids = _stored(ids, "candidates")
    few = F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids
    cut = _hashed("struct<print:bigint,parts:array<array<bigint>>>", _fragments)
    fragments = _stored(
        docs.select(F.col(key).alias("key"), text).join(few, "key")
        .select("id", "n", "repeated", cut(F.col(text)).alias("set")).where("set.print = id")
        .select("id", "n", "repeated", F.posexplode("set.parts").alias("fragment", "hashes")),
        "fragments",
    )
    if ids.where("repeated").limit(1).count():
        once = fragments.where("repeated").dropDuplicates(["id", "fragment"])
        fragments = _stored(fragments.where("not repeated").union(once), "fragments")

    # A partner holds 80 % of a set, so at least that much of it recurs. Each
    # class that leaves takes its hashes along, hence the second look.
    held = fragments.select("id", "n", F.explode("hashes").alias("hash"))
    for _ in range(2):
        held = (
            held.select("id", "n", "hash", F.count("*").over(own).alias("df")).where("df > 1")
            .withColumn("recurring", F.count("*").over(Window.partitionBy("id")))
            .where(100 * F.col("recurring") >= percent * F.col("n"))
        )
    recurring = held.groupBy("id", "n", "recurring").agg(F.lit(True).alias("sound")).drop("sound")
    met = _stored(met.select("id", "hash").join(recurring, "id"), "recurring")

    # One leader for each hash: the class with the largest part of it shared.
    best = F.max(F.struct((F.col("recurring") / F.col("n")).alias("part"), F.col("id").alias("id")))
    leaders = met.groupBy("hash").agg(best.alias("best")).select("hash", F.col("best.id").alias("a"))
    pairs = met.join(leaders, "hash").select("a", F.col("id").alias("b")).where("a != b").distinct()
    links = _stored(_linked(pairs, fragments, percent), "leader_links")
    groups = connected_components(links)

    # Pairs that the leaders left apart. Two sets differ in at least as many
    # hashes as bins whose parity differs, which rules most others out.
    parted = met.join(classes.select("id", "parity"), "id").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = F.min("component").over(own) != F.max("component").over(own)
    parted = _stored(parted.withColumn("mixed", mixed).where("mixed"), "parted")
    a, b = (
        parted.select("hash", *[F.col(c).alias(f"{c}_{side}") for c in ("id", "n", "recurring", "component", "parity")])
        for side in "ab"
    )
    differing = sum(
        F.bit_count(F.col("parity_a")[i].bitwiseXOR(F.col("parity_b")[i])) for i in range(PARITY_WORDS)
    )
    apart = (
        a.join(b, "hash")
        .where("id_a < id_b and component_a != component_b")
        .where((100 + percent) * F.least("recurring_a", "recurring_b") >= percent * (F.col("n_a") + F.col("n_b")))
        .where((100 + percent) * differing <= (100 - percent) * (F.col("n_a") + F.col("n_b")))
        .select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()
    )
    more = _linked(_stored(apart, "apart"), fragments, percent)
    groups = connected_components(links.union(more))

    members = _stored(groups.join(classes.select("id", "key"), "id"), "members")
    least = members.groupBy("component").agg(F.min("key").alias("least"))
    named = members.join(least, "component").select("id", "least")
    of_class = classes.select("id", "key").join(named, "id", "left").select(
        F.col("id").alias("print"), F.coalesce("least", "key").alias("component")
    )
    return sets.join(of_class, "print", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("key")).alias("component_id"),
    )
