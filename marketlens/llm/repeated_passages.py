"""Removal of byte passages that earlier documents already have.

Every 50-byte string is compared with all others through the order of a
collection's strings, built column by column: each round inserts one symbol
of every string, re-sorts the strings stably by it and updates the common
length of neighbours (a positional Burrows-Wheeler transform). Neighbours that
agree on 50 symbols are equal passages.

One collection of all texts would need as many rounds as the longest text has
bytes. So texts are cut where a passage's smallest 12-byte gram changes. The cut
depends on the passage alone: equal passages land in the same partition and,
aligned on that gram, in the same column. 88 rounds are then enough, and each
partition works through its strings in one sequential pass. Strings whose
gram occurs in one document only need no comparison.

Strings overlap, so together they hold 3.6 times the texts' bytes. They cross
the network in compressed blocks, one per partition and some megabytes of text,
and are sorted where they arrive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSAGE = 50
GRAM = 12
LEADS = PASSAGE - GRAM + 1  # places of the gram in a passage
COLUMNS = LEADS - 1 + PASSAGE  # grams start in column LEADS - 1
PIECE = 1 << 20  # bytes of a text cut at a time
ROWS_AT_ONCE = 50_000
PARTITION_BYTES = 64 << 20  # of strings
BLOCK_BYTES = 4 << 20  # of text whose strings are packed together
CARRIED = -1  # start of a string whose runs were reported in an earlier turn

_PIECES = "gram long, doc long, start long, lead int, piece binary"
_ZSTD = pa.Codec("zstd", compression_level=5)


def mixed(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """A hash of grams, given as their first eight and last four bytes."""
    both = low * np.uint64(0x9E3779B97F4A7C15) + high * np.uint64(0xC2B2AE3D27D4EB4F)
    return (both ^ both >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9)


def cut_pieces(text: bytes, offset: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Gram, first passage, number of passages and place of the gram in the
    first passage, for each run of passages with the same smallest gram."""
    data = np.frombuffer(text, np.uint8).astype(np.uint64)
    two = data[:-1] | data[1:] << np.uint64(8)
    four = two[:-2] | two[2:] << np.uint64(16)
    eight = four[:-4] | four[4:] << np.uint64(32)
    gram = mixed(eight[:-4], four[8:])
    least = gram & ~np.uint64(0xFFFFFF) | np.arange(len(gram), dtype=np.uint64)
    width = 1
    while width < LEADS:
        step = min(width, LEADS - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = (least & np.uint64(0xFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return gram[at[first]].view(np.int64), first + offset, np.diff(first, append=len(at)), at[first] - first


def compressed(data: bytes) -> bytes:
    return _ZSTD.compress(data, asbytes=True)


def expanded(data: bytes, size: int) -> bytes:
    return _ZSTD.decompress(data, size, asbytes=True)


def pack(texts: list[tuple[int, int, bytes]], parts: int) -> pa.RecordBatch:
    """The pieces of (document, offset, text) rows as one compressed block for
    each of ``parts`` partitions that has some. A block holds all documents,
    then all starts, leads, sizes and strings; grams are left out."""
    cuts, base = [], 0
    for doc, offset, text in texts:
        gram, start, count, lead = cut_pieces(text, offset)
        size = count + PASSAGE - 1
        place = start - offset + base
        cuts.append((gram, place, np.full(len(gram), doc), start, lead.astype(np.uint8), size.astype(np.uint8)))
        base += len(text)
    whole = b"".join(text for _, _, text in texts)
    gram, place, *columns = (np.concatenate(c) for c in zip(*cuts, strict=True))
    # The smallest grams have small leading bits; the last 32 are even.
    part = (gram & 0xFFFFFFFF) % parts
    order = np.argsort(part, kind="stable")
    filled, first = np.unique(part[order], return_index=True)
    sizes, blocks = [], []
    for rows in np.split(order, first[1:]):
        own = [c[rows] for c in columns]
        ends = place[rows] + own[-1]
        strings = [whole[a:b] for a, b in zip(place[rows].tolist(), ends.tolist(), strict=True)]
        block = b"".join([*[c.tobytes() for c in own], *strings])
        sizes.append(len(block))
        blocks.append(compressed(block))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(filled.astype(np.int32)),
            pa.array(np.diff(first, append=len(order))),
            pa.array(sizes, pa.int64()),
            pa.array(blocks, pa.binary()),
        ],
        ["part", "n", "size", "block"],
    )


def unpack(block: bytes, n: int, size: int) -> pa.RecordBatch:
    """The ``n`` pieces of a block of ``size`` bytes, with their grams."""
    data = np.frombuffer(expanded(block, size), np.uint8)
    doc, start = data[: 16 * n].view(np.int64).reshape(2, n)
    lead, sizes = data[16 * n : 18 * n].reshape(2, n)
    text = data[18 * n :]
    offsets = np.append(0, np.cumsum(sizes, dtype=np.int64)).astype(np.int32)
    gram = np.zeros((n, 16), np.uint8)
    gram[:, :GRAM] = text[(offsets[:-1] + lead)[:, None] + np.arange(GRAM)]
    low, high = gram.view(np.uint64).T
    pieces = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(text)])
    return pa.RecordBatch.from_arrays(
        [pa.array(mixed(low, high).view(np.int64)), pa.array(doc), pa.array(start), pa.array(lead.astype(np.int32)), pieces],
        ["gram", "doc", "start", "lead", "piece"],
    )


def seen_before(strings: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each string and column, whether the passage that ends there is also
    in a string of a smaller document. ``strings`` has a row of symbols per
    string, 256 where it has none."""
    n = len(strings)
    order, common = np.arange(n), np.zeros(n, np.int32)
    seen = np.zeros(strings.shape, bool)
    for column in range(strings.shape[1]):
        symbol = strings[order, column]
        moved = np.argsort(symbol, kind="stable")
        ranked = symbol[moved]
        same = np.zeros(n, bool)
        same[1:] = (ranked[1:] == ranked[:-1]) & (ranked[1:] != 256)
        after = np.flatnonzero(same)
        fresh = np.zeros(n, np.int32)
        if len(after):
            # Common length with the new neighbour: the least on the way to it, and this symbol.
            ranges = np.column_stack([moved[after - 1] + 1, moved[after] + 1]).ravel()
            fresh[after] = np.minimum.reduceat(np.append(common, 0), ranges)[::2] + 1
        order, common = order[moved], fresh
        if column >= PASSAGE - 1 and (common >= PASSAGE).any():
            starts = np.flatnonzero(common < PASSAGE)
            earliest = np.minimum.reduceat(docs[order], starts)
            seen[order, column] = docs[order] > np.repeat(earliest, np.diff(starts, append=n))
    return seen


def in_several_documents(rows: pa.Table) -> pa.Table:
    """The pieces, sorted by gram, whose gram occurs in more than one document."""
    gram, docs = rows["gram"].to_numpy(), rows["doc"].to_numpy()
    starts = np.flatnonzero(np.append(True, gram[1:] != gram[:-1]))
    several = np.minimum.reduceat(docs, starts) < np.maximum.reduceat(docs, starts)
    return rows.filter(pa.array(np.repeat(several, np.diff(starts, append=len(gram)))))


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated bytes (doc, start, end) in pieces sorted by gram and document.

    Pieces of one gram that don't fit together are taken in turns: the
    different strings so far stay for the next turn, whose documents are larger.
    """
    waiting: list[pa.Table] = []

    def compared(rows: pa.Table) -> pa.RecordBatch:
        rows = in_several_documents(rows)
        docs, start, lead = (rows[c].to_numpy() for c in ("doc", "start", "lead"))
        pieces = rows["piece"].combine_chunks().cast(pa.large_binary())
        offsets = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset : pieces.offset + len(pieces) + 1]
        size = np.diff(offsets)
        strings = np.full((len(docs), COLUMNS), 256, np.uint16)
        column = np.arange(size.sum()) - np.repeat(offsets[:-1] - offsets[0], size)
        column += np.repeat(LEADS - 1 - lead, size)
        data = np.frombuffer(pieces.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        strings[np.repeat(np.arange(len(docs)), size), column] = data
        seen = np.pad(seen_before(strings, docs), ((0, 0), (1, 1)))
        row, first = np.nonzero(seen[:, 1:] & ~seen[:, :-1])
        _, last = np.nonzero(seen[:, :-1] & ~seen[:, 1:])
        new = start[row] != CARRIED
        row, first, last = row[new], first[new], last[new]
        base = start[row] - (LEADS - 1 - lead[row])
        return pa.RecordBatch.from_arrays(
            [pa.array(docs[row]), pa.array(base + first - PASSAGE + 1), pa.array(base + last)], ["doc", "start", "end"]
        )

    for batch in batches:
        waiting.append(pa.Table.from_batches([batch]))
        if sum(t.num_rows for t in waiting) < ROWS_AT_ONCE:
            continue
        rows = pa.concat_tables(waiting)
        gram = rows["gram"].to_numpy()
        cut = int(np.searchsorted(gram, gram[-1])) if gram[0] != gram[-1] else 0
        if cut:
            yield compared(rows.slice(0, cut))
            waiting = [rows.slice(cut)]
        else:
            yield compared(rows)
            kept = rows.group_by(["gram", "lead", "piece"], use_threads=False).aggregate([("doc", "min")])
            kept = kept.rename_columns(["gram", "lead", "piece", "doc"])
            kept = kept.append_column("start", pa.array(np.full(len(kept), CARRIED)))
            waiting = [kept.select(rows.column_names).cast(rows.schema)]
    if waiting:
        yield compared(pa.concat_tables(waiting))


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, n_bytes, n_removed, n_spans and ``kept`` (binary) of every document.

    A byte is removed if a 50-byte string that covers it also starts in a
    document with a smaller key; strings are judged on the input, never across
    documents. Null texts are empty. What is kept need not be valid UTF-8.
    ``n_spans`` counts maximal removed runs. Keys are whole numbers; rows that
    share one are judged as one document's parts.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for doc, body in zip(batch["doc"].to_pylist(), batch["text"], strict=True):
                raw = (body.as_py() or "").encode()
                for at in range(0, max(len(raw) - PASSAGE + 1, 0), PIECE):
                    waiting.append((doc, at, raw[at : at + PIECE + PASSAGE - 1]))
                    size += len(waiting[-1][2])
                    if size >= BLOCK_BYTES:
                        yield pack(waiting, parts)
                        waiting, size = [], 0
        if waiting:
            yield pack(waiting, parts)

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, size, block in zip(batch["n"].to_pylist(), batch["size"].to_pylist(), batch["block"], strict=True):
                yield unpack(block.as_py(), n, size)

    source = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    volume = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(4 * volume / PARTITION_BYTES), docs.sparkSession.sparkContext.defaultParallelism)
    runs = (
        source.mapInArrow(packed, "part int, n long, size long, block binary")
        .repartitionById(parts, F.col("part"))
        .mapInArrow(unpacked, _PIECES).sortWithinPartitions("gram", "doc")
        .mapInArrow(_repeats, "doc long, start long, end long")
        .groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("runs"))
    )

    @F.arrow_udf("binary")
    def squeezed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([compressed((t.as_py() or "").encode()) for t in texts], pa.binary())

    @F.arrow_udf("struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, sizes, spans in batches:
            out = []
            for body, size, own in zip(texts, sizes.to_pylist(), spans, strict=True):
                raw, kept, end, n = expanded(body.as_py(), size) if size else b"", [], 0, 0
                last = -1
                for a, b in sorted((r["start"], r["end"]) for r in own.as_py() or []):
                    n += a > last
                    if a > end:
                        kept.append(raw[end:a])
                    end = last = max(end, b)
                kept.append(raw[end:])
                left = b"".join(kept)
                out.append({"n_bytes": len(raw), "n_removed": len(raw) - len(left), "n_spans": n, "kept": left})
            yield pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    # Texts are joined to their runs in compressed form, which moves fewer bytes.
    texts = source.select("doc", F.octet_length("text").alias("size"), squeezed(F.col("text")).alias("text"))
    found = texts.join(runs, "doc", "left").withColumn("cut", cut(F.col("text"), F.col("size"), F.col("runs")))
    return found.select(F.col("doc").alias(key), "cut.*")
