"""Token counts of a document's sections from one encoding of the whole.

Encoding sections apart gives other tokens than the model sees. Here each
document is encoded once, its tokens' places in the text are joined to the
sections' intervals, and a token that crosses a boundary goes to one section
by an explicit rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrow_text import row_blocks
from marketlens.llm.bpe import loaded

RULES = ("most", "first", "last")
_SECTIONS = "array<struct<section:string,start:int,end:int>>"


def title_and_body(text: Column) -> Column:
    """The first line as ``title`` and the lines after it as ``body``."""
    whole = F.coalesce(text, F.lit(""))
    size = F.length(whole)
    line = F.locate("\n", whole)
    title = F.when(line > 0, line).otherwise(size).cast("int")
    return F.array(
        F.struct(F.lit("title").alias("section"), F.lit(0).alias("start"), title.alias("end")),
        F.struct(F.lit("body").alias("section"), title.alias("start"), size.cast("int").alias("end")),
    ).cast(_SECTIONS)


def attribute(ends: np.ndarray, edges: np.ndarray, rule: str) -> np.ndarray:
    """Tokens in each of the intervals ``edges`` (rows of start and end, in
    bytes, which may touch but not overlap), for tokens ending at ``ends``.

    A token that lies in several goes to the one that holds most of its bytes
    (the earlier of two equals), or its first or last byte. One with no byte
    in any interval, or whose deciding byte is in none, is counted nowhere.
    """
    starts = np.concatenate([[0], ends[:-1]])
    order = np.argsort(edges[:, 0], kind="stable")
    order = order[edges[order, 1] > edges[order, 0]]
    low, high = edges[order].T
    counts = np.zeros(len(edges), np.int64)
    if not len(order) or not len(ends):
        return counts
    if rule == "most":
        inner = np.searchsorted(high, starts, side="right")
        last = np.searchsorted(low, ends, side="left") - 1
        for token in np.flatnonzero(inner < last):
            held = [min(high[i], ends[token]) - max(low[i], starts[token]) for i in range(inner[token], last[token] + 1)]
            inner[token] = last[token] = inner[token] + int(np.argmax(held))
        hit = inner[(inner == last)]
    else:
        byte = starts if rule == "first" else ends - 1
        at = np.searchsorted(low, byte, side="right") - 1
        hit = at[(at >= 0) & (byte < high[at])]
    np.add.at(counts, order[hit], 1)
    return counts


def count_section_tokens(
    docs: DataFrame,
    vocabulary: str,
    sections: Column | None = None,
    text: str = "text",
    rule: str = "most",
) -> DataFrame:
    """One row per section of each document: the columns of ``docs`` without
    the text, then section, start, end (code points, end exclusive) and n_tokens.

    ``sections`` is an array of struct(section, start, end) that don't
    overlap; by default title and body. Null texts have sections of no length
    and no tokens; documents whose array is null or empty have no rows.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    sections = title_and_body(F.col(text)) if sections is None else sections

    @F.arrow_udf("array<bigint>")
    def counted(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        words = loaded(shared.value)
        sizes = np.array([len(b) for b in words.bytes_of])
        for texts, spans in batches:
            first = 0
            for block in row_blocks(texts, most_bytes=1 << 20):
                out = []
                rows = block.to_pylist()
                for body, ids, own in zip(rows, words.encode(rows), spans.slice(first, len(block)).to_pylist(), strict=True):
                    chars = np.frombuffer((body or "").encode(), np.uint8)
                    place = np.append(np.flatnonzero((chars & 0xC0) != 0x80), len(chars))
                    edges = np.array([(s["start"], s["end"]) for s in own or []], np.int64).reshape(-1, 2)
                    edges = place[np.clip(edges, 0, len(place) - 1)]
                    ends = np.cumsum(sizes[np.frombuffer(ids, "<u4")])
                    out.append(attribute(ends, edges, rule))
                first += len(block)
                yield pa.array(out, pa.list_(pa.int64()))

    cols = [c for c in docs.columns if c not in (text, "section", "start", "end", "n_tokens")]
    found = docs.withColumn("__sections", sections.cast(_SECTIONS)).withColumn(
        "__counts", counted(F.col(text), F.col("__sections"))
    )
    return found.select(*cols, F.explode(F.arrays_zip("__sections", "__counts")).alias("__s")).select(
        *cols, "__s.__sections.*", F.col("__s.__counts").alias("n_tokens")
    )
