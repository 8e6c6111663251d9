"""Arrow text columns as numpy byte buffers, for vectorised text work."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of UTF-8 bytes, and each text's offsets in it.

    Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``; nulls are empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_blocks(texts: pa.Array, most_bytes: int = 4 << 20, most_rows: int = 1 << 20) -> Iterator[pa.Array]:
    """Slices of ``texts`` in order, each of about ``most_bytes`` (or one row)
    and at most ``most_rows``, so that working memory doesn't follow the batch."""
    _, offsets = utf8_buffer(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + most_bytes, side="right")) - 1
        last = min(max(last, first + 1), first + most_rows, len(texts))
        yield texts.slice(first, last - first)
        first = last
