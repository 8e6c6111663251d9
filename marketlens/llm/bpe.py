"""Byte-level BPE encoding and decoding of whole texts.

A vocabulary file in the JSON format of the ``tokenizers`` library gives the
merges. A text is split into words (letters, digits, symbols or white space,
with at most one leading space); each word is merged on its own: its part
boundaries and the ranks of adjacent parts lie in two short arrays, which are
scanned for the lowest rank until no pair can merge. Words repeat, so each
Python worker remembers the ids of the words it has met.

Ids travel as ``binary`` columns of little-endian unsigned 32-bit integers,
the layout that training readers map into memory.
"""

from __future__ import annotations

import bisect
import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrow_text import row_blocks



LETTER, NUMBER, SPACE = 1, 2, 3
CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")  # after an apostrophe


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of every Unicode character: letter, number, space or other."""
    every = np.arange(0x110000, dtype="<u4")
    every[0xD800:0xE000] = 0
    text, kinds = every.tobytes().decode("utf-32-le"), np.zeros(0x110000, np.uint8)
    for kind, category in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(category, text):
            kinds[run.start() : run.end()] = kind
    return kinds


def split_words(text: str) -> list[str]:
    """The words that merge on their own: runs of letters, of numbers or of
    other characters, each with one plain space before it if there is one;
    contractions such as 's; and the white space that is left."""
    chars = np.frombuffer(text.encode("utf-32-le"), "<u4")
    if not len(chars):
        return []
    kind = _kinds()[chars]
    start = np.empty(len(chars) + 1, bool)
    start[0] = start[-1] = True
    np.not_equal(kind[1:], kind[:-1], out=start[1:-1])
    # The last space of a run stands apart from it, and a plain one joins the next word.
    words = np.flatnonzero(start[1:-1] & (kind[:-1] == SPACE)) + 1
    start[words - 1] = True
    start[words[chars[words - 1] == 0x20]] = False
    for at in np.flatnonzero((chars[:-1] == 0x27) & start[:-2] & (kind[1:] == LETTER)):
        if (kind[at] == 0) and (n := next((len(c) for c in CONTRACTIONS if text.startswith(c, at + 1)), 0)):
            start[at + 1], start[at + 1 + n] = False, True
    ends = np.flatnonzero(start).tolist()
    return [text[a:b] for a, b in zip(ends, ends[1:])]


SHORT = 64  # words of more bytes are merged with a heap
REMEMBERED = 250_000  # words whose ids a worker keeps, about 40 MB
NO_MERGE = 1 << 30


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the 50k byte-level vocabulary in the folder TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary
    file: printable Latin-1 bytes for themselves, the others from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(other)}


class Vocabulary:
    """The merges of one vocabulary, and the packed ids of words met so far."""

    def __init__(self, content: str):
        spec = json.loads(content)
        letters, ids = _byte_letters(), spec["model"]["vocab"]
        specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = [b""] * (max([*ids.values(), *specials.values()]) + 1)
        for token, i in ids.items():
            self.bytes_of[i] = bytes(letters[c] for c in token)
        for token, i in specials.items():
            self.bytes_of[i] = token.encode()
        self.single = np.array([ids[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])])
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self.ranks_of = np.argsort(pairs)
        self.pairs = pairs[self.ranks_of]
        self.specials = {t: np.uint32(i).tobytes() for t, i in specials.items()}
        named = "|".join(map(re.escape, sorted(specials, key=len, reverse=True)))
        self.special = re.compile(f"({named})") if specials else None
        self.known: dict[str, bytes] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of adjacent parts, NO_MERGE where they don't merge; a part of
        -1 is none."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (right >= 0), self.ranks_of[at], NO_MERGE)

    def learn(self, words: list[str]) -> None:
        """Find and remember the ids of ``words``, each of at most SHORT bytes.

        Words of like length are merged side by side. A row holds a word's
        parts and the ranks of adjacent ones; each step finds every row's
        lowest rank, deletes that boundary and refreshes the two ranks beside it.
        """
        raw = [w.encode() for w in words]
        size = np.array([len(r) for r in raw])
        for low, high in ((0, 8), (8, 16), (16, 32), (32, SHORT)):
            own = np.flatnonzero((size > low) & (size <= high))
            if not len(own):
                continue
            text = np.frombuffer(b"".join(raw[i].ljust(high, b"\0") for i in own), np.uint8)
            inside = np.arange(high) < size[own, None]
            parts = np.where(inside, self.single[text.reshape(len(own), high)], -1)
            parts = np.pad(parts, ((0, 0), (0, 1)), constant_values=-1)
            ranks = self.rank(parts[:, :-1], parts[:, 1:])
            done, left = np.empty_like(parts), np.arange(len(own))
            while len(left):
                row, at = np.arange(len(left)), ranks.argmin(axis=1)
                lowest = ranks[row, at]
                merging = lowest < NO_MERGE
                if not merging.all():
                    done[left[~merging]] = parts[~merging]
                    left, parts, ranks, at, lowest = (
                        x[merging] for x in (left, parts, ranks, at, lowest)
                    )
                    row = row[: len(left)]
                after = np.arange(high) > at[:, None]
                parts[:, :-1] = np.where(after, parts[:, 1:], parts[:, :-1])
                ranks[:, :-1] = np.where(after[:, :-1] | (np.arange(high - 1) == at[:, None]), ranks[:, 1:], ranks[:, :-1])
                parts[row, at] = self.merged[lowest]
                ranks[row, at] = self.rank(parts[row, at], parts[row, at + 1])
                first = at > 0
                row, at = row[first], at[first] - 1
                ranks[row, at] = self.rank(parts[row, at], parts[row, at + 1])
            packed = done.astype("<u4")
            for i, ids, n in zip(own, packed, (done >= 0).sum(axis=1), strict=True):
                self.known[words[i]] = ids[:n].tobytes()

    def merge_long(self, word: str) -> bytes:
        """The same merges in the same order with a heap, for words too long to
        scan again and again."""
        parts = self.single[np.frombuffer(word.encode(), np.uint8)]
        ranks = self.rank(parts[:-1], parts[1:])
        heap = [(int(ranks[i]), int(i)) for i in np.flatnonzero(ranks < NO_MERGE)]
        parts, end = parts.tolist(), len(parts)
        waiting = dict((i, r) for r, i in heap)  # the current rank at each boundary
        after, before = [*range(1, end + 1)], [*range(-1, end - 1)]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            if waiting.get(i) != rank:
                continue  # a part beside this boundary has merged since
            j = after[i]
            parts[i], parts[j] = int(self.merged[rank]), -1
            waiting.pop(i), waiting.pop(j, None)
            after[i] = after[j]
            if after[i] < end:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a < 0 or b >= end:
                    continue
                waiting.pop(a, None)
                key = parts[a] << 32 | parts[b]
                at = bisect.bisect_left(self.pairs, key)
                if at < len(self.pairs) and self.pairs[at] == key:
                    waiting[a] = int(self.ranks_of[at])
                    heapq.heappush(heap, (waiting[a], a))
        return np.array([p for p in parts if p >= 0], "<u4").tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids of whole texts; special tokens' strings become their ids."""
        split = []  # per text: words, with special tokens' strings between lists
        for text in texts:
            pieces = self.special.split(text or "") if self.special else [text or ""]
            split.append([p if i % 2 else split_words(p) for i, p in enumerate(pieces)])
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = {w for text in split for words in text[::2] for w in words} - self.known.keys()
        long = {w: self.merge_long(w) for w in new if len(w) > SHORT or len(w.encode()) > SHORT}
        self.learn([w for w in new if w not in long])
        self.known |= long
        ids = self.known.__getitem__
        packed = [
            b"".join(
                self.specials[words] if i % 2 else b"".join(map(ids, words))
                for i, words in enumerate(text)
            )
            for text in split
        ]
        for word in long:
            del self.known[word]
        return packed

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become U+FFFD, and
        ids that the vocabulary lacks are left out."""
        known = np.frombuffer(ids, "<u4")
        known = known[known < len(self.bytes_of)].tolist()
        return b"".join(map(self.bytes_of.__getitem__, known)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def loaded(content: str) -> Vocabulary:
    return Vocabulary(content)


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's content. It is read once where the job starts and
    travels with the tasks (a fixed 1.5 MB), so workers need no such file."""
    with open(vocabulary_path(path), encoding="utf-8") as f:
        return f.read()


def encoded(df: DataFrame, text: Column, vocabulary: str) -> Column:
    """Packed token ids of ``text``; null texts encode as empty ones."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = loaded(shared.value)
        for batch in batches:
            for block in row_blocks(batch, most_bytes=1 << 20):
                yield pa.array(words.encode(block.to_pylist()), pa.binary())

    return encode(text)


def encoded_and_checked(df: DataFrame, text: Column, vocabulary: str) -> Column:
    """``struct(ids, same)``: packed token ids of ``text``, and whether they
    decode to the same text. One worker does both with one vocabulary."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("struct<ids:binary,same:boolean>")
    def check(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = loaded(shared.value)
        for batch in batches:
            for block in row_blocks(batch, most_bytes=1 << 20):
                texts = block.to_pylist()
                ids = words.encode(texts)
                same = [words.decode(i) == (t or "") for i, t in zip(ids, texts, strict=True)]
                yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(same, pa.bool_())], ["ids", "same"])

    return check.asNondeterministic()(text)


def decoded(df: DataFrame, ids: Column, vocabulary: str) -> Column:
    """The texts of packed token ids; null ids give an empty text."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = loaded(shared.value)
        for batch in batches:
            for first in range(0, len(batch), 256):
                ids = batch.slice(first, 256).to_pylist()
                yield pa.array([words.decode(i or b"") for i in ids], pa.string())

    return decode(ids)


def token_count(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")


def encode_documents(
    docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids"
) -> DataFrame:
    """``docs`` with the packed ids of every whole text in column ``ids``
    (replaced where it exists) and their number in ``n_tokens``."""
    return docs.withColumn(ids, encoded(docs, F.col(text), vocabulary)).withColumn(
        "n_tokens", token_count(F.col(ids))
    )


def decode_documents(
    docs: DataFrame, vocabulary: str, ids: str = "token_ids", text: str = "text"
) -> DataFrame:
    """``docs`` with the text that column ``ids`` stands for in ``text``."""
    return docs.withColumn(text, decoded(docs, F.col(ids), vocabulary))
