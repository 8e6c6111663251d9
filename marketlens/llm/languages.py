"""Language identification with a string kernel.

Two texts are as similar as the sets of byte n-grams (one to four bytes,
blended) they contain: shared n-grams over the geometric mean of both set
sizes. Landmark texts span a Nystroem approximation of that kernel, and one
ridge regression per language is fitted on it. The kernel against the
landmarks is linear in a text's n-gram presence vector, so landmarks and
regressions fold into one matrix and a batch of texts is scored by a single
matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrow_text import row_blocks, utf8_buffer

UNDETERMINED = "und"
LETTER = r"\p{L}"

SLOTS = 1 << 15  # n-grams are hashed to this many features
LONGEST = 4  # n-grams of one to so many bytes
BLOCK_ROWS = 128

# Letters of ASCII and all bytes of longer characters stay; the rest is a space.
_KEPT = np.full(256, 0x20, np.uint8)
_KEPT[0x80:] = np.arange(0x80, 0x100)
_KEPT[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)


def presence(texts: pa.Array) -> np.ndarray:
    """One row per text with 1 for each hashed n-gram that the whole text has."""
    data, offsets = utf8_buffer(pc.utf8_lower(texts))
    data = _KEPT[data].astype(np.uint32)
    grams = np.zeros((len(texts), SLOTS), np.float32)
    for row, (start, end) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        key = np.zeros(end - start, np.uint32)
        for n in range(1, LONGEST + 1):
            if end - start < n:
                break
            key = (key[: end - start - n + 1] << np.uint32(8)) | data[start + n - 1 : end]
            mixed = (key + np.uint32(n)) * np.uint32(0x9E3779B1)
            grams[row, (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA77) >> np.uint32(17)] = 1
    return grams


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a column per language, over hashed n-grams."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        grams = presence(texts)
        size = np.sqrt(np.maximum(grams.sum(axis=1, keepdims=True), 1))
        return grams @ self.weights / size


def _unit_rows(packed: np.ndarray) -> np.ndarray:
    """Presence vectors of length 1 from rows of packed bits."""
    grams = np.unpackbits(packed, axis=1).astype(np.float32)
    return grams / np.sqrt(np.maximum(grams.sum(axis=1, keepdims=True), 1))


def fit_regressions(
    packed: np.ndarray, languages: list[str], landmarks: int, ridge: float
) -> LanguageModel:
    """One-versus-rest kernel ridge regressions on Nystroem features.

    ``packed`` has a row of presence bits per text. They are unpacked a block
    at a time, so only the landmarks are held as numbers.
    """
    names = tuple(sorted(set(languages)))
    if not names:
        return LanguageModel((), np.zeros((SLOTS, 0), np.float32))
    chosen = _unit_rows(packed[np.linspace(0, len(packed) - 1, min(landmarks, len(packed))).astype(int)])
    values, vectors = np.linalg.eigh((chosen @ chosen.T).astype(np.float64))
    sound = values > 1e-6 * values[-1]
    whiten = vectors[:, sound] / np.sqrt(values[sound])
    blocks = range(0, len(packed), BLOCK_ROWS)
    features = np.concatenate([_unit_rows(packed[i : i + BLOCK_ROWS]) @ chosen.T for i in blocks]) @ whiten
    targets = np.array(languages)[:, None] == np.array(names)[None, :]
    solved = np.linalg.solve(
        features.T @ features + ridge * np.eye(features.shape[1]), features.T @ targets
    )
    return LanguageModel(names, (chosen.T @ (whiten @ solved)).astype(np.float32))


def train_language_model(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    key: str = "doc_id",
    rows_per_language: int = 500,
    landmarks: int = 256,
    ridge: float = 1.0,
) -> LanguageModel:
    """Fit a model on about ``rows_per_language`` whole texts of each language.

    The rows are chosen by a hash of ``key``, so the same table gives the same
    model however it is partitioned. The driver receives their n-gram sets (4
    KB a text), never the texts. Rows without text, without a letter or
    without a language are not used; a table without any gives a model that
    calls every text undetermined.
    """
    usable = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = usable.groupBy(lang).count().collect()
    if not counts:
        return fit_regressions(np.zeros((0, SLOTS // 8), np.uint8), [], landmarks, ridge)
    share = F.create_map(
        *[F.lit(x) for r in counts for x in (r[lang], min(1.0, rows_per_language / r["count"]))]
    )
    drawn = (F.xxhash64(F.col(key).cast("string")) / F.lit(2.0**64) + 0.5) < share[F.col(lang)]

    @F.arrow_udf("binary")
    def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for block in row_blocks(batch, most_rows=BLOCK_ROWS):
                rows += [r.tobytes() for r in np.packbits(presence(block).astype(bool), axis=1)]
            yield pa.array(rows, pa.binary())

    rows = (
        usable.where(drawn & F.col(text).rlike(LETTER))
        .select(F.col(lang).alias("lang"), packed(F.col(text)).alias("grams"))
        .collect()
    )
    rows.sort()
    # Landmarks are taken at even steps: a shuffle with a fixed seed mixes languages evenly.
    order = np.random.default_rng(0).permutation(len(rows))
    packed_rows = np.array([np.frombuffer(rows[i]["grams"], np.uint8) for i in order], np.uint8)
    return fit_regressions(packed_rows.reshape(len(rows), SLOTS // 8), [rows[i]["lang"] for i in order], landmarks, ridge)


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """``struct(lang_pred, score)``: the language that scores highest, and its
    score cut to 0..1; ``und`` and 0 for null texts and texts without a letter."""

    @F.arrow_udf("struct<lang_pred string, score double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            names, scores = [], []
            lettered = pc.fill_null(pc.match_substring_regex(batch, LETTER), False)
            for block in row_blocks(batch, most_rows=BLOCK_ROWS):
                found = model.score(block) if model.languages else np.zeros((len(block), 1))
                best = found.argmax(axis=1)
                names += [model.languages[i] if model.languages else UNDETERMINED for i in best]
                scores.append(found.max(axis=1))
            score = np.clip(np.concatenate([*scores, np.zeros(0)]), 0, 1).astype(np.float64)
            yield pa.StructArray.from_arrays(
                [
                    pc.if_else(lettered, pa.array(names, pa.string()), UNDETERMINED),
                    pc.if_else(lettered, pa.array(score), 0.0),
                ],
                ["lang_pred", "score"],
            )

    return predict(text)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (replaced where they exist)."""
    found = "__language"
    return (
        docs.withColumn(found, predicted_language(F.col(text), model))
        .withColumns({"lang_pred": F.col(f"{found}.lang_pred"), "score": F.col(f"{found}.score")})
        .drop(found)
    )
