"""Secrets in texts: known patterns, and tokens that look too random for words.

Passwords and tokens that are assigned, access keys and long hexadecimal runs are
found by pattern. Other long tokens go through a battery of randomness tests for
the encoding that their characters suggest:

* chi-squared: are the characters more even than those of words?
* runs: do letters, capitals and digits change more often than in names?
* serial correlation: does one character tell the next, as in ``abcdef...``?

The first two give the chance that ordinary text looks so random. A corpus has
many long words, so that chance alone would let some pass: a false-discovery rate
is held instead, for each length apart, as short tokens tell less than long ones.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("assign", "access", "hex")
RANDOM = "random"
LEAST_TOKEN = 20

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST_TOKEN},}}")

_DIGITS, _SMALL, _LARGE = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Encodings from the fewest characters to the most, and how often two characters
# of ordinary text that fits the encoding are equal.
ENCODINGS = {
    "hex": (_DIGITS + "abcdef", 0.16),
    "capital hex": (_DIGITS + "ABCDEF", 0.16),
    "base32": (_LARGE + "234567", 0.07),
    "base36": (_DIGITS + _SMALL, 0.07),
    "capital base36": (_DIGITS + _LARGE, 0.07),
    "base62": (_DIGITS + _LARGE + _SMALL, 0.06),
    "base64": (_DIGITS + _LARGE + _SMALL + "+/-_", 0.06),
}
TRIPLES = 0.002  # of text: what equal triples add to the variance of equal pairs
CHANGES = 0.2  # of neighbouring characters of names differ in being capital, small or digit
SERIAL_LIMIT = 3.3  # standard errors
LEAST_SCORE = 4.0  # however few tokens there are, one in 10,000 words may look so random

_KIND = np.zeros(128, np.int8)
for _i, _chars in enumerate((_DIGITS, _SMALL, _LARGE)):
    _KIND[[ord(c) for c in _chars]] = _i + 1


def encoding_of(token: str) -> str | None:
    """The smallest encoding that has all characters of ``token``, padding aside;
    none for digits alone, which are numbers, and for letters of one case."""
    used = set(token)
    if used <= set(_DIGITS) or used <= set(_SMALL) or used <= set(_LARGE):
        return None
    return next((name for name, (chars, _) in ENCODINGS.items() if used <= set(chars)), None)


def _below(z: float) -> float:
    return max(0.5 * math.erfc(-z / math.sqrt(2)), 1e-300)


def chance_of_text(token: str) -> float:
    """The chance that ordinary text looks as random as ``token``; 1 if its
    characters fit no encoding or follow from each other."""
    token = token.rstrip("=")
    encoding, n = encoding_of(token), len(token)
    if encoding is None or n < 3:
        return 1.0
    chars, equal = ENCODINGS[encoding]
    codes = np.frombuffer(token.encode("ascii"), np.uint8)
    place = np.zeros(128, np.int64)
    place[[ord(c) for c in chars]] = np.arange(len(chars))
    values = place[codes]

    # Chi-squared against even characters, compared with what text gives.
    size = len(chars)
    counts = np.bincount(values, minlength=size).astype(float)
    chi = size / n * float(counts @ counts) - n
    pairs = n * (n - 1) / 2
    expected = size * (1 + (n - 1) * equal) - n
    spread = 2 * size / n * math.sqrt(pairs * equal * (1 - equal) + n * (n - 1) * (n - 2) * TRIPLES)
    even = _below((chi - expected) / spread)

    # Runs of one kind of character.
    kinds = _KIND[codes]
    kinds = kinds[kinds > 0]
    changes = np.count_nonzero(kinds[1:] != kinds[:-1])
    steps = max(1, len(kinds) - 1)
    runs = _below((CHANGES * steps - changes + 0.5) / math.sqrt(steps * CHANGES * (1 - CHANGES)))

    # Serial correlation.
    ahead, after = values[:-1] - values[:-1].mean(), values[1:] - values[1:].mean()
    norm = math.sqrt(float(ahead @ ahead) * float(after @ after))
    if norm == 0 or abs(float(ahead @ after)) / norm * math.sqrt(n - 1) > SERIAL_LIMIT:
        return 1.0

    # Fisher's combination of the two chances.
    product = max(even * runs, 1e-300)
    return min(1.0, product * (1 - math.log(product)))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, number of the kind in ``BASE_KINDS`` and end of each secret found by pattern."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


_SPAN = pa.struct([
    ("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("size", pa.int32()), ("print", pa.int64()), ("score", pa.float64()),
])


def _scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Spans by pattern, and every other long token: ``size`` is the number of
    binary digits of its length, ``print`` tells it from others, and ``score`` is
    the negative decimal logarithm of the chance that it is text."""
    for batch in batches:
        rows = []
        for value in batch:
            text = value.as_py() or ""
            base = base_spans(text)
            spans = [(a, kind, b, None, None, None) for a, kind, b in base]
            starts, ends = [a for a, _, _ in base], list(accumulate((b for _, _, b in base), max))
            for m in _TOKEN.finditer(text):
                after = bisect_right(ends, m.start())  # the first span that may reach the token
                if after == len(base) or starts[after] >= m.end():
                    own = hashlib.blake2b(m[0].encode(), digest_size=8).digest()
                    score = -math.log10(chance_of_text(m[0]))
                    spans.append((m.start(), len(BASE_KINDS), m.end(), len(m[0]).bit_length(), int.from_bytes(own, "big", signed=True), score))
            rows.append([
                {"start": a, "end": b, "kind": (*BASE_KINDS, RANDOM)[kind], "size": size, "print": own, "score": score}
                for a, kind, b, size, own, score in sorted(spans, key=lambda s: s[:3])
            ])
        yield pa.array(rows, pa.list_(_SPAN))


def random_limits(scanned: DataFrame, spans: str, rate: float) -> dict[int, float]:
    """The least score of a random token for each size, such that at most the
    share ``rate`` of those reaching it is expected to be text.

    A token that repeats counts once. Scores are counted in tenths, so a size has
    a bounded number of rows.
    """
    tokens = scanned.select(F.explode(F.filter(spans, lambda s: s["kind"] == RANDOM)).alias("s"))
    tokens = tokens.select("s.size", "s.print", F.floor(F.col("s.score") * 10).alias("tenths")).distinct()
    counts = tokens.groupBy("size", "tenths").count().collect()
    limits = {}
    for size in {r["size"] for r in counts}:
        own = sorted(((r["tenths"], r["count"]) for r in counts if r["size"] == size), reverse=True)
        total, reached = sum(n for _, n in own), 0
        for tenths, n in own:
            reached += n
            if total * 10 ** (-tenths / 10) <= rate * reached:
                limits[size] = max(LEAST_SCORE, tenths / 10)
    return limits


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets", rate: float = 0.01) -> DataFrame:
    """``docs`` with an array of secrets in ``into`` (replaced where it exists):
    start and end (code points, end exclusive), kind and score, by start and then
    by kind: ``assign``, ``access``, ``hex``, ``random``.

    The limits for random tokens come from all rows of ``docs``, so the texts are
    read twice. Tokens that touch a span found by pattern are left to it. Null
    and empty texts have no secrets; repeated rows are judged alike.
    """
    scan = F.arrow_udf(_scan, "array<struct<start:int,end:int,kind:string,size:int,print:bigint,score:double>>")
    scanned = docs.withColumn(into, scan(F.col(text)))
    limits = random_limits(scanned, into, rate)
    least = F.create_map(*[F.lit(x) for item in limits.items() for x in item]) if limits else F.lit(None).cast("map<int,double>")
    kept = F.filter(into, lambda s: (s["kind"] != RANDOM) | (s["score"] >= least[s["size"]]))
    return scanned.withColumn(
        into, F.transform(kept, lambda s: F.struct(s["start"], s["end"], s["kind"], s["score"]))
    )
