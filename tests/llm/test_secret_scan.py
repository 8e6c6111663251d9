"""Secrets: patterns as stated, random tokens found and words left alone.

All credentials here are made up for the tests.
"""

import random
import re
import string

from marketlens.llm import secret_scan

STATED = {
    "assign": (r"""(?a:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", re.IGNORECASE,
               lambda m: len(m[2]) >= 6),
    "access": ("AKIA[A-Z0-9]+", 0, lambda m: len(m[0]) >= 20),
    "hex": ("[0-9a-f]+", 0, lambda m: len(m[0]) >= 24),
}


def by_pattern(text: str | None) -> list[tuple]:
    found = [
        (m.start(), rank, m.end(), kind)
        for rank, (kind, (pattern, flags, sound)) in enumerate(STATED.items())
        for m in re.finditer(pattern, text or "", flags) if sound(m)
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def scanned(spark, texts: list[str | None]) -> list[list[tuple]]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("doc_id", "size")
    found = secret_scan.find_secrets(docs).orderBy("size").collect()
    return [[(s.kind, s.start, s.end) for s in row.secrets] for row in found]


def test_patterns_as_stated(spark):
    source = random.Random(5)
    parts = ["password", "Token", "api_key", "APIKEY", "ſecret", "=", ":", " ", '"', "'", "AKIA", "ABCDEFGH12345678", "0a1b2c3d4e5f",
             "é", "xyz", "token=secret=", "abc", "\n", "𝒳"]
    texts = ["".join(source.choices(parts, k=source.randint(0, 14))) for _ in range(400)] + [None, ""]
    kinds = secret_scan.BASE_KINDS
    got = [[s for s in own if s[0] in kinds] for own in scanned(spark, texts)]
    assert got == [by_pattern(t) for t in texts]
    assert sum(map(len, got)) > 100


def test_random_tokens_among_words(spark):
    source = random.Random(7)
    keys = ["".join(source.choices(string.ascii_letters + string.digits, k=40)) for _ in range(30)]
    names = [
        "getElementByIdAndClassName", "user_profile_settings_page_2024", "/usr/local/lib/python3/site-packages",
        "0123456789abcdefghijklmnopqrstuvwxyz", "Donaudampfschifffahrtsgesellschaft2", "41111111111111111111-11111111111111111111",
        "org/apache/spark/sql/execution", "-" * 30, "xy1" * 20,
    ]
    texts = [f"é see {key} here" for key in keys] + [f"see {name} here" for name in names * 20]
    found = scanned(spark, texts)
    caught = [own == [("random", 6, 46)] for own in found[: len(keys)]]
    assert sum(caught) >= 0.9 * len(keys)
    assert not any(found[len(keys) :])


def test_limits_rise_with_the_number_of_words(spark):
    token = "PdVKsb1DS2S5yXB62gin"  # short: looks random, but one of many words may as well
    alone = scanned(spark, [token])
    source = random.Random(1)
    words = ["".join(source.choices(["this", "is", "one", "very", "long", "word"], k=9)) for _ in range(20_000)]
    among = scanned(spark, [token, *words])
    assert alone == [[("random", 0, 20)]] and among[0] == []


def test_empty_table(spark):
    assert secret_scan.find_secrets(spark.createDataFrame([], "text string")).count() == 0
