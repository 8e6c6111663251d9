"""Personal data in texts: patterns propose, checksums confirm, context scores.

Regular expressions propose spans. Digit counts, the Luhn sum of card numbers
and the mod-97 remainder of bank account numbers confirm them. Words close
to a span raise its score; kinds that are ambiguous on their own (phone
numbers without a country code) are reported only with such words. All of it
runs as built-in functions on the JVM.

The patterns match in linear time: a run of word characters is tried from its
start only (or from where the last match ended), and runs don't backtrack.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 40

# Characters in the bank account numbers of each country.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """Account numbers in groups of four: as long as their country has them, so
    that a following word stays out, or else of any length."""
    known = [
        rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{length // 4 - 1}}}"
        + (rf"\x20?[A-Z0-9]{{{length % 4}}}" if length % 4 else "")
        for length, countries in ACCOUNT_LENGTHS.items()
    ]
    other = r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?"
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*known, other])})\b"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _digit_count(match: Column, least: int, most: int) -> Column:
    return F.length(_digits(match)).between(least, most)


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a Luhn sum divisible by ten."""
    from_right = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
            d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)
        ),
    )
    return F.aggregate(from_right, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Whether an account number, its first four characters moved to the end
    and letters read as 10 to 35, leaves 1 when divided by 97."""
    plain = F.upper(F.replace(account, F.lit(" "), F.lit("")))
    moved = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))
    values = F.transform(
        F.filter(F.split(moved, ""), lambda c: c != ""),
        lambda c: F.when(c.between("0", "9"), c.cast("int")).otherwise(F.ascii(c) - 55),
    )
    rest = F.aggregate(
        values, F.lit(0), lambda r, v: (r * F.when(v > 9, 100).otherwise(10) + v) % 97
    )
    return rest == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data. Spans scoring under 0.5 are dropped."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    words: str  # context that adds 0.3


def _ip_parts(match: Column) -> Column:
    """Whether every part is at most 255, however many zeros lead it."""
    part = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return match.rlike(rf"^{part}(?:\.{part}){{3}}$")


BASE_KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda m: F.lit(True), 0.7, "mail|contact|write",
    ),
    Kind(
        "ip",
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _ip_parts, 0.6, "ip|host|server|address",
    ),
    Kind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda m: _digit_count(m, 12, 19) & passes_luhn(_digits(m)), 0.7, "card|visa|credit|pay",
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: _digit_count(m, 9, 15), 0.6, "phone|tel|call|mobile|fax",
    ),
)
MORE_KINDS = (
    Kind(
        "iban",
        _account_pattern(),
        passes_mod97, 0.7, "iban|account|bank",
    ),
    Kind(
        "local_phone",
        r"(?<![0-9+.-])\(?0[0-9]{2,4}\)?[\x20/-][0-9]{3,4}[\x20-]?[0-9]{3,4}(?![0-9.-])",
        lambda m: _digit_count(m, 9, 12), 0.3, "phone|tel|call|mobile|fax",
    ),
)
KINDS = BASE_KINDS + MORE_KINDS
_SPAN = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"


def _spans(text: Column, kind: Kind, rank: int) -> Column:
    """Confirmed spans of one kind, in code points, end exclusive.

    The text between matches gives the positions. The context before a match is
    carried along, earlier matches included; a lookahead reads the one after it.
    """
    ahead = rf"(?:{kind.pattern})(?=([\s\S]{{0,{CONTEXT_CHARS}}}))"
    matches = F.zip_with(
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
        F.regexp_extract_all(text, F.lit(ahead), F.lit(1)),
        lambda match, after: F.struct(match.alias("match"), after.alias("after")),
    )
    parts = F.zip_with(
        F.split(text, kind.pattern), matches,
        lambda gap, found: F.struct(
            F.length(gap).alias("gap"), F.right(gap, F.lit(CONTEXT_CHARS)).alias("before"),
            found["match"].alias("match"), found["after"].alias("after"),
        ),
    )

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.length(part["match"])
        before = F.right(F.concat(state["before"], part["before"]), F.lit(CONTEXT_CHARS))
        near = F.lower(F.concat(before, F.lit("\n"), part["after"]))
        score = F.lit(kind.score) + F.when(near.rlike(rf"\b(?:{kind.words})"), 0.3).otherwise(0.0)
        span = F.array(
            F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                     F.lit(kind.name).alias("kind"), score.alias("score"))
        )
        valid = part["match"].isNotNull() & kind.valid(part["match"]) & (score >= 0.5)
        return F.struct(
            F.coalesce(end, start).alias("at"),
            F.right(F.concat(before, F.coalesce(part["match"], F.lit(""))), F.lit(CONTEXT_CHARS)).alias("before"),
            F.when(valid, F.concat(state["spans"], span.cast(_SPAN))).otherwise(state["spans"]).alias("spans"),
        )

    nothing = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), F.array().cast(_SPAN).alias("spans"))
    return F.aggregate(parts, nothing, step, lambda state: state["spans"])


def find_personal_data(
    docs: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = KINDS, into: str = "personal_data"
) -> DataFrame:
    """``docs`` with an array of confirmed spans in column ``into``: start, end
    (code points, end exclusive), kind and score, by start and then by kind as
    listed. Null and empty texts have none. An existing ``into`` is replaced.
    """
    found = [
        F.when(F.col(text).rlike("@" if k.name == "email" else "[0-9]"), _spans(F.col(text), k, i))
        .otherwise(F.array().cast(_SPAN))
        for i, k in enumerate(kinds)
    ]
    return docs.withColumn(into, F.array_sort(F.concat(*found)))


def redact(
    docs: DataFrame, text: str = "text", spans: str = "personal_data"
) -> DataFrame:
    """``docs`` with every span of ``spans`` in ``text`` replaced by its kind in
    brackets; overlapping spans become one, named after the first."""

    def merge(state: Column, span: Column) -> Column:
        inside = span["start"] < state["end"]
        piece = F.concat(
            F.substr(F.col(text), state["end"] + 1, span["start"] - state["end"]),
            F.lit("["), F.upper(span["kind"]), F.lit("]"),
        )
        return F.struct(
            F.greatest(state["end"], span["end"]).alias("end"),
            F.when(inside, state["out"]).otherwise(F.concat(state["out"], F.array(piece))).alias("out"),
        )

    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("out"))
    joined = F.aggregate(
        F.col(spans), start, merge,
        lambda s: F.concat(F.array_join(s["out"], ""), F.substr(F.col(text), s["end"] + 1)),
    )
    return docs.withColumn(text, F.when(F.size(spans) > 0, joined).otherwise(F.col(text)))
