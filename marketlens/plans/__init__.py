"""Query plans: one function per query, taking a SparkSession and the folder
that holds the store tables.

Beside the plans lie ``<query>.sql`` files: DuckDB SQL over the same tables
(registered as views under their names) that states what a query returns,
written with the plan's default parameters. The test suite compares each
plan with its statement.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


_WITH = "-- with: "
_RESULT = "\nSELECT "


def _common_tables(text: str) -> str:
    """The WITH clause of a statement: everything before its final SELECT."""
    return text[: text.rindex(_RESULT)]


def _expand(name: str, texts: dict[str, str]) -> str:
    """A statement whose first line is ``-- with: <other>`` continues the
    other statement's WITH clause: its body is either more common tables
    (starting with a comma) or the final SELECT."""
    text = texts[name]
    if not text.startswith(_WITH):
        return text
    first, body = text.split("\n", 1)
    base = _common_tables(_expand(first[len(_WITH):].strip(), texts))
    return base + "\n" + body


def reference_sql() -> dict[str, str]:
    """Reference SQL by query name, with shared WITH clauses expanded."""
    texts = {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
    return {name: _expand(name, texts) for name in texts}
