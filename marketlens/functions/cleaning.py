"""Column expressions that clean and type delivered values.

All of them are native Spark expressions, so they stay inside whole-stage
code generation and run where the data is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(12,4)"
MAX_CODE_LENGTH = 10
# A delivered date is YYYY-MM-DD, optionally with a midnight time part.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?\z"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_cast(c, type_name: str) -> Column:
    """Cast that gives NULL instead of failing when the value does not fit."""
    return col_of(c).try_cast(type_name)


def nan_to_null(c) -> Column:
    """NaN becomes NULL; NULL stays NULL."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def normalize_code(c) -> Column:
    """Ticker as the loaders key it: trimmed of white space and upper-cased."""
    return F.upper(F.trim(col_of(c), F.lit(" \t\n\r\x0b\x0c")))


def parse_price_date(c) -> Column:
    """Parse a delivered date text; anything but YYYY-MM-DD[ 00:00:00] or an
    impossible calendar date gives NULL."""
    c = col_of(c)
    return F.when(
        c.rlike(DATE_TEXT_PATTERN),
        F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"),
    )


def round_half_up(c, scale: int) -> Column:
    """Round a double half up to ``scale`` places, staying a double."""
    return F.round(col_of(c), scale)


def to_decimal(c, precision: int, scale: int) -> Column:
    """Round half up into decimal(precision, scale); NULL when it does not fit."""
    return try_cast(col_of(c), f"decimal({precision},{scale})")


def names_where(rules: dict) -> Column:
    """Names of the rules (name -> boolean Column) that are true, in the
    order given; a rule that is NULL does not count.

    Built with ``array_except`` against a NULL, which code generation
    compiles, rather than a lambda filter, which it would interpret.
    """
    tagged = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()])
    return F.array_except(tagged, F.array(F.lit(None).cast("string")))


def none_of(rules: dict) -> Column:
    """True when no rule (name -> boolean Column) is true."""
    fired = F.lit(False)
    for cond in rules.values():
        fired = fired | F.coalesce(cond, F.lit(False))
    return ~fired
