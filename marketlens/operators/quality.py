"""Constraints as data checks.

Parquet enforces nothing, so each store constraint is a job that reports the
rows breaking it, by rule name, instead of refusing them one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.cleaning import names_where
from marketlens.operators.views import as_date


def fired_rules(rules: dict[str, Column]) -> Column:
    """Sorted names of the rules that fire; a rule on NULL does not fire."""
    return names_where({n: rules[n] for n in sorted(rules)})


def check_bars(bars: DataFrame) -> DataFrame:
    """Every stored bar against the price rules: price_id, passed and the
    sorted names of the rules it breaks."""
    o, h, lo, c, v = (
        F.col("open_price"),
        F.col("high_price"),
        F.col("low_price"),
        F.col("close_price"),
        F.col("volume"),
    )
    failed = fired_rules(
        {
            "low_above_open": lo > o,
            "low_above_close": lo > c,
            "high_below_open": h < o,
            "high_below_close": h < c,
            "negative_low": lo < 0,
            "negative_volume": v < 0,
        }
    )
    return bars.select(
        "price_id", (F.size(failed) == 0).alias("passed"), failed.alias("failed_rules")
    )


# Column rules of the metadata store: maximum text lengths in characters.
PROFILE_MAX_LENGTHS = {
    "symbol": 10,
    "company_name": 255,
    "industry": 255,
    "currency": 3,
    "exchange": 20,
    "country": 100,
}
PROFILE_REQUIRED = (
    "symbol",
    "company_name",
    "industry",
    "currency",
    "exchange",
    "country",
    "as_of_date",
)
RUN_STATUSES = ("RUNNING", "SUCCESS", "FAILED", "PARTIAL")
RUN_MAX_LENGTHS = {"batch_id": 50, "pipeline_name": 100, "error_message": 4000}


def check_columns(profiles: DataFrame, events: DataFrame) -> DataFrame:
    """Metadata and run-log rows breaking a column rule, with the rules."""
    prof_rules = {f"{c}_missing": F.col(c).isNull() for c in PROFILE_REQUIRED}
    prof_rules.update(
        {f"{c}_too_long": F.length(c) > n for c, n in PROFILE_MAX_LENGTHS.items()}
    )
    run_rules = {
        "status_invalid": ~F.coalesce(F.col("status").isin(*RUN_STATUSES), F.lit(False))
    }
    run_rules.update({f"{c}_too_long": F.length(c) > n for c, n in RUN_MAX_LENGTHS.items()})
    p = profiles.select(
        F.lit("symbol_profiles").alias("table_name"),
        F.col("symbol").alias("row_ref"),
        fired_rules(prof_rules).alias("failed_rules"),
    )
    r = events.select(
        F.lit("run_events").alias("table_name"),
        F.col("log_id").cast("string").alias("row_ref"),
        fired_rules(run_rules).alias("failed_rules"),
    )
    return p.unionByName(r).where(F.size("failed_rules") > 0)


def _key_text(cols) -> Column:
    parts = []
    for c in cols:
        parts.append(F.col(c).cast("string"))
    return F.concat_ws("|", *parts) if len(parts) > 1 else parts[0]


def duplicate_keys(df: DataFrame, name: str, cols) -> DataFrame:
    """Values of a declared unique key held by two or more rows."""
    keyed = df.select(*cols).dropna()
    return (
        keyed.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(F.lit(name).alias("check_name"), _key_text(cols).alias("key_value"), "row_count")
    )


def check_unique_keys(
    sectors: DataFrame, symbols: DataFrame, bars: DataFrame, grants: DataFrame
) -> DataFrame:
    """Every duplicated value of the store's unique keys; clean data gives none."""
    checks = [
        duplicate_keys(sectors, "sector_name", ["sector_name"]),
        duplicate_keys(sectors, "sector_code", ["sector_code"]),
        duplicate_keys(symbols, "ticker", ["symbol_code"]),
        duplicate_keys(bars, "symbol_date", ["symbol_id", "price_date"]),
        duplicate_keys(grants, "login_sector", ["login_name", "sector_id"]),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def missing_parents(child: DataFrame, parent: DataFrame, key: str, name: str) -> DataFrame:
    """Child key values with no parent row, with how many child rows hold each."""
    counts = (
        child.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    return counts.join(parent.select(key).distinct(), key, "left_anti").select(
        F.lit(name).alias("check_name"),
        F.col(key).cast("string").alias("key_value"),
        "row_count",
    )


def check_references(
    symbols: DataFrame,
    grants: DataFrame,
    bars: DataFrame,
    sectors: DataFrame,
    start="2021-01-01",
    end="2027-12-31",
) -> DataFrame:
    """Foreign keys without a parent: symbols and grants to sectors, bars to
    symbols and to the calendar. Children are counted per key before the
    anti join, so the join side is the set of distinct keys."""
    out_of_calendar = (
        bars.where(
            F.col("price_date").isNotNull()
            & ~F.col("price_date").between(as_date(start), as_date(end))
        )
        .groupBy("price_date")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(
            F.lit("bar_calendar").alias("check_name"),
            F.date_format("price_date", "yyyy-MM-dd").alias("key_value"),
            "row_count",
        )
    )
    return (
        missing_parents(symbols, sectors, "sector_id", "symbol_sector")
        .unionByName(missing_parents(grants, sectors, "sector_id", "grant_sector"))
        .unionByName(missing_parents(bars, symbols, "symbol_id", "bar_symbol"))
        .unionByName(out_of_calendar)
    )
