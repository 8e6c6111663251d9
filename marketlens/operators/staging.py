"""Cleaning, checking and de-duplicating landed price rows.

A landed row is typed once (code, date, rounded prices, truncated volume)
and every data rule is evaluated as a named boolean, so the staged bars and
the quarantine are two filters of the same typed rows and always add up to
the input.

De-duplication keeps, per (code, date), the row with the greatest
(landed_at, landing_id). It is a ``max`` over a struct, which Spark
aggregates partially before the shuffle: a ticker re-sent in every delivery
collapses to one row per map task and key instead of travelling whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.cleaning import (
    MAX_CODE_LENGTH,
    PRICE_TYPE,
    nan_to_null,
    normalize_code,
    parse_price_date,
    round_half_up,
    names_where,
    none_of,
    try_cast,
)

PRICES = ("open_price", "high_price", "low_price", "close_price")

STAGED_COLUMNS = (
    "symbol_code",
    "price_date",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "batch_id",
    "landed_at",
    "landing_id",
)


def _rules(code: Column, date: Column, raw: dict, dec: dict, vol: Column) -> dict:
    """Data rules of a landed row by name; each is a boolean Column that is
    true when the rule fires.

    ``raw`` are the prices with NaN as NULL, ``dec`` the same rounded half up
    into decimal(12,4) (NULL when they do not fit). Order and sign rules
    compare the decimals; only for a row with an overflowing price do they
    fall back to the prices rounded as doubles.
    """
    present = F.lit(True)
    fits = F.lit(True)
    overflow = F.lit(False)
    for p in PRICES:
        present = present & raw[p].isNotNull()
        fits = fits & dec[p].isNotNull()
        overflow = overflow | (raw[p].isNotNull() & dec[p].isNull())

    def order(v):
        o, h, lo, c = (v[p] for p in PRICES)
        return (lo > o) | (lo > c) | (h < o) | (h < c)

    rounded = {p: round_half_up(raw[p], 4) for p in PRICES}
    ohlc = F.when(present & fits, order(dec)).when(present, order(rounded))
    low = F.when(dec["low_price"].isNotNull(), dec["low_price"] < 0).otherwise(
        rounded["low_price"] < 0
    )
    return {
        "symbol_missing": code.isNull() | (code == ""),
        "symbol_too_long": F.coalesce(F.length(code) > MAX_CODE_LENGTH, F.lit(False)),
        "date_invalid": date.isNull(),
        "price_missing": ~present,
        "price_overflow": overflow,
        "volume_missing": vol.isNull(),
        "ohlc_order": F.coalesce(ohlc, F.lit(False)),
        "negative_low": F.coalesce(low, F.lit(False)),
        "negative_volume": F.coalesce(vol < 0, F.lit(False)),
    }


RULE_NAMES = (
    "date_invalid",
    "negative_low",
    "negative_volume",
    "ohlc_order",
    "price_missing",
    "price_overflow",
    "symbol_missing",
    "symbol_too_long",
    "volume_missing",
)


def typed_landing(landing: DataFrame) -> DataFrame:
    """Landed rows with the normalised code, parsed date, prices rounded half
    up into decimal(12,4) (NULL where they do not fit), volume truncated
    toward zero, and ``reasons``: the sorted names of the rules the row
    breaks."""
    staged = landing.select(
        "landing_id",
        "batch_id",
        "landed_at",
        "is_processed",
        "source_system",
        normalize_code("symbol_code").alias("_code"),
        parse_price_date("price_date").alias("_date"),
        *[nan_to_null(p).alias(f"_raw_{p}") for p in PRICES],
        *[try_cast(nan_to_null(p), PRICE_TYPE).alias(f"_dec_{p}") for p in PRICES],
        try_cast(nan_to_null("volume"), "bigint").alias("_vol"),
    )
    rules = _rules(
        F.col("_code"),
        F.col("_date"),
        {p: F.col(f"_raw_{p}") for p in PRICES},
        {p: F.col(f"_dec_{p}") for p in PRICES},
        F.col("_vol"),
    )
    ordered = {name: rules[name] for name in RULE_NAMES}
    return staged.select(
        "landing_id",
        "batch_id",
        "landed_at",
        "is_processed",
        "source_system",
        F.col("_code").alias("symbol_code"),
        F.col("_date").alias("price_date"),
        *[F.col(f"_dec_{p}").alias(p) for p in PRICES],
        F.col("_vol").alias("volume"),
        names_where(ordered).alias("reasons"),
        none_of(ordered).alias("valid"),
    )


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """The rows of ``df`` where ``condition`` holds, as a 0-or-1-row explode.

    A plain filter over the typed rows would be pushed below the typing
    projection with every typed expression inlined, so each row would be
    typed twice in one oversized generated method. Emitting the row from
    the projection keeps the typing computed once.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    empty = F.array().cast(T.ArrayType(row_type(df)))
    kept = df.select(F.explode(F.when(condition, F.array(row)).otherwise(empty)).alias("_row"))
    return kept.select("_row.*")


def row_type(df: DataFrame) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in df.schema.fields])


def valid_landing(landing: DataFrame) -> DataFrame:
    """Typed landed rows that break no rule."""
    typed = typed_landing(landing)
    return keep_rows(typed, F.col("valid")).drop("reasons", "valid")


def latest_per_key(rows: DataFrame, keys=("symbol_code", "price_date"), earliest=False) -> DataFrame:
    """One row per key: the greatest (or smallest) (landed_at, landing_id).

    Expressed as max/min over a struct that leads with the ordering fields,
    so Spark combines duplicates map-side before the shuffle.
    """
    payload = [c for c in rows.columns if c not in keys and c not in ("landed_at", "landing_id")]
    packed = F.struct("landed_at", "landing_id", *payload)
    pick = F.min(packed) if earliest else F.max(packed)
    return rows.groupBy(*keys).agg(pick.alias("_w")).select(*keys, "_w.*")


def stage_landed_prices(landing: DataFrame) -> DataFrame:
    """One valid bar per (code, date), the latest landing winning.

    Validity is folded into the aggregate (invalid rows contribute NULL),
    so each landed row is typed once and combined map-side.
    """
    typed = typed_landing(landing)
    keys = ("symbol_code", "price_date")
    payload = [c for c in STAGED_COLUMNS if c not in keys and c not in ("landed_at", "landing_id")]
    packed = F.when(F.col("valid"), F.struct("landed_at", "landing_id", *payload))
    return (
        typed.groupBy(*keys)
        .agg(F.max(packed).alias("_w"))
        .where(F.col("_w").isNotNull())
        .select(*keys, "_w.*")
        .select(*STAGED_COLUMNS)
    )


def quarantine_bad_bars(landing: DataFrame) -> DataFrame:
    """Every landed row that breaks a rule, with the sorted rule names."""
    typed = typed_landing(landing).select("landing_id", "reasons", "valid")
    return keep_rows(typed, ~F.col("valid")).select("landing_id", "reasons")


def unknown_tickers(landing: DataFrame, symbols: DataFrame) -> DataFrame:
    """Valid landed rows whose code is not a listed symbol, per code: row
    count and first and last date. The known codes are pre-aggregated to
    distinct values before the anti join."""
    known = symbols.select("symbol_code").distinct()
    return (
        valid_landing(landing)
        .select("symbol_code", "price_date")
        .join(known, "symbol_code", "left_anti")
        .groupBy("symbol_code")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min("price_date").alias("first_date"),
            F.max("price_date").alias("last_date"),
        )
    )
