"""Set-based loads into the price store and the warehouse facts.

No row loops and no in-place updates: each load is a pure function from the
current tables and the incoming rows to the rows to append (or to the new
version of a table), which a plan writes to a new location. Incoming rows
are reduced to one row per key with map-side combining before they meet the
store, and the store side of every key lookup is projected to its keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.cleaning import to_decimal
from marketlens.functions.scalars import date_key, intraday_range_pct
from marketlens.operators.staging import latest_per_key, quarantine_bad_bars, valid_landing
from marketlens.operators.views import sector_dim
from marketlens.runtime import broadcast_if_small, computed_once

PRICE_VALUES = ("open_price", "high_price", "low_price", "close_price", "volume")

def _ts(value):
    if isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    return value


def stored_matches(
    bars: DataFrame, incoming_keys: DataFrame, cols, incoming: DataFrame | None = None
) -> DataFrame:
    """The stored rows (``cols``) whose (symbol_id, price_date) is among the
    incoming keys.

    The keys are broadcast when they are small, so the store is filtered
    where it lies instead of being shuffled; otherwise it is an ordinary
    shuffled semi join. ``incoming`` is the delivery the keys were resolved
    from (one key per row at most), whose size bounds theirs.
    """
    keys = incoming_keys.select("symbol_id", "price_date").distinct()
    bound = incoming.select("symbol_code", "price_date") if incoming is not None else None
    return bars.select(*cols).join(
        broadcast_if_small(keys, bounded_by=bound), ["symbol_id", "price_date"], "left_semi"
    )


def insert_new_prices(landing: DataFrame, bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Valid landed bars for (symbol, date) keys the store lacks.

    A row's symbol is the listed row with the same code, whatever its
    status; unknown codes are skipped. Keys already stored, active or not,
    are skipped. Per remaining key the earliest arrival wins (smallest
    landed_at, then landing_id). Appending the result and running again
    inserts nothing.
    """
    incoming = valid_landing(landing).select(
        "symbol_code", "price_date", *PRICE_VALUES, "batch_id", "source_system", "landed_at", "landing_id"
    )
    first = latest_per_key(incoming, earliest=True)
    keyed = first.join(
        broadcast_if_small(symbols.select("symbol_code", "symbol_id")), "symbol_code"
    )
    stored_keys = stored_matches(bars, keyed, ["symbol_id", "price_date"], first)
    return keyed.join(stored_keys, ["symbol_id", "price_date"], "left_anti").select(
        "symbol_id", "symbol_code", "price_date", *PRICE_VALUES, "batch_id", "source_system"
    )


def as_store_rows(inserts: DataFrame, bars: DataFrame, now) -> DataFrame:
    """Inserts with every column of the price store ``bars``: active rows
    created ``now``, with price ids above the largest in use. Ids are sparse,
    so each task takes them from its own range. Columns the inserts lack are null."""
    base = bars.agg(F.coalesce(F.max("price_id"), F.lit(0)).cast("long")).scalar()
    rows = inserts.withColumns(
        {
            "price_id": base + F.monotonically_increasing_id() + 1,
            "created_at": F.lit(now).cast("timestamp_ntz"),
            "is_active": F.lit(True),
        }
    )
    return rows.select(
        *[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in bars.schema]
    )


def insert_outcomes(landing: DataFrame, bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Counts of a price insert per outcome: inserted, already_present,
    unknown_symbol (distinct keys) and rejected (invalid landed rows)."""
    typed = valid_landing(landing)
    keys = typed.select("symbol_code", "price_date").distinct()
    known = keys.join(
        broadcast_if_small(symbols.select("symbol_code", "symbol_id")), "symbol_code", "left"
    )
    stored = stored_matches(
        bars, known.where(F.col("symbol_id").isNotNull()), ["symbol_id", "price_date"], keys
    )
    stored = stored.withColumn("_stored", F.lit(True))
    outcome = (
        known.join(stored, ["symbol_id", "price_date"], "left")
        .select(
            F.when(F.col("symbol_id").isNull(), "unknown_symbol")
            .when(F.col("_stored"), "already_present")
            .otherwise("inserted")
            .alias("outcome")
        )
    )
    rejected = quarantine_bad_bars(landing).select(F.lit("rejected").alias("outcome"))
    return outcome.unionByName(rejected).groupBy("outcome").count()


def incoming_latest(landing: DataFrame, unprocessed_only: bool = True) -> DataFrame:
    """Valid landed rows (of unprocessed batches) reduced to the latest per
    (code, date): greatest landed_at, then landing_id."""
    rows = landing.where(~F.col("is_processed")) if unprocessed_only else landing
    valid = valid_landing(rows).select(
        "symbol_code", "price_date", *PRICE_VALUES, "batch_id", "source_system", "landed_at", "landing_id"
    )
    return latest_per_key(valid)


def upsert_prices(
    landing: DataFrame, bars: DataFrame, symbols: DataFrame, batch_id: str, now
) -> DataFrame:
    """One row per incoming key with its action.

    ``error`` if the code has no active listed symbol; ``insert`` for a new
    (symbol, date); ``update`` when the stored close or volume differs at
    storage precision; otherwise ``unchanged`` with the stored values. A
    change to open, high or low alone is unchanged. Inserts and updates
    take the incoming values, ``batch_id`` and ``updated_at = now``.
    """
    now = _ts(now)
    incoming = incoming_latest(landing)
    active_symbols = symbols.where(F.col("is_active")).select("symbol_code", "symbol_id")
    keyed = incoming.join(broadcast_if_small(active_symbols), "symbol_code", "left")
    stored = stored_matches(
        bars,
        keyed.where(F.col("symbol_id").isNotNull()),
        ["symbol_id", "price_date", *PRICE_VALUES, "batch_id"],
        incoming,
    ).select(
        "symbol_id",
        "price_date",
        *[F.col(c).alias(f"_s_{c}") for c in (*PRICE_VALUES, "batch_id")],
        F.lit(True).alias("_stored"),
    )
    merged = keyed.join(stored, ["symbol_id", "price_date"], "left")
    changed = ~F.col("close_price").eqNullSafe(F.col("_s_close_price")) | ~F.col(
        "volume"
    ).eqNullSafe(F.col("_s_volume"))
    action = (
        F.when(F.col("symbol_id").isNull(), "error")
        .when(F.col("_stored").isNull(), "insert")
        .when(changed, "update")
        .otherwise("unchanged")
    )
    a = F.col("action")
    takes_new = a.isin("insert", "update")
    values = [
        F.when(takes_new, F.col(c)).when(a == "unchanged", F.col(f"_s_{c}")).alias(c)
        for c in PRICE_VALUES
    ]
    return merged.withColumn("action", action).select(
        "symbol_code",
        "price_date",
        "action",
        F.when(a != "error", F.col("symbol_id")).alias("symbol_id"),
        *values,
        F.when(takes_new, F.lit(batch_id)).when(a == "unchanged", F.col("_s_batch_id")).alias("batch_id"),
        F.when(takes_new, F.lit(now)).cast("timestamp_ntz").alias("updated_at"),
        F.when(takes_new, F.col("source_system")).alias("source_system"),
    )


def apply_upsert(bars: DataFrame, actions: DataFrame, now) -> DataFrame:
    """The price store with inserts and updates applied: updated rows take
    the new OHLCV and batch id, inserts become active rows created ``now``
    with price ids after the current maximum; stored is_active and
    created_at are never touched. New ids need only be unique and above
    the current maximum (ids are sparse), so they come from each task's
    own id range without ranking the inserts."""
    now = _ts(now)
    changes = actions.where(F.col("action").isin("insert", "update"))
    upd = changes.where(F.col("action") == "update").select(
        "symbol_id", "price_date", *[F.col(c).alias(f"_n_{c}") for c in PRICE_VALUES],
        F.col("batch_id").alias("_n_batch_id"),
    )
    updated = bars.join(
        broadcast_if_small(upd, bounded_by=actions), ["symbol_id", "price_date"], "left"
    ).select(
        *[
            F.coalesce(F.col(f"_n_{c}"), F.col(c)).alias(c)
            if c in PRICE_VALUES or c == "batch_id"
            else F.col(c)
            for c in bars.columns
        ]
    )
    inserts = changes.where(F.col("action") == "insert")
    return updated.unionByName(as_store_rows(inserts, bars, now))


def build_fact_prices(staged: DataFrame, symbols: DataFrame, sectors: DataFrame) -> DataFrame:
    """Warehouse price facts from staged bars: symbol and date keys, the
    denormalised symbol and sector codes and the low-based intraday range.
    Bars of unknown codes are skipped; the symbol's status plays no part."""
    syms = broadcast_if_small(symbols.select("symbol_code", "symbol_id", "sector_id"))
    return (
        staged.join(syms, "symbol_code")
        .join(sector_dim(sectors, "sector_id", "sector_code"), "sector_id", "left")
        .select(
            F.col("symbol_id").alias("symbol_key"),
            date_key("price_date").alias("date_key"),
            "symbol_code",
            "sector_code",
            "price_date",
            *PRICE_VALUES,
            intraday_range_pct("high_price", "low_price", "low_price").alias(
                "intraday_range_pct"
            ),
        )
    )


# Storage types of the feature facts.
FEATURE_FACT_TYPES = {
    "daily_return": (10, 6),
    "ma_5": (12, 4),
    "ma_20": (12, 4),
    "ma_50": (12, 4),
    "volatility_20d": (10, 6),
    "rsi_14": (6, 2),
    "macd": (14, 6),
    "macd_signal": (14, 6),
    "bb_upper": (12, 4),
    "bb_lower": (12, 4),
    "bb_position": (10, 6),
}


def typed_feature_facts(features: DataFrame) -> DataFrame:
    """Feature rows (with symbol_id) at storage precision, plus ``fits``:
    false when any non-null value does not fit its type."""
    fits = F.lit(True)
    cols = []
    for name, (p, s) in FEATURE_FACT_TYPES.items():
        typed = to_decimal(name, p, s)
        fits = fits & (F.col(name).isNull() | typed.isNotNull())
        cols.append(typed.alias(name))
    return features.select(
        F.col("symbol_id").alias("symbol_key"),
        date_key("price_date").alias("date_key"),
        "symbol_code",
        "price_date",
        *cols,
        F.col("target_next_day_up").cast("int").alias("target_next_day_up"),
        fits.alias("fits"),
    )


def build_fact_features(features: DataFrame) -> DataFrame:
    """Feature facts that fit their storage types."""
    return typed_feature_facts(features).where("fits").drop("fits")


def build_fact_benchmarks(
    index_closes: DataFrame, symbols: DataFrame, registered: DataFrame | None = None
) -> DataFrame:
    """Benchmark closes keyed by symbol and date.

    Closes that are null or NaN are dropped; one close per (ticker, date),
    the greatest; rounded half up to 4 places; a negative close or one that
    does not fit decimal(12,4) drops the row. Tickers resolve through the
    symbol dimension or the rows ``register_benchmarks`` adds.
    """
    closes = (
        index_closes.where(F.col("close_price").isNotNull() & ~F.isnan("close_price"))
        .groupBy("symbol_code", "price_date")
        .agg(F.max("close_price").alias("close_price"))
        .withColumn("_close", to_decimal("close_price", 12, 4))
        .where(F.col("_close").isNotNull() & (F.col("_close") >= 0))
    )
    keys = symbols.select("symbol_code", "symbol_id")
    if registered is not None:
        keys = keys.unionByName(registered.select("symbol_code", "symbol_id"))
    return closes.join(broadcast_if_small(keys), "symbol_code").select(
        F.col("symbol_id").alias("symbol_key"),
        date_key("price_date").alias("date_key"),
        "symbol_code",
        "price_date",
        F.col("_close").alias("close_price"),
    )


LANDING_COLUMNS = (
    "landing_id",
    "symbol_code",
    "price_date",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "raw_payload",
    "source_system",
    "batch_id",
    "landed_at",
    "is_processed",
)


def land_raw_batch(
    delivery: DataFrame,
    landing: DataFrame,
    batch_id: str,
    now,
    source_system: str = "source_store",
) -> DataFrame:
    """A delivery as landing rows: every value unchanged, stamped with the
    batch id, source system, landing time and ``is_processed = false``.

    landing_id continues after the largest id in use (a scalar subquery);
    each task adds ids from its own range, so ids are unique and sparse
    without ranking the delivery.
    """
    now = _ts(now)
    base = landing.agg(F.coalesce(F.max("landing_id"), F.lit(0)).cast("long")).scalar()
    return delivery.select(
        (base + F.monotonically_increasing_id() + 1).alias("landing_id"),
        "symbol_code",
        "price_date",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "volume",
        "raw_payload",
        F.lit(source_system).alias("source_system"),
        F.lit(batch_id).alias("batch_id"),
        F.lit(now).cast("timestamp_ntz").alias("landed_at"),
        F.lit(False).alias("is_processed"),
    )


def stamp_batch(df: DataFrame, prefix: str, source_system: str, now) -> DataFrame:
    """Add the load's lineage columns: ``batch_id`` = ``<prefix>_YYYYMMDD_HHMMSS``
    of ``now`` (UTC wall clock), the source system, the load time and
    ``is_active = true``."""
    now = _ts(now)
    return df.withColumns(
        {
            "batch_id": F.lit(f"{prefix}_{now:%Y%m%d_%H%M%S}"),
            "source_system": F.lit(source_system),
            "created_at": F.lit(now).cast("timestamp_ntz"),
            "is_active": F.lit(True),
        }
    )


def append_facts(facts: DataFrame, path: str, date_col: str = "date_key", key_col: str | None = "symbol_key") -> None:
    """Append facts to the table at ``path`` laid out by date (then key):
    range-partitioned and sorted, so date filters skip files and row groups.
    Appends never de-duplicate; load keys the table lacks first."""
    order = [date_col] + ([key_col] if key_col else [])
    with computed_once(facts) as rows:
        rows.repartitionByRange(date_col).sortWithinPartitions(*order).write.mode("append").parquet(path)
