"""The returns mart, store reconciliation and recomputation after corrections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.cleaning import try_cast
from marketlens.functions.scalars import date_key
from marketlens.operators import indicators as ind
from marketlens.operators.aggregates import bars_with_sector
from marketlens.runtime import broadcast_if_small


def _return_decimal(value: Column) -> Column:
    """An exact decimal return rounded half up into decimal(10,6)."""
    return try_cast(F.round(value, 6), "decimal(10,6)")


def returns_mart(bars: DataFrame, now) -> DataFrame:
    """5-, 20- and 60-row returns and the year-to-date return of every active
    bar, exact on the decimal closes, stamped with ``refreshed_at``.

    All lags share one window specification, so the bars are shuffled and
    sorted once; the year-to-date base adds a (symbol, year) window that the
    same partitioning already satisfies.
    """
    if isinstance(now, str):
        now = dt.datetime.fromisoformat(now)
    active = ind.active_bars(bars).select("symbol_id", "symbol_code", "price_date", "close_price")
    c = F.col("close_price")
    ytd = F.try_divide(c, ind.ytd_base_expr()) - F.lit(1)
    return active.select(
        "symbol_id",
        "symbol_code",
        "price_date",
        date_key("price_date").alias("date_key"),
        "close_price",
        *[_return_decimal(ind.rolling_return_expr(n)).alias(f"return_{n}d") for n in (5, 20, 60)],
        _return_decimal(ytd).alias("return_ytd"),
        (now if isinstance(now, Column) else F.lit(now)).cast("timestamp_ntz").alias("refreshed_at"),
    )


def checksum_by_date_sector(rows: DataFrame) -> DataFrame:
    """Row count and exact close sum per (price_date, sector_code)."""
    return rows.groupBy("price_date", "sector_code").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("close_price").alias("checksum")
    )


def reconcile_stores(
    bars: DataFrame, symbols: DataFrame, sectors: DataFrame, facts: DataFrame
) -> DataFrame:
    """Compare the price store and the warehouse facts per (date, sector).

    Both sides are aggregated before the full outer join, so the join holds
    one row per date and sector, not one per bar.
    """
    source = checksum_by_date_sector(bars_with_sector(bars, symbols, sectors))
    target = checksum_by_date_sector(facts.where(F.col("sector_code").isNotNull()))
    s = source.select(
        "price_date", "sector_code", F.col("rows").alias("source_rows"),
        F.col("checksum").alias("source_checksum"),
    )
    t = target.select(
        "price_date", "sector_code", F.col("rows").alias("target_rows"),
        F.col("checksum").alias("target_checksum"),
    )
    both = s.join(t, ["price_date", "sector_code"], "full_outer")
    status = (
        F.when(F.col("target_rows").isNull(), "source_only")
        .when(F.col("source_rows").isNull(), "target_only")
        .when(
            (F.col("source_rows") == F.col("target_rows"))
            & (F.col("source_checksum") == F.col("target_checksum")),
            "match",
        )
        .otherwise("mismatch")
    )
    return both.select(
        "price_date",
        "sector_code",
        "source_rows",
        "target_rows",
        F.col("source_checksum").cast("decimal(22,4)").alias("source_checksum"),
        F.col("target_checksum").cast("decimal(22,4)").alias("target_checksum"),
        status.alias("status"),
    )


RECOMPUTED_COLUMNS = tuple(c for c in ind.FEATURE_COLUMNS)


def _differs(new: Column, old: Column, rel: float = 1e-9) -> Column:
    both = new.isNotNull() & old.isNotNull()
    scale = F.greatest(F.abs(new), F.abs(old))
    changed = F.abs(new - old) > F.lit(rel) * scale
    return (new.isNull() != old.isNull()) | (both & changed)


def changed_features(old_bars: DataFrame, new_bars: DataFrame, affected: DataFrame) -> DataFrame:
    """Feature rows of the affected symbols that are new or changed.

    Both stores are cut to the affected symbols by a semi join before the
    feature job, so unaffected symbols cost nothing; the two feature tables
    meet in one join on (symbol, date).
    """

    def feats(bars):
        scoped = bars.join(affected, "symbol_code", "left_semi")
        return ind.active_feature_table(scoped)

    return diff_features(feats(new_bars), feats(old_bars))


def changed_since(features: DataFrame, first_changes: DataFrame) -> DataFrame:
    """symbol_code and ``since``, the first date whose features can differ after
    a symbol's bars changed from ``first_change`` on: that of the bar before,
    whose label looks one bar ahead. All other features only look back."""
    before = F.when(F.col("price_date") < F.col("first_change"), F.col("price_date"))
    return (
        features.select("symbol_code", "price_date")
        .join(broadcast_if_small(first_changes), "symbol_code")
        .groupBy("symbol_code")
        .agg(F.coalesce(F.max(before), F.min("first_change")).alias("since"))
    )


def rows_since(features: DataFrame, since: DataFrame) -> DataFrame:
    """The rows of the symbols in ``since``, from their date on."""
    return features.join(broadcast_if_small(since), "symbol_code").where("price_date >= since").drop("since")


def diff_features(new: DataFrame, old: DataFrame) -> DataFrame:
    """Rows of ``new`` that have no row in ``old`` or whose feature values
    differ (NULL against non-NULL, or by more than 1e-9 relative)."""
    old = old.select(
        "symbol_code", "price_date", *[F.col(c).alias(f"_o_{c}") for c in RECOMPUTED_COLUMNS],
        F.lit(True).alias("_had_row"),
    )
    joined = new.join(old, ["symbol_code", "price_date"], "left")
    any_change = F.col("_had_row").isNull()
    for c in RECOMPUTED_COLUMNS:
        any_change = any_change | _differs(F.col(c).cast("double"), F.col(f"_o_{c}").cast("double"))
    return joined.where(any_change).select("symbol_code", "price_date", *RECOMPUTED_COLUMNS)
