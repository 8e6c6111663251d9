"""Shared pieces of the query plans: table access and data-derived clocks.

Plans take a SparkSession and the folder holding the store tables. Where a
query needs "today" or "now" and none is given, the store's own clock is
used: the newest active bar date, or the newest landing time. Both are
scalar subqueries, so they stay lazy and deterministic for a given store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.indicators import active_feature_table
from marketlens.operators.views import latest_features
from marketlens.runtime import broadcast_if_small
from marketlens.sources.tables import Tables


def tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def store_today(t: Tables) -> Column:
    """The newest active bar date in the price store."""
    return t.stored_bars.where("is_active").agg(F.max("price_date")).scalar()


def landing_clock(t: Tables) -> Column:
    """The newest landing time: when the latest delivery arrived."""
    return t.bar_landing.agg(F.max("landed_at")).scalar()


def _cut(rows: DataFrame, symbol: Column | None, only: DataFrame | None) -> DataFrame:
    if symbol is not None:
        rows = rows.where(F.col("symbol_code") == symbol)
    if only is not None:
        rows = rows.join(broadcast_if_small(only.select("symbol_id").distinct()), "symbol_id", "left_semi")
    return rows


def features_of(
    t: Tables,
    symbol: Column | None = None,
    only: DataFrame | None = None,
    features_path: str | None = None,
) -> DataFrame:
    """The feature rows of the active stored bars, carrying symbol_id.

    With ``features_path`` they are read from a feature table written by
    ``build_feature_table``; otherwise computed from the bars. Per-symbol
    features do not depend on other symbols, so the input is cut first:
    with ``symbol`` by a filter that reaches the Parquet scan, with ``only``
    (a DataFrame of symbol_id) by a semi join, broadcast when that set is
    small.
    """
    if features_path is not None:
        return _cut(t.spark.read.parquet(features_path).drop("symbol_bucket"), symbol, only)
    return active_feature_table(_cut(t.stored_bars, symbol, only), carry=("symbol_id",))


def latest_of(
    t: Tables,
    as_of=None,
    symbol: Column | None = None,
    only: DataFrame | None = None,
    features_path: str | None = None,
) -> DataFrame:
    """Newest feature row per symbol with company and sector names."""
    feats = features_of(t, symbol, only, features_path)
    return latest_features(feats, t.listed_symbols, t.sector_dim, as_of)


def sector_symbols(t: Tables, sector: str) -> DataFrame:
    """symbol_id of the listed symbols whose sector name equals ``sector``
    ignoring case."""
    names = t.sector_dim.where(F.lower("sector_name") == F.lower(F.lit(sector))).select("sector_id")
    return t.listed_symbols.join(F.broadcast(names), "sector_id", "left_semi").select("symbol_id")
