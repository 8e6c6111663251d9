"""Dimension maintenance: sectors, symbols, benchmarks and the calendar.

New dimension rows get increasing keys after the current maximum, ranked by
their natural key; existing rows and keys never change. The ranking is the
parallel global row number, and the current maximum is one aggregate that
reaches the new rows as a scalar subquery.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.scalars import mapped_sector_code, sector_code
from marketlens.operators.ranking import global_row_number
from marketlens.runtime import broadcast_if_small


def assign_keys(new_rows: DataFrame, existing: DataFrame, key: str, natural_key: str) -> DataFrame:
    """Give ``new_rows`` the keys max(existing key) + rank by natural key."""
    base = existing.agg(F.coalesce(F.max(key), F.lit(0)).cast("long")).scalar()
    ranked = global_row_number(new_rows, [natural_key], "_rank")
    return ranked.withColumn(key, base + F.col("_rank")).drop("_rank")


def sector_codes(profiles: DataFrame) -> DataFrame:
    """Every distinct profile sector name with its code and whether the fixed
    map gave it."""
    names = profiles.where(F.col("sector").isNotNull()).select(
        F.col("sector").alias("sector_name")
    ).distinct()
    return names.select(
        "sector_name",
        sector_code("sector_name").alias("sector_code"),
        mapped_sector_code("sector_name").isNotNull().alias("mapped"),
    )


def new_sectors(sectors: DataFrame, profiles: DataFrame) -> DataFrame:
    """Profile sector names (trimmed) the sector dimension lacks, ignoring
    case, keyed and coded, with ``code_collides``."""
    names = (
        profiles.select(F.trim(F.col("sector")).alias("name"))
        .where(F.col("name").isNotNull() & (F.col("name") != ""))
        .groupBy(F.lower("name").alias("_lname"))
        .agg(F.min("name").alias("sector_name"))
    )
    known = sectors.select(F.lower("sector_name").alias("_lname"))
    absent = names.join(F.broadcast(known), "_lname", "left_anti").select(
        "sector_name", sector_code("sector_name").alias("sector_code")
    )
    keyed = assign_keys(absent, sectors, "sector_id", "sector_name")
    codes = (
        sectors.select("sector_code")
        .unionByName(absent.select("sector_code"))
        .groupBy("sector_code")
        .agg(F.count(F.lit(1)).alias("_holders"))
    )
    return keyed.join(F.broadcast(codes), "sector_code").select(
        F.col("sector_id").cast("bigint").alias("sector_id"),
        "sector_name",
        "sector_code",
        (F.col("_holders") > 1).alias("code_collides"),
    )


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """One profile per symbol: the latest as_of_date; among several such rows
    the smallest by company_name, industry, sector, market_cap, currency,
    exchange, country, NULLs last.

    A min over a struct whose fields encode that order, so duplicates
    combine before the shuffle.
    """
    fields = ("company_name", "industry", "sector", "market_cap", "currency", "exchange", "country")
    order = [(-F.unix_date("as_of_date")).alias("_neg_date")]
    for f in fields:
        order += [F.col(f).isNull().alias(f"_null_{f}"), F.col(f).alias(f)]
    picked = profiles.groupBy("symbol").agg(
        F.min(F.struct(*order, F.col("as_of_date").alias("as_of_date"))).alias("_p")
    )
    return picked.select("symbol", *[F.col(f"_p.{f}").alias(f) for f in fields], "_p.as_of_date")


def new_symbols(
    symbols: DataFrame, profiles: DataFrame, sectors: DataFrame, added_sectors: DataFrame | None = None
) -> DataFrame:
    """Profile symbols the symbol dimension lacks, with their sector key."""
    fresh = latest_profiles(profiles).join(
        broadcast_if_small(symbols.select(F.col("symbol_code").alias("symbol"))),
        "symbol",
        "left_anti",
    )
    all_sectors = sectors.select("sector_id", "sector_name")
    if added_sectors is not None:
        all_sectors = all_sectors.unionByName(added_sectors.select("sector_id", "sector_name"))
    by_name = all_sectors.groupBy(F.lower("sector_name").alias("_lname")).agg(
        F.min("sector_id").alias("sector_id")
    )
    with_sector = fresh.withColumn("_lname", F.lower(F.trim("sector"))).join(
        F.broadcast(by_name), "_lname", "left"
    )
    keyed = assign_keys(
        with_sector.withColumnRenamed("symbol", "symbol_code"), symbols, "symbol_id", "symbol_code"
    )
    return keyed.select(
        F.col("symbol_id").cast("bigint").alias("symbol_id"),
        "symbol_code",
        "company_name",
        F.col("sector_id").cast("bigint").alias("sector_id"),
        "industry",
        F.col("market_cap").cast("bigint").alias("market_cap"),
        "currency",
        "exchange",
        "country",
        F.col("as_of_date").alias("metadata_date"),
        F.lit(False).alias("is_benchmark"),
        F.lit(True).alias("is_active"),
    )


def register_benchmarks(
    symbols: DataFrame, index_closes: DataFrame, today, benchmark_sector_id: int = 1
) -> DataFrame:
    """A dimension row per index ticker the symbol dimension lacks."""
    if isinstance(today, str):
        today = dt.date.fromisoformat(today)
    tickers = (
        index_closes.where(F.col("symbol_code").isNotNull())
        .select("symbol_code")
        .distinct()
        .join(broadcast_if_small(symbols.select("symbol_code")), "symbol_code", "left_anti")
    )
    keyed = assign_keys(tickers, symbols, "symbol_id", "symbol_code")
    return keyed.select(
        F.col("symbol_id").cast("bigint").alias("symbol_id"),
        "symbol_code",
        F.concat(F.col("symbol_code"), F.lit(" Index")).alias("company_name"),
        F.lit(benchmark_sector_id).cast("bigint").alias("sector_id"),
        F.lit("Index").alias("industry"),
        F.lit(None).cast("bigint").alias("market_cap"),
        F.lit("USD").alias("currency"),
        F.lit("INDEX").alias("exchange"),
        F.lit("United States").alias("country"),
        F.lit(True).alias("is_benchmark"),
        F.lit(today).alias("metadata_date"),
        F.lit(True).alias("is_active"),
    )


def calendar_dim(spark: SparkSession, start="2021-01-01", end="2027-12-31") -> DataFrame:
    """One row per calendar day between two inclusive bounds.

    The calendar grows with the span, not the data; ``fiscal_year`` and
    ``is_trading_day`` are left NULL (see ``mark_trading_days``).
    """
    days = spark.range(1).select(
        F.explode(
            F.sequence(F.lit(dt.date.fromisoformat(str(start))), F.lit(dt.date.fromisoformat(str(end))))
        ).alias("full_date")
    )
    d = F.col("full_date")
    return days.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("date_key"),
        "full_date",
        F.year(d).alias("year_num"),
        F.quarter(d).alias("quarter_num"),
        F.month(d).alias("month_num"),
        F.date_format(d, "MMM").alias("month_name"),
        F.weekofyear(d).alias("week_num"),
        (F.dayofweek(d) - 1).alias("day_of_week_num"),
        F.date_format(d, "E").alias("day_of_week_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        (d == F.last_day(d)).alias("is_month_end"),
        ((d == F.last_day(d)) & (F.month(d) % 3 == 0)).alias("is_quarter_end"),
        ((F.month(d) == 12) & (F.dayofmonth(d) == 31)).alias("is_year_end"),
        F.lit(None).cast("boolean").alias("is_trading_day"),
        F.lit(None).cast("int").alias("fiscal_year"),
    )


def mark_trading_days(
    spark: SparkSession, bars: DataFrame, start="2021-01-01", end="2027-12-31"
) -> DataFrame:
    """The calendar with ``is_trading_day``: true where an active bar has
    that date. Bars are reduced to their distinct dates before the join."""
    cal = calendar_dim(spark, start, end).select("date_key", "full_date")
    traded = (
        bars.where(F.col("is_active"))
        .select(F.col("price_date").alias("full_date"))
        .distinct()
        .withColumn("_traded", F.lit(True))
    )
    return cal.join(traded, "full_date", "left").select(
        "date_key", "full_date", F.coalesce(F.col("_traded"), F.lit(False)).alias("is_trading_day")
    )
