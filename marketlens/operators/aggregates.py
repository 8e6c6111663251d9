"""Grouped summaries of bars and signals.

Sums and means of decimal closes stay exact; every group-by uses Spark's
partial (map-side) aggregation, so a date or sector that holds a large share
of the bars is combined before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.indicators import active_bars
from marketlens.operators.views import as_date, sector_dim, symbol_dim


def bars_with_sector(bars: DataFrame, symbols: DataFrame, sectors: DataFrame) -> DataFrame:
    """Active bars joined to their symbol's sector (inner joins)."""
    return (
        active_bars(bars)
        .select("symbol_id", "price_date", "close_price", "volume")
        .join(symbol_dim(symbols, "symbol_id", "sector_id"), "symbol_id")
        .join(sector_dim(sectors, "sector_id", "sector_name", "sector_code"), "sector_id")
    )


def sector_daily_summary(bars: DataFrame, symbols: DataFrame, sectors: DataFrame) -> DataFrame:
    """Per (date, sector): distinct symbols, mean, min and max close, total
    volume and the exact close checksum."""
    g = (
        bars_with_sector(bars, symbols, sectors)
        .groupBy("price_date", "sector_name", "sector_code")
        .agg(
            F.countDistinct("symbol_id").alias("symbol_count"),
            F.sum("close_price").alias("close_checksum"),
            F.count("close_price").alias("_bars"),
            F.sum("volume").alias("total_volume"),
            F.min("close_price").alias("min_close"),
            F.max("close_price").alias("max_close"),
        )
    )
    return g.select(
        "price_date",
        "sector_name",
        "sector_code",
        "symbol_count",
        (F.col("close_checksum") / F.col("_bars")).cast("double").alias("avg_close"),
        F.col("total_volume").cast("bigint").alias("total_volume"),
        "min_close",
        "max_close",
        F.col("close_checksum").cast("decimal(22,4)").alias("close_checksum"),
    )


def approx_sector_daily_summary(
    bars: DataFrame,
    symbols: DataFrame,
    sectors: DataFrame,
    distinct_rsd: float = 0.01,
    median_accuracy: int = 10000,
) -> DataFrame:
    """Per (date, sector) with bounded-memory sketches: approximate distinct
    symbols (HyperLogLog++) and approximate median close (a quantile sketch
    whose answer is a close of the group), with the exact total volume."""
    return (
        bars_with_sector(bars, symbols, sectors)
        .groupBy("price_date", "sector_code")
        .agg(
            F.approx_count_distinct("symbol_id", distinct_rsd).alias("symbol_count_approx"),
            F.percentile_approx("close_price", 0.5, median_accuracy).alias(
                "median_close_approx"
            ),
            F.sum("volume").cast("bigint").alias("total_volume"),
        )
        .select(
            "price_date",
            "sector_code",
            F.col("symbol_count_approx").cast("bigint").alias("symbol_count_approx"),
            F.col("median_close_approx").cast("decimal(12,4)").alias("median_close_approx"),
            "total_volume",
        )
    )


def sector_average_all_dates(
    bars: DataFrame, symbols: DataFrame, sectors: DataFrame
) -> DataFrame:
    """Per sector over every active bar: distinct symbols, bars, exact mean,
    minimum and maximum close and total volume."""
    g = (
        bars_with_sector(bars, symbols, sectors)
        .groupBy("sector_name", "sector_code")
        .agg(
            F.countDistinct("symbol_id").alias("symbol_count"),
            F.count("close_price").alias("bar_count"),
            F.sum("close_price").alias("_sum"),
            F.min("close_price").alias("min_close"),
            F.max("close_price").alias("max_close"),
            F.sum("volume").alias("total_volume"),
        )
    )
    return g.select(
        "sector_name",
        "sector_code",
        "symbol_count",
        "bar_count",
        (F.col("_sum") / F.col("bar_count")).cast("double").alias("avg_close"),
        "min_close",
        "max_close",
        F.col("total_volume").cast("bigint").alias("total_volume"),
    )


def breadth_pct(bullish, total):
    """round(100 * bullish / total) halves up, as int; 0 when total is 0."""
    pct = F.try_divide(F.col(bullish).cast("decimal(20,0)") * 100, F.col(total))
    return F.coalesce(F.round(pct, 0).cast("int"), F.lit(0))


def signal_breadth(latest: DataFrame) -> DataFrame:
    """Bullish and bearish counts and percentages of the latest signals."""
    g = latest.agg(
        F.count_if(F.col("target_next_day_up") == 1).alias("bullish"),
        F.count_if(F.col("target_next_day_up") == 0).alias("bearish"),
        F.count(F.lit(1)).alias("total"),
    )
    return g.select(
        "bullish",
        "bearish",
        "total",
        breadth_pct("bullish", "total").alias("bullish_pct"),
        (F.lit(100) - breadth_pct("bullish", "total")).alias("bearish_pct"),
    )


def sector_breadth(latest: DataFrame) -> DataFrame:
    """Bullish and bearish counts of the latest signals per sector."""
    return latest.groupBy("sector_name").agg(
        F.count_if(F.col("target_next_day_up") == 1).alias("bullish"),
        F.count_if(F.col("target_next_day_up") == 0).alias("bearish"),
    )


def sector_distribution(listed: DataFrame) -> DataFrame:
    """Listed symbols per sector with the totals of symbols and sectors.

    The totals are taken over the per-sector counts, which hold one row per
    sector, so the unpartitioned window sees only that many rows.
    """
    per_sector = listed.groupBy("sector").agg(F.count(F.lit(1)).alias("symbol_count"))
    everything = Window.partitionBy()
    return per_sector.select(
        "sector",
        "symbol_count",
        F.sum("symbol_count").over(everything).cast("bigint").alias("total_symbols"),
        F.count(F.lit(1)).over(everything).alias("total_sectors"),
    )


def period_stats(bars: DataFrame, start, end) -> DataFrame:
    """Per symbol over an inclusive date range: latest close, bar count,
    first and last date, and the change from the first to the last close."""
    rows = active_bars(bars).where(F.col("price_date").between(as_date(start), as_date(end)))
    g = rows.groupBy("symbol_code").agg(
        F.count(F.lit(1)).alias("bar_count"),
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
        F.max_by("close_price", "price_date").alias("latest_close"),
        F.min_by("close_price", "price_date").alias("_first_close"),
    )
    change = F.when(F.col("bar_count") >= 2, F.col("latest_close") - F.col("_first_close"))
    return g.select(
        "symbol_code",
        "bar_count",
        "first_date",
        "last_date",
        "latest_close",
        change.cast("decimal(13,4)").alias("change"),
        F.try_divide(change * 100, F.col("_first_close")).cast("double").alias("change_pct"),
    )


def table_row_counts(tables: dict[str, DataFrame], may_be_empty=()) -> DataFrame:
    """Row count and OK/EMPTY per table; ``passed`` when no table outside
    ``may_be_empty`` is empty."""
    counted = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counted = one if counted is None else counted.unionByName(one)
    exempt = F.col("table_name").isin(list(may_be_empty)) if may_be_empty else F.lit(False)
    status = F.when(F.col("row_count") > 0, "OK").otherwise("EMPTY")
    failing = (status == "EMPTY") & ~exempt
    return counted.select(
        "table_name",
        "row_count",
        status.alias("status"),
        (~F.max(failing).over(Window.partitionBy())).alias("passed"),
    )
