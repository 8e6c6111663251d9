"""Views over the star schema and the served symbol and sector queries.

Dimensions join by their surrogate keys. The sector dimension is fixed and
tiny, so it is always broadcast; the symbol dimension grows with the market,
so it is broadcast only when the plan's size estimate is small and is
otherwise a shuffle join that adaptive execution may still switch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.scalars import intraday_range_pct
from marketlens.operators.indicators import FEATURE_COLUMNS, active_bars
from marketlens.runtime import broadcast_if_small

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price", "volume")

LATEST_FEATURE_COLUMNS = (
    "symbol_code",
    "company_name",
    "sector_name",
    "sector_code",
    "price_date",
    "daily_return",
    "ma_5",
    "ma_20",
    "ma_50",
    "rsi_14",
    "macd",
    "macd_signal",
    "volatility_20d",
    "bb_upper",
    "bb_lower",
    "bb_position",
    "target_next_day_up",
)


def as_date(value) -> Column:
    """A date given as a date, an ISO text or a Column, as a Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def symbol_dim(symbols: DataFrame, *cols: str) -> DataFrame:
    """Selected symbol columns, broadcast when small enough."""
    return broadcast_if_small(symbols.select(*cols))


def sector_dim(sectors: DataFrame, *cols: str) -> DataFrame:
    """Selected sector columns; the sector dimension is fixed at a few rows."""
    return F.broadcast(sectors.select(*cols))


def list_symbols(symbols: DataFrame, sectors: DataFrame) -> DataFrame:
    """Active, non-benchmark symbols with their sector, in ticker order."""
    listed = symbols.where(F.col("is_active") & ~F.col("is_benchmark")).select(
        "symbol_code", "company_name", "sector_id", "industry", "exchange", "country"
    )
    return (
        listed.join(sector_dim(sectors, "sector_id", "sector_name"), "sector_id")
        .select(
            "symbol_code",
            "company_name",
            F.col("sector_name").alias("sector"),
            "industry",
            "exchange",
            "country",
        )
        .orderBy("symbol_code")
    )


def prices_enriched(bars: DataFrame, symbols: DataFrame, sectors: DataFrame) -> DataFrame:
    """Active bars with company, sector and the close-based intraday range."""
    active = active_bars(bars).select("symbol_id", "symbol_code", "price_date", *PRICE_COLUMNS)
    return (
        active.join(
            symbol_dim(symbols, "symbol_id", "company_name", "sector_id", "industry"),
            "symbol_id",
        )
        .join(sector_dim(sectors, "sector_id", "sector_name", "sector_code"), "sector_id")
        .select(
            "symbol_id",
            "symbol_code",
            "price_date",
            *PRICE_COLUMNS,
            "company_name",
            "sector_name",
            "sector_code",
            "industry",
            intraday_range_pct("high_price", "low_price", "close_price").alias(
                "intraday_range_pct"
            ),
        )
    )


def prices_with_calendar(
    bars: DataFrame,
    symbols: DataFrame,
    sectors: DataFrame,
    start="2021-01-01",
    end="2027-12-31",
) -> DataFrame:
    """Active bars inside the calendar with company, sector, the low-based
    intraday range and calendar attributes.

    The calendar attributes are functions of the date, so the calendar join
    reduces to a range filter that Parquet row-group statistics can prune.
    """
    d = F.col("price_date")
    active = active_bars(bars).where(d.between(as_date(start), as_date(end)))
    return (
        active.select("symbol_id", "symbol_code", "price_date", *PRICE_COLUMNS)
        .join(
            symbol_dim(symbols, "symbol_id", "company_name", "sector_id", "industry"),
            "symbol_id",
        )
        .join(sector_dim(sectors, "sector_id", "sector_name", "sector_code"), "sector_id")
        .select(
            "symbol_id",
            "symbol_code",
            "price_date",
            *PRICE_COLUMNS,
            "company_name",
            "sector_name",
            "sector_code",
            "industry",
            intraday_range_pct("high_price", "low_price", "low_price").alias(
                "intraday_range_pct"
            ),
            F.year(d).alias("year_num"),
            F.quarter(d).alias("quarter_num"),
            F.date_format(d, "MMM").alias("month_name"),
            (d == F.last_day(d)).alias("is_month_end"),
            ((d == F.last_day(d)) & (F.month(d) % 3 == 0)).alias("is_quarter_end"),
        )
    )


def intraday_range(bars: DataFrame) -> DataFrame:
    """Range of each active bar as a percentage of its close and of its low."""
    return active_bars(bars).select(
        "symbol_code",
        "price_date",
        intraday_range_pct("high_price", "low_price", "close_price").alias("range_pct_close"),
        intraday_range_pct("high_price", "low_price", "low_price").alias("range_pct_low"),
    )


def date_snapshot(bars: DataFrame, day) -> DataFrame:
    """Every symbol's active bar on one date."""
    return (
        active_bars(bars)
        .where(F.col("price_date") == as_date(day))
        .select("symbol_id", "symbol_code", *PRICE_COLUMNS)
    )


def latest_features(
    features: DataFrame, symbols: DataFrame, sectors: DataFrame, as_of=None, keep=()
) -> DataFrame:
    """Each symbol's newest feature row (on or before ``as_of`` when given),
    with company and sector names.

    ``features`` must carry symbol_id; ``keep`` names extra feature
    columns to return. The cut-off applies after the
    features were computed over the full history. The newest row per symbol
    comes from a rank-1 window on the symbol partitioning the feature job
    already produced, so this adds no shuffle.
    """
    rows = features
    if as_of is not None:
        rows = rows.where(F.col("price_date") <= as_date(as_of))
    newest = Window.partitionBy("symbol_code").orderBy(F.col("price_date").desc())
    top = rows.withColumn("_rank", F.row_number().over(newest)).where("_rank = 1")
    return (
        top.join(symbol_dim(symbols, "symbol_id", "company_name", "sector_id"), "symbol_id")
        .join(sector_dim(sectors, "sector_id", "sector_name", "sector_code"), "sector_id")
        .select(*LATEST_FEATURE_COLUMNS, *keep)
    )


def latest_signal(latest: DataFrame, symbol: str) -> DataFrame:
    """One symbol's latest indicator signal; no row for an unknown symbol."""
    return latest.where(F.col("symbol_code") == F.upper(F.lit(symbol))).select(
        "symbol_code",
        "company_name",
        "sector_name",
        "price_date",
        "rsi_14",
        "macd",
        "macd_signal",
        "bb_position",
        "ma_5",
        "ma_20",
        "volatility_20d",
        "target_next_day_up",
    )


def in_sector(latest: DataFrame, sector: str) -> DataFrame:
    """Latest rows whose sector name equals ``sector`` ignoring letter case."""
    return latest.where(F.lower(F.col("sector_name")) == F.lower(F.lit(sector)))


def sector_signals(latest: DataFrame, sector: str) -> DataFrame:
    """Latest label and RSI of every symbol of a sector, by ticker."""
    return (
        in_sector(latest, sector)
        .select("symbol_code", "company_name", "price_date", "target_next_day_up", "rsi_14")
        .orderBy("symbol_code")
    )


def symbol_summary(
    latest: DataFrame, symbols: DataFrame, bars: DataFrame, symbol: str
) -> DataFrame:
    """One symbol's latest features with its active listing and the active
    bar of the feature date; empty when any of them is missing."""
    code = F.upper(F.lit(symbol))
    feat = latest.where(F.col("symbol_code") == code).select(
        "symbol_code",
        "sector_name",
        "price_date",
        "target_next_day_up",
        "rsi_14",
        "macd",
        "bb_position",
    )
    listing = symbols.where(F.col("is_active") & (F.col("symbol_code") == code)).select(
        "symbol_code", "company_name", "industry"
    )
    bar = active_bars(bars).where(F.col("symbol_code") == code).select(
        "symbol_code", "price_date", "close_price"
    )
    return (
        feat.join(listing, "symbol_code")
        .join(bar, ["symbol_code", "price_date"])
        .select(
            "symbol_code",
            "company_name",
            F.col("sector_name").alias("sector"),
            "industry",
            F.col("close_price").alias("latest_close"),
            F.col("price_date").alias("latest_date"),
            "target_next_day_up",
            "rsi_14",
            "macd",
            "bb_position",
        )
    )


def history_bounds(start=None, end=None, today=None, days: int = 14):
    """Default range of the served history: ``end`` = today, ``start`` =
    ``end`` minus ``days`` days, both inclusive. Values may be dates, ISO
    texts or date Columns (for example a scalar subquery)."""
    if end is None:
        end = today if today is not None else dt.date.today()
    end = as_date(end)
    start = F.date_sub(end, days) if start is None else as_date(start)
    return start, end


def price_history(
    bars: DataFrame,
    symbols: DataFrame,
    sectors: DataFrame,
    symbol: str,
    start=None,
    end=None,
    today=None,
) -> DataFrame:
    """One symbol's active bars between two dates, newest first."""
    start, end = history_bounds(start, end, today)
    code = F.upper(F.lit(symbol))
    rows = active_bars(bars).where(
        (F.col("symbol_code") == code) & F.col("price_date").between(start, end)
    )
    return (
        rows.select("symbol_id", "symbol_code", "price_date", *PRICE_COLUMNS)
        .join(symbol_dim(symbols, "symbol_id", "company_name", "sector_id"), "symbol_id")
        .join(sector_dim(sectors, "sector_id", "sector_name"), "sector_id")
        .select(
            "price_date",
            "symbol_code",
            "company_name",
            "sector_name",
            *PRICE_COLUMNS,
            intraday_range_pct("high_price", "low_price", "close_price").alias(
                "intraday_range_pct"
            ),
        )
        .orderBy(F.col("price_date").desc())
    )


def symbol_time_series(
    bars: DataFrame, features: DataFrame, symbol: str, start, end
) -> DataFrame:
    """One symbol's active bars in a range, oldest first, with its features
    (computed over the full history) where they exist."""
    rows = active_bars(bars).where(
        (F.col("symbol_code") == F.lit(symbol))
        & F.col("price_date").between(as_date(start), as_date(end))
    )
    feats = features.where(F.col("symbol_code") == F.lit(symbol)).select(
        "symbol_code",
        "price_date",
        "daily_return",
        "ma_5",
        "ma_20",
        "ma_50",
        "rsi_14",
        "macd",
        "volatility_20d",
        "bb_position",
        "target_next_day_up",
    )
    return (
        rows.select("symbol_code", "price_date", *PRICE_COLUMNS)
        .join(feats, ["symbol_code", "price_date"], "left")
        .select(
            "price_date",
            *PRICE_COLUMNS,
            "daily_return",
            "ma_5",
            "ma_20",
            "ma_50",
            "rsi_14",
            "macd",
            "volatility_20d",
            "bb_position",
            "target_next_day_up",
        )
        .orderBy("price_date")
    )


def benchmark_context(bars: DataFrame, index_closes: DataFrame) -> DataFrame:
    """Each active bar with a map of that date's benchmark closes.

    Benchmark closes are reduced to one map per date before the join, so
    the join side grows with the calendar, not with the number of bars.
    """
    closes = (
        index_closes.where(F.col("close_price").isNotNull() & ~F.isnan("close_price"))
        .groupBy("price_date", "symbol_code")
        .agg(F.max("close_price").alias("close_price"))
        .groupBy("price_date")
        .agg(
            F.map_from_entries(
                F.array_sort(F.collect_list(F.struct("symbol_code", "close_price")))
            ).alias("index_closes")
        )
    )
    return (
        active_bars(bars)
        .select("symbol_code", "price_date", "close_price")
        .join(broadcast_if_small(closes), "price_date", "left")
        .select(
            "symbol_code",
            "price_date",
            "close_price",
            F.coalesce(
                F.col("index_closes"), F.create_map().cast("map<string,double>")
            ).alias("index_closes"),
        )
    )


__all__ = [
    "FEATURE_COLUMNS",
    "LATEST_FEATURE_COLUMNS",
    "benchmark_context",
    "date_snapshot",
    "history_bounds",
    "in_sector",
    "intraday_range",
    "latest_features",
    "latest_signal",
    "list_symbols",
    "price_history",
    "prices_enriched",
    "prices_with_calendar",
    "sector_signals",
    "symbol_summary",
    "symbol_time_series",
]
