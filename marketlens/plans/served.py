"""Served views and screens: symbol lists, histories, sector pages, dashboard
figures and per-date summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import aggregates as agg
from marketlens.operators import screens as scr
from marketlens.operators import views
from marketlens.plans.common import latest_of, sector_symbols, store_today, tables


def list_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Active, non-benchmark symbols in ticker order with their sector."""
    t = tables(spark, root)
    return views.list_symbols(t.listed_symbols, t.sector_dim)


def prices_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Active bars with company, sector and the close-based intraday range."""
    t = tables(spark, root)
    return views.prices_enriched(t.stored_bars, t.listed_symbols, t.sector_dim)


def prices_with_calendar(
    spark: SparkSession, root: str, start: str = "2021-01-01", end: str = "2027-12-31"
) -> DataFrame:
    """Active bars inside the calendar with the low-based range and calendar
    attributes."""
    t = tables(spark, root)
    return views.prices_with_calendar(t.stored_bars, t.listed_symbols, t.sector_dim, start, end)


def intraday_range(spark: SparkSession, root: str) -> DataFrame:
    """Intraday range of each active bar over its close and over its low."""
    return views.intraday_range(tables(spark, root).stored_bars)


def date_snapshot(spark: SparkSession, root: str, day: str = "2020-03-02") -> DataFrame:
    """Every symbol's active bar on one date."""
    return views.date_snapshot(tables(spark, root).stored_bars, day)


def price_history(
    spark: SparkSession, root: str, symbol: str = "qvmx", start=None, end=None, today=None
) -> DataFrame:
    """One symbol's bars in a range, newest first. Without ``today`` the
    store's newest bar date stands in for it."""
    t = tables(spark, root)
    if today is None and end is None:
        today = store_today(t)
    return views.price_history(
        t.stored_bars, t.listed_symbols, t.sector_dim, symbol, start, end, today
    )


def benchmark_context(spark: SparkSession, root: str) -> DataFrame:
    """Each active bar with that date's benchmark closes as a map."""
    t = tables(spark, root)
    return views.benchmark_context(t.stored_bars, t.index_closes)


def sector_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per date and sector: symbols, mean, min, max close, volume, checksum."""
    t = tables(spark, root)
    return agg.sector_daily_summary(t.stored_bars, t.listed_symbols, t.sector_dim)


def approx_sector_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per date and sector with sketches: approximate distinct symbols and
    median close, exact volume."""
    t = tables(spark, root)
    return agg.approx_sector_daily_summary(t.stored_bars, t.listed_symbols, t.sector_dim)


def sector_average_all_dates(spark: SparkSession, root: str) -> DataFrame:
    """Per sector over all active bars."""
    t = tables(spark, root)
    return agg.sector_average_all_dates(t.stored_bars, t.listed_symbols, t.sector_dim)


def table_row_counts(spark: SparkSession, root: str, may_be_empty=()) -> DataFrame:
    """Row counts of the store tables; fails when a required one is empty."""
    t = tables(spark, root)
    return agg.table_row_counts(
        {
            "sector_dim": t.sector_dim,
            "listed_symbols": t.listed_symbols,
            "stored_bars": t.stored_bars,
            "index_closes": t.index_closes,
        },
        may_be_empty,
    )


def period_stats(
    spark: SparkSession, root: str, start: str = "2019-01-01", end: str = "2019-12-31"
) -> DataFrame:
    """Per symbol over a date range: counts, dates and change figures."""
    return agg.period_stats(tables(spark, root).stored_bars, start, end)


def recent_bars(
    spark: SparkSession, root: str, start: str = "2016-01-01", end: str = "2025-12-31", n: int = 30
) -> DataFrame:
    """Each symbol's newest ``n`` active bars in a range."""
    return scr.recent_bars(tables(spark, root).stored_bars, start, end, n)


def sector_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Listed symbols per sector with totals."""
    return agg.sector_distribution(list_symbols(spark, root))


def signal_breadth(
    spark: SparkSession, root: str, as_of=None, features_path: str | None = None
) -> DataFrame:
    """Bullish and bearish counts and percentages of the latest signals."""
    return agg.signal_breadth(latest_of(tables(spark, root), as_of, features_path=features_path))


def sector_breadth(
    spark: SparkSession, root: str, as_of=None, features_path: str | None = None
) -> DataFrame:
    """Bullish and bearish counts of the latest signals per sector."""
    return agg.sector_breadth(latest_of(tables(spark, root), as_of, features_path=features_path))


def top_bullish(
    spark: SparkSession, root: str, k: int = 8, as_of=None, features_path: str | None = None
) -> DataFrame:
    """The ``k`` bullish-labelled symbols with the highest RSI."""
    return scr.top_bullish(latest_of(tables(spark, root), as_of, features_path=features_path), k)


def _board_latest(t, listed, limit: int, as_of, features_path=None):
    """Latest features of the first ``limit`` listed tickers only: the board's
    symbols (at most ``limit`` rows) cut the input before the feature job."""
    first = listed.select("symbol_code").orderBy("symbol_code").limit(limit)
    ids = t.listed_symbols.join(F.broadcast(first), "symbol_code", "left_semi").select("symbol_id")
    return latest_of(t, as_of, only=ids, features_path=features_path)


def signal_board(
    spark: SparkSession, root: str, limit: int = 20, as_of=None, features_path: str | None = None
) -> DataFrame:
    """The first listed tickers with their latest signal and BUY/SELL."""
    t = tables(spark, root)
    listed = views.list_symbols(t.listed_symbols, t.sector_dim)
    return scr.signal_board(listed, _board_latest(t, listed, limit, as_of, features_path), limit)


def dashboard_overview(
    spark: SparkSession, root: str, limit: int = 20, as_of=None, features_path: str | None = None
) -> DataFrame:
    """Dashboard headline figures over the signal board."""
    t = tables(spark, root)
    listed = views.list_symbols(t.listed_symbols, t.sector_dim)
    board = scr.signal_board(listed, _board_latest(t, listed, limit, as_of, features_path), limit)
    return scr.dashboard_overview(board, listed)


def sector_view(
    spark: SparkSession, root: str, sector: str = "technology", features_path: str | None = None
) -> DataFrame:
    """A sector page with each symbol's latest label and the sector's counts;
    only that sector's symbols are computed or read."""
    t = tables(spark, root)
    latest = latest_of(t, only=sector_symbols(t, sector), features_path=features_path)
    return scr.sector_view(latest, sector)


def market_data_view(
    spark: SparkSession, root: str, symbol: str = " qvmx ", start=None, end=None, today=None
) -> DataFrame:
    """A market-data page: the newest 30 bars of a range with change figures.
    Without ``today`` the store's newest bar date stands in for it."""
    t = tables(spark, root)
    if today is None and end is None:
        today = store_today(t)
    return scr.market_data_view(
        t.stored_bars, t.listed_symbols, t.sector_dim, symbol, start, end, today
    )


def signal_interpretation(
    spark: SparkSession, root: str, as_of=None, features_path: str | None = None
) -> DataFrame:
    """Each symbol's latest signal read as zones and states."""
    latest = latest_of(tables(spark, root), as_of, features_path=features_path)
    return scr.signal_interpretation(latest)

