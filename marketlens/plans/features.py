"""Indicator queries over the active stored bars.

Each single-indicator query selects its columns from the shared window pass;
Catalyst prunes the window expressions it does not need, and only queries
that need the EMAs run the grouped pandas step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.scalars import rule_signal as rule_signal_expr
from marketlens.operators import indicators as ind
from marketlens.operators import views
from marketlens.plans.common import features_of, latest_of, sector_symbols, tables
from marketlens.runtime import run_folder


def _window_bars(spark: SparkSession, root: str) -> DataFrame:
    bars = ind.active_bars(tables(spark, root).stored_bars).select(
        "symbol_code", "price_date", "close_price"
    )
    return ind.with_window_features(bars)


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Daily return of every active bar: close over the previous close, minus one."""
    return _window_bars(spark, root).select("symbol_code", "price_date", "daily_return")


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    """5-, 20- and 50-row simple moving averages of close for every active bar."""
    return _window_bars(spark, root).select("symbol_code", "price_date", "ma_5", "ma_20", "ma_50")


def annualized_volatility(spark: SparkSession, root: str) -> DataFrame:
    """20-row annualised volatility of daily returns for every active bar."""
    return _window_bars(spark, root).select("symbol_code", "price_date", "volatility_20d")


def relative_strength(spark: SparkSession, root: str) -> DataFrame:
    """14-row RSI with simple means for every active bar."""
    return _window_bars(spark, root).select("symbol_code", "price_date", "rsi_14")


def bollinger_bands(spark: SparkSession, root: str) -> DataFrame:
    """20-row Bollinger bands and the close's position between them."""
    return _window_bars(spark, root).select(
        "symbol_code", "price_date", "bb_upper", "bb_lower", "bb_position"
    )


def next_day_labels(spark: SparkSession, root: str) -> DataFrame:
    """1 if the next active bar closes strictly higher, else 0."""
    return _window_bars(spark, root).select("symbol_code", "price_date", "target_next_day_up")


def macd_lines(spark: SparkSession, root: str) -> DataFrame:
    """Fast and slow EMAs of close, the MACD line and its signal line."""
    bars = ind.active_bars(tables(spark, root).stored_bars).select(
        "symbol_code", "price_date", F.col("close_price").cast("double").alias("close_price")
    )
    return ind.with_ema_lines(bars).select(
        "symbol_code", "price_date", "ema_fast", "ema_slow", "macd", "macd_signal"
    )


def exponential_average(
    spark: SparkSession, root: str, column: str = "close_price", span: int = 200
) -> DataFrame:
    """Exponential average of one price or volume column over any span."""
    bars = ind.active_bars(tables(spark, root).stored_bars).select("symbol_code", "price_date", column)
    return ind.exponential_average(bars, column, span).select("symbol_code", "price_date", "ema")


def rolling_returns(spark: SparkSession, root: str) -> DataFrame:
    """Returns over 5, 20 and 60 rows back, across year ends."""
    bars = ind.active_bars(tables(spark, root).stored_bars)
    return bars.select(
        "symbol_code",
        "price_date",
        *[
            ind.rolling_return_expr(n).cast("double").alias(f"return_{n}d")
            for n in (5, 20, 60)
        ],
    )


def ytd_returns(spark: SparkSession, root: str) -> DataFrame:
    """Return against the symbol's first active close of the same year."""
    bars = ind.active_bars(tables(spark, root).stored_bars)
    ret = F.try_divide(F.col("close_price"), ind.ytd_base_expr()) - F.lit(1)
    return bars.select("symbol_code", "price_date", ret.cast("double").alias("return_ytd"))


def build_feature_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Compute every indicator and the label for all symbols in one job and
    write the feature table, laid out by symbol bucket and keeping symbol_id
    so the served queries can read it (``features_path``); returns its
    feature columns as read back."""
    from marketlens.plans.loading import write_feature_table

    out = out or f"{run_folder(spark, 'features')}/price_features"
    write_feature_table(features_of(tables(spark, root)), out)
    return spark.read.parquet(out).select(
        "symbol_code", "price_date", "close_price", *ind.FEATURE_COLUMNS
    )


def rule_signal(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based BUY/SELL for every feature row from RSI and MACD."""
    f = features_of(tables(spark, root))
    return f.select(
        "symbol_code",
        "price_date",
        rule_signal_expr("macd", "macd_signal", "rsi_14").alias("rule_signal"),
    )


def latest_features(
    spark: SparkSession, root: str, as_of=None, features_path: str | None = None
) -> DataFrame:
    """Each symbol's newest feature row with company and sector names."""
    return latest_of(tables(spark, root), as_of, features_path=features_path)


def latest_signal(
    spark: SparkSession, root: str, symbol: str = "QVMX", features_path: str | None = None
) -> DataFrame:
    """One symbol's latest signal (default: the broad-market proxy QVMX)."""
    code = F.upper(F.lit(symbol))
    latest = latest_of(tables(spark, root), symbol=code, features_path=features_path)
    return views.latest_signal(latest, symbol)


def sector_signals(
    spark: SparkSession, root: str, sector: str = "technology", features_path: str | None = None
) -> DataFrame:
    """Latest label and RSI of every symbol in a sector named case-insensitively;
    only that sector's symbols are computed or read."""
    t = tables(spark, root)
    latest = latest_of(t, only=sector_symbols(t, sector), features_path=features_path)
    return views.sector_signals(latest, sector)


def symbol_summary(
    spark: SparkSession, root: str, symbol: str = "QVMX", features_path: str | None = None
) -> DataFrame:
    """One symbol's summary from its latest features and the bar of that date."""
    t = tables(spark, root)
    code = F.upper(F.lit(symbol))
    latest = latest_of(t, symbol=code, features_path=features_path)
    return views.symbol_summary(latest, t.listed_symbols, t.stored_bars, symbol)


def symbol_time_series(
    spark: SparkSession,
    root: str,
    symbol: str = "QVMX",
    start: str = "2019-01-01",
    end: str = "2019-12-31",
) -> DataFrame:
    """One symbol's active bars in a range, oldest first, with its features."""
    t = tables(spark, root)
    feats = features_of(t, F.lit(symbol))
    return views.symbol_time_series(t.stored_bars, feats, symbol, start, end)
