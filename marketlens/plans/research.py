"""Research queries: what was known when, gaps in the history, and performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import history, peers, performance
from marketlens.operators.staging import stage_landed_prices
from marketlens.plans import features
from marketlens.plans.common import tables
from marketlens.runtime import run_folder


def bar_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each landed bar, with the time it was known."""
    return history.bar_versions(tables(spark, root).bar_landing)


def delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """What each delivery brought, and which symbols failed to arrive in it."""
    t = tables(spark, root)
    return history.delivery_report(t.bar_landing, t.listed_symbols)


def missing_bars(spark: SparkSession, root: str) -> DataFrame:
    """Gaps in each symbol's stored history, and what landed bars could fill."""
    t = tables(spark, root)
    return history.missing_bars(t.stored_bars, stage_landed_prices(t.bar_landing))


def benchmark_beta(spark: SparkSession, root: str) -> DataFrame:
    """Beta, correlation and excess return of every symbol and index."""
    t = tables(spark, root)
    return performance.benchmark_beta(t.stored_bars, t.index_closes)


def backtest_rule_signal(spark: SparkSession, root: str) -> DataFrame:
    """How often the rule signal was right, and what following it earned."""
    return performance.backtest_rule_signal(tables(spark, root).stored_bars)


def sector_indexes(spark: SparkSession, root: str) -> DataFrame:
    """A daily index of each sector from its members' returns."""
    t = tables(spark, root)
    return performance.sector_indexes(t.stored_bars, t.listed_symbols, t.sector_dim)


def correlated_symbols(spark: SparkSession, root: str) -> DataFrame:
    """The ten symbols that move most closely with each symbol."""
    return peers.correlated_symbols(features.daily_returns(spark, root))


def indicator_returns(spark: SparkSession, root: str) -> DataFrame:
    """What the market's fifths by each indicator earned on the next day."""
    return peers.indicator_returns(tables(spark, root).stored_bars)


def point_in_time_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the research data set without look-ahead: each landed bar's
    indicators as they stood when it first arrived."""
    out = out or run_folder(spark, "point_in_time_features")
    history.point_in_time_features(tables(spark, root).bar_landing).write.parquet(out)
    return spark.read.parquet(out)
