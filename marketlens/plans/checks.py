"""Data checks, row-level access, the run log and incremental extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import access, extract, quality, reshape, runlog
from marketlens.operators.indicators import active_feature_table
from marketlens.operators.loads import build_fact_features
from marketlens.operators.staging import stage_landed_prices
from marketlens.plans.common import features_of, tables
from marketlens.runtime import run_folder


def check_bars(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every stored bar against the price rules; accepted and rejected rows
    are written separately (one pass, split by the ``passed`` flag)."""
    out = out or run_folder(spark, "check_bars")
    checked = quality.check_bars(tables(spark, root).stored_bars)
    checked.write.partitionBy("passed").parquet(f"{out}/checked")
    return spark.read.parquet(f"{out}/checked").select(
        "price_id", F.col("passed").cast("boolean").alias("passed"), "failed_rules"
    )


def check_columns(spark: SparkSession, root: str) -> DataFrame:
    """Metadata and run-log rows breaking a column rule."""
    t = tables(spark, root)
    return quality.check_columns(t.symbol_profiles, t.run_events)


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Duplicated values of the store's declared unique keys."""
    t = tables(spark, root)
    return quality.check_unique_keys(t.sector_dim, t.listed_symbols, t.stored_bars, t.access_grants)


def check_references(
    spark: SparkSession, root: str, start: str = "2021-01-01", end: str = "2027-12-31"
) -> DataFrame:
    """Child rows whose foreign key has no parent."""
    t = tables(spark, root)
    return quality.check_references(
        t.listed_symbols, t.access_grants, t.stored_bars, t.sector_dim, start, end
    )


def visible_prices(
    spark: SparkSession, root: str, login: str = "QUANT_0000000", roles=()
) -> DataFrame:
    """The stored bars a login may read."""
    t = tables(spark, root)
    return access.visible_prices(t.stored_bars, t.listed_symbols, t.access_grants, login, roles)


def blocked_writes(
    spark: SparkSession, root: str, login: str = "QUANT_0000000", roles=()
) -> DataFrame:
    """Staged incoming bars a login may not write."""
    t = tables(spark, root)
    incoming = stage_landed_prices(t.bar_landing)
    return access.blocked_writes(incoming, t.listed_symbols, t.access_grants, login, roles)


def _feature_facts(t, features_path: str | None) -> DataFrame:
    return build_fact_features(features_of(t, features_path=features_path))


def visible_features(
    spark: SparkSession, root: str, login: str = "QUANT_0000000", roles=(), features_path: str | None = None
) -> DataFrame:
    """The feature facts a login may read.

    They are computed, or read from the feature table at ``features_path``,
    before the filter, so their values don't depend on the reader.
    """
    t = tables(spark, root)
    facts = _feature_facts(t, features_path)
    return access.visible_rows(facts, t.listed_symbols, t.access_grants, login, roles, key="symbol_key").select(*facts.columns)


def blocked_feature_writes(
    spark: SparkSession, root: str, login: str = "QUANT_0000000", roles=(), features_path: str | None = None
) -> DataFrame:
    """Incoming feature facts a login may not write."""
    t = tables(spark, root)
    facts = _feature_facts(t, features_path)
    return access.blocked_feature_writes(facts, t.listed_symbols, t.access_grants, login, roles)


def write_features_if_permitted(
    facts: DataFrame, path: str, symbols: DataFrame, grants: DataFrame, login: str, roles=()
) -> None:
    """Append feature facts to ``path`` only when the login may write all of them."""
    access.refuse_blocked(access.blocked_feature_writes(facts, symbols, grants, login, roles))
    facts.write.mode("append").parquet(path)


def write_if_permitted(
    incoming: DataFrame,
    path: str,
    symbols: DataFrame,
    grants: DataFrame,
    login: str,
    roles=(),
) -> None:
    """Append ``incoming`` bars to ``path`` only when the login may write all
    of them; a single blocked row refuses the whole write."""
    access.refuse_blocked(access.blocked_writes(incoming, symbols, grants, login, roles))
    incoming.write.mode("append").parquet(path)


def effective_grants(spark: SparkSession, root: str) -> DataFrame:
    """Sectors each login can see and the listed symbols each opens."""
    t = tables(spark, root)
    return access.effective_grants(t.access_grants, t.sector_dim, t.listed_symbols)


def etl_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per load run from the start and end events."""
    return runlog.etl_run_summary(tables(spark, root).run_events)


def run_history(
    spark: SparkSession, root: str, pipeline: str = "market_extract_load"
) -> DataFrame:
    """A pipeline's runs, newest first."""
    return runlog.run_history(etl_run_summary(spark, root), pipeline)


def next_watermark(spark: SparkSession, root: str) -> DataFrame:
    """The watermark for the next incremental extract."""
    t = tables(spark, root)
    return runlog.next_watermark(t.run_events, t.stored_bars)


def extract_since_watermark(
    spark: SparkSession,
    root: str,
    watermark="2019-01-01 00:00:00",
    batch_size: int = 50000,
) -> DataFrame:
    """The oldest page of active bars loaded after a watermark."""
    t = tables(spark, root)
    return extract.extract_since_watermark(t.stored_bars, t.listed_symbols, watermark, batch_size)


def extract_all_pages(
    spark: SparkSession,
    root: str,
    watermark="1970-01-01 00:00:00",
    batch_size: int = 5000,
    out: str | None = None,
) -> DataFrame:
    """Every page of the incremental extract; the final cursor is recorded
    for the next run."""
    out = out or run_folder(spark, "extract_pages")
    t = tables(spark, root)
    pages = extract.extract_all_pages(t.stored_bars, t.listed_symbols, watermark, batch_size)
    pages.write.parquet(f"{out}/pages")
    written = spark.read.parquet(f"{out}/pages")
    extract.final_cursor(written).write.parquet(f"{out}/cursor")
    return written.select("page", "position", "symbol_id", "price_date", "created_at")


def feature_extract_since(
    spark: SparkSession, root: str, watermark="2019-01-01 00:00:00", batch_size: int = 50000
) -> DataFrame:
    """The oldest page of feature rows whose bars were loaded after a watermark."""
    bars = tables(spark, root).stored_bars
    # Every active bar has one feature row, so the page's end shows before any is computed.
    end = extract.page_end(bars.where("is_active").where(extract.after_cursor(watermark)), batch_size)
    feats = active_feature_table(bars, carry=("created_at",))
    return extract.feature_extract_since(extract.loaded_until(feats, end), watermark, batch_size)


def clean_index_closes(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark closes as (date, close, symbol) without missing values."""
    return reshape.clean_index_closes(tables(spark, root).index_closes)


def replay_payload(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """A replayable JSON payload for every landed row, stored with the row."""
    out = out or run_folder(spark, "payloads")
    landing = tables(spark, root).bar_landing
    stored = reshape.with_replay_payload(landing)
    stored.write.parquet(f"{out}/bar_landing_payloads")
    return spark.read.parquet(f"{out}/bar_landing_payloads").select(
        "landing_id", "payload", "from_raw"
    )


__all__ = [
    "blocked_writes",
    "check_bars",
    "check_columns",
    "check_references",
    "check_unique_keys",
    "clean_index_closes",
    "effective_grants",
    "etl_run_summary",
    "extract_all_pages",
    "extract_since_watermark",
    "feature_extract_since",
    "next_watermark",
    "replay_payload",
    "run_history",
    "visible_prices",
]
