"""Load jobs: staging, store inserts and merges, warehouse facts, dimension
maintenance, the returns mart and file extracts.

Jobs never write over the tables they read. Each run writes into its own
folder under the shared checkpoint root (``run_folder``) unless the caller
names an output, and returns what it wrote as read back, which also cuts
the lineage of later steps. Where an input feeds two outputs, it is typed
and written once, and both outputs are derived from that write.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import dimensions as dims
from marketlens.operators import loads
from marketlens.operators import marts
from marketlens.operators import staging
from marketlens.operators.indicators import active_feature_table
from marketlens.operators.views import as_date
from marketlens.plans.common import landing_clock, store_today, tables
from marketlens.runtime import (
    computed_once,
    mark_owned,
    path_exists,
    require_replaceable,
    run_folder,
)
from marketlens.runs import Runs
from marketlens.sources.csv_files import write_market_csv


def _clock_literal(t, now):
    """``now`` as given, else the newest landing time as a scalar subquery."""
    if now is None:
        return landing_clock(t)
    if isinstance(now, str):
        now = dt.datetime.fromisoformat(now)
    return F.lit(now).cast("timestamp_ntz")


# ---------------------------------------------------------------------------
# Staging


def stage_landed_prices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean, type and de-duplicate every landed row into one valid bar per
    (code, date), the latest landing winning; invalid rows go to a
    quarantine with their reasons.

    Both outputs come from the same typing and rules, so valid plus
    quarantined rows equal the input. Each is one pruned scan of the landing
    table: the quarantine keeps a few per cent of the rows, and the staged
    bars are reduced map-side before their shuffle, so neither writes the
    landing table a second time.
    """
    out = out or run_folder(spark, "staging")
    landing = tables(spark, root).bar_landing
    staging.quarantine_bad_bars(landing).write.parquet(f"{out}/quarantine")
    staging.stage_landed_prices(landing).write.parquet(f"{out}/staged")
    return spark.read.parquet(f"{out}/staged")


def quarantine_bad_bars(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row breaking a data rule, with the rule names."""
    return staging.quarantine_bad_bars(tables(spark, root).bar_landing)


def unknown_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Valid landed bars whose ticker the symbol dimension lacks, per ticker."""
    t = tables(spark, root)
    return staging.unknown_tickers(t.bar_landing, t.listed_symbols)


# ---------------------------------------------------------------------------
# The price store


def insert_new_prices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Idempotent insert of landed bars for keys the store lacks.

    The inserted rows are complete store rows, appended as a new part of the
    store under ``out``; the outcome counts (inserted, already present,
    unknown symbol, rejected) are written beside them. Each run has its own
    part and report. Earlier runs' rows count as stored, so running again
    with the same ``out`` inserts and returns nothing.
    """
    out = out or run_folder(spark, "insert_prices")
    added, run = f"{out}/stored_bars_added", f"run={uuid.uuid4().hex}"
    t = tables(spark, root)
    store = t.stored_bars
    if path_exists(spark, added):
        store = store.unionByName(spark.read.schema(store.schema).parquet(f"{added}/run=*"))
    inserted = loads.insert_new_prices(t.bar_landing, store, t.listed_symbols)
    outcomes = loads.insert_outcomes(t.bar_landing, store, t.listed_symbols)
    outcomes.write.parquet(f"{out}/report/{run}")
    loads.as_store_rows(inserted, store, landing_clock(t)).write.parquet(f"{added}/{run}")
    return spark.read.parquet(f"{added}/{run}").select(
        "symbol_id", "symbol_code", "price_date", *loads.PRICE_VALUES, "batch_id"
    )


def upsert_prices(
    spark: SparkSession,
    root: str,
    batch_id: str = "ingest_merge",
    now=None,
    out: str | None = None,
) -> DataFrame:
    """Merge unprocessed landed bars into the store: insert new keys, update
    a bar only when its close or volume changed.

    Writes the merged store to a new location (never over the store being
    read) and the counts per action; returns the per-key actions. ``now``
    defaults to the newest landing time.
    """
    out = out or run_folder(spark, "upsert_prices")
    t = tables(spark, root)
    clock = _clock_literal(t, now)
    actions = loads.upsert_prices(t.bar_landing, t.stored_bars, t.listed_symbols, batch_id, clock)
    actions.write.parquet(f"{out}/actions")
    acted = spark.read.parquet(f"{out}/actions")
    acted.groupBy("action").count().write.parquet(f"{out}/report")
    loads.apply_upsert(t.stored_bars, acted, clock).write.parquet(f"{out}/stored_bars")
    return acted.drop("source_system")


FEATURE_BUCKETS = 1024


def symbol_bucket(col: str = "symbol_code"):
    """Stable bucket of a symbol: the feature table's layout, so a symbol's
    rows can be replaced by overwriting one bucket folder."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(FEATURE_BUCKETS)).cast("int")


def write_feature_table(features: DataFrame, path: str) -> None:
    """Write features laid out by symbol bucket, as a table this library
    may later refresh in place.

    Rows are dealt by the hash of their bucket: each bucket is one file, and
    the features are computed in one pass, which a range partition, sampling
    its bounds first, would need twice.
    """
    bucketed = features.withColumn("symbol_bucket", symbol_bucket())
    bucketed.repartition("symbol_bucket").write.partitionBy("symbol_bucket").parquet(path)
    mark_owned(features.sparkSession, path)


def refresh_feature_buckets(
    spark: SparkSession, path: str, refreshed: DataFrame, affected: DataFrame
) -> None:
    """Replace the rows of the affected symbols in the feature table at
    ``path`` by ``refreshed`` (their full recomputation).

    Only the buckets that hold an affected symbol are rewritten, with
    dynamic partition overwrite: each keeps its unaffected symbols' rows and
    takes the refreshed rows of the affected ones. Spark puts the new buckets
    in place only after all of them are written, so the table can be read for it.
    """
    if not _is_owned(spark, path):
        raise PermissionError(f"{path} is not a feature table written by write_feature_table")
    current = spark.read.parquet(path)
    buckets = affected.select(symbol_bucket().alias("symbol_bucket")).distinct()
    kept = current.join(buckets, "symbol_bucket", "left_semi").join(
        affected, "symbol_code", "left_anti"
    )
    fresh = refreshed.withColumn("symbol_bucket", symbol_bucket())
    (
        kept.unionByName(fresh.select(*kept.columns))
        .repartition("symbol_bucket")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("symbol_bucket")
        .parquet(path)
    )


def _is_owned(spark: SparkSession, path: str) -> bool:
    try:
        require_replaceable(spark, path)
    except PermissionError:
        return False
    return True


def recompute_after_corrections(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """After the merge of unprocessed deliveries, recompute the features of
    every affected symbol in full and emit the rows that changed or are new.

    The feature table (laid out by symbol bucket) takes the refreshed rows
    of the affected symbols only; other symbols' rows are not touched.
    """
    out = out or run_folder(spark, "recompute")
    t = tables(spark, root)
    clock = landing_clock(t)
    actions = loads.upsert_prices(t.bar_landing, t.stored_bars, t.listed_symbols, "recompute", clock)
    actions.write.parquet(f"{out}/actions")
    acted = spark.read.parquet(f"{out}/actions")
    changed = acted.where(F.col("action").isin("insert", "update"))
    changed.groupBy("symbol_code").agg(F.min("price_date").alias("first_change")).write.parquet(f"{out}/affected")
    first_changes = spark.read.parquet(f"{out}/affected")
    affected = first_changes.select("symbol_code")
    new_store = loads.apply_upsert(t.stored_bars, acted, clock)
    table = f"{out}/price_features"
    write_feature_table(active_feature_table(t.stored_bars), table)
    # The affected symbols' new features are computed once and serve both
    # the change report and the refresh of their buckets.
    active_feature_table(new_store.join(affected, "symbol_code", "left_semi")).write.parquet(
        f"{out}/affected_features"
    )
    refreshed = spark.read.parquet(f"{out}/affected_features")
    marts.changed_since(refreshed, first_changes).write.parquet(f"{out}/since")
    since = spark.read.parquet(f"{out}/since")
    old = marts.rows_since(spark.read.parquet(table), since)
    marts.diff_features(marts.rows_since(refreshed, since), old).write.parquet(f"{out}/refreshed_features")
    refresh_feature_buckets(spark, table, refreshed, affected)
    return spark.read.parquet(f"{out}/refreshed_features")


# ---------------------------------------------------------------------------
# Warehouse facts


def build_fact_prices(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse price facts from the staged landed bars."""
    t = tables(spark, root)
    staged = staging.stage_landed_prices(t.bar_landing)
    return loads.build_fact_prices(staged, t.listed_symbols, t.sector_dim)


def unmerged(landing: DataFrame, done: DataFrame | None) -> DataFrame:
    """Landed rows of unprocessed batches that no committed run has taken."""
    pending = landing.where(~F.col("is_processed"))
    return pending if done is None else pending.join(F.broadcast(done.select("batch_id")), "batch_id", "left_anti").select(*landing.columns)


def promote_landed_batches(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Promote every unprocessed landed batch into the price facts, and mark
    those batches processed.

    The names of the batches, their facts (laid out by date) and their landed rows
    with ``is_processed = true`` become visible together when the run commits. A
    rerun with the same ``out`` takes the batches that no committed run has, so a
    stop anywhere neither repeats facts nor leaves rows unmarked.
    """
    runs = Runs(spark, out or run_folder(spark, "promote"))
    t = tables(spark, root)
    pending = unmerged(t.bar_landing, runs.whole("promoted_batches"))
    batches = runs.write("promoted_batches", pending.select("batch_id").distinct())
    pending = pending.join(F.broadcast(batches), "batch_id", "left_semi").select(*pending.columns)
    staged = staging.latest_per_key(
        staging.valid_landing(pending).select(*staging.STAGED_COLUMNS)
    ).select(*staging.STAGED_COLUMNS)
    loads.append_facts(loads.build_fact_prices(staged, t.listed_symbols, t.sector_dim), runs.part("fact_prices"))
    runs.write("bar_landing_promoted", pending.withColumn("is_processed", F.lit(True)))
    runs.commit()
    return runs.whole("fact_prices")


def build_fact_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Feature facts at storage precision, appended to the feature fact
    table; rows whose values do not fit are counted as rejected.

    Only keys the table lacks are written, so running again with the same
    ``out`` adds nothing. The features are computed once, into a folder of the
    run whose partitions ``fits=true`` and ``fits=false`` tell the two apart.
    """
    out = out or run_folder(spark, "fact_features")
    t = tables(spark, root)
    run = f"run={uuid.uuid4().hex}"
    typed = loads.typed_feature_facts(active_feature_table(t.stored_bars, carry=("symbol_id",)))
    typed.write.partitionBy("fits").parquet(f"{out}/typed/{run}")
    typed = spark.read.schema(typed.schema).parquet(f"{out}/typed/{run}")
    facts = typed.where("fits").drop("fits")
    table = f"{out}/fact_features"
    if path_exists(spark, table):
        present = spark.read.parquet(table).select("symbol_key", "date_key")
        facts = facts.join(present, ["symbol_key", "date_key"], "left_anti").select(*facts.columns)
    facts.write.mode("append").parquet(table)
    typed.agg(F.count_if(~F.col("fits")).alias("rejected")).write.parquet(f"{out}/report/{run}")
    return spark.read.parquet(table)


def build_fact_benchmarks(spark: SparkSession, root: str, today=None) -> DataFrame:
    """Benchmark closes keyed by symbol and date, after registering unseen
    index tickers."""
    t = tables(spark, root)
    today = today if today is not None else store_today(t)
    added = dims.register_benchmarks(t.listed_symbols, t.index_closes, as_date(today))
    return loads.build_fact_benchmarks(t.index_closes, t.listed_symbols, added)


# ---------------------------------------------------------------------------
# Dimensions


def sector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Code every profile sector name."""
    return dims.sector_codes(tables(spark, root).symbol_profiles)


def load_sector_dim(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sectors named in the profiles that the sector dimension lacks,
    appended to a new version of the dimension."""
    out = out or run_folder(spark, "sector_dim")
    t = tables(spark, root)
    added = dims.new_sectors(t.sector_dim, t.symbol_profiles)
    added.write.parquet(f"{out}/added")
    result = spark.read.parquet(f"{out}/added")
    stamp = F.current_timestamp().cast("timestamp_ntz")
    t.sector_dim.unionByName(
        result.select(
            "sector_id",
            "sector_name",
            "sector_code",
            stamp.alias("created_at"),
            stamp.alias("updated_at"),
            F.lit(True).alias("is_active"),
        )
    ).write.parquet(f"{out}/sector_dim")
    return result


def load_symbol_dim(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Symbols from the profiles that the symbol dimension lacks, with their
    sector key; appended to a new version of the dimension."""
    out = out or run_folder(spark, "symbol_dim")
    t = tables(spark, root)
    sectors_added = dims.new_sectors(t.sector_dim, t.symbol_profiles)
    added = dims.new_symbols(t.listed_symbols, t.symbol_profiles, t.sector_dim, sectors_added)
    added.write.parquet(f"{out}/added")
    result = spark.read.parquet(f"{out}/added")
    _append_symbols(t.listed_symbols, result, f"{out}/listed_symbols")
    return result


def _append_symbols(symbols: DataFrame, added: DataFrame, path: str) -> None:
    """Write the symbol dimension with ``added`` appended (existing rows
    unchanged; audit columns stamped now, source system ``profiles``)."""
    stamp = F.current_timestamp().cast("timestamp_ntz")
    new_rows = added.select(
        *[c for c in added.columns],
        F.lit("profiles").alias("source_system"),
        stamp.alias("created_at"),
        stamp.alias("updated_at"),
    )
    symbols.unionByName(new_rows, allowMissingColumns=True).select(*symbols.columns).write.parquet(path)


def register_benchmarks(spark: SparkSession, root: str, today=None, out: str | None = None) -> DataFrame:
    """Index tickers the symbol dimension lacks, as index rows. ``today``
    defaults to the store's newest bar date."""
    out = out or run_folder(spark, "benchmarks_dim")
    t = tables(spark, root)
    today = today if today is not None else store_today(t)
    added = dims.register_benchmarks(t.listed_symbols, t.index_closes, as_date(today))
    added.write.parquet(f"{out}/added")
    result = spark.read.parquet(f"{out}/added")
    _append_symbols(t.listed_symbols, result, f"{out}/listed_symbols")
    return result


def mark_trading_days(
    spark: SparkSession, root: str, start: str = "2021-01-01", end: str = "2027-12-31"
) -> DataFrame:
    """The calendar with its trading-day flag."""
    return dims.mark_trading_days(spark, tables(spark, root).stored_bars, start, end)


# ---------------------------------------------------------------------------
# Marts and reconciliation


def refresh_returns_mart(spark: SparkSession, root: str, now=None, out: str | None = None) -> DataFrame:
    """Rebuild the returns mart in full, laid out by date_key (range
    partitioned and sorted, so date filters prune files and row groups).
    ``now`` defaults to the newest landing time."""
    out = out or f"{run_folder(spark, 'returns_mart')}/mart_returns"
    t = tables(spark, root)
    mart = marts.returns_mart(t.stored_bars, _clock_literal(t, now))
    require_replaceable(spark, out)
    with computed_once(mart) as rows:
        (
            rows.repartitionByRange("date_key")
            .sortWithinPartitions("date_key", "symbol_code")
            .write.mode("overwrite")
            .parquet(out)
        )
    mark_owned(spark, out)
    return spark.read.parquet(out)


def reconcile_stores(spark: SparkSession, root: str) -> DataFrame:
    """Per date and sector, row counts and close checksums of the price
    store against the warehouse facts built from the staged landings."""
    t = tables(spark, root)
    facts = loads.build_fact_prices(
        staging.stage_landed_prices(t.bar_landing), t.listed_symbols, t.sector_dim
    )
    return marts.reconcile_stores(t.stored_bars, t.listed_symbols, t.sector_dim, facts)


# ---------------------------------------------------------------------------
# File extracts


def _bars_csv_frame(bars: DataFrame) -> DataFrame:
    return bars.select(
        F.col("symbol_code").alias("symbol"),
        F.col("price_date").alias("date"),
        F.col("open_price").alias("open"),
        F.col("high_price").alias("high"),
        F.col("low_price").alias("low"),
        F.col("close_price").alias("close"),
        F.col("volume").alias("volume"),
    )


def export_bars_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the active stored bars as headed CSV, replacing an earlier
    export in the same folder, and report the rows written."""
    out = out or f"{run_folder(spark, 'export')}/bars_csv"
    bars = tables(spark, root).stored_bars.where("is_active")
    rows = write_market_csv(_bars_csv_frame(bars), out, replace=True)
    return spark.createDataFrame([(out, rows)], "path string, rows_written bigint")


def extract_market_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The extract job: staged bars, their features (all symbols in one job),
    benchmark closes and the latest company metadata, as four headed CSV
    folders; returns the rows written per file."""
    from marketlens.operators.indicators import feature_table
    from marketlens.operators.reshape import clean_index_closes

    out = out or run_folder(spark, "extract")
    t = tables(spark, root)
    staged_path = f"{out}/_staged"
    staging.stage_landed_prices(t.bar_landing).write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    counts = {}
    counts["prices_raw"] = write_market_csv(
        _bars_csv_frame(staged), f"{out}/prices_raw", replace=True
    )
    feats = feature_table(staged, carry=("open_price", "high_price", "low_price", "volume"))
    feature_frame = feats.select(
        F.col("symbol_code").alias("symbol"),
        F.col("price_date").alias("date"),
        F.col("open_price").alias("open"),
        F.col("high_price").alias("high"),
        F.col("low_price").alias("low"),
        F.col("close_price").alias("close"),
        "volume",
        "daily_return",
        "ma_5",
        "ma_20",
        "ma_50",
        "volatility_20d",
        "rsi_14",
        "macd",
        "macd_signal",
        "bb_upper",
        "bb_lower",
        "bb_position",
        "target_next_day_up",
    )
    counts["prices_features"] = write_market_csv(
        feature_frame, f"{out}/prices_features", replace=True
    )
    bench = clean_index_closes(t.index_closes).select(
        F.col("price_date").alias("date"),
        F.col("close_price").alias("close"),
        F.col("symbol_code").alias("symbol"),
    )
    counts["benchmarks"] = write_market_csv(bench, f"{out}/benchmarks", replace=True)
    profiles = t.symbol_profiles
    newest = profiles.groupBy("symbol").agg(F.max("as_of_date").alias("as_of_date"))
    meta = profiles.join(newest, ["symbol", "as_of_date"], "left_semi").distinct()
    counts["company_metadata"] = write_market_csv(
        meta.select(
            "symbol",
            "company_name",
            "sector",
            "industry",
            "market_cap",
            "currency",
            "exchange",
            "country",
            "as_of_date",
        ),
        f"{out}/company_metadata",
        replace=True,
    )
    return spark.createDataFrame(
        sorted(counts.items()), "file_name string, rows_written bigint"
    )
