"""The evening run and the full warehouse load, both safe to stop and repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.cleaning import to_decimal
from marketlens.functions.scalars import rule_signal
from marketlens.operators import dimensions, loads, marts, staging
from marketlens.operators.indicators import active_feature_table
from marketlens.plans.common import landing_clock, tables
from marketlens.plans.loading import unmerged
from marketlens.runs import Runs
from marketlens.runtime import run_folder

SIGNAL_INPUTS = ("rsi_14", "macd", "macd_signal")


def nightly_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge unprocessed deliveries into the price store, refresh features and
    returns, and give each symbol's newest signal.

    Every run with the same ``out`` continues from the store, features and merged
    batches that the last committed run left there. Features are computed anew
    only for symbols whose bars changed. ``run_log`` has a start row for each run,
    and an end row with its counts for each that committed.
    """
    runs = Runs(spark, out or run_folder(spark, "nightly"))
    t = tables(spark, root)
    clock = landing_clock(t)
    run_id = F.lit(runs.open).alias("run_id")
    spark.range(1).select(run_id, F.lit("RUNNING").alias("status"), F.current_timestamp().alias("at")).write.parquet(
        f"{runs.folder}/run_log/{runs.open}-start"
    )
    store = runs.newest("stored_bars")
    store = t.stored_bars if store is None else store
    pending = unmerged(t.bar_landing, runs.whole("merged_batches"))
    batches = runs.write("merged_batches", pending.select("batch_id").distinct())
    pending = pending.join(F.broadcast(batches), "batch_id", "left_semi").select(*pending.columns)

    runs.write("quarantine", staging.quarantine_bad_bars(pending))
    actions = runs.write("actions", loads.upsert_prices(pending, store, t.listed_symbols, f"nightly_{runs.open}", clock))
    merged = runs.write("stored_bars", loads.apply_upsert(store, actions, clock))

    changed = actions.where("action in ('insert', 'update')").groupBy("symbol_code").agg(
        F.count_if(F.col("action") == "insert").alias("bars_inserted"),
        F.count_if(F.col("action") == "update").alias("bars_updated"),
    )
    before = runs.newest("price_features")
    if before is None:
        features = active_feature_table(merged, carry=("symbol_id",))
    else:
        again = active_feature_table(merged.join(changed, "symbol_code", "left_semi"), carry=("symbol_id",))
        features = before.join(changed, "symbol_code", "left_anti").unionByName(again)
    features = runs.write("price_features", features)
    returns = runs.write("mart_returns", marts.returns_mart(merged, clock))

    typed = [to_decimal(c, *loads.FEATURE_FACT_TYPES[c]).alias(c) for c in SIGNAL_INPUTS]
    newest = features.groupBy("symbol_code").agg(F.max(F.struct("price_date", *SIGNAL_INPUTS)).alias("f"))
    last = returns.groupBy("symbol_code").agg(
        F.max(F.struct("price_date", "close_price", "return_20d", "return_ytd")).alias("r")
    )
    signals = (
        last.join(newest.select("symbol_code", "f.*").select("symbol_code", *typed), "symbol_code")
        .join(changed, "symbol_code", "left")
        .select(
            "symbol_code", "r.price_date", "r.close_price",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("bars_inserted", "bars_updated")],
            *SIGNAL_INPUTS, "r.return_20d", "r.return_ytd", rule_signal("macd", "macd_signal", "rsi_14").alias("signal"),
        )
    )
    signals = runs.write("signals", signals)
    runs.write("marked_landing", pending.withColumn("is_processed", F.lit(True)))
    ended = actions.agg(
        *[F.count_if(F.col("action") == a).alias(f"rows_{a}") for a in ("insert", "update", "unchanged", "error")]
    )
    runs.write("run_ends", ended.select(run_id, F.lit("SUCCESS").alias("status"), F.current_timestamp().alias("at"), *ended.columns))
    runs.commit()
    return signals


def load_warehouse(spark: SparkSession, root: str, source_system: str = "source_store", out: str | None = None) -> DataFrame:
    """Load dimensions, raw landings and facts in order, then validate them.

    One row per table with its row count, the exact sum of its closes and a
    status. Only rows that the warehouse at ``out`` lacks are written, so loading
    the same input again adds none. If a table other than the price facts is
    empty, the load fails and nothing of it becomes visible. ``load_report`` counts
    each fact table's skipped rows (unknown symbols) and rejected ones.
    """
    runs = Runs(spark, out or run_folder(spark, "warehouse_load"))
    t = tables(spark, root)
    now = t.bar_landing.agg(F.max("landed_at")).first()[0]

    def load(table: str, rows: DataFrame, keys: list[str]) -> DataFrame:
        """Add the rows whose keys ``table`` lacks; returns the whole table."""
        present = runs.whole(table)
        if present is not None:
            rows = rows.join(present.select(*keys), keys, "left_anti").select(*rows.columns)
        runs.write(table, rows)
        return runs.whole(table, own=True)

    def known(table: str, source: DataFrame) -> DataFrame:
        present = runs.whole(table)
        return source if present is None else present

    columns = ["sector_id", "sector_name", "sector_code"]
    sectors = known("dim_sector", t.sector_dim.select(*columns))
    sectors = load("dim_sector", sectors.unionByName(dimensions.new_sectors(sectors, t.symbol_profiles).select(*columns)), ["sector_id"])

    columns = ["symbol_id", "symbol_code", "company_name", "sector_id", "industry", "is_benchmark", "is_active"]
    symbols = known("dim_symbol", t.listed_symbols.select(*columns))
    added = runs.write("symbols_added", dimensions.new_symbols(symbols, t.symbol_profiles, sectors).select(*columns))
    symbols = symbols.unionByName(added)
    indexes = dimensions.register_benchmarks(symbols, t.index_closes, F.lit(now).cast("date")).select(*columns)
    symbols = load("dim_symbol", symbols.unionByName(indexes), ["symbol_id"])
    load("dim_date", dimensions.calendar_dim(spark), ["date_key"])

    load("raw_prices", t.bar_landing, ["landing_id"])
    staged = runs.write("staged", staging.stage_landed_prices(t.bar_landing))
    keys = ["symbol_key", "date_key"]

    def stamped(facts: DataFrame, prefix: str) -> DataFrame:
        return loads.stamp_batch(facts, prefix, source_system, now)

    prices = load("fact_prices", stamped(loads.build_fact_prices(staged, symbols, sectors), "prices"), keys)
    bars = prices.select(F.col("symbol_key").alias("symbol_id"), "symbol_code", "price_date", "close_price", "is_active")
    typed = runs.write("typed_features", loads.typed_feature_facts(active_feature_table(bars, carry=("symbol_id",))))
    load("fact_features", stamped(typed.where("fits").drop("fits"), "features"), keys)
    load("fact_benchmarks", stamped(loads.build_fact_benchmarks(t.index_closes, symbols), "bench"), keys)
    runs.write("processed_batches", t.bar_landing.where(~F.col("is_processed")).select("batch_id").distinct())

    codes = symbols.select("symbol_code")
    report = staged.join(codes, "symbol_code", "left_anti").agg(F.count("*").alias("skipped")).select(
        F.lit("fact_prices").alias("table_name"), "skipped",
        staging.quarantine_bad_bars(t.bar_landing).agg(F.count("*")).scalar().alias("rejected"),
    )
    none = F.lit(0).cast("long")
    report = report.unionByName(typed.select(F.lit("fact_features").alias("table_name"), "fits").groupBy("table_name").agg(
        F.max(none).alias("skipped"), F.count_if(~F.col("fits")).alias("rejected")
    ))
    closes = t.index_closes.select("symbol_code", "price_date").distinct().agg(F.count("*").alias("n"))
    loaded = runs.whole("fact_benchmarks", own=True).agg(F.count("*")).scalar()
    runs.write("load_report", report.unionByName(closes.select(
        F.lit("fact_benchmarks").alias("table_name"), none.alias("skipped"), (F.col("n") - loaded).alias("rejected")
    )))

    checked = None
    for table in WAREHOUSE_TABLES:
        close = F.sum("close_price") if table in ("fact_prices", "fact_benchmarks") else F.lit(None)
        row = runs.whole(table, own=True).agg(F.count("*").alias("row_count"), close.cast("decimal(22,4)").alias("close_checksum"))
        row = row.select(
            F.lit(table).alias("table_name"), "row_count", "close_checksum",
            F.when(F.col("row_count") > 0, "OK").otherwise("EMPTY").alias("status"),
        )
        checked = row if checked is None else checked.unionByName(row)
    checked = runs.write("validation", checked)
    empty = [r.table_name for r in checked.where("status = 'EMPTY' and table_name != 'fact_prices'").collect()]
    if empty:
        raise ValueError(f"load refused, empty tables: {', '.join(sorted(empty))}")
    runs.commit()
    return checked


WAREHOUSE_TABLES = ("dim_sector", "dim_symbol", "dim_date", "raw_prices", "fact_prices", "fact_features", "fact_benchmarks")
