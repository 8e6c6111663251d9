"""The full load of the store and the store-to-warehouse copy.

The full load runs the loaders in dependency order (sectors, symbols,
benchmark registration, prices, features, benchmark closes, validation).
Each step writes its output into the run folder and the next step reads
that written version, so a retried stage never recomputes earlier steps and
the lineage stays short. The report lists true counts per step and outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import aggregates, dimensions, loads
from marketlens.operators.indicators import active_feature_table
from marketlens.operators.views import prices_enriched
from marketlens.plans.common import store_today, tables
from marketlens.runtime import run_folder
from marketlens.sources.jdbc import lower_case_columns


def _count(df: DataFrame, step: str, outcome: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(step).alias("step"), F.lit(outcome).alias("outcome"), "rows"
    )


def load_source_store(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load sectors, symbols, benchmarks, prices, features and benchmark
    closes in order, validate row counts, and report (step, outcome, rows)."""
    out = out or run_folder(spark, "full_load")
    t = tables(spark, root)
    stamp = F.current_timestamp().cast("timestamp_ntz")

    sectors_added = dimensions.new_sectors(t.sector_dim, t.symbol_profiles)
    sectors_added.write.parquet(f"{out}/sector_dim_added")
    sectors_added = spark.read.parquet(f"{out}/sector_dim_added")
    sector_dim = t.sector_dim.unionByName(
        sectors_added.select(
            "sector_id", "sector_name", "sector_code",
            stamp.alias("created_at"), stamp.alias("updated_at"), F.lit(True).alias("is_active"),
        )
    )

    symbols_added = dimensions.new_symbols(
        t.listed_symbols, t.symbol_profiles, t.sector_dim, sectors_added
    )
    symbols_added.write.parquet(f"{out}/listed_symbols_added")
    symbols_added = spark.read.parquet(f"{out}/listed_symbols_added")
    symbols = t.listed_symbols.select("symbol_id", "symbol_code", "sector_id", "is_active").unionByName(
        symbols_added.select("symbol_id", "symbol_code", "sector_id", "is_active")
    )

    bench_added = dimensions.register_benchmarks(symbols, t.index_closes, store_today(t))
    bench_added.write.parquet(f"{out}/benchmarks_added")
    bench_added = spark.read.parquet(f"{out}/benchmarks_added")
    symbols = symbols.unionByName(bench_added.select("symbol_id", "symbol_code", "sector_id", "is_active"))

    inserted = loads.insert_new_prices(t.bar_landing, t.stored_bars, symbols)
    inserted.write.parquet(f"{out}/stored_bars_added")
    inserted = spark.read.parquet(f"{out}/stored_bars_added")
    outcomes = loads.insert_outcomes(t.bar_landing, t.stored_bars, symbols)
    outcomes.write.parquet(f"{out}/price_outcomes")

    store = t.stored_bars.select(
        "symbol_id", "symbol_code", "price_date", "close_price", "is_active"
    ).unionByName(
        inserted.select("symbol_id", "symbol_code", "price_date", "close_price", F.lit(True).alias("is_active"))
    )
    typed = loads.typed_feature_facts(active_feature_table(store, carry=("symbol_id",)))
    typed.write.partitionBy("fits").parquet(f"{out}/fact_features_typed")
    typed = spark.read.parquet(f"{out}/fact_features_typed").withColumn("fits", F.col("fits").cast("boolean"))

    bench_facts = loads.build_fact_benchmarks(t.index_closes, symbols)
    bench_facts.write.parquet(f"{out}/fact_benchmarks")
    bench_facts = spark.read.parquet(f"{out}/fact_benchmarks")

    counts = aggregates.table_row_counts(
        {
            "sector_dim": sector_dim,
            "listed_symbols": symbols,
            "stored_bars": store,
            "index_closes": t.index_closes,
        }
    )
    counts.write.parquet(f"{out}/validation")
    counts = spark.read.parquet(f"{out}/validation")

    report = (
        _count(sectors_added, "sector_dim", "inserted")
        .unionByName(_count(symbols_added, "listed_symbols", "inserted"))
        .unionByName(_count(bench_added, "benchmarks", "registered"))
        .unionByName(
            spark.read.parquet(f"{out}/price_outcomes").select(
                F.lit("stored_bars").alias("step"), "outcome", F.col("count").alias("rows")
            )
        )
        .unionByName(_count(typed.where("fits"), "fact_features", "inserted"))
        .unionByName(_count(typed.where(~F.col("fits")), "fact_features", "rejected"))
        .unionByName(_count(bench_facts, "fact_benchmarks", "inserted"))
        .unionByName(
            counts.select(
                F.lit("validation").alias("step"),
                F.concat(F.col("table_name"), F.lit(":"), F.col("status")).alias("outcome"),
                "row_count",
            ).withColumnRenamed("row_count", "rows")
        )
    )
    return report


def migrate_store_to_warehouse(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Copy the store's tables and views into the warehouse layout with
    lower-cased column names, appending in bulk; returns rows copied per
    table. ``marketlens.sources.jdbc`` reads and writes the same tables
    over JDBC when the stores are SQL databases."""
    out = out or run_folder(spark, "warehouse")
    t = tables(spark, root)
    copies = {
        "dim_sector": t.sector_dim,
        "dim_symbol": t.listed_symbols,
        "fact_prices": t.stored_bars,
        "v_prices_enriched": prices_enriched(t.stored_bars, t.listed_symbols, t.sector_dim),
        "v_sector_daily_summary": aggregates.sector_daily_summary(
            t.stored_bars, t.listed_symbols, t.sector_dim
        ),
    }
    report = None
    for name, df in copies.items():
        lower_case_columns(df).write.mode("append").parquet(f"{out}/{name}")
        copied = _count(spark.read.parquet(f"{out}/{name}"), name, "copied")
        report = copied if report is None else report.unionByName(copied)
    return report
