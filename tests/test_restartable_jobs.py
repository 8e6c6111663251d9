"""Jobs that stop after any of their writes go on rightly when they run again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlens.plans import features, loading, nightly
from marketlens.runs import Runs
from marketlens.sources.tables import STORE_TABLES, table_path


class Stopped(Exception):
    pass


@pytest.fixture(scope="module")
def store(spark, sf0001, tmp_path_factory):
    """The small tables with the newest quarter of the landings unprocessed."""
    root = str(tmp_path_factory.mktemp("store"))
    for name in STORE_TABLES:
        table = spark.read.parquet(table_path(sf0001, name))
        if name == "bar_landing":
            batches = sorted(r.batch_id for r in table.select("batch_id").distinct().collect())
            table = table.withColumn("is_processed", F.col("batch_id") < batches[len(batches) * 3 // 4])
        table.write.parquet(table_path(root, name))
    return root


def stop_at(monkeypatch, table: str | None):
    """Let a run stop right after it wrote ``table``, or before it commits."""
    def write(self, name, rows, own=Runs.write):
        part = own(self, name, rows)
        if name == table:
            raise Stopped
        return part

    def commit(self, own=Runs.commit):
        if table is None:
            raise Stopped
        own(self)

    monkeypatch.setattr(Runs, "write", write)
    monkeypatch.setattr(Runs, "commit", commit)


def rows_of(df) -> list[str]:
    return sorted(map(str, df.collect()))


def test_promotion_stops_anywhere(spark, store, tmp_path, monkeypatch):
    whole = rows_of(loading.promote_landed_batches(spark, store))
    assert whole
    out = str(tmp_path / "promote")
    for table in ("promoted_batches", "bar_landing_promoted", None):
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            stop_at(patch, table)
            loading.promote_landed_batches(spark, store, out=out)
        assert Runs(spark, out).whole("fact_prices") is None
    assert rows_of(loading.promote_landed_batches(spark, store, out=out)) == whole
    assert rows_of(loading.promote_landed_batches(spark, store, out=out)) == whole
    marked = Runs(spark, out).whole("bar_landing_promoted")
    pending = spark.read.parquet(table_path(store, "bar_landing")).where("not is_processed")
    assert marked.where("is_processed").count() == pending.count() == marked.count()


def test_nightly_run_repeats_without_changes(spark, store, tmp_path, monkeypatch):
    out = str(tmp_path / "nightly")
    for table in ("stored_bars", "signals"):
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            stop_at(patch, table)
            nightly.nightly_refresh(spark, store, out=out)
    first = nightly.nightly_refresh(spark, store, out=out)
    counts = first.agg(F.sum("bars_inserted"), F.sum("bars_updated")).first()
    assert counts[0] > 0
    again = nightly.nightly_refresh(spark, store, out=out)
    assert again.where("bars_inserted + bars_updated > 0").count() == 0
    same = [c for c in first.columns if not c.startswith("bars_")]
    assert rows_of(first.select(*same)) == rows_of(again.select(*same))
    bars = Runs(spark, out).newest("stored_bars")
    assert bars.count() == bars.select("symbol_id", "price_date").distinct().count()
    assert bars.count() == spark.read.parquet(table_path(store, "stored_bars")).count() + counts[0]
    assert spark.read.parquet(f"{out}/run_log/*-start").count() == 4 and Runs(spark, out).whole("run_ends").count() == 2


def test_nightly_signals_equal_those_of_the_store_it_leaves(spark, sf0001):
    # Without unprocessed deliveries the rows describe the store as it is.
    found = nightly.nightly_refresh(spark, sf0001)
    latest = features.rule_signal(spark, sf0001).groupBy("symbol_code").agg(F.max_by("rule_signal", "price_date").alias("expected"))
    joined = found.join(latest, "symbol_code")
    assert joined.count() == found.count() == latest.count()
    assert joined.where("not signal <=> expected").count() <= 0.02 * found.count()  # rounding of near-equal lines


def test_warehouse_load_twice_and_refused(spark, sf0001, tmp_path, monkeypatch):
    out = str(tmp_path / "warehouse")
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        stop_at(patch, "fact_features")
        nightly.load_warehouse(spark, sf0001, out=out)
    first = {r.table_name: r for r in nightly.load_warehouse(spark, sf0001, out=out).collect()}
    assert tuple(first) == nightly.WAREHOUSE_TABLES and {r.status for r in first.values()} == {"OK"}
    assert rows_of(nightly.load_warehouse(spark, sf0001, out=out)) == sorted(map(str, first.values()))
    landing = spark.read.parquet(table_path(sf0001, "bar_landing"))
    assert first["raw_prices"].row_count == landing.count() and first["dim_date"].row_count == 2556
    benchmarks = loading.build_fact_benchmarks(spark, sf0001).agg(F.count("*"), F.sum("close_price")).first()
    assert tuple(first["fact_benchmarks"])[1:3] == tuple(benchmarks)
    with monkeypatch.context() as patch, pytest.raises(ValueError, match="dim_date"):
        patch.setattr(nightly.dimensions, "calendar_dim", lambda spark: spark.range(0).selectExpr("id as date_key"))
        nightly.load_warehouse(spark, sf0001)
