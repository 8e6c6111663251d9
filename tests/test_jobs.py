"""Jobs on small made-up inputs: corrections, feature refresh, guarded
writes, CSV round trips and dimension maintenance."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.operators import dimensions, marts
from marketlens.operators.indicators import active_feature_table
from marketlens.plans.checks import write_if_permitted
from marketlens.plans.loading import refresh_feature_buckets, write_feature_table
from marketlens.sources import csv_files
from marketlens.sources.csv_files import read_metadata_csv, read_prices_csv, write_market_csv

D = Decimal
DAY = dt.date(2024, 1, 1)


def _bars(spark, closes_by_symbol):
    rows = []
    for sid, (code, closes) in enumerate(closes_by_symbol.items(), start=1):
        for i, c in enumerate(closes):
            rows.append((sid, code, DAY + dt.timedelta(days=i), D(str(c)), True))
    return spark.createDataFrame(
        rows,
        "symbol_id bigint, symbol_code string, price_date date, close_price decimal(12,4), is_active boolean",
    )


def test_a_correction_changes_later_rows_of_its_symbol_only(spark):
    old = _bars(spark, {"AAA": [10 + i % 3 for i in range(40)], "BBB": [20 + i % 4 for i in range(40)]})
    new = old.withColumn(
        "close_price",
        F.when((F.col("symbol_code") == "AAA") & (F.col("price_date") == DAY + dt.timedelta(days=30)),
               F.lit(D("99")).cast("decimal(12,4)")).otherwise(F.col("close_price")),
    )
    affected = spark.createDataFrame([("AAA",)], "symbol_code string")
    changed = marts.changed_features(old, new, affected).collect()
    days = sorted((r.price_date - DAY).days for r in changed)
    assert {r.symbol_code for r in changed} == {"AAA"}
    assert days[0] == 29  # the previous day's label changes too
    assert days[-1] == 39  # EMA-based values change to the end


def test_refresh_replaces_affected_symbols_only(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="features-"), "price_features")
    old = _bars(spark, {"AAA": [1, 2, 3, 4], "BBB": [5, 6, 7, 8]})
    write_feature_table(active_feature_table(old), path)
    new = _bars(spark, {"AAA": [1, 2, 3, 9, 10], "BBB": [5, 6, 7, 8]})
    affected = spark.createDataFrame([("AAA",)], "symbol_code string")
    refreshed = active_feature_table(new.join(affected, "symbol_code", "left_semi"))
    refresh_feature_buckets(spark, path, refreshed, affected)
    table = spark.read.parquet(path)
    aaa = table.where("symbol_code = 'AAA'").orderBy("price_date").collect()
    assert [r.close_price for r in aaa] == [1.0, 2.0, 3.0, 9.0, 10.0]
    assert table.where("symbol_code = 'BBB'").count() == 4


def test_write_is_refused_when_any_row_is_blocked(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="guarded-"), "bars")
    symbols = spark.createDataFrame([("AAA", 1), ("BBB", 2)], "symbol_code string, sector_id bigint")
    grants = spark.createDataFrame(
        [("trader", 1, True, None)],
        "login_name string, sector_id bigint, is_active boolean, revoked_at timestamp_ntz",
    )
    ok = spark.createDataFrame([("AAA", DAY)], "symbol_code string, price_date date")
    write_if_permitted(ok, target, symbols, grants, "TRADER")
    mixed = spark.createDataFrame([("AAA", DAY), ("BBB", DAY)], "symbol_code string, price_date date")
    with pytest.raises(PermissionError):
        write_if_permitted(mixed, target, symbols, grants, "trader")
    assert spark.read.parquet(target).count() == 1
    write_if_permitted(mixed, target, symbols, grants, "anyone", roles=["owner"])
    assert spark.read.parquet(target).count() == 3


def test_price_csv_round_trip_keeps_text_and_missing_values(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "prices")
    # Made-up delivered rows: padded and quoted codes, odd dates, gaps.
    rows = [
        ("AAA", "2024-01-02", 1.5, 2.0, 1.0, 1.75, 100.0),
        (" b,b ", "2024-01-03 00:00:00", None, 2.0, 1.0, 1.75, None),
        ('q"x', "31/12/2024", 1.0, 1.0, 1.0, 1.0, 0.5),
    ]
    df = spark.createDataFrame(
        rows, "symbol string, date string, open double, high double, low double, close double, volume double"
    )
    assert write_market_csv(df, folder) == 3
    back = {r.symbol: r for r in read_prices_csv(spark, folder).collect()}
    assert set(back) == {"AAA", " b,b ", 'q"x'}
    assert back[" b,b "].date == dt.date(2024, 1, 3) and back[" b,b "].open is None
    assert back['q"x'].date is None and back['q"x'].volume == 0.5


def test_metadata_csv_round_trip(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "meta")
    # Made-up company rows with commas, line breaks and Unicode.
    rows = [
        ("AAA", "Acme, Inc.", "Technology", "Software", 10, "USD", "NMS", "United States", DAY),
        ("ÅBC", "Line\nBreak Société", None, None, None, "EUR", "XPAR", "France", DAY),
    ]
    schema = (
        "symbol string, company_name string, sector string, industry string, market_cap bigint, "
        "currency string, exchange string, country string, as_of_date date"
    )
    df = spark.createDataFrame(rows, schema)
    write_market_csv(df, folder)
    back = sorted(read_metadata_csv(spark, folder).collect())
    assert [tuple(r) for r in back] == sorted(rows)


def test_new_sectors_flag_code_collisions(spark):
    sectors = spark.createDataFrame(
        [(1, "Technology", "TECH"), (4, "Consumer Cyclical", "CONS")],
        "sector_id bigint, sector_name string, sector_code string",
    )
    profiles = spark.createDataFrame(
        [("Consumer Staples ",), ("technology",), ("Aerospace",), ("aerospace",), (None,), ("",)],
        "sector string",
    )
    out = {r.sector_name: r for r in dimensions.new_sectors(sectors, profiles).collect()}
    assert set(out) == {"Aerospace", "Consumer Staples"}
    assert (out["Aerospace"].sector_id, out["Aerospace"].sector_code, out["Aerospace"].code_collides) == (5, "AERO", False)
    assert (out["Consumer Staples"].sector_id, out["Consumer Staples"].code_collides) == (6, True)


def test_new_symbols_take_latest_profile_and_sector(spark):
    symbols = spark.createDataFrame([(7, "OLD")], "symbol_id bigint, symbol_code string")
    sectors = spark.createDataFrame([(1, "Technology")], "sector_id bigint, sector_name string")
    profiles = spark.createDataFrame(
        [
            ("NEW", "New Co", "technology ", "Soft", 5, "USD", "NMS", "US", dt.date(2025, 12, 31)),
            ("NEW", "Older Name", "Energy", "Oil", 4, "USD", "NMS", "US", dt.date(2024, 6, 28)),
            ("OLD", "Changed", "Technology", "x", 1, "USD", "NMS", "US", dt.date(2025, 12, 31)),
        ],
        "symbol string, company_name string, sector string, industry string, market_cap bigint, "
        "currency string, exchange string, country string, as_of_date date",
    )
    (row,) = dimensions.new_symbols(symbols, profiles, sectors).collect()
    assert (row.symbol_id, row.symbol_code, row.company_name, row.sector_id) == (8, "NEW", "New Co", 1)
    assert row.metadata_date == dt.date(2025, 12, 31) and row.is_active and not row.is_benchmark


def test_served_queries_read_a_written_feature_table(spark, sf0001):
    from marketlens.plans import features, served

    table = os.path.join(tempfile.mkdtemp(prefix="served-"), "price_features")
    built = features.build_feature_table(spark, sf0001, out=table)
    assert "symbol_bucket" not in built.columns
    computed = sorted(served.signal_interpretation(spark, sf0001).collect())
    read = sorted(served.signal_interpretation(spark, sf0001, features_path=table).collect())
    assert computed == read
    assert features.latest_signal(spark, sf0001, features_path=table).collect() == (
        features.latest_signal(spark, sf0001).collect()
    )


def test_market_files_read_back_by_kind(spark):
    from marketlens.sources.csv_files import read_market_csv

    base = tempfile.mkdtemp(prefix="files-")
    feats = spark.createDataFrame(
        [("AAA", "2024-01-02", 1.0, 2.0, 0.5, 1.5, 10.0, None, None, None, None, None, None,
          0.0, 0.0, None, None, None, 1)],
        "symbol string, date string, open double, high double, low double, close double, volume double, "
        "daily_return double, ma_5 double, ma_20 double, ma_50 double, volatility_20d double, rsi_14 double, "
        "macd double, macd_signal double, bb_upper double, bb_lower double, bb_position double, "
        "target_next_day_up int",
    )
    write_market_csv(feats, f"{base}/features")
    (row,) = read_market_csv(spark, f"{base}/features", "features").collect()
    assert row.date == DAY + dt.timedelta(days=1) and row.ma_5 is None and row.target_next_day_up == 1
    bench = spark.createDataFrame([("2024-01-02", 101.5, "^IDX")], "date string, close double, symbol string")
    write_market_csv(bench, f"{base}/bench")
    assert read_market_csv(spark, f"{base}/bench", "benchmarks").collect()[0].close == 101.5
    with pytest.raises(ValueError):
        read_market_csv(spark, f"{base}/bench", "quotes")


def test_stamp_batch_and_date_layout(spark):
    from marketlens.operators.loads import append_facts, stamp_batch

    df = spark.createDataFrame([(20240102, 2), (20240101, 1)], "date_key int, symbol_key bigint")
    stamped = stamp_batch(df, "features", "quote_feed", "2024-01-02T19:05:07").collect()
    assert {r.batch_id for r in stamped} == {"features_20240102_190507"}
    assert all(r.is_active and r.source_system == "quote_feed" for r in stamped)
    path = os.path.join(tempfile.mkdtemp(prefix="facts-"), "fact")
    append_facts(df, path)
    append_facts(df, path)
    assert spark.read.parquet(path).count() == 4


def test_large_csv_exports_are_cut_into_files(spark, monkeypatch):
    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 10)
    folder = os.path.join(tempfile.mkdtemp(prefix="export-"), "rows")
    df = spark.range(35).select("id", F.lit("two\nlines").alias("text")).coalesce(1)
    assert write_market_csv(df, folder) == 35
    assert len([f for f in os.listdir(folder) if f.endswith(".csv")]) == 4


def test_only_rows_from_the_bar_before_a_change_are_compared(spark):
    old = _bars(spark, {"AAA": [10 + i % 3 for i in range(40)], "BBB": [20 + i % 4 for i in range(40)]})
    on_day_30 = (F.col("symbol_code") == "AAA") & (F.col("price_date") == DAY + dt.timedelta(days=30))
    new = old.withColumn("close_price", F.when(on_day_30, F.lit(D("99")).cast("decimal(12,4)")).otherwise(F.col("close_price")))
    first = spark.createDataFrame([("AAA", DAY + dt.timedelta(days=30))], "symbol_code string, first_change date")
    before, after = active_feature_table(old), active_feature_table(new)
    since = marts.changed_since(after, first)
    assert [tuple(r) for r in since.collect()] == [("AAA", DAY + dt.timedelta(days=29))]
    compared = marts.diff_features(marts.rows_since(after, since), marts.rows_since(before, since))
    assert sorted(compared.collect()) == sorted(marts.diff_features(after, before).collect())
    assert marts.rows_since(after, since).count() == 11
