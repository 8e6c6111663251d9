"""Versions, gaps, deliveries, betas and backtests on made-up edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from marketlens.operators import history, performance
from marketlens.operators.loads import LANDING_COLUMNS
from marketlens.operators.staging import stage_landed_prices

T0 = dt.datetime(2024, 1, 2, 18)
DAY = dt.date(2024, 1, 1)
BARS = "symbol_id long, symbol_code string, price_date date, close_price decimal(12,4), is_active boolean"


def landing(spark, rows):
    """Made-up deliveries: (id, code, date, high, close, volume, batch, hours after the first)."""
    full = [
        (i, code, day, 5.0, high, 1.0, close, volume, None, "s", batch, T0 + dt.timedelta(hours=hours), True)
        for i, code, day, high, close, volume, batch, hours in rows
    ]
    kinds = ("long", "string", "string", "double", "double", "double", "double", "double", "string", "string", "string", "timestamp_ntz", "boolean")
    return spark.createDataFrame(full, ", ".join(f"{c} {k}" for c, k in zip(LANDING_COLUMNS, kinds, strict=True)))


def bars(spark, closes: dict[str, list]):
    """Active bars of consecutive days from lists of closes; None leaves a day out."""
    rows = [
        (i, code, DAY + dt.timedelta(days=n), D(str(c)), True)
        for i, (code, own) in enumerate(closes.items()) for n, c in enumerate(own) if c is not None
    ]
    return spark.createDataFrame(rows, BARS)


FIRST = [
    (1, "AAA", "2024-01-02", 9.0, 5.0, 10.0, "b1", 0),
    (2, "aaa ", "2024-01-02", 8.0, 5.0, 10.0, "b2", 1),  # only the high differs
    (3, "AAA", "2024-01-02", 9.0, 6.0, 10.0, "b2", 1),
    (4, "AAA", "bad", 9.0, 7.0, 10.0, "b2", 1),
    (5, "BBB", "2024-01-02", 9.0, 5.0, 10.0, "b1", 0),
]
LATER = [
    (6, "AAA", "2024-01-02", 9.0, 5.0, 10.0, "b3", 24),  # back to the first value
    (7, "AAA", "2024-01-02", 9.0, 5.0, 10.0, "b4", 48),
    (8, "CCC", "2024-01-02", 9.0, 5.0, 10.0, "b3", 24),
]


def test_versions_close_when_the_next_one_lands(spark):
    versions = history.bar_versions(landing(spark, FIRST + LATER))
    own = versions.where("symbol_code = 'AAA'").orderBy("version").collect()
    assert [(r.version, r.close_price, r.batch_id) for r in own] == [(1, D(5), "b1"), (2, D(6), "b2"), (3, D(5), "b3")]
    assert [r.known_to for r in own] == [own[1].known_from, own[2].known_from, None]
    assert own[0].high_price == D(9)
    known = history.bars_as_of(versions, T0 + dt.timedelta(hours=2)).collect()
    assert {(r.symbol_code, r.close_price) for r in known} == {("AAA", D(6)), ("BBB", D(5))}


def test_later_deliveries_add_the_versions_that_a_full_run_finds(spark):
    before = history.bar_versions(landing(spark, FIRST))
    after = history.add_versions(before, landing(spark, LATER))
    whole = history.bar_versions(landing(spark, FIRST + LATER))
    assert sorted(map(str, after.collect())) == sorted(map(str, whole.collect()))
    closed = before.where("known_to is not null")
    assert closed.count() == 1 and closed.exceptAll(after).count() == 0


def test_open_versions_equal_the_staged_bars(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/bar_landing.parquet")
    columns = ("symbol_code", "price_date", "close_price", "volume")
    opened = history.bar_versions(table).where("known_to is null").select(*columns)
    staged = stage_landed_prices(table).select(*columns)
    assert opened.count() == staged.count() > 0 and opened.exceptAll(staged).count() == 0


def test_deliveries_name_the_symbols_that_fell_silent(spark):
    symbols = spark.createDataFrame([("AAA", True), ("BBB", True), ("CCC", False)], "symbol_code string, is_active boolean")
    report = {r.batch_id: r for r in history.delivery_report(landing(spark, FIRST + LATER), symbols).collect()}
    assert [report[b].silent_symbols for b in ("b1", "b2", "b3", "b4")] == [[], ["BBB"], [], []]
    b2 = report["b2"]
    assert (b2.landed_rows, b2.rejected_rows, b2.new_bars, b2.corrected_bars, b2.repeated_bars) == (3, 1, 0, 1, 1)


def test_gaps_skip_days_without_trading_and_never_touch(spark):
    stored = bars(spark, {
        "AAA": [1, None, None, None, 5, None, 7],  # nobody trades on the fourth day
        "BBB": [1, 2, 3, None, 5, 6, 7],
        "CCC": [None, 2, 3],
    }).unionByName(spark.createDataFrame([(0, "AAA", DAY + dt.timedelta(days=1), D(2), False)], BARS))
    staged = spark.createDataFrame([("AAA", DAY + dt.timedelta(days=2)), ("AAA", DAY + dt.timedelta(days=3))], "symbol_code string, price_date date")
    gaps = history.missing_bars(stored, staged).orderBy("first_missing").collect()
    day = [DAY + dt.timedelta(days=n) for n in range(7)]
    assert [tuple(g) for g in gaps] == [("AAA", day[1], day[2], 2, 1), ("AAA", day[5], day[5], 1, 0)]


def test_beta_of_constant_and_single_dates_is_null(spark):
    stored = bars(spark, {"TWICE": [10, 12, 9, 9.9], "FLAT": [5, 5, 5, 5], "ONCE": [None, 3], "ZERO": [0, 4, 5, 6]})
    index = [("^I", DAY + dt.timedelta(days=n), c) for n, c in enumerate([100.0, 110.0, 96.25, 101.0625])]
    index += [("^C", DAY + dt.timedelta(days=n), 50.0) for n in range(4)] + [("^I", DAY, float("nan")), ("^I", DAY, 90.0)]
    closes = spark.createDataFrame(index, "symbol_code string, price_date date, close_price double")
    found = {(r.symbol_code, r.index_code): r for r in performance.benchmark_beta(stored, closes).collect()}
    twice = found["TWICE", "^I"]
    assert twice.common_dates == 4 and twice.beta == pytest.approx(2.0) and twice.correlation == pytest.approx(1.0)
    assert twice.excess_return == pytest.approx(0.99 - 1.010625)
    assert found["FLAT", "^I"].beta == pytest.approx(0.0) and found["FLAT", "^I"].correlation is None
    assert found["TWICE", "^C"].beta is None and found["ONCE", "^I"].beta is None and found["ONCE", "^I"].excess_return == 0
    assert found["ZERO", "^I"].excess_return is None and found["ZERO", "^I"].beta is not None


def test_backtest_sees_no_later_close(spark):
    closes = [round(50 + 8 * ((n * 7) % 11 - 5) / 5 + n / 9, 2) for n in range(60)]
    whole = performance.backtest_rule_signal(bars(spark, {"AAA": closes, "NEW": [1, 2]})).collect()
    assert [r.symbol_code for r in whole] == ["AAA"] and 0 < whole[0].buy_days < whole[0].signal_days
    assert whole[0].hold_growth == pytest.approx(closes[-1] / closes[-1 - whole[0].signal_days])
    part = performance.backtest_rule_signal(bars(spark, {"AAA": closes[:-1]})).first()
    assert whole[0].signal_days == part.signal_days + 1 and whole[0].buy_days - part.buy_days in (0, 1)
    grown = closes[-1] / closes[-2]
    assert whole[0].strategy_growth / part.strategy_growth == pytest.approx(grown if whole[0].buy_days > part.buy_days else 1)


def test_joining_symbols_do_not_move_the_sector_index(spark):
    stored = bars(spark, {"AAA": [10, 11, 11], "BBB": [None, 500, 550], "IDX": [1, 9, 9]})
    symbols = spark.createDataFrame([(0, 1, False), (1, 1, False), (2, 1, True)], "symbol_id long, sector_id long, is_benchmark boolean")
    sectors = spark.createDataFrame([(1, "Technology")], "sector_id long, sector_name string")
    days = performance.sector_indexes(stored, symbols, sectors).orderBy("price_date").collect()
    assert [d.members for d in days] == [0, 1, 2] and days[0].sector_return is None
    assert [d.index_level for d in days] == pytest.approx([100, 110, 115.5])


def test_feature_rows_are_visible_or_blocked(spark, sf0001):
    from marketlens.plans import checks, loading

    table = loading.build_fact_features(spark, sf0001).select("symbol_key", "price_date")
    seen = checks.visible_features(spark, sf0001).select("symbol_key", "price_date")
    blocked = checks.blocked_feature_writes(spark, sf0001).select("symbol_key", "price_date")
    assert 0 < seen.count() < table.count() and blocked.count() > 0
    assert seen.unionByName(blocked).exceptAll(table).count() == 0 == table.exceptAll(seen.unionByName(blocked)).count()
    assert checks.blocked_feature_writes(spark, sf0001, roles=("admin",)).count() == 0
    assert checks.visible_features(spark, sf0001, login="nobody").count() == 0
