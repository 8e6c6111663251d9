"""Indicators as they stood when each bar arrived, against one full run per delivery."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from marketlens.operators import history
from marketlens.operators.indicators import feature_table
from marketlens.operators.staging import stage_landed_prices
from pyspark.sql import functions as F

from tests.test_history_and_performance import T0, landing


def test_indicators_see_only_what_had_landed(spark, monkeypatch):
    """Made-up deliveries with corrections, late bars, invalid rows and a batch that overlaps the next."""
    r = random.Random(3)
    rows = []

    def land(code, day, batch, hours, close=None):
        date = str(dt.date(2024, 1, 1) + dt.timedelta(days=day))
        rows.append((len(rows), code, date, 999.0, close or r.uniform(50, 60), 10.0, batch, hours))

    for code in ("AAA", "BBB"):
        for day in range(60):
            if day != 30:
                land(code, day, "b0", 0)
    for n in range(1, 6):
        for code in ("AAA", "BBB"):
            land(code, 59 + n, f"b{n}", 24 * n)
    land("AAA", 40, "b2", 49)  # corrected
    land("AAA", 30, "b3", 73)  # late
    land("AAA", 64, "b5", 121)  # corrected in its own batch
    land("BBB", 66, "b3", 100)  # its batch ends after the next has landed
    land("BBB", 66, "b4", 97, -5.0)  # invalid
    table = landing(spark, rows)
    found = {(x.symbol_code, x.price_date): x for x in history.point_in_time_features(table).collect()}
    assert len(found) == stage_landed_prices(table).count() == 2 * 64 + 2
    for when in {x.known_at for x in found.values()}:
        then = stage_landed_prices(table.where(F.col("landed_at") <= F.lit(when)))
        for x in feature_table(then.select("symbol_code", "price_date", "close_price")).collect():
            own = found[x.symbol_code, x.price_date]
            if own.known_at == when:
                for column in ("close_price", *history.INDICATORS):
                    assert own[column] == pytest.approx(x[column], abs=1e-9), (x.symbol_code, x.price_date, column)
    late = found["AAA", dt.date(2024, 1, 31)]
    assert late.known_at == T0 + dt.timedelta(hours=100)  # when the last row of its batch landed


def test_long_histories_in_blocks(spark, monkeypatch):
    """A made-up ticker whose every delivery corrects earlier bars, over several blocks:
    the same values as full runs, and few copies of its versions."""
    monkeypatch.setattr(history, "BLOCK_BARS", 300)
    r = random.Random(5)
    rows = []

    def land(day, batch):
        rows.append((len(rows), "AAA", str(dt.date(2020, 1, 1) + dt.timedelta(days=day)), 999.0, r.uniform(50, 60), 10.0, f"b{batch:04}", batch))

    for batch in range(1000):
        if batch % 50 != 7:
            land(batch, batch)
        if batch % 50 == 12:
            land(batch - 5, batch)  # late
        if batch > 20:
            land(batch - r.choice((1, 2, 20)), batch)  # corrected, or an even later first landing
    table = landing(spark, rows).cache()
    versions = history.bar_versions(table).count()
    assert history.arrival_blocks(table).count() <= 4 * versions
    found = {x.price_date: x for x in history.point_in_time_features(table).collect()}
    assert len(found) == stage_landed_prices(table).count()
    for day in (0, 30, 257, 299, 300, 301, 650, 899, 957, 999):
        own = found[dt.date(2020, 1, 1) + dt.timedelta(days=day)]
        then = stage_landed_prices(table.where(F.col("landed_at") <= F.lit(own.known_at)))
        series = then.where(F.col("price_date") <= F.lit(own.price_date)).select("symbol_code", "price_date", "close_price")
        x = feature_table(series).orderBy(F.desc("price_date")).first()
        for column in ("price_date", "close_price", *history.INDICATORS):
            expected = x[column] if column == "price_date" else pytest.approx(x[column], abs=1e-9)
            assert own[column] == expected, (day, column)
    table.unpersist()
