"""Closed-form vectors and edge cases of the technical indicators."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.operators import indicators as ind
from marketlens.operators.loads import typed_feature_facts

DAY0 = dt.date(2020, 1, 1)


def bars(spark, closes, symbol="AAA", start=DAY0):
    rows = [
        (symbol, start + dt.timedelta(days=i), Decimal(str(c)).quantize(Decimal("0.0001")))
        for i, c in enumerate(closes)
    ]
    return spark.createDataFrame(rows, "symbol_code string, price_date date, close_price decimal(12,4)")


def features(spark, closes, **kw):
    out = ind.feature_table(bars(spark, closes), **kw).orderBy("price_date").collect()
    return [r.asDict() for r in out]


def approx(a, b, tol=1e-6):
    return a is not None and abs(a - b) <= tol


def test_ramp_vector(spark):
    f = features(spark, list(range(100, 170)))
    assert approx(f[1]["daily_return"], 0.01)
    assert approx(f[1]["macd"], 0.079772)
    assert approx(f[1]["macd_signal"], 0.015954)
    assert approx(f[4]["ma_5"], 102.0)
    assert round(f[14]["rsi_14"], 2) == 100.00
    assert approx(f[19]["ma_20"], 109.5)
    assert approx(f[19]["bb_upper"], 121.3322, 1e-4)
    assert approx(f[19]["bb_lower"], 97.6678, 1e-4)
    assert approx(f[19]["bb_position"], 0.901448)
    assert approx(f[49]["ma_50"], 124.5)
    assert [r["target_next_day_up"] for r in f] == [1] * 69 + [0]


def test_leading_nulls(spark):
    f = features(spark, [100 + (i % 7) for i in range(80)])
    leading = {}
    for col in ("daily_return", "ma_5", "rsi_14", "ma_20", "bb_upper", "bb_lower",
                "bb_position", "volatility_20d", "ma_50", "macd"):
        leading[col] = next(i for i, r in enumerate(f) if r[col] is not None)
    assert leading == {
        "daily_return": 1, "ma_5": 4, "rsi_14": 14, "ma_20": 19, "bb_upper": 19,
        "bb_lower": 19, "bb_position": 19, "volatility_20d": 20, "ma_50": 49, "macd": 0,
    }


def test_flat_series(spark):
    f = features(spark, [100] * 70)
    late = f[60]
    assert late["daily_return"] == 0 and late["volatility_20d"] == 0
    assert late["rsi_14"] == 0 and late["macd"] == 0 and late["bb_position"] == 0
    assert late["bb_upper"] == 100 and late["bb_lower"] == 100
    assert all(r["target_next_day_up"] == 0 for r in f)


def test_zigzag_rsi_is_fifty(spark):
    f = features(spark, [100 + (i % 2) for i in range(40)])
    assert all(approx(r["rsi_14"], 50.0, 1e-9) for r in f[14:])


def test_one_bar(spark):
    (r,) = features(spark, [123.45])
    assert r["macd"] == 0 and r["macd_signal"] == 0 and r["target_next_day_up"] == 0
    for col in ("daily_return", "ma_5", "ma_20", "ma_50", "volatility_20d", "rsi_14",
                "bb_upper", "bb_lower", "bb_position"):
        assert r[col] is None


def test_zero_close_gives_null_return(spark):
    f = features(spark, [10, 0, 5])
    assert f[1]["daily_return"] == -1.0
    assert f[2]["daily_return"] is None


def test_ema_blocks_match_one_pass(spark):
    """Cutting a long history into blocks with a warm-up equals one pass."""
    closes = [100 + 10 * math.sin(i / 7.0) + (i % 5) for i in range(2000)]
    whole = features(spark, closes)
    blocked = features(spark, closes, block_rows=600, warmup_rows=600)
    assert len(whole) == len(blocked) == 2000
    for a, b in zip(whole, blocked):
        assert a["price_date"] == b["price_date"]
        assert math.isclose(a["macd"], b["macd"], rel_tol=1e-12, abs_tol=1e-12)
        assert math.isclose(a["macd_signal"], b["macd_signal"], rel_tol=1e-12, abs_tol=1e-12)


def test_symbols_do_not_affect_each_other(spark):
    a = bars(spark, [10, 11, 12, 11, 13, 14, 13], "AAA")
    b = bars(spark, [50, 40, 45, 47, 41, 42, 43], "BBB")
    alone = ind.feature_table(a).orderBy("price_date").collect()
    together = ind.feature_table(a.unionByName(b)).where("symbol_code = 'AAA'").orderBy("price_date").collect()
    assert alone == together


def test_input_order_and_partitioning_do_not_matter(spark):
    df = bars(spark, [float(100 + (i * 37) % 23) for i in range(120)])
    ref = ind.feature_table(df).orderBy("price_date").collect()
    shuffled = df.repartition(7).orderBy(F.rand(seed=3))
    again = ind.feature_table(shuffled).orderBy("price_date").collect()
    assert ref == again


def test_appending_bars_keeps_earlier_features(spark):
    closes = [100 + (i * 13) % 17 for i in range(90)]
    short = features(spark, closes[:60])
    longer = features(spark, closes)
    for a, b in zip(short[:-1], longer[:59]):
        assert a == b
    # Only the previous last row's label may change.
    assert {k: v for k, v in short[-1].items() if k != "target_next_day_up"} == {
        k: v for k, v in longer[59].items() if k != "target_next_day_up"
    }


def test_windows_count_rows_not_days(spark):
    df = bars(spark, [1, 2, 3, 4, 5], start=DAY0)
    gap = spark.createDataFrame(
        [("AAA", dt.date(2021, 6, 1), Decimal("6.0000"))],
        "symbol_code string, price_date date, close_price decimal(12,4)",
    )
    f = ind.feature_table(df.unionByName(gap)).orderBy("price_date").collect()
    assert f[5]["ma_5"] == 4.0
    assert f[5]["daily_return"] == pytest.approx(0.2)


def test_feature_facts_reject_values_that_do_not_fit(spark):
    df = ind.feature_table(bars(spark, [1, 99999999, 1, 99999999, 1, 99999999])).withColumn(
        "symbol_id", F.lit(1).cast("bigint")
    )
    typed = typed_feature_facts(df).collect()
    assert any(not r["fits"] for r in typed)
    assert all(r["macd"] is not None for r in typed if r["fits"])


def test_ytd_restarts_each_year(spark):
    from marketlens.operators.marts import returns_mart

    df = spark.createDataFrame(
        [
            (1, "AAA", dt.date(2020, 12, 29), Decimal("100"), True),
            (1, "AAA", dt.date(2021, 1, 4), Decimal("110"), True),
            (1, "AAA", dt.date(2021, 1, 5), Decimal("121"), True),
        ],
        "symbol_id bigint, symbol_code string, price_date date, close_price decimal(12,4), is_active boolean",
    )
    out = returns_mart(df, "2021-01-06T00:00:00").orderBy("price_date").collect()
    assert [r["return_ytd"] for r in out] == [Decimal("0.000000"), Decimal("0.000000"), Decimal("0.100000")]
