"""Exponential averages over histories longer than one block of rows."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from marketlens.functions.cleaning import normalize_code, parse_price_date
from marketlens.operators.indicators import exponential_average, with_ema_lines


def test_long_span_equals_one_unbroken_pass(spark):
    closes = 100 + np.random.default_rng(0).normal(size=11_000).cumsum()
    day = dt.date(1990, 1, 1)
    rows = [("A", day + dt.timedelta(days=i), float(c)) for i, c in enumerate(closes)]
    bars = spark.createDataFrame(rows, "symbol_code string, price_date date, open_price double")
    found = [r.ema for r in exponential_average(bars, "open_price", 500).orderBy("price_date").collect()]
    expected = [closes[0]]
    for c in closes[1:]:
        expected.append(2 / 501 * c + (1 - 2 / 501) * expected[-1])
    np.testing.assert_allclose(found, expected, rtol=1e-12)
    with pytest.raises(ValueError):
        with_ema_lines(bars, "open_price", warmup_rows=1)


def test_white_space_around_codes_and_line_breaks_after_dates(spark):
    row = spark.createDataFrame([(" aaa\t\n", "2024-01-02\n", "2024-01-02")], "c string, bad string, good string")
    got = row.select(normalize_code("c"), parse_price_date("bad"), parse_price_date("good")).first()
    assert tuple(got) == ("AAA", None, dt.date(2024, 1, 2))
