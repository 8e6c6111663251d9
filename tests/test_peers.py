"""Symbols that move together, and returns by indicator, on made-up bars."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from marketlens.operators import peers

DAY = dt.date(2024, 1, 1)


@pytest.mark.parametrize("block", [4, 512])
def test_peers_match_a_correlation_of_every_pair(spark, monkeypatch, block):
    monkeypatch.setattr(peers, "BLOCK_SYMBOLS", block)
    r = random.Random(5)
    market = [r.gauss(0, 1) for _ in range(60)]
    own = {f"S{i:02}": {d: m * i / 9 + r.gauss(0, 1) for d, m in enumerate(market) if r.random() < 0.8} for i in range(18)}
    own["FLAT"] = dict.fromkeys(range(60), 0.01)
    own["HALF"] = {d: 0.01 if d < 40 else r.random() for d in range(60)}  # constant where LATE has no returns
    own["SHORT"] = {d: market[d] for d in range(20)}
    own["EARLY"] = {d: market[d] for d in range(40)}
    rows = [(code, DAY + dt.timedelta(days=d), v) for code, series in own.items() for d, v in series.items()]
    rows.append(("S01", DAY - dt.timedelta(days=1), None))
    returns = spark.createDataFrame(rows, "symbol_code string, price_date date, daily_return double")
    found = {}
    for row in peers.correlated_symbols(returns, k=5, least_dates=30).orderBy("symbol_code", "peer_rank").collect():
        found.setdefault(row.symbol_code, []).append((row.peer_rank, row.peer_code, row.common_dates, pytest.approx(row.correlation)))
    expected = {}
    for a, x in own.items():
        pairs = []
        for b, y in own.items():
            both = sorted(x.keys() & y.keys())
            u, v = [x[d] for d in both], [y[d] for d in both]
            if a != b and len(both) >= 30 and len(set(u)) > 1 and len(set(v)) > 1:
                pairs.append((-np.corrcoef(u, v)[0, 1], b, len(both)))
        if pairs:
            expected[a] = [(i + 1, b, n, -c) for i, (c, b, n) in enumerate(sorted(pairs)[:5])]
    assert expected == found and "FLAT" not in found and "SHORT" not in found


def test_fifths_keep_equal_values_together(spark):
    # Seven made-up symbols: on the second day two fall alike, the others rise by different amounts.
    closes = {f"S{i}": [100.0, c, c * (1.1 if i > 3 else 0.9)] for i, c in enumerate([90.0, 90.0, 101.0, 102.0, 103.0, 104.0, 105.0])}
    closes["ZERO"] = [100.0, 0.0, 5.0]
    rows = [(code, DAY + dt.timedelta(days=d), c, True) for code, own in closes.items() for d, c in enumerate(own)]
    bars = spark.createDataFrame(rows, "symbol_code string, price_date date, close_price double, is_active boolean")
    found = {r.fifth: r for r in peers.indicator_returns(bars).where("indicator = 'daily_return'").collect()}
    assert {f: r.symbol_days for f, r in found.items()} == {1: 2, 2: 1, 3: 2, 4: 1, 5: 1}
    assert found[1].mean_return == pytest.approx(-0.1) and found[1].up_share == 0
    assert found[3].mean_return == pytest.approx(0.0) and found[3].up_share == 0.5
