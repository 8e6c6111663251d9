"""Property tests on generated inputs: staging splits every landed row into
exactly one of staged-input or quarantine, de-duplication keeps the latest
landing, and pages cover every candidate once."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlens.operators import extract, staging

T0 = dt.datetime(2024, 1, 2, 18, 0, 0)

codes = st.sampled_from(["AAA", " aaa", "bbb ", "", None, "TOOLONGCODE1", "C0DE"])
dates = st.sampled_from(["2024-01-02", "2024-01-03 00:00:00", "2024-02-30", "NaT", "", None, "31/12/2024"])
prices = st.one_of(st.none(), st.just(float("nan")), st.floats(-5, 1e9, allow_nan=False))
volumes = st.one_of(st.none(), st.just(float("nan")), st.floats(-10, 1e7, allow_nan=False))

landing_rows = st.lists(
    st.tuples(codes, dates, prices, prices, prices, prices, volumes, st.integers(0, 50)),
    min_size=1,
    max_size=40,
)

SCHEMA = (
    "landing_id bigint, symbol_code string, price_date string, open_price double, "
    "high_price double, low_price double, close_price double, volume double, "
    "raw_payload string, source_system string, batch_id string, landed_at timestamp_ntz, "
    "is_processed boolean"
)


def _landing(spark, rows):
    data = [
        (i + 1, c, d, o, h, lo, cl, v, None, "s", "b", T0 + dt.timedelta(seconds=sec), True)
        for i, (c, d, o, h, lo, cl, v, sec) in enumerate(rows)
    ]
    return spark.createDataFrame(data, SCHEMA)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=landing_rows)
def test_valid_plus_quarantined_is_the_input(spark, rows):
    landing = _landing(spark, rows)
    valid = {r.landing_id for r in staging.valid_landing(landing).collect()}
    bad = {r.landing_id for r in staging.quarantine_bad_bars(landing).collect()}
    assert not valid & bad
    assert valid | bad == set(range(1, len(rows) + 1))
    staged = staging.stage_landed_prices(landing).collect()
    keys = [(r.symbol_code, r.price_date) for r in staged]
    assert len(keys) == len(set(keys))
    typed = {r.landing_id: r for r in staging.valid_landing(landing).collect()}
    for r in staged:
        rivals = [t for t in typed.values() if (t.symbol_code, t.price_date) == (r.symbol_code, r.price_date)]
        assert r.landing_id == max(rivals, key=lambda t: (t.landed_at, t.landing_id)).landing_id


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    stamps=st.lists(st.integers(0, 5), min_size=1, max_size=30),
    batch=st.integers(1, 7),
)
def test_pages_cover_each_candidate_once(spark, stamps, batch):
    day = dt.date(2024, 1, 1)
    bars = spark.createDataFrame(
        [
            (i % 3 + 1, f"S{i % 3}", day + dt.timedelta(days=i), 1, 1, 1, 1, 1,
             T0 + dt.timedelta(seconds=s), True)
            for i, s in enumerate(stamps)
        ],
        "symbol_id bigint, symbol_code string, price_date date, open_price int, high_price int, "
        "low_price int, close_price int, volume bigint, created_at timestamp_ntz, is_active boolean",
    )
    symbols = spark.createDataFrame(
        [(i, 1, f"Co {i}", "x") for i in (1, 2, 3)],
        "symbol_id bigint, sector_id bigint, company_name string, industry string",
    )
    pages = extract.extract_all_pages(bars, symbols, "2000-01-01T00:00:00", batch).collect()
    assert len(pages) == len(stamps)
    assert len({(p.symbol_id, p.price_date) for p in pages}) == len(stamps)
    order = sorted(pages, key=lambda p: (p.created_at, p.symbol_code, p.price_date))
    assert [(p.page, p.position) for p in order] == [
        (i // batch + 1, i % batch + 1) for i in range(len(stamps))
    ]
