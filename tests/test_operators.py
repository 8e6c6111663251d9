"""Edge cases of the scalar functions, loaders, extracts, access and views,
on small rows built here (several deliberately odd)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marketlens.functions import scalars
from marketlens.operators import access, dimensions, extract, loads, ranking, staging, views

D = Decimal


def test_sector_codes_and_collisions(spark):
    df = spark.createDataFrame([("Aerospace",), ("Consumer Staples",), ("Technology",)], "n string")
    out = {r[0]: r[1] for r in df.select("n", scalars.sector_code("n")).collect()}
    assert out == {"Aerospace": "AERO", "Consumer Staples": "CONS", "Technology": "TECH"}


def test_intraday_range_on_close_and_low(spark):
    df = spark.createDataFrame(
        [(D("175"), D("169"), D("174")), (D("1"), D("0"), D("0"))],
        "h decimal(12,4), l decimal(12,4), c decimal(12,4)",
    )
    rows = df.select(
        scalars.intraday_range_pct("h", "l", "c").alias("on_close"),
        scalars.intraday_range_pct("h", "l", "l").alias("on_low"),
    ).collect()
    assert rows[0] == (D("3.4483"), D("3.5503"))
    assert rows[1] == (None, None)


def test_signal_zones_at_their_boundaries(spark):
    df = spark.createDataFrame(
        [(30.0, 1.0, 1.0, 0.2, 5.0, 5.0), (70.0, 2.0, None, 0.8, 6.0, 5.0), (None, None, 1.0, None, None, 1.0)],
        "rsi double, macd double, sig double, pos double, m5 double, m20 double",
    )
    rows = df.select(
        scalars.rsi_zone("rsi"),
        scalars.macd_bias("macd", "sig"),
        scalars.band_zone("pos"),
        scalars.ma_cross("m5", "m20"),
    ).collect()
    assert tuple(rows[0]) == ("neutral", "bearish", "mid-band", "death")
    assert tuple(rows[1]) == ("neutral", "bullish", "mid-band", "golden")
    assert tuple(rows[2]) == ("no data", "no data", "no data", None)


def test_calendar_2021_to_2027(spark):
    cal = dimensions.calendar_dim(spark, "2021-01-01", "2027-12-31")
    assert cal.count() == 2556
    first = cal.orderBy("full_date").first()
    assert (first.week_num, first.day_of_week_num, first.day_of_week_name, first.month_name) == (
        53, 5, "Fri", "Jan")


def _store(spark, rows):
    return spark.createDataFrame(
        rows,
        "price_id bigint, symbol_id bigint, symbol_code string, price_date date, "
        "open_price decimal(12,4), high_price decimal(12,4), low_price decimal(12,4), "
        "close_price decimal(12,4), volume bigint, batch_id string, created_at timestamp_ntz, "
        "is_active boolean",
    )


LANDING_SCHEMA = (
    "landing_id bigint, symbol_code string, price_date string, open_price double, "
    "high_price double, low_price double, close_price double, volume double, "
    "raw_payload string, source_system string, batch_id string, landed_at timestamp_ntz, "
    "is_processed boolean"
)


def _landing(spark, rows):
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def _symbols(spark):
    return spark.createDataFrame(
        [(1, "AAA", 1, True), (2, "BBB", 2, True), (3, "OLD", 1, False)],
        "symbol_id bigint, symbol_code string, sector_id bigint, is_active boolean",
    )


T0 = dt.datetime(2024, 1, 2, 18, 0, 0)
DAY = dt.date(2024, 1, 2)


def test_upsert_actions(spark):
    store = _store(spark, [
        (1, 1, "AAA", DAY, D("10"), D("11"), D("9"), D("10.5"), 100, "b0", T0, True),
        (2, 2, "BBB", DAY, D("20"), D("21"), D("19"), D("20.5"), 200, "b0", T0, True),
        (3, 1, "AAA", DAY + dt.timedelta(days=1), D("10"), D("11"), D("9"), D("10.5"), 100, "b0", T0, True),
    ])
    # Made-up deliveries: one new key, a changed close, a changed volume and
    # a change of the high alone; an unknown and an inactive ticker.
    landing = _landing(spark, [
        (1, "AAA", "2024-01-04", 10.0, 11.0, 9.0, 10.5, 100.0, None, "s", "b1", T0, False),
        (2, "aaa ", "2024-01-02", 10.0, 11.0, 9.0, 10.75, 100.0, None, "s", "b1", T0, False),
        (3, "BBB", "2024-01-02 00:00:00", 20.0, 21.0, 19.0, 20.5, 250.0, None, "s", "b1", T0, False),
        (4, "AAA", "2024-01-03", 10.0, 11.5, 9.0, 10.5, 100.0, None, "s", "b1", T0, False),
        (5, "ZZZ", "2024-01-02", 1.0, 1.0, 1.0, 1.0, 1.0, None, "s", "b1", T0, False),
        (6, "OLD", "2024-01-02", 1.0, 1.0, 1.0, 1.0, 1.0, None, "s", "b1", T0, False),
        (7, "AAA", "2024-01-04", 10.0, 11.0, 9.0, 99.0, 100.0, None, "s", "b0", T0, True),
    ])
    out = {
        (r.symbol_code, str(r.price_date)): r
        for r in loads.upsert_prices(landing, store, _symbols(spark), "b9", "2024-01-05T00:00:00").collect()
    }
    assert out[("AAA", "2024-01-04")].action == "insert"
    assert out[("AAA", "2024-01-02")].action == "update"
    assert out[("BBB", "2024-01-02")].action == "update"
    unchanged = out[("AAA", "2024-01-03")]
    assert unchanged.action == "unchanged" and unchanged.high_price == D("11.0000")
    assert unchanged.updated_at is None and unchanged.batch_id == "b0"
    assert out[("ZZZ", "2024-01-02")].action == "error"
    assert out[("OLD", "2024-01-02")].action == "error" and out[("OLD", "2024-01-02")].symbol_id is None
    assert out[("AAA", "2024-01-04")].close_price == D("10.5000")


def test_insert_is_idempotent(spark):
    store = _store(spark, [
        (1, 1, "AAA", DAY, D("10"), D("11"), D("9"), D("10.5"), 100, "b0", T0, False),
    ])
    later = T0 + dt.timedelta(seconds=5)
    landing = _landing(spark, [
        (1, "AAA", "2024-01-02", 10.0, 11.0, 9.0, 10.5, 100.0, None, "s", "b1", T0, False),
        (2, "AAA", "2024-01-03", 10.0, 11.0, 9.0, 10.6, 100.0, None, "s", "b1", later, False),
        (3, "AAA", "2024-01-03", 10.0, 11.0, 9.0, 10.7, 100.0, None, "s", "b1", T0, False),
        (4, "AAA", "2024-01-04", 10.0, 8.0, 9.0, 10.7, 100.0, None, "s", "b1", T0, False),
    ])
    first = loads.insert_new_prices(landing, store, _symbols(spark)).collect()
    assert [(str(r.price_date), r.close_price) for r in first] == [("2024-01-03", D("10.7000"))]
    appended = store.unionByName(
        spark.createDataFrame(first).select(
            F.lit(9).cast("bigint").alias("price_id"), "symbol_id", "symbol_code", "price_date",
            "open_price", "high_price", "low_price", "close_price", "volume", "batch_id",
            F.lit(T0).cast("timestamp_ntz").alias("created_at"), F.lit(True).alias("is_active"),
        )
    )
    assert loads.insert_new_prices(landing, appended, _symbols(spark)).count() == 0


def test_staging_rules_and_latest_landing(spark):
    later = T0 + dt.timedelta(seconds=1)
    # Made-up dirty deliveries covering every rule.
    landing = _landing(spark, [
        (1, " aaa", "2024-01-02", 10.0, 11.0, 9.0, 10.5, 100.0, None, "s", "b1", T0, True),
        (2, "AAA", "2024-01-02 00:00:00", 10.0, 11.0, 9.0, 10.6, 100.0, None, "s", "b2", later, True),
        (3, None, "2024-01-02", 10.0, 11.0, 9.0, 10.5, 100.0, None, "s", "b1", T0, True),
        (4, "ABCDEFGHIJK", "NaT", float("nan"), 11.0, 9.0, 10.5, None, None, "s", "b1", T0, True),
        (5, "AAA", "2024-02-30", 10.0, 9.0, 11.0, 10.5, -1.0, None, "s", "b1", T0, True),
        (6, "AAA", "31/12/2024", 1e12, 11.0, -1.0, 10.5, 1.0, None, "s", "b1", T0, True),
        (7, "", "", 10.0, 11.0, 9.0, 10.5, 100.0, None, "s", "b1", T0, True),
    ])
    staged = staging.stage_landed_prices(landing).collect()
    assert [(r.symbol_code, r.close_price, r.landing_id) for r in staged] == [("AAA", D("10.6000"), 2)]
    q = {r.landing_id: r.reasons for r in staging.quarantine_bad_bars(landing).collect()}
    assert q[3] == ["symbol_missing"]
    assert q[4] == ["date_invalid", "price_missing", "symbol_too_long", "volume_missing"]
    assert q[5] == ["date_invalid", "negative_volume", "ohlc_order"]
    assert q[6] == ["date_invalid", "negative_low", "ohlc_order", "price_overflow"]
    assert q[7] == ["date_invalid", "symbol_missing"]
    assert len(q) + staging.valid_landing(landing).count() == landing.count()


def _page_store(spark):
    t = dt.datetime(2024, 1, 5, 12, 0, 0)
    return _store(spark, [
        (1, 1, "AAA", DAY, D("1"), D("1"), D("1"), D("1"), 1, "b", t, True),
        (2, 2, "BBB", DAY, D("1"), D("1"), D("1"), D("1"), 1, "b", t, True),
        (3, 1, "AAA", DAY + dt.timedelta(days=1), D("1"), D("1"), D("1"), D("1"), 1, "b", t, True),
    ])


def _page_symbols(spark):
    return spark.createDataFrame(
        [(1, 1, "A Co", "x"), (2, 2, "B Co", "y")],
        "symbol_id bigint, sector_id bigint, company_name string, industry string",
    )


def test_cursor_does_not_lose_ties_at_a_page_edge(spark):
    store, syms = _page_store(spark), _page_symbols(spark)
    w = "2024-01-01T00:00:00"
    page1 = extract.extract_since_watermark(store, syms, w, 2).collect()
    assert len(page1) == 2
    last = page1[-1]
    bare = extract.extract_since_watermark(store, syms, last.created_at, 2).collect()
    assert bare == []
    cursor = (last.created_at, last.symbol_code, last.price_date)
    page2 = extract.extract_since_watermark(store, syms, cursor, 2).collect()
    assert len(page2) == 1
    pages = extract.extract_all_pages(store, syms, w, 2).orderBy("page", "position").collect()
    assert [(r.page, r.position) for r in pages] == [(1, 1), (1, 2), (2, 1)]


def test_global_row_number_matches_sort(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k")).repartition(9)
    ranked = ranking.global_row_number(df, ["k"], "rn").orderBy("rn").collect()
    assert [r.rn for r in ranked] == list(range(1, 5001))
    assert [r.k for r in ranked] == sorted(r.k for r in ranked)


def _grants(spark):
    return spark.createDataFrame(
        [
            (1, "Quant_A", 1, True, None),
            (2, "quant_a", 2, True, dt.datetime(2024, 1, 1)),
            (3, "quant_a", 3, False, None),
            (4, "other", 2, True, None),
        ],
        "access_id bigint, login_name string, sector_id bigint, is_active boolean, revoked_at timestamp_ntz",
    )


def test_visibility_by_grants_and_roles(spark):
    store = _page_store(spark)
    syms = _symbols(spark)
    seen = access.visible_prices(store, syms, _grants(spark), "QUANT_A").collect()
    assert sorted(r.symbol_code for r in seen) == ["AAA", "AAA"]
    assert access.visible_prices(store, syms, _grants(spark), "nobody").count() == 0
    assert access.visible_prices(store, syms, _grants(spark), "nobody", ["admin"]).count() == 3
    blocked = access.blocked_writes(store, syms, _grants(spark), "quant_a").collect()
    assert [(r.symbol_code, r.sector_id) for r in blocked] == [("BBB", 2)]


def test_latest_features_skip_inactive_and_respect_as_of(spark):
    from marketlens.operators.indicators import active_feature_table

    store = _store(spark, [
        (1, 1, "AAA", DAY, D("1"), D("1"), D("1"), D("10"), 1, "b", T0, True),
        (2, 1, "AAA", DAY + dt.timedelta(days=1), D("1"), D("1"), D("1"), D("11"), 1, "b", T0, True),
        (3, 1, "AAA", DAY + dt.timedelta(days=2), D("1"), D("1"), D("1"), D("12"), 1, "b", T0, False),
    ])
    syms = spark.createDataFrame([(1, "AAA", "A Co", 1)], "symbol_id bigint, symbol_code string, company_name string, sector_id bigint")
    secs = spark.createDataFrame([(1, "Technology", "TECH")], "sector_id bigint, sector_name string, sector_code string")
    feats = active_feature_table(store, carry=("symbol_id",))
    latest = views.latest_features(feats, syms, secs).collect()
    assert [str(r.price_date) for r in latest] == ["2024-01-03"]
    assert latest[0].target_next_day_up == 0
    earlier = views.latest_features(feats, syms, secs, as_of="2024-01-02").collect()
    assert [(str(r.price_date), r.target_next_day_up) for r in earlier] == [("2024-01-02", 1)]


def test_summary_needs_the_bar_of_the_feature_date(spark):
    store = _store(spark, [
        (1, 1, "AAA", DAY, D("1"), D("1"), D("1"), D("10"), 1, "b", T0, True),
    ])
    latest = spark.createDataFrame(
        [("AAA", "Technology", DAY + dt.timedelta(days=1), 0, 50.0, 0.1, 0.5)],
        "symbol_code string, sector_name string, price_date date, target_next_day_up int, "
        "rsi_14 double, macd double, bb_position double",
    )
    syms = spark.createDataFrame(
        [("AAA", "A Co", "x", True)], "symbol_code string, company_name string, industry string, is_active boolean"
    )
    assert views.symbol_summary(latest, syms, store, "aaa").count() == 0


def test_run_summary_collapses_repeated_end_rows(spark):
    from marketlens.operators.runlog import etl_run_summary

    t = dt.datetime(2024, 1, 1, 10, 0, 0)
    end = dt.datetime(2024, 1, 1, 10, 0, 1, 500000)
    ev = spark.createDataFrame(
        [
            (1, "b1", "p", "s", "t", "RUNNING", None, None, None, 0, None, t, None),
            (2, "b1", "p", "s", "t", "success ", 5, 4, 1, None, None, t, end),
            (3, "b1", "p", "s", "t", "success ", 5, 4, 1, None, None, t, end),
            (4, "b2", "p", "s", "t", "RUNNING", None, None, None, 0, None, t, None),
        ],
        "log_id bigint, batch_id string, pipeline_name string, source_system string, target_table string, "
        "status string, rows_extracted bigint, rows_inserted bigint, rows_updated bigint, rows_rejected bigint, "
        "error_message string, started_at timestamp_ntz, completed_at timestamp_ntz",
    )
    out = {r.batch_id: r for r in etl_run_summary(ev).collect()}
    assert out["b1"].status == "SUCCESS" and out["b1"].duration_ms == 1500
    assert out["b1"].rows_rejected == 0
    assert out["b2"].status == "RUNNING" and out["b2"].duration_ms is None


def test_flatten_keeps_tickers_with_dots_and_spaces(spark):
    from marketlens.operators.reshape import flatten_wide_quotes

    quote = "struct<Open:double,High:double,Low:double,Close:double,Volume:double>"
    wide = spark.createDataFrame(
        [
            (dt.datetime(2024, 1, 2), (1.0, 2.0, 0.5, 1.5, 10.0), None, (3.0, 3.0, 3.0, None, 1.0)),
            (dt.datetime(2024, 1, 3), (1.1, 2.1, 0.6, 1.6, 11.0), (5.0, 6.0, 4.0, 5.5, 2.0), None),
        ],
        f"Date timestamp_ntz, `BRK.B` {quote}, `A B` {quote}, CCC {quote}",
    )
    rows = sorted(flatten_wide_quotes(wide).collect())
    assert [(r.symbol_code, str(r.price_date), r.close) for r in rows] == [
        ("A B", "2024-01-03", 5.5),
        ("BRK.B", "2024-01-02", 1.5),
        ("BRK.B", "2024-01-03", 1.6),
    ]


def test_page_ends_within_a_load_time(spark):
    from marketlens.operators import extract

    # Made-up bars of three loads; the page ends inside the second.
    rows = [(1, f"S{n:02}", DAY, T0 + dt.timedelta(days=n // 4), True) for n in range(12)]
    bars = spark.createDataFrame(rows, "symbol_id long, symbol_code string, price_date date, created_at timestamp_ntz, is_active boolean")
    assert extract.page_end(bars, 6) == T0 + dt.timedelta(days=1)
    assert extract.page_end(bars, 8) == T0 + dt.timedelta(days=1)
    assert extract.page_end(bars, 13) is None
    page = extract.first_in_order(extract.loaded_until(bars, extract.page_end(bars, 6)), 6)
    assert [r.symbol_code for r in page.collect()] == [f"S{n:02}" for n in range(6)]
