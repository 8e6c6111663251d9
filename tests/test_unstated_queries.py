"""Queries whose output SQL cannot state exactly, checked against their
laws: sketch error bounds, exact round trips and held-out model counts."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from marketlens.plans import checks, loading, modeling, served
from marketlens.sources.csv_files import PRICE_CSV_COLUMNS
from marketlens.sources.tables import Tables


def test_approx_summary_within_its_bounds(spark, sf001):
    approx = {(r.price_date, r.sector_code): r for r in served.approx_sector_daily_summary(spark, sf001).collect()}
    t = Tables(spark, sf001)
    bars = (
        t.stored_bars.where("is_active")
        .join(t.listed_symbols.select("symbol_id", "sector_id"), "symbol_id")
        .join(t.sector_dim.select("sector_id", "sector_code"), "sector_id")
    )
    groups = bars.groupBy("price_date", "sector_code").agg(
        F.countDistinct("symbol_id").alias("n"),
        F.sort_array(F.collect_list("close_price")).alias("closes"),
        F.sum("volume").alias("v"),
    ).collect()
    assert len(groups) == len(approx)
    for g in groups:
        a = approx[(g.price_date, g.sector_code)]
        assert abs(a.symbol_count_approx - g.n) <= max(1, 0.05 * g.n)
        assert a.total_volume == g.v
        closes = g.closes
        ranks = [i + 1 for i, c in enumerate(closes) if c == a.median_close_approx]
        assert ranks, "the median must be a close of the group"
        median_rank = (len(closes) + 1) / 2
        assert min(abs(r - median_rank) for r in ranks) <= max(1, 0.01 * len(closes))


def test_replayed_payloads_parse_back_to_the_row(spark, sf001):
    landing = Tables(spark, sf001).bar_landing
    payloads = checks.replay_payload(spark, sf001)
    rows = landing.join(payloads, "landing_id").where(~F.col("from_raw")).collect()
    assert rows
    for r in rows[:2000]:
        obj = json.loads(r.payload)
        assert set(obj) == {"symbol_code", "price_date", "open_price", "high_price",
                            "low_price", "close_price", "volume"}
        assert obj["symbol_code"] == r.symbol_code and obj["price_date"] == r.price_date
        for k in ("open_price", "high_price", "low_price", "close_price", "volume"):
            v = r[k]
            if v is None or (isinstance(v, float) and math.isnan(v)):
                assert obj[k] is None
            else:
                assert obj[k] == v
    raw = landing.join(payloads, "landing_id").where("from_raw").collect()
    assert all(r.payload == r.raw_payload for r in raw)
    assert payloads.count() == landing.count()


def test_export_reads_back_to_the_active_bars(spark, sf001):
    (out,) = loading.export_bars_csv(spark, sf001).collect()
    schema = ("symbol string, date date, open decimal(12,4), high decimal(12,4), "
              "low decimal(12,4), close decimal(12,4), volume bigint")
    back = spark.read.option("header", "true").schema(schema).csv(out.path)
    assert back.columns == list(PRICE_CSV_COLUMNS)
    active = Tables(spark, sf001).stored_bars.where("is_active").select(
        "symbol_code", "price_date", "open_price", "high_price", "low_price", "close_price", "volume"
    )
    assert out.rows_written == active.count() == back.count()
    assert back.exceptAll(active.toDF(*back.columns)).count() == 0


def test_direction_model_counts_and_quality(spark, sf001):
    (m,) = modeling.train_direction_model(spark, sf001).collect()
    assert m.train_rows > 0 and m.test_rows > 0
    assert 0.0 <= m.test_auc <= 1.0
    p = m.test_positive_rate
    baseline = -(p * math.log(p) + (1 - p) * math.log(1 - p))
    assert m.test_log_loss <= baseline + 0.01
    scores = modeling.predict_next_day(spark, sf001).collect()
    assert scores and all(0.0 <= s.prob_up <= 1.0 for s in scores)
    assert all(s.predicted_signal == ("BUY" if s.prob_up >= 0.5 else "SELL") for s in scores)
    assert len({s.symbol_code for s in scores}) == len(scores)
