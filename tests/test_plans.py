"""Physical-plan checks: the feature job shuffles once, dimensions are
broadcast, filters reach the scan, and no window runs unpartitioned over
the bars."""

from __future__ import annotations

import re

from marketlens.operators.indicators import active_feature_table
from marketlens.plans import features, served
from marketlens.sources.tables import Tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_job_shuffles_once(spark, sf001):
    plan = plan_text(active_feature_table(Tables(spark, sf001).stored_bars))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "FlatMapGroupsInPandas" in plan


def test_dimensions_are_broadcast_and_filters_pushed(spark, sf001):
    plan = plan_text(served.prices_enriched(spark, sf001))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        history = plan_text(served.price_history(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [line for line in history.splitlines() if "FileScan parquet" in line and "symbol_code" in line]
    assert any("EqualTo(symbol_code,QVMX)" in line for line in scans)


def test_no_unpartitioned_window_over_bars(spark, sf001):
    unpartitioned = re.compile(r"Window \[.*\], \[\], \[")
    for plan_fn in (served.recent_bars, served.period_stats, served.market_data_view, features.latest_features):
        plan = plan_text(plan_fn(spark, sf001))
        assert not unpartitioned.search(plan), plan_fn.__name__
