"""The direction model reads its features many times but computes them once."""

from __future__ import annotations

import datetime as dt
import random

from marketlens.modeling import direction
from marketlens.plans import modeling
from pyspark.sql import functions as F


def test_training_computes_its_features_once(spark):
    r = random.Random(5)
    rows = [
        (code, dt.date(2022, 10, 1) + dt.timedelta(days=n), 10.0, *[r.random() for _ in direction.INDICATORS], r.randint(0, 1))
        for code in ("AAA", "BBB") for n in range(200)
    ]
    columns = ", ".join(f"{c} double" for c in ("close_price", *direction.INDICATORS))
    features = spark.createDataFrame(rows, f"symbol_code string, price_date date, {columns}, target_next_day_up int")
    computed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(x):
        computed.add(1)
        return x

    _, metrics = direction.train_direction_model(features.withColumn("rsi_14", counted.asNondeterministic()("rsi_14")))
    (m,) = metrics.collect()
    assert m.train_rows + m.test_rows == 398
    assert computed.value == 400


def test_scoring_after_training_uses_its_features(spark, sf0001, monkeypatch):
    computed = []

    def features_of(t, features_path=None, own=modeling.features_of):
        computed.append(features_path is None)
        return own(t, features_path=features_path)

    monkeypatch.setattr(modeling, "features_of", features_of)
    modeling.predict_next_day(spark, sf0001).collect()
    assert computed == [True, False]
