"""Loads that run again into the same folder add nothing; written store rows are complete."""

from marketlens.plans import loading, modeling


def test_second_price_insert_adds_nothing(spark, sf0001, tmp_path):
    out = str(tmp_path / "prices")
    first = loading.insert_new_prices(spark, sf0001, out=out).count()
    assert first > 0
    assert loading.insert_new_prices(spark, sf0001, out=out).count() == 0
    added = spark.read.parquet(f"{out}/stored_bars_added")
    assert added.count() == first
    assert added.where("price_id is null or source_system is null or created_at is null or not is_active").count() == 0


def test_second_feature_load_adds_nothing(spark, sf0001, tmp_path):
    out = str(tmp_path / "features")
    first = loading.build_fact_features(spark, sf0001, out=out).count()
    assert first > 0
    assert loading.build_fact_features(spark, sf0001, out=out).count() == first


def test_the_model_trains_after_a_feature_load_in_the_same_session(spark, sf0001):
    loading.build_fact_features(spark, sf0001)
    (quality,) = modeling.train_direction_model(spark, sf0001).collect()
    assert quality.train_rows > 0
