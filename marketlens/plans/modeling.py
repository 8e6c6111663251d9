"""Training and scoring plans of the direction model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from marketlens.modeling import direction
from marketlens.operators.views import latest_features
from marketlens.plans.common import features_of, tables
from marketlens.runtime import run_folder


def train_direction_model(
    spark: SparkSession, root: str, split_date: str = "2023-01-01", out: str | None = None
) -> DataFrame:
    """Train the direction classifier on bars before ``split_date``, save it
    under ``out/model`` and report its held-out quality. The features it
    learned from are kept under ``out/features``."""
    out = out or run_folder(spark, "direction_model")
    features_of(tables(spark, root)).write.parquet(f"{out}/features")
    feats = spark.read.parquet(f"{out}/features")
    _, metrics = direction.train_direction_model(feats, split_date, f"{out}/model")
    metrics.write.parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")


def predict_next_day(
    spark: SparkSession, root: str, model_path: str | None = None, as_of=None
) -> DataFrame:
    """Score each symbol's latest complete indicator row with a saved model;
    without one, a model is trained first with the default split, and the
    features computed for it are scored."""
    features_path = None
    if model_path is None:
        out = run_folder(spark, "direction_model")
        train_direction_model(spark, root, out=out)
        model_path, features_path = f"{out}/model", f"{out}/features"
    t = tables(spark, root)
    latest = latest_features(
        features_of(t, features_path=features_path), t.listed_symbols, t.sector_dim, as_of, keep=("close_price",)
    )
    return direction.predict_next_day(latest, PipelineModel.load(model_path))
