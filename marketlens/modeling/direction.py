"""A classifier of the next-day direction label from the indicators.

Training examples are feature rows whose indicators are all present, minus
each symbol's last row (its label is 0 only because no later close exists)
and rows with a zero close. Price-level indicators are divided by the close
so that symbols of any price level share one scale. The model is a Spark ML
pipeline (vector assembly and logistic regression), trained and scored
where the data lives; it is saved so that scoring can run later.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.runtime import cut_lineage

INDICATORS = (
    "daily_return",
    "ma_5",
    "ma_20",
    "ma_50",
    "volatility_20d",
    "rsi_14",
    "macd",
    "macd_signal",
    "bb_position",
)

MODEL_INPUTS = (
    "f_daily_return",
    "f_ma_5",
    "f_ma_20",
    "f_ma_50",
    "f_volatility_20d",
    "f_rsi_14",
    "f_macd",
    "f_macd_signal",
    "f_bb_position",
)

# Keeps log loss finite for probabilities at 0 or 1.
PROB_FLOOR = 1e-15


def model_inputs(rows: DataFrame) -> DataFrame:
    """The model's inputs; price-level indicators relative to the close."""
    c = F.col("close_price")
    return rows.withColumns(
        {
            "f_daily_return": F.col("daily_return"),
            "f_ma_5": F.col("ma_5") / c,
            "f_ma_20": F.col("ma_20") / c,
            "f_ma_50": F.col("ma_50") / c,
            "f_volatility_20d": F.col("volatility_20d"),
            "f_rsi_14": F.col("rsi_14"),
            "f_macd": F.col("macd") / c,
            "f_macd_signal": F.col("macd_signal") / c,
            "f_bb_position": F.col("bb_position"),
        }
    )


def complete(rows: DataFrame) -> DataFrame:
    """Rows with every indicator present and a non-zero close."""
    cond = F.col("close_price") != 0
    for c in INDICATORS:
        cond = cond & F.col(c).isNotNull()
    return rows.where(cond)


def training_examples(features: DataFrame) -> DataFrame:
    """The label and the inputs of complete feature rows except each symbol's last row."""
    after = F.lead("price_date").over(Window.partitionBy("symbol_code").orderBy("price_date"))
    with_next = features.withColumn("_has_next", after.isNotNull())
    return model_inputs(complete(with_next.where("_has_next"))).select(
        "price_date", *MODEL_INPUTS, F.col("target_next_day_up").cast("double").alias("label")
    )


def _pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=list(MODEL_INPUTS), outputCol="features")
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=100, regParam=0.01, elasticNetParam=0.0
    )
    return Pipeline(stages=[assembler, lr])


def prob_up(scored: DataFrame) -> DataFrame:
    return scored.withColumn("prob_up", vector_to_array("probability")[1])


def train_direction_model(
    features: DataFrame, split_date="2023-01-01", model_path: str | None = None
) -> tuple[PipelineModel, DataFrame]:
    """Train on rows before ``split_date``, evaluate on the rest.

    Returns the model and one row: train_rows, test_rows,
    test_positive_rate, test_auc and test_log_loss (the evaluation is
    distributed; nothing is collected but the metrics). Training and
    evaluation read the examples many times, so they are computed once and
    kept in the checkpoint folder.
    """
    examples = cut_lineage(training_examples(features))
    split = F.col("price_date") < F.lit(split_date).cast("date")
    train = examples.where(split)
    test = examples.where(~split)
    model = _pipeline().fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = prob_up(model.transform(test))
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC"
    ).evaluate(scored)
    p = F.least(F.greatest(F.col("prob_up"), F.lit(PROB_FLOOR)), F.lit(1 - PROB_FLOOR))
    loss = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))
    test_stats = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg("label").alias("test_positive_rate"),
        F.avg(loss).alias("test_log_loss"),
    )
    metrics = test_stats.select(
        train.agg(F.count(F.lit(1))).scalar().alias("train_rows"),
        "test_rows",
        "test_positive_rate",
        F.lit(float(auc)).alias("test_auc"),
        "test_log_loss",
    )
    return model, metrics


def predict_next_day(latest: DataFrame, model: PipelineModel) -> DataFrame:
    """Score each symbol's latest complete indicator row (with its
    close_price): the probability that the next close is higher and BUY when
    it is at least 0.5. It uses no later close."""
    scored = prob_up(model.transform(model_inputs(complete(latest))))
    return scored.select(
        "symbol_code",
        "price_date",
        "prob_up",
        F.when(F.col("prob_up") >= 0.5, "BUY").otherwise("SELL").alias("predicted_signal"),
    )

