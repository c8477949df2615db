"""Predict next-quarter repeat purchases with logistic regression on customer purchase history.

Training uses point-in-time snapshots. Features are computed as of the start of each of the four
quarters before the cutoff, and the label is whether the customer purchased in that quarter. The
same quarter of the previous year is flagged so that seasonality carries over to the prediction.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import create_single_row_df
from tallyhouse.functions.invoices import invoice_day
from tallyhouse.models.pipelines import load_pipeline, save_pipeline
from tallyhouse.reports.customers import filter_purchases
from tallyhouse.sources.folders import Report
from tallyhouse.workspace import checkpoint

_HORIZON_MONTHS = 3
_TRAINING_MONTHS_BACK = (3, 6, 9, 12)
_DECAY_DAYS = 90
_FEATURES = ("silence", "volume", "tenure", "momentum", "overdue", "same_season")


def train_repeat_model(invoices: DataFrame, cutoff: date, path: str) -> None:
    """Train on the invoices dated before ``cutoff`` and save the model to ``path``.

    Reload the saved model before scoring. A freshly fitted model's training summary references the
    session, which Spark cannot serialize for its tasks once the session has observed a metric.
    """
    history = invoices.filter(invoice_day() < cutoff)
    examples = _build_customer_features(history, cutoff, _TRAINING_MONTHS_BACK).select(
        *_FEATURES, F.col("bought_again").cast("double").alias("label")
    )
    # One all-zero example per class keeps the fit defined for a short or single-class history.
    zero_features = create_single_row_df(
        invoices.sparkSession, **dict.fromkeys(_FEATURES, 0.0)
    )
    prior = zero_features.withColumn("label", F.explode(F.lit([0.0, 1.0])))
    stages = [
        VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
        LogisticRegression(regParam=0.001, tol=1e-4, probabilityCol="odds"),
    ]
    model = Pipeline(stages=stages).fit(checkpoint(examples.unionByName(prior)))
    save_pipeline(invoices.sparkSession, model, path)


def predict_repeat(
    model: PipelineModel, invoices: DataFrame, cutoff: date
) -> DataFrame:
    """Predict each existing customer's purchase ``probability`` for the quarter from ``cutoff``.

    ``bought_again`` is true if ``invoices`` contains such a purchase; it is not a model input.
    """
    return model.transform(_build_customer_features(invoices, cutoff, (0,))).select(
        "customer_id",
        "past_purchases",
        "bought_again",
        vector_to_array("odds")[1].alias("probability"),
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row of ranking (ROC AUC) and calibration metrics."""
    labeled = predictions.select(
        "probability", F.col("bought_again").cast("double").alias("label")
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = None if labeled.isEmpty() else evaluator.evaluate(labeled)
    return labeled.agg(
        F.count("*").alias("customers"),
        F.lit(auc).cast("double").alias("area_under_roc"),
        F.avg("probability").alias("mean_probability"),
        F.avg("label").alias("repeat_share"),
    )


def backtest_repeat_model(invoices: DataFrame, cutoff: date, folder: str) -> DataFrame:
    """Train, predict the holdout quarter, and save ``model`` and ``report`` in ``folder``."""
    train_repeat_model(invoices, cutoff, f"{folder}/model")
    model = load_pipeline(invoices.sparkSession, f"{folder}/model")
    predictions = checkpoint(predict_repeat(model, invoices, cutoff))
    report = Report(invoices.sparkSession, f"{folder}/report")
    report.publish({"quality": evaluate_predictions(predictions)})
    return predictions


def _build_customer_features(
    invoices: DataFrame, cutoff: date, months_back: tuple[int, ...]
) -> DataFrame:
    """Return one row per customer and as-of date, with features from earlier purchases only."""
    as_of_date = F.add_months(F.lit(cutoff), -F.col("months_back"))
    age = F.when(
        F.col("invoice_day") < as_of_date, F.datediff(as_of_date, "invoice_day")
    )
    in_horizon = age.isNull() & (
        F.col("invoice_day") < F.add_months(as_of_date, _HORIZON_MONTHS)
    )
    customers = (
        filter_purchases(invoices)
        .select("customer_id", invoice_day())
        .withColumn("months_back", F.explode(F.lit(list(months_back))))
        .groupBy("customer_id", "months_back")
        .agg(
            F.count(age).alias("past_purchases"),
            F.min(age).alias("days_silent"),
            F.max(age).alias("days_known"),
            F.sum(F.exp(-age / _DECAY_DAYS)).alias("faded_purchases"),
            F.bool_or(in_horizon).alias("bought_again"),
        )
        .filter(F.col("past_purchases") > 0)
    )
    # Add 30 days of smoothing to avoid overestimating the purchase rate of new customers.
    days_observed = F.col("days_known") + 30
    return customers.withColumns(
        {
            "silence": F.log1p("days_silent"),
            "volume": F.log("past_purchases"),
            "tenure": F.log(days_observed),
            "momentum": F.log1p("faded_purchases"),
            "overdue": F.log1p(
                F.col("past_purchases") / days_observed * F.col("days_silent")
            ),
            "same_season": (F.col("months_back") % 12 == 0).cast("double"),
        }
    )
