"""Customer segmentation: k-means on standardised log recency, frequency and monetary value."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.pipelines import save_pipeline
from tallyhouse.reports.customers import compute_rfm_metrics
from tallyhouse.schemas import INT
from tallyhouse.workspace import cached, checkpoint

_RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def fit_segments(
    rfm_metrics: DataFrame, n_segments: int = 5, n_init: int = 3
) -> PipelineModel:
    """Fit a scaling and k-means pipeline on the output of ``compute_rfm_metrics``.

    k-means can converge to a poor local optimum, so the lowest-cost of ``n_init`` runs is kept.
    """
    log_exprs = ", ".join(f"log1p({name}) AS log_{name}" for name in _RFM_COLUMNS)
    scaler = Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {log_exprs} FROM __THIS__"),
            VectorAssembler(
                inputCols=[f"log_{name}" for name in _RFM_COLUMNS], outputCol="logs"
            ),
            StandardScaler(inputCol="logs", outputCol="point", withMean=True),
        ]
    ).fit(rfm_metrics)
    k_means = KMeans(
        k=n_segments, featuresCol="point", predictionCol="segment", tol=0.01
    )
    with cached(scaler.transform(rfm_metrics).select("point")) as features:
        models = [k_means.fit(features, {k_means.seed: seed}) for seed in range(n_init)]
    return PipelineModel(
        [*scaler.stages, min(models, key=lambda model: model.summary.trainingCost)]
    )


def assign_segments(model: PipelineModel, rfm_metrics: DataFrame) -> DataFrame:
    """Add a ``segment`` for each customer, including customers not seen during training."""
    return model.transform(rfm_metrics).select(*rfm_metrics.columns, "segment")


def segment_customers(
    invoices: DataFrame, model_path: str, n_segments: int = 5
) -> DataFrame:
    """Fit and save the model, then assign a segment to every customer who has made a purchase."""
    rfm_metrics = checkpoint(compute_rfm_metrics(invoices))
    if rfm_metrics.isEmpty():
        return rfm_metrics.withColumn("segment", F.lit(None).cast(INT))
    model = fit_segments(rfm_metrics, n_segments)
    save_pipeline(invoices.sparkSession, model, model_path)
    return assign_segments(model, rfm_metrics)
