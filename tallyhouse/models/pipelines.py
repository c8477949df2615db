"""Versioned storage of MLlib pipelines under one path, so that saving never overwrites a model."""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from tallyhouse.sources import folders


def save_pipeline(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save the model as a new version, which becomes current once the write completes."""
    versions = folders.Versions(spark, path)
    with versions.publish(versions.latest() + 1) as folder:
        model.save(f"{folder}/pipeline")
        folders.write_metadata(spark, folder, {"folders": []})


def load_pipeline(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest version of the model."""
    versions = folders.Versions(spark, path)
    if not (latest := versions.latest()):
        raise FileNotFoundError(f"There is no model at {path}")
    return PipelineModel.load(f"{versions.folder(latest)}/pipeline")
