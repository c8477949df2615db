"""Spark session setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Streams checkpoint in every micro-batch; let Spark delete the files once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session, or create one with ``settings`` overriding the defaults."""
    builder = SparkSession.builder.appName("tallyhouse")
    return (
        SparkSession.getActiveSession()
        or builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    )
