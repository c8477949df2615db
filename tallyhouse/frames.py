"""General-purpose DataFrame helpers."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.schemas import LONG


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognises as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame of literals without a Python worker. Integers become bigint."""
    columns = [
        (F.lit(value).cast(LONG) if type(value) is int else F.lit(value)).alias(name)
        for name, value in values.items()
    ]
    return spark.range(1, numPartitions=1).select(*columns)


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Conform ``rows`` to ``schema``, filling missing columns with null and dropping extra ones."""
    existing_cols = set(rows.columns)
    missing_cols = {
        f.name: F.lit(None).cast(f.dataType)
        for f in schema
        if f.name not in existing_cols
    }
    return rows.withColumns(missing_cols).to(schema)


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Collect aggregate metrics during the next write of ``rows``, avoiding a second pass."""
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return rows.observe(observation, *metric_exprs), observation


def with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how it is used downstream.

    Predicate pushdown inlines a column's expression into every filter pushed past it. Catalyst
    cannot inline the output of a generator, hence the single-element ``explode``.
    """
    return rows.withColumn(name, F.explode(F.array(value)))
