"""Time periods defined by boundary timestamps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import create_single_row_df
from tallyhouse.operators.ordering import number_rows
from tallyhouse.schemas import INT, TIMESTAMP_NTZ


def build_periods(boundaries: DataFrame) -> DataFrame:
    """Build ``period_no`` and ``period_start`` from one timestamp column. Period 0 has a null start."""
    initial_period = create_single_row_df(
        boundaries.sparkSession, period_start=F.lit(None).cast(TIMESTAMP_NTZ)
    )
    starts = initial_period.union(boundaries).distinct()
    numbered = number_rows(starts, ["period_start"], "period_no", start=0).rows
    return numbered.withColumn("period_no", F.col("period_no").cast(INT))


def with_period_start(
    df: DataFrame, time_column: str, boundaries: DataFrame
) -> DataFrame:
    """Add ``period_start``: the latest boundary at or before ``time_column``, or null if none.

    Boundaries are defined manually, so their number does not grow with the data. They are sent to
    every task as a single array, which avoids shuffling ``df``.
    """
    with_boundaries = df.withColumn(
        "_cuts", boundaries.toDF("cut").agg(F.collect_set("cut")).scalar()
    )
    prior_boundaries = F.filter(
        "_cuts", lambda boundary: boundary <= F.col(time_column)
    )
    return with_boundaries.withColumn(
        "period_start", F.array_max(prior_boundaries)
    ).drop("_cuts")
