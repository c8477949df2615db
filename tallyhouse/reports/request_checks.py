"""Data quality reports on why posted requests are rejected."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_month
from tallyhouse.functions.money import safe_divide
from tallyhouse.operators.documents import validate_documents


def rejection_trend(requests: DataFrame) -> DataFrame:
    """Count rejections by arrival month, field and problem, with their share of monthly requests.

    A request counts once per error type, regardless of how many of its items have that error.
    """
    error_types = F.array_distinct(
        F.transform("faults", lambda error: error.dropFields("item_pos"))
    )
    # Append a null error type to every request to get the monthly total in the same pass.
    group_keys = F.array_append(F.coalesce(error_types, F.array()), F.lit(None))
    counts = (
        validate_documents(requests, "payload")
        .select(
            format_month(F.col("arrived_at")).alias("arrival_month"),
            F.inline(group_keys),
        )
        .groupBy("arrival_month", "field", "problem")
        .agg(F.count("*").alias("requests"))
    )
    month_total = F.max("requests").over(Window.partitionBy("arrival_month"))
    shares = counts.withColumn(
        "share_of_requests", safe_divide(F.col("requests"), month_total)
    )
    return shares.filter(F.isnotnull("problem"))
