"""Revenue reports by time period and country."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.invoices import (
    country_or_unknown,
    invoice_day,
    invoice_month,
    item_count,
)
from tallyhouse.functions.money import sum_amounts, coalesce_zero
from tallyhouse.reports.overview import count_distinct_with_null


def profile_countries(invoices: DataFrame) -> DataFrame:
    """Return invoice, item and customer counts, revenue and date range per raw country value."""
    return invoices.groupBy("country").agg(
        F.count("*").alias("invoice_count"),
        F.sum(item_count()).alias("item_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        sum_amounts("invoice_total").alias("revenue"),
        F.min("invoice_date").alias("first_date"),
        F.max("invoice_date").alias("last_date"),
    )


def aggregate_with_subtotals(df: DataFrame, **metrics: Column) -> DataFrame:
    """Aggregate ``metrics`` over a month and country cube; ``level`` names the grouping set.

    Columns outside a row's grouping set are null. Empty input yields no rows, not even a total.
    """
    level = F.get(
        F.lit(["month_country", "month", "country", "all"]), F.grouping_id().cast("int")
    )
    totals = df.cube("invoice_month", "country").agg(
        level.alias("level"), *(metric.alias(name) for name, metric in metrics.items())
    )
    return totals.select("level", "invoice_month", "country", *metrics)


def revenue_rollup(invoices: DataFrame) -> DataFrame:
    """Return the headline metrics by month and country, with subtotals and a grand total."""
    # The cube expands each input row into four, so pre-aggregate first.
    per_customer = invoices.groupBy(
        invoice_month(), country_or_unknown(), "customer_id"
    ).agg(
        F.count("*").alias("invoices"),
        sum_amounts("invoice_total").alias("spent"),
        F.sum(item_count()).alias("items"),
    )
    return aggregate_with_subtotals(
        per_customer,
        invoice_count=F.sum("invoices"),
        revenue=F.sum("spent"),
        item_count=F.sum("items"),
        unique_customers=count_distinct_with_null("customer_id"),
    )


def daily_revenue(invoices: DataFrame) -> DataFrame:
    """Invoice count and revenue per country and day, leaving out undated invoices."""
    return (
        invoices.filter(F.isnotnull("invoice_date"))
        .groupBy(country_or_unknown(), invoice_day())
        .agg(
            F.count("*").alias("invoice_count"),
            sum_amounts("invoice_total").alias("revenue"),
        )
    )


def daily_revenue_trend(invoices: DataFrame) -> DataFrame:
    """Return daily revenue with its rolling seven-day sum and the revenue seven days earlier."""
    # Window partitions stay small regardless of a country's volume: one row per calendar day.
    day_window = Window.partitionBy("country").orderBy(F.unix_date("invoice_day"))
    return daily_revenue(invoices).withColumns(
        {
            "revenue_7_days": F.sum("revenue").over(day_window.rangeBetween(-6, 0)),
            "revenue_week_before": coalesce_zero(
                F.sum("revenue").over(day_window.rangeBetween(-7, -7))
            ),
        }
    )
