"""Metrics for the dashboard's overview and analytics pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.invoices import country_or_unknown, item_count, total_or_zero
from tallyhouse.functions.money import (
    sum_amounts,
    format_dollars,
    format_count,
    format_dollars_with_commas,
    coalesce_zero,
    safe_divide,
)


def count_distinct_with_null(col_name: str) -> Column:
    """Count the distinct values of a column, treating null as a value."""
    return F.count_distinct(col_name) + (F.count_if(F.isnull(col_name)) > 0).cast(
        "bigint"
    )


def compute_headline_metrics(invoices: DataFrame) -> DataFrame:
    """Return one row of invoice, revenue, item, customer and country totals, raw and formatted."""
    # Two distinct counts triple their input, so pre-aggregate to about one row per customer.
    per_customer = invoices.groupBy("customer_id", "country").agg(
        F.count("*").alias("invoices"),
        sum_amounts("invoice_total").alias("revenue"),
        F.sum(item_count()).alias("items"),
    )
    metrics = per_customer.agg(
        coalesce_zero(F.sum("invoices")).alias("total_invoices"),
        sum_amounts("revenue").alias("total_revenue"),
        coalesce_zero(F.sum("items")).alias("total_items"),
        count_distinct_with_null("customer_id").alias("unique_customers"),
        count_distinct_with_null("country").alias("unique_countries"),
    )
    return metrics.withColumns(
        {
            "invoices_text": format_count("total_invoices"),
            "revenue_text": format_dollars_with_commas("total_revenue"),
            "items_text": format_count("total_items"),
            "customers_text": format_count("unique_customers"),
        }
    )


def revenue_by_country(invoices: DataFrame) -> DataFrame:
    """Sum revenue per country, grouping nulls under ``Unknown`` so that totals reconcile."""
    return invoices.groupBy(country_or_unknown()).agg(
        sum_amounts("invoice_total").alias("revenue")
    )


def country_stats(invoices: DataFrame) -> DataFrame:
    """Return revenue and invoice count per country, excluding null countries."""
    return (
        invoices.filter(F.isnotnull("country"))
        .groupBy("country")
        .agg(
            sum_amounts("invoice_total").alias("revenue"),
            F.count("*").alias("invoice_count"),
        )
    )


def aggregate_spend_by_customer(invoices: DataFrame) -> DataFrame:
    """Return spend and invoice count per customer. Null customer IDs form their own group."""
    return invoices.groupBy("customer_id").agg(
        sum_amounts("invoice_total").alias("total_spent"),
        F.count("*").alias("invoice_count"),
    )


def top_countries(invoices: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` countries by revenue, breaking ties by ascending name."""
    return get_top_k_rows(
        revenue_by_country(invoices), [F.desc("revenue"), "country"], k
    )


def top_customers(invoices: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` customers by spend, breaking ties by ascending ID, nulls last."""
    spend = aggregate_spend_by_customer(invoices).drop("invoice_count")
    return get_top_k_rows(
        spend, [F.desc("total_spent"), F.asc_nulls_last("customer_id")], k
    )


def recent_invoices(invoices: DataFrame, k: int = 10) -> DataFrame:
    """Return the last ``k`` invoices ingested, regardless of date, formatted for display."""
    summaries = invoices.select("*", item_count()).drop("line_items")
    return get_top_k_rows(summaries, [F.desc("ingest_seq")], k).select(
        "place",
        "invoice_no",
        "customer_id",
        "country",
        "item_count",
        format_dollars(total_or_zero()).alias("total_text"),
        "invoice_date",
    )


def country_shares(stats: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` rows of :func:`country_stats` by revenue, with shares within that set.

    The invoice share is computed over the same countries, not over the top ``k`` by invoice count.
    The revenue share is null for a country whose revenue is not positive.
    """
    top_stats = get_top_k_rows(stats, [F.desc("revenue"), "country"], k)

    def share_of_total(metric: Column) -> Column:
        return safe_divide(metric, F.sum(metric).over(Window.partitionBy()))

    return top_stats.withColumns(
        {
            "revenue_share": share_of_total(
                F.when(F.col("revenue") > 0, F.col("revenue"))
            ),
            "invoice_share": share_of_total(F.col("invoice_count")),
        }
    )


def total_histogram(invoices: DataFrame, bins: int = 50) -> DataFrame:
    """Count invoices in equal-width bins between the min and max total, including empty bins.

    Bins include their lower edge; the last also includes its upper edge. Binning uses decimal
    arithmetic, so a total on an edge is never misassigned. If all totals are equal, there is a
    single bin.
    """
    totals = invoices.select(total_or_zero())
    min_total = F.min("invoice_total")
    max_total = F.max("invoice_total")
    extent = totals.agg(
        F.struct(min_total.alias("lo"), (max_total - min_total).alias("span")).alias(
            "extent"
        )
    )
    lo = F.col("extent.lo")
    span = F.col("extent.span")

    bin_index = F.call_function(
        "div", (F.col("invoice_total") - lo) * bins, F.nullifzero(span)
    )
    counts = (
        totals.withColumn("extent", extent.scalar())
        .groupBy(
            F.least(coalesce_zero(bin_index), F.lit(bins - 1)).cast("int").alias("bin")
        )
        .count()
    )

    def bin_edge(index: Column) -> Column:
        return (lo + span * index / bins).cast("decimal(20,6)")

    last_bin = F.when(span > 0, bins - 1).when(span == 0, 0)
    return (
        extent.withColumn("bin", F.explode(F.sequence(F.lit(0), last_bin)))
        .join(counts, "bin", "left")
        .select(
            "bin",
            bin_edge(F.col("bin")).alias("lo"),
            bin_edge(F.col("bin") + 1).alias("hi"),
            coalesce_zero("count").alias("invoice_count"),
        )
    )


def get_top_k_rows(
    df: DataFrame, order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows with their rank in ``place``. Each task emits at most ``k`` rows."""
    rank = F.row_number().over(Window.orderBy(*order_by)).alias("place")
    return df.orderBy(*order_by).limit(k).select(rank, "*")
