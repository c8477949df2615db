"""Data quality checks on the store, for issues that validation and deduplication do not catch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import with_column_evaluated_once
from tallyhouse.functions.dates import seconds_between
from tallyhouse.functions.invoices import invoice_day, item_count, select_item_fields
from tallyhouse.functions.money import line_total, coalesce_zero
from tallyhouse.operators.ordering import (
    partition_sum,
    running_sum,
    with_running_aggregates,
)
from tallyhouse.operators.skew import lookup_join
from tallyhouse.schemas import DATE, LONG, WIDE_AMOUNT
from tallyhouse.workspace import checkpoint


def audit_invoice_totals(invoices: DataFrame) -> DataFrame:
    """Return invoices whose total is null or differs from the item sum, or that have invalid items.

    An item is wrong if quantity times price differs from its total, and incomplete if any of the
    three is null. All checks are row-level, so no shuffle is needed.
    """
    items = F.coalesce(
        select_item_fields("quantity", "unit_price", "total_price"), F.array()
    )

    def has_correct_total(item: Column) -> Column:
        return line_total(item.quantity, item.unit_price) == item.total_price

    findings = F.struct(
        F.aggregate(
            items,
            F.lit(0).cast(WIDE_AMOUNT),
            lambda acc, item: acc + coalesce_zero(item.total_price),
        ).alias("items_total"),
        F.size(F.filter(items, lambda item: ~has_correct_total(item))).alias(
            "wrong_items"
        ),
        F.size(F.filter(items, lambda item: has_correct_total(item).isNull())).alias(
            "incomplete_items"
        ),
    )
    audited = with_column_evaluated_once(invoices, "findings", findings).select(
        "invoice_no",
        "invoice_total",
        "findings.items_total",
        (coalesce_zero("invoice_total") - F.col("findings.items_total")).alias(
            "difference"
        ),
        "findings.wrong_items",
        "findings.incomplete_items",
    )
    return audited.filter(
        F.isnull("invoice_total")
        | (F.col("difference") != 0)
        | (F.col("wrong_items") + F.col("incomplete_items") > 0)
    )


def double_billing(invoices: DataFrame) -> DataFrame:
    """Find invoices that duplicate an earlier one's customer, day and items under another number.

    Items are compared by code, quantity and price, ignoring order. They are hashed with SHA-256
    before the shuffle, and each duplicate is joined only to its original, not to other duplicates.
    """
    items = F.sort_array(select_item_fields("stock_code", "quantity", "unit_price"))
    key_cols = ["customer_id", "invoice_day", "digest"]
    sales = checkpoint(
        invoices.filter(
            F.isnotnull("customer_id")
            & F.isnotnull("invoice_date")
            & (item_count() > 0)
        ).select(
            "invoice_no",
            "ingest_seq",
            "invoice_total",
            "customer_id",
            invoice_day(),
            F.unhex(F.sha2(F.to_json(items), 256)).alias("digest"),
        )
    )
    originals = sales.groupBy(*key_cols).agg(
        F.min_by("invoice_no", "ingest_seq").alias("original_invoice_no"),
        F.count("*").alias("billed"),
    )
    duplicate_groups = lookup_join(
        sales,
        originals.filter(F.col("billed") > 1),
        key_cols,
        rows_per_key="billed",
        spread_by=["ingest_seq"],
    )
    return duplicate_groups.filter(
        F.col("invoice_no") != F.col("original_invoice_no")
    ).select(
        "invoice_no",
        "original_invoice_no",
        "customer_id",
        "invoice_day",
        "invoice_total",
    )


def ingest_lag(invoices: DataFrame) -> DataFrame:
    """Return exact percentiles of the invoice-to-receipt lag in whole seconds, per day received."""
    lag = F.floor(seconds_between(F.col("invoice_date"), F.col("received_at"))).cast(
        LONG
    )
    lag_counts = (
        invoices.filter(F.isnotnull("invoice_date") & F.isnotnull("received_at"))
        .groupBy(
            F.col("received_at").cast(DATE).alias("received_day"), lag.alias("lag")
        )
        .count()
    )
    cumulative_counts = with_running_aggregates(
        lag_counts,
        ["received_day"],
        ["lag"],
        so_far=running_sum(F.col("count")),
        that_day=partition_sum(F.col("count")),
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("so_far") * 100 >= F.col("that_day") * percent, F.col("lag"))
        )

    return cumulative_counts.groupBy("received_day").agg(
        F.sum("count").alias("invoice_count"),
        F.min("lag").alias("min_lag"),
        percentile(50).alias("median_lag"),
        percentile(95).alias("p95_lag"),
        F.max("lag").alias("max_lag"),
    )
