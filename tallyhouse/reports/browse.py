"""Listing, filtering and looking up stored invoices."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.invoices import item_count, total_or_zero
from tallyhouse.functions.money import format_dollars
from tallyhouse.operators.items import unnest_items
from tallyhouse.operators.ordering import number_rows

Bound = Decimal | int | None


def invoice_summary(invoices: DataFrame) -> DataFrame:
    """Return one summary row per invoice, replacing null totals with 0."""
    return _select_summary_columns(invoices, total_or_zero())


def select_invoice_headers(invoices: DataFrame, label: Column | str) -> DataFrame:
    """Select the invoice number, a ``label`` column (e.g. origin) and the stored header fields."""
    return invoices.select(
        "invoice_no",
        label,
        "customer_id",
        "invoice_date",
        "country",
        item_count(),
        "invoice_total",
        "received_at",
    )


def origin(last_seq: int, new_origin: str) -> Column:
    """Label invoices ingested up to ``last_seq`` as ``store`` and the rest with ``new_origin``."""
    return (
        F.when(F.col("ingest_seq") <= last_seq, "store")
        .otherwise(new_origin)
        .alias("origin")
    )


def invoice_items(invoices: DataFrame) -> DataFrame:
    """Return one row per line item, with its position in the invoice and formatted amounts."""
    return unnest_items(invoices, "invoice_no").withColumns(_format_item_amounts())


def invoice_details(invoices: DataFrame, invoice_no: str) -> DataFrame:
    """Return the header and line items of one invoice, formatted for display.

    An invoice without items returns one row at position 0. An unknown number returns no rows.
    """
    items = unnest_items(
        invoices.filter(F.col("invoice_no") == invoice_no),
        "invoice_no",
        "customer_id",
        "country",
        "invoice_date",
        item_count(),
        format_dollars(total_or_zero()).alias("total_text"),
        keep_empty=True,
    )
    details = items.withColumns(_format_item_amounts()).drop(
        "unit_price", "total_price"
    )
    key_cols = ["invoice_no", "item_pos"]
    return details.select(
        *key_cols, *(name for name in details.columns if name not in key_cols)
    )


def filter_invoices(
    invoices: DataFrame,
    country: str | None = None,
    min_total: Bound = 0,
    max_total: Bound = None,
) -> DataFrame:
    """Filter invoices by country and an inclusive range of totals; None disables a condition.

    Null totals are treated as 0. They are handled explicitly rather than with ``coalesce``, so
    that the whole predicate is pushed down to the Parquet scan.
    """
    total = F.col("invoice_total")
    if country is not None:
        invoices = invoices.filter(F.col("country") == country)
    if min_total is not None:
        invoices = invoices.filter(
            (total >= min_total) | (total.isNull() & F.lit(min_total <= 0))
        )
    if max_total is not None:
        invoices = invoices.filter(
            (total <= max_total) | (total.isNull() & F.lit(max_total >= 0))
        )
    return invoices


def list_invoices_with_count(invoices: DataFrame) -> DataFrame:
    """Return summary rows with totals as stored and the row count in ``matching_invoices``."""
    row_count = invoices.agg(F.count("*")).scalar()
    return _select_summary_columns(invoices, F.col("invoice_total")).withColumn(
        "matching_invoices", row_count
    )


def get_country_filter_options(invoices: DataFrame) -> DataFrame:
    """Return each country with its sort position and invoice count under the default filter.

    The default filter matches totals from 0 to the country's ``max_total``.
    """
    options = (
        invoices.filter(F.isnotnull("country"))
        .groupBy("country")
        .agg(
            F.max(total_or_zero()).alias("max_total"),
            F.count_if(total_or_zero() >= 0).alias("shown_invoices"),
        )
    )
    numbered = number_rows(options, ["country"], "place").rows
    return numbered.select(
        "country", F.col("place").cast("int"), "max_total", "shown_invoices"
    )


def _select_summary_columns(invoices: DataFrame, total: Column) -> DataFrame:
    return invoices.select(
        "invoice_no",
        "customer_id",
        "country",
        total,
        item_count(),
        "invoice_date",
        "received_at",
    )


def _format_item_amounts() -> dict[str, Column]:
    return {
        "unit_price_text": format_dollars("unit_price"),
        "total_price_text": format_dollars("total_price"),
    }
