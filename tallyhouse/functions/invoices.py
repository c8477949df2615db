"""Derived columns for reporting on stored invoices."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_month
from tallyhouse.schemas import DATE

UNKNOWN_COUNTRY = "Unknown"
UNDATED = "undated"


def item_count() -> Column:
    """Return the number of line items, or 0 for a null array.

    Taking the size of one nested field lets the Parquet reader prune the other four.
    """
    return F.coalesce(F.array_size("line_items.quantity"), F.lit(0)).alias("item_count")


def select_item_fields(*names: str) -> Column:
    """Project line items to the given fields, reading only those. Null items get null fields."""
    return F.arrays_zip(*(F.col("line_items")[name].alias(name) for name in names))


def total_or_zero() -> Column:
    """Return the stated invoice total, or 0 if it is null."""
    return F.coalesce("invoice_total", F.lit(0)).alias("invoice_total")


def country_or_unknown() -> Column:
    """Return the country, or ``Unknown`` if it is null."""
    return F.coalesce("country", F.lit(UNKNOWN_COUNTRY)).alias("country")


def invoice_day() -> Column:
    """Return the calendar day of the invoice date."""
    return F.col("invoice_date").cast(DATE).alias("invoice_day")


def invoice_month() -> Column:
    """Return the invoice month as ``yyyy-MM``, or ``undated`` if the date is null."""
    return F.coalesce(format_month(F.col("invoice_date")), F.lit(UNDATED)).alias(
        "invoice_month"
    )
