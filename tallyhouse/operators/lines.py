"""Validate raw sales lines and aggregate them into nested invoices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import with_column_evaluated_once
from tallyhouse.functions.money import line_total
from tallyhouse.functions.numerals import to_amount, to_truncated_integer
from tallyhouse.schemas import INT, LONG, SALES_LINE_SCHEMA

# Strings that represent a missing value in the sales export.
MISSING_MARKERS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")

RAW_FIELDS = tuple(name for name in SALES_LINE_SCHEMA.names if name != "line_seq")
_NUMBER_FIELDS = ("customer_id", "quantity", "unit_price")
_TEXT_FIELDS = ("stock_code", "description", "invoice_date", "country")
_ITEM_FIELDS = ("stock_code", "description", "quantity", "unit_price")


def is_missing(field: str) -> Column:
    """Return whether a raw field is null or one of the ``MISSING_MARKERS``."""
    return F.col(field).isNull() | F.col(field).isin(*MISSING_MARKERS)


def is_key_missing() -> Column:
    """Return whether a raw line lacks an invoice number or customer ID, and so is dropped."""
    return is_missing("invoice_no") | is_missing("customer_id")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse every raw line and assign it a ``status``.

    A line is ``dropped`` if it lacks a key, ``rejected`` if a numeric field is invalid, and
    otherwise ``kept``. Kept lines have their typed fields, with missing text as ``''``, and a
    ``line_total``. Other lines have nulls there; ``bad_column`` names the first invalid field
    and ``raw`` holds the original line.
    """
    invalid_fields = (
        F.when(F.isnull(f"numbers.{name}"), name) for name in _NUMBER_FIELDS
    )
    bad_column = F.coalesce(
        F.when(is_missing("invoice_no"), "invoice_no"), *invalid_fields
    )
    is_valid = F.isnull("bad_column")
    return (
        _with_parsed_numbers(lines)
        .withColumn("bad_column", bad_column)
        .select(
            "line_seq",
            F.when(is_valid, "kept")
            .when(is_key_missing(), "dropped")
            .otherwise("rejected")
            .alias("status"),
            "bad_column",
            *(
                F.when(is_valid, value).alias(name)
                for name, value in _typed_fields().items()
            ),
            F.when(~is_valid, F.struct(*RAW_FIELDS)).alias("raw"),
        )
    )


def filter_valid_lines(classified_lines: DataFrame) -> DataFrame:
    """Return the valid, typed lines from the output of :func:`classify_lines`."""
    return classified_lines.filter(F.col("status") == "kept").drop(
        "status", "bad_column", "raw"
    )


def nest_invoices(valid_lines: DataFrame) -> DataFrame:
    """Return one row per invoice number, with its items in file order and its first line's header.

    An invoice is one document and so one row; only its own items have to be collected in one task.
    ``invoice_date`` remains a string, and the totals have enough precision never to overflow.
    """

    def to_item(line: Column) -> Column:
        # Recomputing the total is cheaper than shuffling a wide decimal with every line.
        total = line_total(line["quantity"], line["unit_price"]).alias("total_price")
        return F.struct(*(line[name].alias(name) for name in _ITEM_FIELDS), total)

    sorted_lines = F.sort_array(F.collect_list(F.struct("line_seq", *_ITEM_FIELDS)))
    return invoice_headers(valid_lines, line_items=F.transform(sorted_lines, to_item))


def invoice_headers(valid_lines: DataFrame, **aggregates: Column) -> DataFrame:
    """Return one row per invoice number: its first line's header, the ``aggregates`` and its total."""
    grouped = valid_lines.groupBy("invoice_no").agg(
        F.min(F.struct("line_seq", "customer_id", "invoice_date", "country")).alias(
            "header"
        ),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        F.sum("line_total").alias("invoice_total"),
    )
    return grouped.select("invoice_no", "header.*", *aggregates, "invoice_total")


def _with_parsed_numbers(lines: DataFrame) -> DataFrame:
    numbers = F.struct(
        to_truncated_integer(F.col("customer_id"), LONG).alias("customer_id"),
        to_truncated_integer(F.col("quantity"), INT).alias("quantity"),
        to_amount(F.col("unit_price")).alias("unit_price"),
    )
    return with_column_evaluated_once(lines, "numbers", numbers)


def _typed_fields() -> dict[str, Column]:
    numbers = {name: F.col(f"numbers.{name}") for name in _NUMBER_FIELDS}
    return {
        "invoice_no": F.col("invoice_no"),
        **numbers,
        "line_total": line_total(numbers["quantity"], numbers["unit_price"]),
        **{
            name: F.when(is_missing(name), "").otherwise(F.col(name))
            for name in _TEXT_FIELDS
        },
    }
