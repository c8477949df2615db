"""Profiling of the raw sales export and checks for issues that nesting into invoices would hide."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.invoices import UNKNOWN_COUNTRY
from tallyhouse.functions.money import sum_amounts, line_total, coalesce_zero
from tallyhouse.functions.numerals import to_amount, to_truncated_integer
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.lines import (
    classify_lines,
    is_missing,
    filter_valid_lines,
    is_key_missing,
)
from tallyhouse.operators.skew import lookup_join
from tallyhouse.schemas import INT, LONG
from tallyhouse.sources.csv_files import SALES_HEADER
from tallyhouse.workspace import checkpoint


def profile_input(
    lines: DataFrame, header: Iterable[str] = SALES_HEADER.values()
) -> DataFrame:
    """Return one row with the column names and counts of lines, missing keys and invoices.

    The invoice count excludes lines with a missing key.
    """
    return lines.agg(
        F.count("*").alias("line_count"),
        F.lit(",".join(header)).alias("column_names"),
        F.count_if(is_missing("invoice_no")).alias("missing_invoice_no"),
        F.count_if(is_missing("customer_id")).alias("missing_customer_id"),
        F.count_if(~is_key_missing()).alias("keyed_lines"),
        F.count_distinct(F.when(~is_key_missing(), F.col("invoice_no"))).alias(
            "invoice_count"
        ),
    )


def preview_lines(lines: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` raw lines in file order."""
    return lines.orderBy("line_seq").limit(n)


def dropped_revenue(lines: DataFrame) -> DataFrame:
    """Return line counts and revenue per country, in total and for lines dropped for missing keys.

    Lines with an invalid quantity or price contribute 0 to revenue.
    """
    line_values = lines.select(
        F.when(is_missing("country"), UNKNOWN_COUNTRY)
        .otherwise(F.col("country"))
        .alias("country"),
        is_key_missing().alias("dropped"),
        _line_value().alias("value"),
    )
    return line_values.groupBy("country").agg(
        F.count("*").alias("line_count"),
        sum_amounts("value").alias("revenue"),
        F.count_if("dropped").alias("dropped_lines"),
        sum_amounts(F.when(F.col("dropped"), F.col("value"))).alias("dropped_revenue"),
    )


def recoverable_lines(lines: DataFrame) -> DataFrame:
    """Find invoices whose missing customer IDs can be imputed from their other lines.

    Only invoices with exactly one distinct customer ID are returned, with that ID and the count
    and revenue of the lines that imputation would recover.
    """
    parsed_lines = lines.filter(~is_missing("invoice_no")).select(
        "invoice_no",
        to_truncated_integer(F.col("customer_id"), LONG).alias("customer_id"),
        F.when(is_missing("customer_id"), _line_value()).alias("lost"),
    )
    invoices = parsed_lines.groupBy("invoice_no").agg(
        F.min("customer_id").alias("customer_id"),
        F.max("customer_id").alias("rival"),
        F.count("lost").alias("recoverable_lines"),
        F.sum("lost").alias("recoverable_revenue"),
    )
    has_single_customer = F.col("customer_id") == F.col("rival")
    return invoices.filter(has_single_customer & (F.col("recoverable_lines") > 0)).drop(
        "rival"
    )


def find_header_conflicts(lines: DataFrame) -> DataFrame:
    """Find invoices with valid lines whose customer, date or country differs from the first."""
    count_aliases = {
        "customer_id": "other_customer_lines",
        "invoice_date": "other_date_lines",
        "country": "other_country_lines",
    }

    def count_mismatches(field: str) -> Column:
        return coalesce_zero(
            F.sum(F.when(F.col(field) != F.col("header")[field], F.col("lines")))
        )

    return (
        _find_conflicting_variants(
            _get_header_variants(lines, *count_aliases), *count_aliases
        )
        .groupBy("invoice_no")
        .agg(
            F.min("line_seq").alias("header_line_seq"),
            F.sum("lines").alias("line_count"),
            *(
                count_mismatches(field).alias(name)
                for field, name in count_aliases.items()
            ),
        )
    )


def find_linked_customers(lines: DataFrame) -> DataFrame:
    """Group customers who share invoices, directly or transitively, into connected components.

    An edge from each customer to the invoice's first customer is enough to connect them all.
    """
    variants = _get_header_variants(lines, "customer_id")
    edges = _find_conflicting_variants(variants, "customer_id").select(
        "customer_id", "header.customer_id"
    )
    components = connected_components(variants.select("customer_id").distinct(), edges)
    return components.toDF("customer_id", "group_id", "group_size")


def _line_value() -> Column:
    return line_total(
        to_truncated_integer(F.col("quantity"), INT), to_amount(F.col("unit_price"))
    )


def _get_header_variants(lines: DataFrame, *fields: str) -> DataFrame:
    """Group valid lines by invoice and ``fields``, with the first ``line_seq`` and line count."""
    return checkpoint(
        filter_valid_lines(classify_lines(lines))
        .groupBy("invoice_no", *fields)
        .agg(F.min("line_seq").alias("line_seq"), F.count("*").alias("lines"))
    )


def _find_conflicting_variants(variants: DataFrame, *fields: str) -> DataFrame:
    """For invoices with multiple variants, join each variant to the first one as ``header``."""
    headers = variants.groupBy("invoice_no").agg(
        F.min(F.struct("line_seq", *fields)).alias("header"),
        F.count("*").alias("variants"),
    )
    conflicts = headers.filter(F.col("variants") > 1)
    return lookup_join(
        variants,
        conflicts,
        ["invoice_no"],
        rows_per_key="variants",
        spread_by=["line_seq"],
    )
