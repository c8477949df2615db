"""Sketch-based approximate aggregations that use one scan and fixed memory per group."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.invoices import (
    country_or_unknown,
    invoice_month,
    total_or_zero,
)
from tallyhouse.operators.lines import is_missing
from tallyhouse.reports.revenue import aggregate_with_subtotals
from tallyhouse.schemas import AMOUNT, LONG

# Each HyperLogLog (HLL) sketch has 2^14 registers: at most 16 KB, with a standard error of 0.8%.
SKETCH_BITS = 14

# KLL quantile sketch size. Keeps the rank error below 0.02% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 20_000
_UNITS_PER_DOLLAR = 10**AMOUNT.scale


def build_customer_sketches(invoices: DataFrame) -> DataFrame:
    """Count invoices and build an HLL sketch of customer IDs per month and country.

    Invoices without a customer are excluded.
    """
    return (
        invoices.filter(F.isnotnull("customer_id"))
        .groupBy(invoice_month(), country_or_unknown())
        .agg(
            F.count("*").alias("invoices"),
            F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
        )
    )


def unique_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers by month and country, with subtotals.

    ``sketches`` is the output of :func:`build_customer_sketches`.
    """
    return aggregate_with_subtotals(
        sketches,
        invoice_count=F.sum("invoices"),
        approx_customers=F.hll_sketch_estimate(F.hll_union_agg("customers")),
    )


def total_quantiles(
    invoices: DataFrame, percents: Sequence[int] = (1, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of invoice totals per country. Each estimate is an observed total.

    Totals are sketched as integers; ``percentile_approx`` would round large ones to doubles.
    """
    scaled_total = (total_or_zero() * _UNITS_PER_DOLLAR).cast(LONG)
    sketches = invoices.groupBy(country_or_unknown()).agg(
        F.count("*").alias("invoice_count"),
        F.kll_sketch_agg_bigint(scaled_total, _QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    quantiles = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([p / 100 for p in percents])
    )
    percentile_entries = F.explode(F.map_from_arrays(F.lit(list(percents)), quantiles))
    total = (F.col("units").cast("decimal(18,0)") / _UNITS_PER_DOLLAR).cast(AMOUNT)
    return sketches.select("*", percentile_entries.alias("pct", "units")).select(
        "country", "pct", "invoice_count", total.alias("approx_total")
    )


def find_frequent_products(
    lines: DataFrame, min_share: float = 0.002, tolerance: float = 0.0005
) -> DataFrame:
    """Find products on at least ``min_share`` of the raw lines, with approximate line counts.

    There are no false negatives, but products within ``tolerance`` of ``min_share`` may be false
    positives. The error in each count is less than ``tolerance / 2`` times the total line count.
    """
    cutoff = min_share - tolerance / 2
    # A frequent-items sketch tracking n stock codes has an error below 3.5 / n of the line count.
    max_items_tracked = math.ceil(3.5 / (tolerance / 2))
    k = math.ceil(1 / (min_share - tolerance))
    top_k = F.call_function(
        "approx_top_k", F.col("stock_code"), F.lit(k), F.lit(max_items_tracked)
    )
    summary = lines.filter(~is_missing("stock_code")).agg(
        top_k.alias("leaders"), F.count("*").alias("total_lines")
    )
    counts = summary.select(
        F.inline("leaders").alias("stock_code", "approx_lines"), "total_lines"
    )
    return counts.filter(F.col("approx_lines") >= F.col("total_lines") * cutoff)
