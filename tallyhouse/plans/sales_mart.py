"""Build a star schema for reporting: line item facts with customer, product and day dimensions.

Surrogate keys are hashes of the natural keys, so they are stable across builds and can be added to
facts without a join skewed by popular products. The integrity checks detect hash collisions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_month
from tallyhouse.functions.invoices import invoice_day, item_count
from tallyhouse.functions.money import sum_amounts, coalesce_zero
from tallyhouse.operators.items import items_revenue, unnest_items
from tallyhouse.operators.ordering import (
    max_before,
    running_sum,
    with_running_aggregates,
)
from tallyhouse.operators.skew import lookup_join
from tallyhouse.schemas import INT
from tallyhouse.sources.folders import Report
from tallyhouse.workspace import checkpoint_to_parquet

DIMENSION_KEYS = {
    "customers": "customer_key",
    "products": "product_key",
    "days": "day_key",
}


def build_sales_mart(invoices: DataFrame, mart: Report) -> None:
    """Write ``facts`` and the dimension tables, replacing the previous mart if validation passes.

    The customer dimension is SCD Type 2, with one row per continuous period in one country.
    Dimensions include null members and customers with no known country, so no fact is orphaned.
    """
    versions = checkpoint_to_parquet(build_customer_versions(invoices))
    invoice_versions = checkpoint_to_parquet(_with_customer_version(invoices, versions))
    unversioned = (
        invoice_versions.filter(F.isnull("customer_version"))
        .select("customer_id")
        .distinct()
    )
    customers = versions.unionByName(unversioned, allowMissingColumns=True)
    customer_key = _surrogate_key("customer_id", "customer_version").alias(
        "customer_key"
    )
    product_key = _surrogate_key("stock_code").alias("product_key")
    day_key = _surrogate_key("invoice_day").alias("day_key")

    items = unnest_items(invoices, fields=("stock_code", "description"))
    products = items.groupBy("stock_code").agg(
        F.max("description").alias("description")
    )
    day = F.col("invoice_day")
    calendar_columns = {
        "year": F.year(day),
        "month": format_month(day),
        "weekday": F.dayname(day),
    }
    days = invoices.select(invoice_day()).distinct().withColumns(calendar_columns)
    facts = unnest_items(
        invoices.join(
            invoice_versions.select("invoice_no", customer_key), "invoice_no"
        ),
        *("invoice_no", invoice_day(), "customer_key"),
        fields=("stock_code", "quantity", "unit_price", "total_price"),
    )
    with mart.edition() as add_table:
        dimensions = {
            "customers": add_table("customers", customers.select(customer_key, "*")),
            "products": add_table("products", products.select(product_key, "*")),
            "days": add_table("days", days.select(day_key, "*")),
        }
        facts = add_table(
            "facts", facts.select("*", product_key, day_key).drop("stock_code", day)
        )
        for name, key in DIMENSION_KEYS.items():
            _check_referential_integrity(facts, dimensions[name], key)
        _check_totals(facts, invoices)


def build_customer_versions(invoices: DataFrame) -> DataFrame:
    """Return one version per run of a customer's consecutive dated invoices with the same country.

    Versions are numbered from 1. Each is valid from its first invoice until the next version's
    first invoice. The current version has a null ``valid_to``.
    """
    history = invoices.select(
        "customer_id", "invoice_date", "ingest_seq", "country"
    ).dropna()
    order_by = ["invoice_date", "ingest_seq"]
    previous_invoice = max_before(F.struct(*order_by, "country"))
    changes = with_running_aggregates(
        history, ["customer_id"], order_by, before=previous_invoice
    )
    changes = checkpoint_to_parquet(
        changes.filter(~F.col("country").eqNullSafe(F.col("before.country"))).drop(
            "before"
        )
    )
    numbered = checkpoint_to_parquet(
        with_running_aggregates(
            changes, ["customer_id"], order_by, number=running_sum(F.lit(1))
        )
    )
    # In descending order, the preceding row with the largest negated number is the next version.
    next_version = max_before(
        F.struct((-F.col("number")).alias("nearness"), "invoice_date")
    )
    return with_running_aggregates(
        numbered, ["customer_id"], [F.desc("number")], next=next_version
    ).select(
        "customer_id",
        F.col("number").cast(INT).alias("customer_version"),
        F.col("country").alias("customer_country"),
        F.col("invoice_date").alias("valid_from"),
        F.col("next.invoice_date").alias("valid_to"),
    )


def join_facts_to_dimensions(mart: Report) -> DataFrame:
    """Join the current mart's fact table to all of its dimensions."""
    facts, *dimensions = mart.read_together("facts", *DIMENSION_KEYS)
    joined = facts
    for dimension, key in zip(dimensions, DIMENSION_KEYS.values()):
        lookup = dimension.join(facts.groupBy(key).count(), key)
        joined = lookup_join(
            joined, lookup, [key], rows_per_key="count", spread_by=["invoice_no"]
        )
        joined = joined.drop("count")
    return joined


def _surrogate_key(*columns: str) -> Column:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return F.xxhash64(*columns, *map(F.isnull, columns))


def _with_customer_version(invoices: DataFrame, versions: DataFrame) -> DataFrame:
    """Find the customer version in effect for each invoice, using a union-and-sort as-of join."""
    version_starts = versions.select("customer_id", "customer_version", "valid_from")
    timeline = invoices.select("invoice_no", "customer_id", "invoice_date").unionByName(
        version_starts.withColumnRenamed("valid_from", "invoice_date"),
        allowMissingColumns=True,
    )
    order_by = [F.asc_nulls_first("invoice_date"), F.asc_nulls_first("invoice_no")]
    effective_version = max_before(F.col("customer_version"))
    versioned = with_running_aggregates(
        timeline, ["customer_id"], order_by, customer_version=effective_version
    )
    return versioned.dropna(subset="invoice_no").drop("invoice_date")


def _check_referential_integrity(
    facts: DataFrame, dimension: DataFrame, key: str
) -> None:
    matches = (
        facts.select(key).distinct().join(dimension.groupBy(key).count(), key, "left")
    )
    if not matches.filter(coalesce_zero("count") != 1).isEmpty():
        raise RuntimeError(f"A fact's {key} does not find exactly one row")


def _check_totals(facts: DataFrame, invoices: DataFrame) -> None:
    actual = facts.agg(F.count("*"), sum_amounts("total_price")).first()
    expected = invoices.agg(
        coalesce_zero(F.sum(item_count())), sum_amounts(items_revenue())
    ).first()
    if actual != expected:
        raise RuntimeError(
            f"The facts' count and revenue are {actual[:]} instead of {expected[:]}"
        )
