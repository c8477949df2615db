"""Product reports: sales, pricing, returns and market basket analysis."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import days_between
from tallyhouse.functions.invoices import country_or_unknown, invoice_month
from tallyhouse.functions.money import sum_amounts, coalesce_zero, safe_divide
from tallyhouse.operators.baskets import (
    count_baskets_per_code,
    find_frequent_pairs,
    to_baskets,
    with_code_counts,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.items import unnest_items
from tallyhouse.operators.itemsets import frequent_itemsets
from tallyhouse.operators.ordering import max_before, with_running_aggregates
from tallyhouse.operators.skew import lookup_join
from tallyhouse.workspace import checkpoint


def top_products_per_country(invoices: DataFrame, k: int = 10) -> DataFrame:
    """Return each country's top ``k`` products by revenue, breaking ties by ascending code."""
    items = unnest_items(
        invoices, country_or_unknown(), fields=("stock_code", "quantity", "total_price")
    )
    sales = (
        items.filter(F.isnotnull("stock_code"))
        .groupBy("country", "stock_code")
        .agg(
            sum_amounts("total_price").alias("revenue"),
            coalesce_zero(F.sum("quantity")).alias("net_units"),
        )
    )
    # Spark applies the limit in each task before the shuffle, so a large country causes no skew.
    revenue_window = Window.partitionBy("country").orderBy(
        F.desc("revenue"), "stock_code"
    )
    rank = F.row_number().over(revenue_window).alias("place")
    ranked = sales.select("country", rank, "stock_code", "revenue", "net_units")
    return ranked.filter(F.col("place") <= k)


def product_catalog(invoices: DataFrame) -> DataFrame:
    """Return each product's modal description and price, sales, returns and buyer counts."""
    codes = F.array_distinct("line_items.stock_code")
    product_counts = (
        invoices.select("customer_id", F.explode(codes).alias("stock_code"))
        .groupBy("stock_code")
        .agg(
            F.count("*").alias("invoice_count"),
            F.count_distinct("customer_id").alias("customer_count"),
        )
    )
    quantity = F.col("quantity").cast("bigint")
    variants = checkpoint(
        unnest_items(invoices)
        .filter(F.isnotnull("stock_code"))
        .withColumn("description", F.nullif("description", F.lit("")))
        .groupBy("stock_code", "description", "unit_price")
        .agg(
            F.count("*").alias("lines"),
            F.sum(F.greatest(quantity, F.lit(0))).alias("units_sold"),
            F.sum(F.greatest(-quantity, F.lit(0))).alias("units_returned"),
            sum_amounts("total_price").alias("revenue"),
        )
    )
    sales = variants.groupBy("stock_code").agg(
        *(
            F.sum(name).alias(name)
            for name in ("units_sold", "units_returned", "revenue")
        )
    )
    modal_prices = _get_mode_per_group(variants, "unit_price").toDF(
        "stock_code", "usual_price"
    )
    return (
        _get_mode_per_group(variants, "description")
        .join(modal_prices, "stock_code")
        .join(sales, "stock_code")
        .join(product_counts, "stock_code")
    )


def price_history(invoices: DataFrame) -> DataFrame:
    """Return one row per product and range of months in which its modal price was unchanged.

    A month's modal price is the one on the most sales lines; ties go to the lowest price. A month
    without sales does not end a range.
    """
    sales = unnest_items(
        invoices.filter(F.isnotnull("invoice_date")),
        invoice_month(),
        fields=("stock_code", "quantity", "unit_price"),
    ).filter(
        F.isnotnull("stock_code") & F.isnotnull("unit_price") & (F.col("quantity") > 0)
    )
    monthly_prices = _get_mode_per_group(
        sales.withColumn("lines", F.lit(1)),
        "unit_price",
        per=("stock_code", "invoice_month"),
    )
    # Window partitions stay small regardless of sales volume: one row per month.
    month_window = Window.partitionBy("stock_code").orderBy("invoice_month")
    price_changed = ~F.col("unit_price").eqNullSafe(F.col("price_before"))
    return (
        monthly_prices.withColumn(
            "price_before", F.lag("unit_price").over(month_window)
        )
        .withColumn("stretch_no", F.count_if(price_changed).over(month_window))
        .groupBy("stock_code", "stretch_no", F.col("unit_price").alias("usual_price"))
        .agg(
            F.min_by("price_before", "invoice_month").alias("previous_price"),
            F.min("invoice_month").alias("first_month"),
            F.max("invoice_month").alias("last_month"),
        )
    )


def match_returns(invoices: DataFrame) -> DataFrame:
    """Match each returned item to its latest sale to the same customer, at or before the return.

    Ties on date go to the sale ingested last, then to the later item. This as-of match avoids
    joining returns to sales: both are sorted into one history per customer and product, and each
    return takes the last preceding sale.
    """
    items = unnest_items(
        invoices,
        "invoice_no",
        "ingest_seq",
        "customer_id",
        "invoice_date",
        fields=("stock_code", "quantity", "unit_price"),
    ).withColumn("history", F.xxhash64("customer_id", "stock_code"))
    is_return = F.col("quantity") < 0
    is_sale = (
        (F.col("quantity") > 0) & F.isnotnull("customer_id") & F.isnotnull("stock_code")
    )
    # Returns are rare, so only sort the histories that contain one. A hash collision is harmless:
    # it just lets a few extra sales through the filter.
    keys_with_returns = (
        items.groupBy("history")
        .agg(F.count("*").alias("items"), F.bool_or(is_return).alias("has_return"))
        .filter("has_return")
    )
    candidates = lookup_join(
        items.filter(is_return | (is_sale & F.isnotnull("invoice_date"))),
        keys_with_returns,
        ["history"],
        rows_per_key="items",
        spread_by=["ingest_seq", "item_pos"],
    )
    sale = F.struct(
        "invoice_date", "ingest_seq", "item_pos", "invoice_no", "unit_price"
    )
    matched = with_running_aggregates(
        checkpoint(candidates),
        ["customer_id", "stock_code"],
        ["invoice_date", is_return, "ingest_seq", "item_pos"],
        sale=max_before(F.when(is_sale, sale)),
    )
    return matched.filter(is_return).select(
        "invoice_no",
        "item_pos",
        "customer_id",
        "stock_code",
        "quantity",
        F.col("sale.invoice_no").alias("sale_invoice_no"),
        F.col("sale.item_pos").alias("sale_item_pos"),
        F.col("sale.unit_price").alias("sale_unit_price"),
        days_between(F.col("sale.invoice_date"), F.col("invoice_date")).alias(
            "days_to_return"
        ),
    )


def product_pairs(invoices: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with their lift."""
    baskets = to_baskets(invoices)
    code_counts = checkpoint(count_baskets_per_code(baskets))
    pairs = with_code_counts(
        find_frequent_pairs(baskets, code_counts, min_baskets), code_counts
    )
    total_baskets = baskets.agg(F.count("*").cast("double")).scalar()
    count_product = F.col("baskets_a").cast("double") * F.col("baskets_b")
    lift = F.col("pair_baskets") * total_baskets / count_product
    return pairs.select(
        "code_a", "code_b", "pair_baskets", "baskets_a", "baskets_b", lift.alias("lift")
    )


def product_families(
    invoices: DataFrame, min_baskets: int = 3, one_in: int = 10
) -> DataFrame:
    """Group products into families, the connected components of the co-purchase graph.

    Two products share an edge if they co-occur in at least ``min_baskets`` baskets and their
    Jaccard similarity is at least ``1 / one_in``. A family is identified by its smallest code.
    """
    baskets = to_baskets(invoices)
    code_counts = checkpoint(count_baskets_per_code(baskets))
    # A pair's count cannot exceed its rarer code's, so prune pairs with very unequal frequencies.
    candidates = find_frequent_pairs(
        baskets, code_counts, min_baskets, max_ratio=one_in
    )
    pairs = with_code_counts(candidates, code_counts)
    union_size = F.col("baskets_a") + F.col("baskets_b") - F.col("pair_baskets")
    edges = pairs.filter(F.col("pair_baskets") * one_in >= union_size).select(
        "code_a", "code_b"
    )
    families = connected_components(code_counts.select("code"), edges)
    return families.toDF("stock_code", "family_code", "family_size")


def frequent_baskets(
    invoices: DataFrame, min_baskets: int = 5, one_in: int = 500
) -> DataFrame:
    """Return itemsets found in at least ``min_baskets`` baskets with support >= ``1 / one_in``."""
    baskets = to_baskets(invoices)
    total_baskets = baskets.count()
    min_support_count = max(min_baskets, math.ceil(Fraction(total_baskets, one_in)))
    return frequent_itemsets(baskets, min_support_count).select(
        F.sort_array("codes").alias("stock_codes"),
        F.array_size("codes").alias("set_size"),
        F.col("baskets").alias("basket_count"),
        safe_divide(F.col("baskets"), F.lit(total_baskets)).alias("support"),
    )


def _get_mode_per_group(
    df: DataFrame, col_name: str, per: Sequence[str] = ("stock_code",)
) -> DataFrame:
    """Return each group's mode of ``col_name``, weighted by ``lines``.

    Ties go to the smallest value. The mode is null only if the group has no other value.
    """
    counts = df.groupBy(*per, col_name).agg(F.sum("lines").alias("lines"))
    sort_key = F.struct(F.isnull(col_name), -F.col("lines"), col_name)
    return counts.groupBy(*per).agg(F.min(sort_key)[col_name].alias(col_name))
