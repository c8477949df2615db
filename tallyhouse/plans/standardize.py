"""Standardize countries and product codes that differ only in case or surrounding spaces."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.functions.invoices import item_count
from tallyhouse.functions.money import sum_amounts
from tallyhouse.operators.items import items_revenue, unnest_items
from tallyhouse.operators.skew import lookup_join, measured
from tallyhouse.sources import folders
from tallyhouse.sources.store import InvoiceStore

_MAPPING_KEYS = ["field", "spelling"]


def standardize_store(invoices: DataFrame, output_dir: str) -> DataFrame:
    """Write the ``mapping`` and a cleaned ``store`` to the new directory ``output_dir``.

    The output is committed only if the cleaned store's control totals match the original's.
    Returns the mapping with each standard spelling's ``merged_occurrences`` and ``merged_revenue``
    in the cleaned store.
    """
    spark = invoices.sparkSession
    with folders.staged(spark, output_dir) as staging_dir:
        build_spelling_mapping(invoices).write.parquet(f"{staging_dir}/mapping")
        cleaned = apply_spelling_mapping(
            invoices, spark.read.parquet(f"{staging_dir}/mapping")
        )
        actual = _compute_control_totals(
            InvoiceStore(spark, f"{staging_dir}/store").create(cleaned).read()
        )
        if actual != (expected := _compute_control_totals(invoices)):
            raise RuntimeError(
                f"The cleaned store adds up to {actual} instead of {expected}"
            )

    merged_totals = (
        _extract_spelling_occurrences(InvoiceStore(spark, f"{output_dir}/store").read())
        .groupBy("field", F.col("spelling").alias("standard_spelling"))
        .agg(
            F.count("*").alias("merged_occurrences"),
            sum_amounts("amount").alias("merged_revenue"),
        )
    )
    mapping = spark.read.parquet(f"{output_dir}/mapping")
    return mapping.join(merged_totals, ["field", "standard_spelling"]).select(
        *mapping.columns, "merged_occurrences", "merged_revenue"
    )


def build_spelling_mapping(invoices: DataFrame) -> DataFrame:
    """Map each ``spelling`` of a ``field`` to the most frequent one with the same normalized form.

    Ties resolve to the spelling that sorts first.
    """
    counts = (
        _extract_spelling_occurrences(invoices)
        .groupBy(*_MAPPING_KEYS)
        .agg(F.count("*").alias("occurrences"))
    )
    counts = counts.withColumn("name", F.lower(F.trim("spelling")))
    most_frequent = F.min(F.struct(-F.col("occurrences"), "spelling"))["spelling"]
    standard_spellings = counts.groupBy("field", "name").agg(
        most_frequent.alias("standard_spelling")
    )
    mapping = counts.join(standard_spellings, ["field", "name"])
    return mapping.select(*_MAPPING_KEYS, "standard_spelling", "occurrences")


def apply_spelling_mapping(invoices: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace every spelling with its standard form, leaving all other values unchanged.

    Each affected invoice is joined to a small map of its own replacements. The items array is
    updated with ``transform``, which preserves item order, null items and empty arrays.
    """
    variants = mapping.filter(F.col("spelling") != F.col("standard_spelling"))
    variant_occurrences = lookup_join(
        _extract_spelling_occurrences(invoices),
        variants,
        _MAPPING_KEYS,
        rows_per_key="occurrences",
        spread_by=["invoice_no"],
    )
    entries = F.collect_set(
        F.struct(F.concat_ws(":", *_MAPPING_KEYS), "standard_spelling")
    )
    replacements, is_small = measured(
        variant_occurrences.groupBy("invoice_no").agg(
            F.map_from_entries(entries).alias("_fixes")
        )
    )

    def standardize_value(field: str, spelling: Column) -> Column:
        return F.coalesce(
            F.col("_fixes")[F.concat(F.lit(f"{field}:"), spelling)], spelling
        )

    def standardize_item(item: Column) -> Column:
        return item.withField(
            "stock_code", standardize_value("stock_code", item["stock_code"])
        )

    cleaned_columns = {
        "country": standardize_value("country", F.col("country")),
        "line_items": F.transform("line_items", standardize_item),
    }
    joined = invoices.join(
        F.broadcast(replacements) if is_small else replacements, "invoice_no", "left"
    )
    return joined.withColumns(cleaned_columns).drop("_fixes")


def _extract_spelling_occurrences(invoices: DataFrame) -> DataFrame:
    """Return one row per non-null invoice country and item stock code, with its amount."""
    items = unnest_items(invoices, "invoice_no", fields=("stock_code", "total_price"))
    return (
        invoices.select("invoice_no", F.lit("country"), "country", "invoice_total")
        .union(
            items.select("invoice_no", F.lit("stock_code"), "stock_code", "total_price")
        )
        .toDF("invoice_no", *_MAPPING_KEYS, "amount")
        .dropna(subset="spelling")
    )


def _compute_control_totals(invoices: DataFrame) -> Row:
    return invoices.agg(
        F.count("*").alias("invoices"),
        F.sum(item_count()).alias("items"),
        sum_amounts("invoice_total").alias("revenue"),
        sum_amounts(items_revenue()).alias("item_revenue"),
    ).first()
