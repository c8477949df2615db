"""Frequent itemset mining, extending itemsets one product at a time.

Each frequent itemset keeps only the suffixes of the baskets that contain it, pruned to the products
that can still extend it (pattern growth, after Han, Pei and Yin, 2000). These projections are
ordinary rows, so they spill, are pre-aggregated and are split when skewed. Spark's ``FPGrowth``
keeps them as in-memory trees, and a single wide basket causes a stack overflow.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import with_column_evaluated_once
from tallyhouse.operators.baskets import count_baskets_per_code, explode_frequent_codes
from tallyhouse.operators.skew import lookup_join, repartition_by_keys
from tallyhouse.workspace import checkpoint


def frequent_itemsets(baskets: DataFrame, min_baskets: int) -> DataFrame:
    """Return every frequent itemset as unordered ``codes``, with its exact number of ``baskets``."""
    frequent_codes = checkpoint(
        count_baskets_per_code(baskets).filter(F.col("baskets") >= min_baskets)
    )
    itemsets = frequent_codes.select(F.array("code").alias("codes"), "baskets")

    # Sort rare codes first: they have few frequent extensions, and common codes get short suffixes.
    codes_by_support = F.sort_array(F.collect_list(F.struct("baskets", "code")))["code"]
    projections = (
        explode_frequent_codes(baskets, frequent_codes)
        .groupBy("invoice_no")
        .agg(codes_by_support.alias("rest"))
        .withColumns({"prefix": F.array().cast("array<string>"), "copies": F.lit(1)})
    )
    while True:
        extended = _extend_prefixes(
            checkpoint(_merge_duplicate_projections(projections))
        )
        extensions = checkpoint(
            extended.select("prefix", F.explode_outer("rest").alias("code"), "copies")
            .groupBy("prefix", "code")
            .agg(F.sum("copies").alias("baskets"))
            .filter(F.col("baskets") >= min_baskets)
        )
        if extensions.isEmpty():
            return itemsets
        itemsets = itemsets.union(
            extensions.select(F.array_append("prefix", F.col("code")), "baskets")
        )
        projections = _filter_frequent(extended, extensions)


def _merge_duplicate_projections(projections: DataFrame) -> DataFrame:
    """Merge duplicate projections into weighted rows, keeping those with at least two codes left."""
    merged = (
        projections.filter(F.array_size("rest") > 1)
        .groupBy("prefix", "rest")
        .agg(F.sum("copies").alias("copies"))
    )
    return repartition_by_keys(merged, "rest", "prefix")


def _extend_prefixes(projections: DataFrame) -> DataFrame:
    """Extend the prefix with each code except the last, keeping the codes after it as the suffix."""
    size = F.array_size("rest")
    next_codes = F.posexplode(F.slice("rest", 1, size - 1)).alias("at", "code")
    return projections.select("*", next_codes).select(
        F.array_append("prefix", F.col("code")).alias("prefix"),
        F.slice("rest", F.col("at") + 2, size).alias("rest"),
        "copies",
    )


def _filter_frequent(projections: DataFrame, extensions: DataFrame) -> DataFrame:
    # The list is bounded by the number of frequent codes: at most mean basket size / min support.
    codes_by_prefix = extensions.groupBy("prefix").agg(
        F.collect_list("code").alias("allowed"), F.sum("baskets").alias("reach")
    )
    joined = lookup_join(
        projections,
        codes_by_prefix.filter(F.array_size("allowed") > 1),
        ["prefix"],
        rows_per_key="reach",
        spread_by=["rest"],
    )
    return with_column_evaluated_once(
        joined, "rest", F.array_intersect("rest", "allowed")
    )
