"""Product recommendations by item-to-item collaborative filtering.

The method follows Linden, Smith and York (IEEE Internet Computing, 2003). Training finds each
product's related items, those likely to appear in the same basket, and each purchase adds to the
scores of its related items. The cost scales with purchases, not with customers times products.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.invoices import invoice_day
from tallyhouse.operators.baskets import (
    count_baskets_per_code,
    explode_symmetric_pairs,
    purchased_codes,
    find_frequent_pairs,
    to_baskets,
)
from tallyhouse.operators.ordering import number_rows
from tallyhouse.operators.skew import lookup_join, repartition_by_range
from tallyhouse.schemas import LONG
from tallyhouse.sources.folders import Report
from tallyhouse.workspace import checkpoint

# Store confidence as integer millionths so that scores and ties do not depend on summation order.
_SCORE_SCALE = 1_000_000


class Recommender(NamedTuple):
    """Weighted related items (``companions``) and codes ranked by buyers (``best_sellers``)."""

    companions: DataFrame
    best_sellers: DataFrame

    def save(self, path: str) -> None:
        """Write both tables, replacing any existing model at ``path``."""
        Report(self.companions.sparkSession, path).publish(self._asdict())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Recommender":
        """Load a saved model."""
        return cls(*Report(spark, path).read_together(*cls._fields))


def fit_recommender(
    invoices: DataFrame, min_baskets: int = 3, min_confidence: float = 0.07
) -> Recommender:
    """Fit the recommender on invoices with a non-null customer id.

    A related item must appear in at least ``min_baskets`` of a product's baskets, and in at least
    a ``min_confidence`` fraction of them. The number of related items per product is therefore
    bounded by its mean basket size divided by ``min_confidence``.
    """
    customer_invoices = invoices.filter(F.isnotnull("customer_id"))
    baskets = to_baskets(customer_invoices)
    code_counts = checkpoint(count_baskets_per_code(baskets))
    pairs = find_frequent_pairs(baskets, code_counts, min_baskets).select(
        explode_symmetric_pairs().alias("code", "companion"), "pair_baskets"
    )
    confidence = F.col("pair_baskets") / F.col("baskets")
    related_item = F.struct(
        "companion", F.floor(confidence * _SCORE_SCALE).alias("chance")
    )
    related_items = (
        lookup_join(
            pairs,
            code_counts,
            ["code"],
            rows_per_key="baskets",
            spread_by=["companion"],
        )
        .filter(confidence >= min_confidence)
        .groupBy("code", "baskets")
        .agg(F.collect_list(related_item).alias("partners"))
    )
    buyer_counts = (
        _count_purchases(customer_invoices)
        .groupBy("code")
        .agg(F.count("*").alias("buyers"))
    )
    return Recommender(
        related_items,
        number_rows(buyer_counts, [F.desc("buyers"), "code"], "rank").rows,
    )


def recommend(model: Recommender, invoices: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` products per customer, excluding their purchases in ``invoices``.

    Customers with too few candidates are backfilled with best sellers, which get negative scores.
    """
    purchases = checkpoint(_count_purchases(invoices))
    top_candidates = checkpoint(
        _select_top_k(_aggregate_scores(_score_candidates(model, purchases)), k)
    )
    exclusions = purchases.select("customer_id", "code").union(
        top_candidates.select("customer_id", "code")
    )
    best_sellers = _best_seller_candidates(model, purchases, top_candidates, k)
    fallbacks = _aggregate_scores(
        best_sellers.unionByName(exclusions, allowMissingColumns=True)
    )
    return _select_top_k(top_candidates.drop("place").unionByName(fallbacks), k).select(
        "customer_id",
        "place",
        F.col("code").alias("stock_code"),
        (F.col("score") / _SCORE_SCALE).alias("score"),
    )


def count_recommendation_hits(
    recommendations: DataFrame, holdout_invoices: DataFrame
) -> DataFrame:
    """Return one row counting recommendations and hits (those the customer later purchased)."""
    purchases = _count_purchases(holdout_invoices).withColumnRenamed(
        "code", "stock_code"
    )
    return recommendations.join(purchases, ["customer_id", "stock_code"], "left").agg(
        F.count("*").alias("recommendations"), F.count("times").alias("hits")
    )


def backtest_recommender(
    invoices: DataFrame, cutoff: date, folder: str, k: int = 10
) -> DataFrame:
    """Recommend from invoices before ``cutoff``; save ``model`` and ``report`` in ``folder``."""
    spark = invoices.sparkSession
    history = invoices.filter(invoice_day() < cutoff)
    holdout = invoices.filter(invoice_day() >= cutoff)
    fit_recommender(history).save(f"{folder}/model")
    recommendations = checkpoint(
        recommend(Recommender.load(spark, f"{folder}/model"), history, k)
    )
    metrics = count_recommendation_hits(recommendations, holdout)
    Report(spark, f"{folder}/report").publish({"quality": metrics})
    return recommendations


def _count_purchases(invoices: DataFrame) -> DataFrame:
    """Count the invoices in which each customer purchased each code, as ``times``."""
    return (
        invoices.filter(F.isnotnull("customer_id"))
        .select("customer_id", F.explode(purchased_codes()).alias("code"))
        .groupBy("customer_id", "code")
        .agg(F.count("*").alias("times"))
    )


def _score_candidates(model: Recommender, purchases: DataFrame) -> DataFrame:
    """Score each purchase's related items, and emit a null score to exclude the purchased item."""
    with_related_items = lookup_join(
        purchases,
        model.companions,
        ["code"],
        rows_per_key="baskets",
        spread_by=["customer_id"],
        how="left",
    )
    exclusion = F.struct(
        F.col("code").alias("companion"), F.lit(None).cast(LONG).alias("chance")
    )
    candidates = F.array_append(F.coalesce("partners", F.array()), exclusion)
    # Range partitioning lets most customers' scores be summed within one task before the shuffle.
    return (
        repartition_by_range(with_related_items, "customer_id", "code")
        .select("customer_id", "times", F.inline(candidates).alias("code", "chance"))
        .select(
            "customer_id", "code", (F.col("times") * F.col("chance")).alias("score")
        )
    )


def _aggregate_scores(candidates: DataFrame) -> DataFrame:
    """Sum scores by customer and code, dropping any group that contains a null score."""
    totals = candidates.groupBy("customer_id", "code").agg(
        F.sum("score").alias("score"), F.bool_or(F.isnull("score")).alias("vetoed")
    )
    return totals.filter(~F.col("vetoed")).drop("vetoed")


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("customer_id").orderBy(F.desc("score"), "code")
    return candidates.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= k
    )


def _best_seller_candidates(
    model: Recommender, purchases: DataFrame, top_candidates: DataFrame, k: int
) -> DataFrame:
    """Return enough best sellers to give ``k`` new products to customers short of candidates."""
    product_counts = purchases.groupBy("customer_id").agg(F.count("*").alias("owned"))
    customers_with_k = top_candidates.filter(F.col("place") == k).select(
        "customer_id", "place"
    )
    required_ranks = checkpoint(
        product_counts.join(customers_with_k, "customer_id", "left")
        .filter(F.isnull("place"))
        .select(
            "customer_id",
            F.explode(F.sequence(F.lit(1), F.col("owned") + k)).alias("rank"),
        )
    )
    rank_lookup = model.best_sellers.join(
        required_ranks.groupBy("rank").count(), "rank"
    )
    candidates = lookup_join(
        required_ranks,
        rank_lookup,
        ["rank"],
        rows_per_key="count",
        spread_by=["customer_id"],
    )
    return candidates.select("customer_id", "code", (-F.col("rank")).alias("score"))
