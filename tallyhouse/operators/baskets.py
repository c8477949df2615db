"""Market baskets and exact counts of frequent product pairs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.frames import with_column_evaluated_once
from tallyhouse.operators.skew import lookup_join, repartition_by_keys
from tallyhouse.workspace import checkpoint

WIDE_BASKET_THRESHOLD = 1000
_CODES_PER_CHUNK = 64


def purchased_codes() -> Column:
    """Return an invoice's basket: the distinct codes of its items with a positive quantity."""
    codes = F.zip_with(
        "line_items.stock_code",
        "line_items.quantity",
        lambda code, quantity: F.when(quantity > 0, code),
    )
    return F.array_distinct(F.array_compact(codes))


def to_baskets(invoices: DataFrame) -> DataFrame:
    """Return ``invoice_no`` and ``codes`` for each invoice with a non-empty basket."""
    baskets = with_column_evaluated_once(invoices, "codes", purchased_codes()).select(
        "invoice_no", "codes"
    )
    return baskets.filter(F.array_size("codes") > 0)


def count_baskets_per_code(baskets: DataFrame) -> DataFrame:
    """Return each ``code`` with the number of ``baskets`` that contain it."""
    return _explode_baskets(baskets).groupBy("code").agg(F.count("*").alias("baskets"))


def explode_frequent_codes(baskets: DataFrame, code_counts: DataFrame) -> DataFrame:
    """Explode each basket to one row per ``code`` and inner join with ``code_counts``."""
    return lookup_join(
        _explode_baskets(baskets),
        code_counts,
        ["code"],
        rows_per_key="baskets",
        spread_by=["invoice_no"],
    )


def find_frequent_pairs(
    baskets: DataFrame,
    code_counts: DataFrame,
    min_baskets: int,
    wide_threshold: int = WIDE_BASKET_THRESHOLD,
    max_ratio: float | None = None,
) -> DataFrame:
    """Return the pairs ``code_a`` < ``code_b`` that co-occur in at least ``min_baskets`` baskets.

    The ``pair_baskets`` counts are exact and no basket is truncated. Three optimizations apply:

    * Codes in fewer than ``min_baskets`` baskets cannot form a frequent pair and are pruned first.
    * A frequent pair must also co-occur outside the ``min_baskets - 1`` widest baskets of either
      code. Those baskets, if wider than ``wide_threshold``, therefore generate no candidates for
      that code; they are only checked against the candidate pairs from other baskets.
    * Identical baskets are collapsed into one weighted row, and counts are pre-aggregated before
      the shuffle.

    ``code_counts`` is the result of :func:`count_baskets_per_code`, preferably checkpointed. If
    ``max_ratio`` is set, a pair is filtered out before the shuffle when one code's basket count
    is more than ``max_ratio`` times the other's.
    """
    frequent_codes = code_counts.filter(F.col("baskets") >= min_baskets)
    pruned = checkpoint(
        _collect_baskets(explode_frequent_codes(baskets, frequent_codes))
    )
    is_wide = F.array_size("codes") > wide_threshold
    if pruned.filter(is_wide).isEmpty():
        pairs = _count_pairs(pruned, max_ratio)
    else:
        narrow_baskets = pruned.filter(~is_wide)
        wide_baskets = pruned.filter(is_wide)
        pairs = _count_pairs_with_wide_baskets(
            narrow_baskets, wide_baskets, min_baskets, max_ratio
        )
    return pairs.filter(F.col("pair_baskets") >= min_baskets)


def with_code_counts(pairs: DataFrame, code_counts: DataFrame) -> DataFrame:
    """Add ``baskets_a`` and ``baskets_b``, the basket count of each code in a pair."""
    for side, other_side in ("ab", "ba"):
        pairs = lookup_join(
            pairs,
            code_counts.toDF(f"code_{side}", f"baskets_{side}"),
            [f"code_{side}"],
            rows_per_key=f"baskets_{side}",
            spread_by=[f"code_{other_side}"],
        )
    return pairs


def explode_symmetric_pairs() -> Column:
    """Return a two-column generator that emits each pair as both (a, b) and (b, a)."""
    return F.stack(F.lit(2), "code_a", "code_b", "code_b", "code_a")


def _explode_baskets(baskets: DataFrame) -> DataFrame:
    return baskets.withColumn("code", F.explode_outer("codes")).drop("codes")


def _collect_baskets(basket_codes: DataFrame) -> DataFrame:
    """Group rows into baskets of sorted ``codes``, with each code's basket count in ``counts``."""
    # Each group comes from a single stored row, so it is no larger than a row already read.
    sorted_codes = F.sort_array(F.collect_list(F.struct("code", "baskets"))).alias(
        "held"
    )
    baskets = basket_codes.groupBy("invoice_no").agg(sorted_codes)
    return baskets.selectExpr(
        "invoice_no", "held.code AS codes", "held.baskets AS counts"
    )


def _count_pairs(baskets: DataFrame, max_ratio: float | None) -> DataFrame:
    """Count pairs in chunks, each holding a few leading codes and all codes that sort after them.

    Chunks are repartitioned to distribute the work of a large basket across tasks.
    """
    size = F.array_size("codes")
    chunk_starts = F.sequence(F.lit(1), size - 1, F.lit(_CODES_PER_CHUNK))
    chunks = (
        baskets.filter(size > 1)
        .groupBy("codes", "counts")
        .agg(F.count("*").alias("copies"))
        .withColumn("start", F.explode(chunk_starts))
        .withColumns(
            {name: F.slice(name, F.col("start"), size) for name in ("codes", "counts")}
        )
    )
    leading_codes = repartition_by_keys(chunks, "codes").select(
        "*", F.posexplode(F.slice("codes", 1, _CODES_PER_CHUNK)).alias("at", "code_a")
    )
    pos = F.col("at")
    pairs = leading_codes.select(
        "*", F.posexplode(F.slice("codes", pos + 2, size)).alias("gap", "code_b")
    )
    if max_ratio is not None:
        basket_counts = F.get("counts", pos), F.get("counts", pos + 1 + F.col("gap"))
        pairs = pairs.filter(
            F.greatest(*basket_counts) <= F.least(*basket_counts) * max_ratio
        )
    return pairs.groupBy("code_a", "code_b").agg(F.sum("copies").alias("pair_baskets"))


def _count_pairs_with_wide_baskets(
    narrow_baskets: DataFrame,
    wide_baskets: DataFrame,
    min_baskets: int,
    max_ratio: float | None,
) -> DataFrame:
    """Return exact counts for pairs that can reach ``min_baskets``; see :func:`find_frequent_pairs`."""
    # A code occurs once per basket, so its window partition is a small share of the exploded rows.
    widest_first = Window.partitionBy("code").orderBy(F.desc("width"), "invoice_no")
    code_and_count = F.inline(F.arrays_zip("codes", "counts")).alias("code", "baskets")
    basket_codes = wide_baskets.select(
        "invoice_no", F.array_size("codes").alias("width"), code_and_count
    )
    rank = F.row_number().over(widest_first)
    basket_codes = checkpoint(basket_codes.withColumn("held_back", rank < min_baskets))
    candidate_baskets = narrow_baskets.unionByName(
        _collect_baskets(basket_codes.filter(~F.col("held_back")))
    )
    candidates = checkpoint(_count_pairs(candidate_baskets, max_ratio))

    directed_pairs = candidates.select(
        "code_a", "code_b", explode_symmetric_pairs().alias("code", "other")
    )
    deferred = (
        basket_codes.filter("held_back")
        .groupBy("code")
        .agg(F.collect_list("invoice_no"))
    )
    deferred = deferred.toDF("code", "numbers").join(
        directed_pairs.groupBy("code").count(), "code"
    )
    deferred_counts = (
        lookup_join(
            directed_pairs,
            deferred,
            ["code"],
            rows_per_key="count",
            spread_by=["other"],
        )
        .select("code_a", "code_b", F.col("other").alias("code"), "numbers")
        .withColumn("invoice_no", F.explode("numbers"))
        .join(basket_codes, ["invoice_no", "code"], "left_semi")
        .groupBy("code_a", "code_b")
        .agg(F.count_distinct("invoice_no").alias("pair_baskets"))
    )
    return (
        candidates.unionByName(deferred_counts)
        .groupBy("code_a", "code_b")
        .agg(F.sum("pair_baskets").alias("pair_baskets"))
    )
