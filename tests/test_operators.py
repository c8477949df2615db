"""Compare the distributed operators with brute-force results, using groups that span many partitions."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators.baskets import count_baskets_per_code, find_frequent_pairs
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.deliveries import delivery_events, match_deliveries
from tallyhouse.operators.ordering import (
    partition_sum,
    max_before,
    number_rows,
    running_sum,
    with_running_aggregates,
)
from tallyhouse.operators.periods import with_period_start
from tallyhouse.operators.skew import lookup_join
from tallyhouse.reports.products import frequent_baskets
from tallyhouse.schemas import LOAD_ATTEMPT_SCHEMA, MESSAGE_SCHEMA
from tests.support import (
    NOON,
    make_attempt,
    to_multiset,
    make_dataframe,
    invoice,
    invoices,
    item,
    message,
    to_records,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where about 50% of rows share one key and 10% have a null key."""
    rng = random.Random(3)
    keys = rng.choices([0, None, *range(1, 41)], [50, 10, *[1] * 40], k=2000)
    values = rng.choices([None, *range(-5, 20)], k=len(keys))
    return make_dataframe(
        spark, list(zip(range(len(keys)), keys, values)), "id int, key int, value int"
    )


def test_rows_are_numbered_without_gaps(skewed):
    numbered_df, row_count = number_rows(skewed, [F.desc("value"), "id"], "n", start=5)
    expected = F.row_number().over(Window.orderBy(F.desc("value"), "id")) + 4
    assert row_count == 2000
    assert to_multiset(numbered_df) == to_multiset(skewed.withColumn("n", expected))


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_functions(skewed, keys):
    value = F.col("value")
    window = Window.partitionBy(*keys)
    result_df = with_running_aggregates(
        skewed,
        keys,
        ["id"],
        a=running_sum(value),
        b=max_before(value),
        c=partition_sum(value),
    )
    expected_df = skewed.select(
        "*",
        F.sum(F.zeroifnull(value)).over(window.orderBy("id")),
        F.max(value).over(
            window.orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.sum(value).over(window),
    )
    assert to_multiset(result_df) == to_multiset(expected_df)
    partitioned_rows = to_records(result_df.withColumn("task", F.spark_partition_id()))
    assert len({row["task"] for row in partitioned_rows if row["key"] == 0}) > 1


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_splits_hot_key_and_matches_plain_join(skewed, how):
    lookup_df = skewed.groupBy("key").count().filter(F.col("key") % 3 == 0)
    joined_df = lookup_join(
        skewed, lookup_df, ["key"], rows_per_key="count", spread_by=["id"], how=how
    )
    assert to_multiset(joined_df) == to_multiset(skewed.join(lookup_df, "key", how))
    partition_sizes = Counter(
        row[0] for row in joined_df.select(F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 3


def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = random.Random(4)
    nodes = rng.sample(range(10_000), 700)
    chain = nodes[:300]
    star = nodes[300:650]
    cycle = nodes[650:660]
    isolated = nodes[660:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star)]
    edges += [*zip(cycle, cycle[1:] + cycle[:1])] * 2
    components = [chain, star, cycle, *([node] for node in isolated)]
    result_df = connected_components(
        make_dataframe(spark, [(node,) for node in nodes], "node long"),
        make_dataframe(spark, edges, "a long, b long"),
    )
    expected = Counter(
        (node, min(component), len(component))
        for component in components
        for node in component
    )
    assert to_multiset(result_df) == expected


@pytest.mark.parametrize("wide_basket", [6, 1000])
def test_pair_counts_are_exact_regardless_of_wide_basket_threshold(spark, wide_basket):
    rng = random.Random(5)
    codes = [f"P{number}" for number in range(40)]
    baskets = [
        rng.sample(codes, size) for size in [*range(1, 7)] * 10 + [15, 20, 30, 40, 40]
    ]
    baskets += [baskets[3]] * 2
    rows = [(str(index), basket) for index, basket in enumerate(baskets)]
    baskets_df = make_dataframe(spark, rows, "invoice_no string, codes array<string>")
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    result_df = find_frequent_pairs(
        baskets_df, count_baskets_per_code(baskets_df), 4, wide_basket
    )
    assert to_multiset(result_df) == Counter(
        (*pair, count) for pair, count in pair_counts.items() if count >= 4
    )

    code_counts = Counter(code for basket in baskets for code in basket)
    within_ratio = [
        (a, b, n)
        for a, b, n in to_multiset(result_df)
        if 0.8 <= code_counts[a] / code_counts[b] <= 1.25
    ]
    assert 0 < len(within_ratio) < len(to_multiset(result_df))
    filtered_df = find_frequent_pairs(
        baskets_df, count_baskets_per_code(baskets_df), 4, wide_basket, max_ratio=1.25
    )
    assert to_multiset(filtered_df) == Counter(within_ratio)


def test_frequent_itemsets_match_brute_force_with_oversized_basket(spark):
    rng = random.Random(6)
    baskets = [set(rng.sample("ABCDEFGHI", rng.randint(1, 6))) for _ in range(59)]
    oversized_basket = {*"ABCDEFGHI", *(f"P{number}" for number in range(5000))}
    ignored_items = [None, item(None), item("R", -1)]
    rows = [
        invoice(index, *map(item, [*basket] * 2), *ignored_items)
        for index, basket in enumerate([*baskets, oversized_basket, set()])
    ]
    itemset_counts = Counter(
        codes
        for basket in [*baskets, set("ABCDEFGHI")]
        for size in range(1, 10)
        for codes in combinations(sorted(basket), size)
    )
    result = to_records(
        frequent_baskets(invoices(spark, *rows), min_baskets=3, one_in=13)
    )
    expected = [
        [list(codes), len(codes), n, n / 60]
        for codes, n in itemset_counts.items()
        if n >= 5
    ]
    assert sorted(list(row.values()) for row in result) == sorted(expected)


def test_deliveries_match_brute_force_join(spark):
    rng = random.Random(7)

    def make_event():
        event_time = NOON + timedelta(seconds=rng.randint(0, 300))
        return rng.choice(["1", "1", "2", None]), event_time

    sends = [make_event() for _ in range(200)]
    arrivals = [make_event() for _ in range(150)]
    attempts = [
        make_attempt(index, at=ts, invoice_no=key)
        for index, (key, ts) in enumerate(sends)
    ]
    messages = [
        message(index, None, key, ts) for index, (key, ts) in enumerate(arrivals)
    ]
    events_df = delivery_events(
        make_dataframe(spark, attempts * 2, LOAD_ATTEMPT_SCHEMA),
        make_dataframe(spark, messages, MESSAGE_SCHEMA),
    )

    expected = Counter()
    for index, (key, sent_at) in enumerate(sends):
        deadline = sent_at + timedelta(seconds=10)
        arrival_times = [
            ts
            for message_key, ts in arrivals
            if key and message_key == key and sent_at <= ts <= deadline
        ]
        expected[
            1, index, "sent", key, len(arrival_times), min(arrival_times, default=None)
        ] += 1
    assert to_multiset(match_deliveries(events_df)) == expected


@pytest.mark.parametrize("seconds", [[], [10, 10, 11, 40], range(3, 2000, 2)])
def test_period_starts_at_latest_boundary_regardless_of_boundary_count(spark, seconds):
    timestamps = [NOON + timedelta(seconds=second) for second in range(50)]
    boundaries = [NOON + timedelta(seconds=second) for second in seconds]
    result_df = with_period_start(
        make_dataframe(spark, [(ts,) for ts in timestamps], "time timestamp_ntz"),
        "time",
        make_dataframe(
            spark, [(boundary,) for boundary in boundaries], "cut timestamp_ntz"
        ),
    )
    starts = [
        max((boundary for boundary in boundaries if boundary <= ts), default=None)
        for ts in timestamps
    ]
    assert to_multiset(result_df) == Counter(zip(timestamps, starts))
