"""Tests comparing approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tallyhouse.queries import sql_parts as sql
from tallyhouse.queries.revenue import (
    REVENUE_ROLLUP_SQL,
    approx_total_quantiles,
    approx_unique_customers,
)
from tallyhouse.queries.sales_export import approx_frequent_products
from tallyhouse.queries.streams import stream_approx_overview
from tallyhouse.reports import estimates
from tests.support import to_multiset, to_records, run_sql


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_distinct_customers_are_within_tolerance_at_every_rollup_level(
    spark, data_dir
):
    query = REVENUE_ROLLUP_SQL.replace(
        "FROM invoices", "FROM invoices WHERE customer_id NOTNULL"
    )
    expected = {
        row[:3]: (row[3], approx_count(row[6]))
        for row in to_multiset(run_sql(data_dir, query))
    }
    assert {
        row[:3]: row[3:]
        for row in to_multiset(approx_unique_customers(spark, data_dir))
    } == expected


def test_approx_percentiles_are_observed_totals_within_rank_tolerance(spark, data_dir):
    query = f"""WITH {sql.INVOICES}
        SELECT country_name, list_sort(list(total)) FROM invoices GROUP BY 1"""
    totals = dict(list(to_multiset(run_sql(data_dir, query))))
    result = to_multiset(approx_total_quantiles(spark, data_dir))
    assert len(result) == 6 * len(totals)
    for country, percentile, count, total in result:
        min_rank = bisect_left(totals[country], total) + 1
        max_rank = bisect_right(totals[country], total)
        tolerance = count / 1000 + 1
        assert count == len(totals[country]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_finds_all_frequent_products(spark, data_dir):
    query = f"""SELECT stock_code, count(*) FROM csv_lines
        WHERE NOT {sql.missing("stock_code")} GROUP BY 1"""
    line_counts = dict(list(to_multiset(run_sql(data_dir, query))))
    total = sum(line_counts.values())
    frequent_products = {
        code: rest
        for code, *rest in to_multiset(approx_frequent_products(spark, data_dir))
    }
    assert {
        code for code, count in line_counts.items() if count >= 0.002 * total
    } <= set(frequent_products)
    for code, counts in frequent_products.items():
        assert line_counts[code] >= 0.0015 * total
        assert counts == [pytest.approx(line_counts[code], abs=0.0005 * total), total]


def test_streaming_overview_has_exact_totals_and_approx_distinct_counts(
    spark, data_dir
):
    query = f"""WITH {sql.FIRST_MESSAGES}
        SELECT count(*), sum(invoice_total), sum(item_count),
            count(DISTINCT [customer_id]), count(DISTINCT [country])
        FROM first_messages"""
    [(*totals, customer_count, country_count)] = to_multiset(run_sql(data_dir, query))
    [actual] = to_multiset(stream_approx_overview(spark, data_dir))
    assert actual == (
        *totals,
        approx_count(customer_count),
        approx_count(country_count),
    )


def test_error_bounds_hold_beyond_sketch_capacity(spark):
    df = spark.range(1_000_000, numPartitions=8).selectExpr(
        "id AS customer_id",
        "CAST(id * 7919 % 1000000 AS DECIMAL(18,4)) AS invoice_total",
        "'A' AS country",
        "CAST(NULL AS TIMESTAMP_NTZ) AS invoice_date",
        """CASE WHEN id % 500 = 0 THEN 'enough' WHEN id % 700 = 1 THEN 'too few'
            ELSE CAST(id AS STRING) END AS stock_code""",
    )
    for row in to_records(estimates.total_quantiles(df)):
        assert abs(row["approx_total"] - row["pct"] * 10_000) <= 1000
    for row in to_records(
        estimates.unique_customers(estimates.build_customer_sketches(df))
    ):
        assert row["approx_customers"] == approx_count(1_000_000)
    [frequent_product] = to_multiset(estimates.find_frequent_products(df))
    assert frequent_product == ("enough", pytest.approx(2000, abs=500), 1_000_000)
