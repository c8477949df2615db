"""Compare each built-in query with its reference SQL on sample, edge-case and empty tables."""

import sys

import pytest

from tallyhouse.queries import get_all_queries
from tests.support import to_multiset, run_sql

QUERIES = get_all_queries()
SQL_STATEMENTS = {
    name: getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name in QUERIES if SQL_STATEMENTS[name]])
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    result = QUERIES[name](spark, data_dir).toArrow()
    expected = run_sql(data_dir, SQL_STATEMENTS[name])
    assert result.column_names == expected.column_names
    assert result.schema.types == expected.schema.types
    assert to_multiset(result) == to_multiset(expected)


@pytest.mark.parametrize("name", [name for name in QUERIES if not SQL_STATEMENTS[name]])
def test_query_without_sql_handles_edge_case_and_empty_tables(
    spark, awkward_dir, empty_dir, name
):
    edge_case_df, empty_case_df = (
        QUERIES[name](spark, data_dir) for data_dir in (awkward_dir, empty_dir)
    )
    assert edge_case_df.dtypes == empty_case_df.dtypes
    assert all(value == value for row in to_multiset(edge_case_df) for value in row)
    assert all(value == 0 for row in to_multiset(empty_case_df) for value in row)
