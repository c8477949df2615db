"""Check Spark query plans for column pruning, predicate pushdown, shuffles and redundant computation."""

import re
from types import SimpleNamespace

import pytest

from tallyhouse.operators import skew
from tallyhouse.operators.uniqueness import get_new_invoices
from tallyhouse.queries import get_all_queries
from tallyhouse.sources.tables import STORED_INVOICES
from tallyhouse.workspace import generate_work_path, get_shared_folder
from tests.support import invoice, invoices


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name):
        get_all_queries()[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("top_countries", "country invoice_total"),
        ("total_histogram", "invoice_total"),
        ("approx_frequent_products", "stock_code"),
        (
            "top_products_per_country",
            "country line_items stock_code quantity total_price",
        ),
        (
            "revenue_rollup",
            "country customer_id invoice_date invoice_total line_items quantity",
        ),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, expected):
    schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan_of(name)))
    assert set(re.findall(r"(\w+):", schemas)) == set(expected.split())


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("invoice_details", "EqualTo(invoice_no,700200)"),
        ("filter_invoices", "EqualTo(country,Ostmarn)"),
        ("filter_invoices", "GreaterThanOrEqual(invoice_total,100"),
    ],
)
def test_filters_are_pushed_down(plan_of, name, condition):
    pushed_filters = re.findall(r"PushedFilters: (.*)", plan_of(name))
    assert pushed_filters and all(condition in filters for filters in pushed_filters)


@pytest.mark.parametrize(
    "name", ["invoice_summary", "invoice_items", "audit_invoice_totals"]
)
def test_row_level_reports_do_not_shuffle(plan_of, name):
    assert "Exchange" not in extract_operators(plan_of(name))


@pytest.mark.parametrize("name", ["top_customers", "recent_invoices", "preview_lines"])
def test_top_n_queries_avoid_global_sort(plan_of, name):
    operators = extract_operators(plan_of(name))
    assert "TakeOrderedAndProject" in operators and "Sort" not in operators


def test_top_products_per_country_applies_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of("top_products_per_country")
    )


@pytest.mark.parametrize("name", ["reconcile_log_with_store", "message_field_census"])
def test_messages_are_parsed_once_without_row_at_a_time_udfs(plan_of, name):
    plan = plan_of(name)
    assert plan.count("parseJson") == 1
    assert [
        operator for operator in extract_operators(plan) if "Python" in operator
    ] == ["ArrowEvalPython"]


@pytest.mark.parametrize(
    ("limit", "join"),
    [(1000, "BroadcastHashJoin LeftSemi"), (10, "SortMergeJoin LeftAnti")],
)
def test_incoming_invoices_are_broadcast_only_within_size_limit(
    spark, sample_dir, many_partitions, monkeypatch, capsys, limit, join
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", limit)
    incoming_df = invoices(spark, invoice(1), invoice(700200))
    new_df = get_new_invoices(
        incoming_df, ["ingest_seq"], lambda _: STORED_INVOICES.read(spark, sample_dir)
    )
    new_df.explain("formatted")
    assert join in capsys.readouterr().out
    assert [row.invoice_no for row in new_df.collect()] == ["1"]


def make_stub_session(master, conf):
    """Return a minimal SparkSession stub for resolving the shared folder."""
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_work_path_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///scratch/"})
    assert generate_work_path(session, "store").startswith("hdfs:///scratch/store-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session(master, {}))


def test_local_session_reuses_temporary_folder():
    session = make_stub_session("local[2]", {})
    assert (
        get_shared_folder(session)
        == get_shared_folder(session)
        == session.sparkContext.folder
    )
