"""Tests for rejected request repair, the sales mart, and spelling standardization.

The invalid requests are synthetic test data.
"""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tallyhouse.plans import sales_mart
from tallyhouse.plans.admission import publish_requests
from tallyhouse.plans.repair import repair_requests
from tallyhouse.plans.standardize import standardize_store
from tallyhouse.queries.admission import repair_rejected_requests
from tallyhouse.queries.store import SALES_FACTS_SQL, build_sales_mart
from tallyhouse.schemas import REQUEST_SCHEMA
from tallyhouse.sources.folders import Report
from tallyhouse.sources.message_log import FolderLog
from tallyhouse.sources.store import InvoiceStore
from tests import plain_python as plain
from tests.support import (
    NOON,
    to_multiset,
    make_document,
    make_document_item,
    make_dataframe,
    invoice,
    invoices,
    item,
    to_records,
    run_sql,
)


def test_repair_applies_only_defined_rules_and_publishes_once(spark, tmp_path):
    minimal_item = {"StockCode": 10**45, "Quantity": "3", "UnitPrice": 1.00005}
    without_totals = make_document("a", Items=[minimal_item] * 2, InvoiceTotal=None)
    cases = {
        1: (make_document(536, Country=None), ("recovered", "536", Decimal("5.1"))),
        2: (without_totals, ("recovered", "a", Decimal("6.0006"))),
        3: ('{"InvoiceNo": "", "CustomerID": 1, "Items": []}', ("recovered", "", 0)),
        4: (
            make_document("536", InvoiceDate=None),
            ("duplicate", "536", Decimal("5.1")),
        ),
        5: (make_document(7), ("duplicate", "7", Decimal("5.1"))),
        6: (make_document(8), ("duplicate", "8", Decimal("5.1"))),
    }
    unrepairable = [
        make_document(5.0),
        make_document(-5),
        make_document(CustomerID=None),
        make_document(Country=1),
        None,
    ]
    unrepairable += [
        make_document(Items=[None]),
        make_document(Items=[make_document_item(TotalPrice="x")]),
        "[]",
    ]
    requests = [
        (request_id, NOON, payload) for request_id, (payload, _) in cases.items()
    ]
    requests += [
        (request_id, NOON, payload)
        for request_id, payload in enumerate(unrepairable, 10)
    ]
    quarantine_df = make_dataframe(spark, requests, REQUEST_SCHEMA)
    stored_df = invoices(spark, invoice(7))
    log = FolderLog(spark, f"{tmp_path}/log")
    report = Report(spark, f"{tmp_path}/outcome")
    publish_requests(
        make_dataframe(
            spark, [(99, NOON + timedelta(1), make_document("8"))], REQUEST_SCHEMA
        ),
        log,
        "api",
    )

    assert repair_requests(quarantine_df, stored_df, log, report) == (
        3,
        3,
        len(unrepairable),
    )
    results = {row["request_id"]: row for row in to_records(report.read("requests"))}
    for request_id, (payload, expected) in cases.items():
        row = results[request_id]
        assert (row["status"], row["invoice_no"], row["invoice_total"]) == expected
        assert row["original"] == payload != row["mended"]
    assert results[2]["line_items"][0] == item(str(10**45), 3, "1.0001", description="")
    quarantined_rows = to_records(report.read("quarantine").orderBy("request_id"))
    assert [row["payload"] for row in quarantined_rows] == unrepairable
    assert quarantined_rows[2]["faults"] == [
        {"item_pos": 0, "field": "CustomerID", "problem": "null"}
    ]

    assert repair_requests(quarantine_df, stored_df, log, report) == (
        0,
        6,
        len(unrepairable),
    )
    published_df = (
        log.read()
        .filter("arrival_no < 99")
        .select("arrival_no", "logged_at", "message_key")
    )
    assert sorted(to_multiset(published_df).elements()) == [
        (1, NOON, b"536"),
        (2, NOON, b"a"),
        (3, NOON, None),
    ]


def test_repair_matches_python_reference(spark, large_sample_dir):
    requests = run_sql(
        large_sample_dir, "FROM invoice_requests ORDER BY arrived_at, request_id"
    )
    parsed = {
        r["request_id"]: plain.parse((r["payload"] or "").encode())
        for r in to_records(requests)
    }
    seen_invoice_numbers = {
        document["InvoiceNo"]
        for document in parsed.values()
        if not plain.faults(document)
    }
    seen_invoice_numbers.update(
        run_sql(large_sample_dir, "SELECT invoice_no FROM stored_invoices")[
            0
        ].to_pylist()
    )
    expected = []
    for request_id, document in (
        pair for pair in parsed.items() if plain.faults(pair[1])
    ):
        plain.repair_document(document)
        if plain.faults(document):
            expected.append((request_id, "unrepairable", *[None] * 5))
            continue
        invoice_no, customer_id, _, country, items, total = plain.values(
            document, plain.HEADER_FIELD_TYPES, True
        )
        status = "duplicate" if invoice_no in seen_invoice_numbers else "recovered"
        expected.append(
            (request_id, status, invoice_no, customer_id, country, len(items), total)
        )
        seen_invoice_numbers.add(invoice_no)
    assert sorted(
        to_multiset(repair_rejected_requests(spark, large_sample_dir))
    ) == sorted(expected)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_mart_facts_match_sql_and_surrogate_keys_are_one_to_one(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    facts = build_sales_mart(spark, data_dir).toArrow()
    expected = run_sql(data_dir, SALES_FACTS_SQL)
    actual = facts.drop_columns(["customer_key", "product_key"])
    assert actual.schema.types == expected.schema.types and to_multiset(
        actual
    ) == to_multiset(expected)
    natural_keys = {
        "customer_key": ["customer_id", "customer_version"],
        "product_key": ["stock_code"],
    }
    for surrogate_key, natural_key in natural_keys.items():
        distinct_counts = {
            len(to_multiset(facts.select(columns)))
            for columns in ([surrogate_key], natural_key, [surrogate_key, *natural_key])
        }
        assert len(distinct_counts) == 1 and facts[surrogate_key].null_count == 0


def test_each_country_change_creates_customer_version(spark):
    country_history = [("A", 1), ("A", 2), (None, 3), ("B", 4), ("A", 4), ("A", 5)]
    days = {day: datetime(2023, 1, day) for _, day in country_history}
    rows = [
        invoice(n, country=country, invoice_date=days[day])
        for n, (country, day) in enumerate(country_history)
    ]
    assert sorted(
        to_multiset(sales_mart.build_customer_versions(invoices(spark, *rows)))
    ) == [
        (1, 1, "A", days[1], days[4]),
        (1, 2, "B", days[4], days[4]),
        (1, 3, "A", days[4], None),
    ]


def test_mart_is_not_published_when_quality_check_fails(spark, tmp_path):
    mart = Report(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="count and revenue"):
        sales_mart.build_sales_mart(invoices(spark, *[invoice(1, item())] * 2), mart)
    assert mart.note() == {}


def test_standardization_changes_only_spellings_and_is_idempotent(spark, tmp_path):
    def make_invoices(countries, codes):
        items = [
            item(code, index, description="b")
            for index, code in enumerate([None, *codes])
        ]
        pairs = enumerate(zip(countries, [[None, *items], [], None, []]))
        return invoices(
            spark,
            *(
                invoice(n, country=country, line_items=line_items)
                for n, (country, line_items) in pairs
            ),
        )

    standardize_store(
        make_invoices(["ÉA ", "éa", "éa", None], ["b", " B", "0b"]), f"{tmp_path}/once"
    )
    standardized_df = InvoiceStore(spark, f"{tmp_path}/once/store").read()
    assert to_multiset(standardized_df) == to_multiset(
        make_invoices(["éa", "éa", "éa", None], [" B", " B", "0b"])
    )
    standardize_store(standardized_df, f"{tmp_path}/twice")
    assert to_multiset(
        InvoiceStore(spark, f"{tmp_path}/twice/store").read()
    ) == to_multiset(standardized_df)
