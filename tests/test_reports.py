"""Check reports against hand-calculated results on small inputs. The invalid rows are synthetic."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tallyhouse.queries import get_all_queries
from tests.support import (
    NOON,
    to_multiset,
    make_document,
    make_document_item,
    invoice,
    item,
    line,
    message,
    write_tables,
)

LATER = NOON + timedelta(days=31)


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(name, **tables):
        return sorted(
            to_multiset(
                get_all_queries()[name](spark, write_tables(tmp_path, **tables))
            ).elements()
        )

    return run_query


def test_revenue_by_country_groups_null_country_with_unknown(answer):
    stored_rows = [
        invoice(1, item(quantity=4), country=None),
        invoice(2, item(quantity=-1), country="Unknown"),
        invoice(3, invoice_total=None),
    ]
    expected = [("Ostmarn", 0), ("Unknown", Decimal("7.5"))]
    assert answer("revenue_by_country", stored_invoices=stored_rows) == expected


def test_log_partition_health_counts_offset_gaps_and_key_mismatches(answer):
    messages = [
        message(3, make_document("1"), key="1"),
        message(4, make_document("1"), key="2", at=LATER),
        message(8, "{", key="3"),
        message(0, make_document(""), partition=1),
    ]
    expected = [(0, 3, 3, 8, 3, 1, 1, LATER), (1, 1, 0, 0, 0, 0, 0, NOON)]
    assert answer("log_partition_health", invoice_messages=messages) == expected


def test_amended_resends_compare_only_first_and_last_messages(answer):
    payloads = [
        make_document("1"),
        make_document("1", Country="X"),
        make_document("1"),
        make_document("2"),
    ]
    messages = [message(offset, payload) for offset, payload in enumerate(payloads)]
    messages.append(message(9, make_document("2", Items=[], InvoiceTotal=0), at=LATER))
    expected = [("2", 2, "line_items,invoice_total", Decimal("5.1"), 0, LATER)]
    assert answer("amended_resends", invoice_messages=messages) == expected


def test_recoverable_lines_require_one_distinct_customer_per_invoice(answer):
    customers = {"1": ["7", "", "NA"], "2": ["7", "8", ""], "3": [""], "4": ["7"]}
    pairs = (
        (invoice_no, customer_id)
        for invoice_no in customers
        for customer_id in customers[invoice_no]
    )
    lines = [
        line(seq, invoice_no, customer_id=customer_id)
        for seq, (invoice_no, customer_id) in enumerate(pairs)
    ]
    assert answer("recoverable_lines", csv_lines=lines) == [
        ("1", 7, 2, Decimal("10.2"))
    ]


def test_unstored_invoices_report_last_stage_reached(answer):
    assert answer(
        "unstored_invoices",
        csv_lines=[line(1, "1"), line(2, "2"), line(3, "2"), line(4, "3")],
        invoice_files=[
            (name, NOON, make_document("3").encode()) for name in ("a.json", "b.txt")
        ],
        invoice_requests=[
            (1, NOON, make_document("4")),
            (2, NOON, make_document("5", Items=None)),
        ],
        invoice_messages=[message(0, make_document("4"))],
        stored_invoices=[invoice(1)],
    ) == [
        ("2", 2, 0, 0, 0, "export"),
        ("3", 1, 1, 0, 0, "folder"),
        ("4", 0, 0, 1, 1, "log"),
    ]


def test_rejection_trend_counts_request_once_per_error_type(answer):
    repeated_error_payload = make_document(Items=[make_document_item(Quantity=1.5)] * 2)
    requests = [
        (1, NOON, repeated_error_payload),
        (2, NOON, make_document()),
        (3, LATER, None),
    ]
    expected = [
        ("2023-05", "Quantity", "bad_value", 1, 0.5),
        ("2023-06", "", "malformed", 1, 1),
    ]
    assert answer("rejection_trend", invoice_requests=requests) == expected


def test_price_history_spans_months_without_sales_and_ignores_returns(answer):
    higher_priced = item(price="3")
    returned = item(quantity=-1)
    items_by_month = {
        1: [item(), item(), higher_priced],
        3: [item()],
        4: [higher_priced, returned],
    }
    stored_rows = [
        invoice(n, *items, invoice_date=datetime(2023, n, 1))
        for n, items in items_by_month.items()
    ]
    assert answer("price_history", stored_invoices=stored_rows) == [
        ("A", 1, Decimal("2.5"), None, "2023-01", "2023-03"),
        ("A", 2, 3, Decimal("2.5"), "2023-04", "2023-04"),
    ]
