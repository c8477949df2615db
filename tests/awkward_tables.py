"""Small edge-case tables. All values, including corrupted text, are synthetic test data."""

from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import (
    NOON,
    make_attempt,
    make_document,
    make_document_item,
    invoice,
    item,
    line,
    message,
)

MAX_AMOUNT = Decimal("99999999999999.9999")

# A local time that does not exist in the session time zone, because daylight saving time skips it.
DST_GAP_TIMESTAMP = datetime(2023, 3, 12, 2, 30)

PAYLOADS = [
    make_document("1"),
    make_document("1", InvoiceTotal=9),
    make_document("1 "),
    make_document(""),
    make_document("700200", Country='Zürn, "Ost"\n'),
    make_document("2", Items=[], InvoiceDate="2/30/2023 1:00"),
    make_document(
        "3",
        CustomerID="8",
        InvoiceTotal=" 1e2 ",
        Items=[make_document_item(Quantity=2.0)],
    ),
    make_document("4", CustomerID=2**63, Country=None, InvoiceTotal=1e14),
    make_document(
        "5", Items=[None, "spare", {}, make_document_item(Quantity=1.5, StockCode=4)]
    ),
    make_document("6", Items={"StockCode": "A"}, InvoiceTotal=True),
    make_document(
        "7", InvoiceTotal=-0.00005, received_at="2023-03-12T02:30:00.000001", Extra=[1]
    ),
    make_document(
        "8", InvoiceDate="2023-04-27T12:00:00", Country="Unknown", Items=None
    ),
    make_document(
        "9", InvoiceDate="2001-01-01", Country="🎁", Items=[make_document_item()] * 3
    ),
    make_document(10),
    make_document("11") + " x",
    make_document("12")[:-1] + ",}",
    make_document("13")[:-1] + ', "Country": "again"}',
    make_document("14", InvoiceTotal=float("nan")),
    make_document("15").replace('"', "'"),
    make_document("16")[:40],
    make_document("17").lower(),
    f"[{make_document('18')}]",
    "null",
    "",
]


def build_tables():
    """Return the edge-case rows for every table, keyed by table name."""
    return {
        "csv_lines": _lines(),
        "invoice_files": _files(),
        "invoice_requests": [
            (index, NOON, payload) for index, payload in enumerate([*PAYLOADS, None])
        ],
        "invoice_messages": _build_messages(),
        "stored_invoices": _build_stored_invoices(),
        "direct_invoices": _build_entries(),
        "load_runs": _build_load_runs(),
        "load_attempts": _build_load_attempts(),
        "counter_resets": [
            (1, _seconds_after_noon(5)),
            (2, _seconds_after_noon(5)),
            (3, _seconds_after_noon(5.5)),
            (4, _seconds_after_noon(999)),
        ],
    }


def _seconds_after_noon(seconds):
    return NOON + timedelta(seconds=seconds)


def _lines():
    line_overrides = [
        {"customer_id": "NA", "country": "Dropped"},
        {"customer_id": "7.0", "description": ' TRAY 7" , CAFÉ\\ '},
        {
            "number": "2",
            "description": "two\r\nlines\n",
            "country": "null",
            "stock_code": None,
        },
        {"country": "Elsewhere", "customer_id": "8", "quantity": "-1.5"},
        {"number": "1 ", "customer_id": "9", "invoice_date": "3/12/2023 2:30"},
        {
            "number": "1 ",
            "customer_id": " +8 ",
            "invoice_date": "",
            "unit_price": ".00005",
        },
        {"number": "N/A"},
        {"number": None, "quantity": "two"},
        {
            "number": "3/2",
            "quantity": "1e2",
            "invoice_date": "13/1/2023 0:00",
            "customer_id": "5",
        },
        {
            "number": "3/2",
            "quantity": "1e2",
            "invoice_date": "13/1/2023 0:00",
            "customer_id": "5",
        },
        {"number": "4", "quantity": "2147483648"},
        {"number": "4", "unit_price": "2,55"},
        {"number": "4", "customer_id": "walk-in", "unit_price": "inf"},
        {"number": "big", "quantity": "2147483647", "unit_price": str(MAX_AMOUNT)},
        {"number": "even", "quantity": "5", "unit_price": str(MAX_AMOUNT)},
        {"number": "even", "quantity": "-5", "unit_price": str(MAX_AMOUNT)},
        {"number": "700200", "quantity": "9", "unit_price": str(MAX_AMOUNT)},
        {
            "number": "#5",
            "description": "x" * 30_000,
            "customer_id": "9223372036854775807",
        },
    ]
    rows = [
        line(index * 7 - 20, **overrides)
        for index, overrides in enumerate(line_overrides)
    ]
    return [*reversed(rows), {"line_seq": 999}]


def _files():
    rows = [
        (f"invoice_{index}.json", NOON, payload.encode())
        for index, payload in enumerate(PAYLOADS)
    ]
    file_names = [
        "a.JSON",
        "a.json.tmp",
        "_a.json",
        ".json",
        "é +%41 [1]*.json",
        "../b:c.json",
    ]
    rows += [
        (name, _seconds_after_noon(-1), make_document(name).encode())
        for name in file_names
    ]
    return [*rows, ("latin.json", NOON, make_document("é").encode("latin-1"))]


def _build_messages():
    payloads = [
        *PAYLOADS,
        None,
        make_document("é").encode("latin-1"),
        make_document("1", Country="Amended"),
    ]
    rows = [
        message(
            index * 2,
            payload,
            key=str(index),
            at=_seconds_after_noon(index // 3 * 5),
            partition=index % 2,
        )
        for index, payload in enumerate(payloads)
    ]
    return [
        *rows,
        message(
            90, make_document("2", InvoiceTotal=1), key=b"\xff", at=DST_GAP_TIMESTAMP
        ),
        message(91, make_document("20"), key="1", at=_seconds_after_noon(11)),
        message(
            92,
            make_document("20", CustomerID=None),
            key="1",
            at=_seconds_after_noon(11.000001),
        ),
        message(93, make_document("21"), key="1", at=_seconds_after_noon(1)),
        message(94, make_document("21"), at=_seconds_after_noon(1)),
    ]


def _build_stored_invoices():
    basket = [item("A"), item("B", 3), item("C")]
    rows = [
        invoice(
            seq,
            *basket[: 2 + seq % 2],
            customer_id=seq % 4,
            invoice_date=_seconds_after_noon(seq * 6e5),
        )
        for seq in range(30, 42)
    ]
    return [
        *rows,
        invoice(1, item("A"), None, item("A", description="")),
        invoice(
            2,
            None,
            item("A", description=None),
            item("A"),
            invoice_date=_seconds_after_noon(60),
        ),
        invoice(3, item("A", -1), item("Z", -2), item(None, -3), item("A", 4, "0.125")),
        invoice(
            4,
            item("A", -1),
            item("A"),
            customer_id=None,
            country=None,
            received_at=None,
        ),
        invoice(5, item("A", -1), item("A"), invoice_date=None, country="Unknown"),
        invoice(6, invoice_no="", country="", invoice_total=None, line_items=None),
        invoice(
            7,
            invoice_no=' "7", ',
            country=" Zürn,\r\n\\",
            invoice_total=Decimal("-0.004"),
        ),
        invoice(
            8,
            invoice_total=MAX_AMOUNT,
            country="🎁",
            customer_id=2**40,
            invoice_date=DST_GAP_TIMESTAMP,
        ),
        invoice(
            9,
            invoice_total=MAX_AMOUNT,
            country="\uffee",
            received_at=_seconds_after_noon(-0.5),
        ),
        invoice(
            10,
            invoice_total=-MAX_AMOUNT,
            country="ostmarn",
            invoice_date=datetime(2001, 1, 1),
        ),
        invoice(
            11, item("B", -(2**31), total_price=None), item("C", total_price=Decimal(1))
        ),
        invoice(
            12, invoice_total=Decimal(100), received_at=_seconds_after_noon(0.000001)
        ),
        invoice(
            13,
            invoice_total=Decimal(1000),
            invoice_date=_seconds_after_noon(7 * 86_400),
        ),
        invoice(
            14, item("A", 1, "0.135"), None, invoice_no="700200", invoice_total=None
        ),
        invoice(15, invoice_no=' "15",\n', country=" Zürn,\r\n\\"),
    ]


def _build_entries():
    return [
        invoice(1, item("N"), country=None, invoice_total=None),
        invoice(2, item("O"), invoice_no="1", invoice_date=None),
        invoice(3, invoice_no=None),
        invoice(4, invoice_no="", line_items=None),
        invoice(5, item("P"), invoice_no="01", invoice_date=datetime(1999, 12, 31)),
        invoice(6, item("Q"), None, invoice_no="01", country="Late"),
    ]


def _build_load_runs():
    return [
        (1, NOON, 50, 0),
        (2, _seconds_after_noon(99), 5, 9),
        (3, NOON, 0, None),
        (5, NOON, 9, -1),
    ]


def _build_load_attempts():
    outcomes = {
        3: "send_error",
        4: "send_error",
        6: "send_error",
        7: "invalid",
        8: "send_error",
    }
    outcomes |= {12: "Sent", 30: "unreadable"}
    rows = [
        make_attempt(
            attempt_no,
            outcomes.get(attempt_no, "sent"),
            at=_seconds_after_noon(attempt_no),
        )
        for attempt_no in range(1, 33)
        if attempt_no not in (5, 20)
    ]
    return [
        *rows,
        *rows[:4],
        make_attempt(
            10, run=2, at=_seconds_after_noon(5), invoice_no=None, invoice_total=None
        ),
        make_attempt(3, run=4, at=DST_GAP_TIMESTAMP),
        make_attempt(4, "invalid", run=4, at=_seconds_after_noon(4)),
        make_attempt(
            9, "send_error", run=4, at=DST_GAP_TIMESTAMP, invoice_total=Decimal("-2")
        ),
    ]
