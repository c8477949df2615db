"""Tests for validating, encoding and decoding invoice documents."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import json_reader
from tallyhouse.operators.documents import INVOICE_FIELDS, validate_documents
from tallyhouse.operators.messages import decode_messages
from tallyhouse.queries.admission import publish_messages
from tallyhouse.schemas import MESSAGE_SCHEMA, TOPIC
from tallyhouse.sources.tables import INVOICE_REQUESTS
from tests import plain_python as plain
from tests.awkward_tables import PAYLOADS
from tests.support import (
    to_multiset,
    make_document,
    make_document_item,
    make_dataframe,
    message,
    to_records,
)

EDGE_CASE_NUMBERS = [7, 2.0, 1.5, -3, 2**31, 2**63, 10**50, 1e30, 1e-300, -0.0, 1.5e-4]
EDGE_CASE_VALUES = [
    None,
    True,
    "",
    "7",
    " 2.0 ",
    "1.5",
    "NaN",
    *EDGE_CASE_NUMBERS,
    [],
    {},
]
PRECISION_EDGE_CASES = [
    "9007199254740993e0",
    "9.99999999999999999e13",
    "1.00004" + "9" * 36,
    "-1.00005" + "0" * 36,
    "-0e-400",
    "4E+400",
]


def make_document_with_raw_field(name, raw_json):
    """Build a document with `raw_json` inserted verbatim as the value of field `name`."""
    return make_document(**{name: "?"}).replace('"?"', raw_json)


@pytest.fixture(scope="module")
def payloads():
    """Return synthetic documents with edge-case values and corrupted bytes."""
    rng = random.Random(2)
    texts = [
        *PAYLOADS,
        make_document() + "]",
        make_document() + ",1]",
        "\ufeff" + make_document(),
        "1,2",
    ]
    texts += [
        make_document(**{name: value})
        for name in plain.HEADER_FIELD_TYPES
        for value in EDGE_CASE_VALUES
    ]
    texts += [
        make_document(Items=[make_document_item(), make_document_item(**{name: value})])
        for name in plain.ITEM
        for value in EDGE_CASE_VALUES
    ]
    texts += [
        make_document_with_raw_field(name, number)
        for name in plain.HEADER_FIELD_TYPES
        for number in PRECISION_EDGE_CASES
    ]
    texts += [
        make_document(Items=[make_document_item(Quantity="?")]).replace(
            '"?"', "2." + "0" * 39 + "1"
        )
    ]
    corrupted = []
    for original in [make_document()] * 1500 + [
        make_document_with_raw_field("InvoiceTotal", "5.1e0")
    ] * 1000:
        buffer = bytearray(original.encode())
        offset = rng.randrange(len(buffer))
        buffer[offset : offset + rng.randint(0, 2)] = rng.choices(
            b'{}[]",:.-0e \\\n\x00\xe9', k=1
        )
        corrupted.append(bytes(buffer))
    return [*(text.encode() for text in texts), *corrupted, None]


def get_typed_values(row):
    values = {field.column: row[field.column] for field in INVOICE_FIELDS}
    if values["line_items"]:
        values["line_items"] = [
            item and list(item.values()) for item in values["line_items"]
        ]
    return list(values.values())


def test_validation_matches_python_reference(spark, payloads):
    df = make_dataframe(spark, list(enumerate(payloads)), "id int, payload binary")
    validated = to_records(validate_documents(df, "payload"))
    assert len(validated) == len(payloads)
    for row in validated:
        payload = payloads[row["id"]]
        document = plain.parse(payload)
        expected_errors = plain.faults(document)
        assert [
            tuple(error.values()) for error in row["faults"] or []
        ] == expected_errors, payload
        if expected_errors:
            assert row["rejection"] == (
                "unreadable" if document is plain.INVALID_JSON else "invalid"
            )
            assert row["payload"] == payload
        else:
            assert row["rejection"] is None
            assert get_typed_values(row) == plain.values(
                document, plain.HEADER_FIELD_TYPES, coerce=True
            )


def test_decoding_matches_python_reference(spark, payloads):
    messages_df = make_dataframe(
        spark,
        [message(index, value) for index, value in enumerate(payloads)],
        MESSAGE_SCHEMA,
    )
    decoded = to_records(decode_messages(messages_df))
    assert len(decoded) == len(payloads)
    for row in decoded:
        expected = plain.values(
            plain.parse(row["message_value"]), plain.HEADER_FIELD_TYPES, coerce=False
        )
        if expected is None:
            assert (row["rejection"], get_typed_values(row)) == (
                "malformed",
                [None] * 6,
            )
            continue
        invoice_no, customer_id, date_text, country, items, total = expected
        assert get_typed_values(row) == [
            invoice_no,
            customer_id,
            plain.parse_date(date_text),
            country,
            items,
            total,
        ]
        assert row["item_count"] == len(items or [])
        assert row["rejection"] == ("no_number" if invoice_no is None else None)


def test_parsing_handles_very_long_and_deeply_nested_fields(spark):
    nested_template = '[{"a":' * 20_000 + "%s" + "}]" * 20_000
    valid = [
        make_document(Extra="x" * 21_000_000),
        make_document(Country="x" * 21_000_000),
        make_document(**{"x" * 50_001: 1}),
        make_document_with_raw_field("Extra", "1" * 5000),
        make_document_with_raw_field("Extra", nested_template % '"]"'),
    ]
    malformed = [
        make_document_with_raw_field("Extra", nested_template % fragment)
        for fragment in ("1,", "NaN", '{"b":1,"b":1}', "[")
    ]
    messages_df = make_dataframe(
        spark,
        [message(n, text) for n, text in enumerate(valid + malformed)],
        MESSAGE_SCHEMA,
    )
    columns = ["rejection", "invoice_total", F.length("country")]
    expected = [(None, Decimal("5.1"), length) for length in (7, 21_000_000, 7, 7, 7)]
    for result_df, reason in [
        (validate_documents(messages_df, "message_value"), "unreadable"),
        (decode_messages(messages_df), "malformed"),
    ]:
        actual = [
            row[1:]
            for row in sorted(to_multiset(result_df.select("log_offset", *columns)))
        ]
        assert actual == expected + [(reason, None, None)] * len(malformed)


def test_typical_documents_skip_python_fallback(spark, monkeypatch):
    monkeypatch.setattr(json_reader, "simplified", lambda *_: 1 / 0)
    texts = [
        make_document(),
        make_document(Items=[make_document_item()] * 100),
        "{",
        make_document(Items=7),
        None,
    ]
    validated_df = validate_documents(
        make_dataframe(spark, [(text,) for text in texts], "text string"), "text"
    )
    assert to_multiset(validated_df.select("rejection")) == {
        (None,): 2,
        ("unreadable",): 2,
        ("invalid",): 1,
    }


def test_large_document_is_not_truncated(spark):
    large_document = make_document(
        Items=[make_document_item(Description="é" * 50)] * 20_000
    )
    validated_df = validate_documents(
        make_dataframe(spark, [(large_document,)], "payload string"), "payload"
    )
    assert tuple(validated_df.select("rejection", F.size("line_items")).first()) == (
        None,
        20_000,
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_published_messages_match_typed_documents(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    published = {
        row["request_id"]: row for row in to_records(publish_messages(spark, data_dir))
    }
    for request_row in to_records(INVOICE_REQUESTS.read(spark, data_dir)):
        original = plain.parse(
            request_row["payload"] and request_row["payload"].encode()
        )
        if plain.faults(original):
            continue
        message_row = published.pop(request_row["request_id"])
        value = plain.parse(message_row["message_value"].encode())
        assert list(value) == [*plain.HEADER_FIELD_TYPES, "received_at"]
        assert all(list(item) == list(plain.ITEM) for item in value["Items"])
        expected = plain.values(original, plain.HEADER_FIELD_TYPES, coerce=True)
        assert plain.values(value, plain.HEADER_FIELD_TYPES, coerce=False) == expected
        assert (
            value["received_at"]
            == message_row["received_at"]
            == request_row["arrived_at"].isoformat()
        )
        assert (message_row["topic"], message_row["message_key"]) == (
            TOPIC,
            original["InvoiceNo"] or None,
        )
    assert not published
