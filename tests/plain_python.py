"""Pure-Python reference implementation of raw value parsing, used to verify the Spark expressions."""

import json
import re
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

NUMBER_PATTERN = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", re.ASCII)

HEADER_FIELD_TYPES = {
    "InvoiceNo": "text",
    "CustomerID": 64,
    "InvoiceDate": "text",
    "Country": "text",
    "Items": "list",
    "InvoiceTotal": "amount",
}
ITEM = {
    "StockCode": "text",
    "Description": "text",
    "Quantity": 32,
    "UnitPrice": "amount",
    "TotalPrice": "amount",
}

INVALID_JSON = object()


def numeral(text):
    return (
        Fraction(Decimal(text))
        if text is not None and NUMBER_PATTERN.fullmatch(text)
        else None
    )


def amount(number):
    if number is None:
        return None
    unscaled = int(abs(number) * 10_000 + Fraction(1, 2))
    return (
        Decimal(unscaled if number > 0 else -unscaled).scaleb(-4)
        if unscaled < 10**18
        else None
    )


def to_bounded_int(number, bits):
    in_range = number is not None and -(2 ** (bits - 1)) <= int(number) < 2 ** (
        bits - 1
    )
    return int(number) if in_range else None


def to_exact_int(number, bits):
    return (
        to_bounded_int(number, bits)
        if number is not None and number == int(number)
        else None
    )


def parse_date(text):
    try:
        if re.fullmatch(r"\d\d?/\d\d?/\d{4} \d\d?:\d\d", text or "", re.ASCII):
            return datetime.strptime(text, "%m/%d/%Y %H:%M")
        if re.fullmatch(
            r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?)?", text or "", re.ASCII
        ):
            parts = re.split(r"\D", text)
            return datetime(
                *map(int, parts[:6]), *(int(part.ljust(6, "0")) for part in parts[6:])
            )
    except ValueError:
        pass
    return None


def parse(payload):
    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("a name is used twice")
        return dict(pairs)

    try:
        return json.loads(
            payload.decode(),
            parse_float=Fraction,
            parse_constant=Fraction,
            object_pairs_hook=reject_duplicate_keys,
        )
    except (AttributeError, ValueError):
        return INVALID_JSON


def value(raw_value, field_type, coerce):
    if field_type in ("text", "list"):
        return (
            raw_value
            if type(raw_value) is {"text": str, "list": list}[field_type]
            else None
        )
    if type(raw_value) is str and coerce:
        raw_value = numeral(raw_value)
    if type(raw_value) not in (int, Fraction):
        return None
    if field_type == "amount":
        return amount(raw_value)
    return (
        to_exact_int(raw_value, field_type)
        if coerce or type(raw_value) is int
        else None
    )


def values(record, fields, coerce):
    """Return an object's typed values in field order, with nested items also converted to lists."""
    if type(record) is not dict:
        return None
    typed_values = {
        name: value(record.get(name), field_type, coerce)
        for name, field_type in fields.items()
    }
    if typed_values.get("Items"):
        typed_values["Items"] = [
            values(item, ITEM, coerce) for item in typed_values["Items"]
        ]
    return list(typed_values.values())


def faults(record, fields=HEADER_FIELD_TYPES, position=0):
    if type(record) is not dict:
        return [(position, "", "malformed")]
    errors = []
    for name, field_type in fields.items():
        if name not in record:
            errors.append((position, name, "missing"))
        elif value(record[name], field_type, coerce=True) is None:
            errors.append(
                (position, name, "null" if record[name] is None else "bad_value")
            )
    if position == 0 and type(record.get("Items")) is list:
        for index, item in enumerate(record["Items"], start=1):
            errors += faults(item, ITEM, index)
    return errors


def repair_document(document):
    """Fill a parsed document's missing fields in place, mirroring the repair of rejected requests."""

    def normalize_fields(record, code_field, text_fields):
        if type(record.get(code_field)) is int and record[code_field] >= 0:
            record[code_field] = str(record[code_field])
        record.update({name: "" for name in text_fields if record.get(name) is None})

    def get_typed_value(record, name):
        return (
            value(record.get(name), ITEM[name], coerce=True)
            if type(record) is dict
            else None
        )

    if type(document) is not dict:
        return
    normalize_fields(document, "InvoiceNo", ["InvoiceDate", "Country"])
    items = document["Items"] if type(document.get("Items")) is list else [None]
    for item in (item for item in items if type(item) is dict):
        normalize_fields(item, "StockCode", ["StockCode", "Description"])
        quantity = get_typed_value(item, "Quantity")
        price = get_typed_value(item, "UnitPrice")
        if item.get("TotalPrice") is None and None not in (quantity, price):
            item["TotalPrice"] = quantity * Fraction(price)
    totals = [get_typed_value(item, "TotalPrice") for item in items]
    if document.get("InvoiceTotal") is None and None not in totals:
        document["InvoiceTotal"] = Fraction(sum(totals))
