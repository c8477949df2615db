"""Repair incomplete invoice documents using the same rules as the CSV conversion."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import with_column_evaluated_once
from tallyhouse.functions.json_values import coerced_value
from tallyhouse.functions.money import line_total
from tallyhouse.operators.documents import INVOICE_FIELDS
from tallyhouse.operators.json_reader import PARSED, get_json_path, with_parsed_json
from tallyhouse.schemas import AMOUNT, INT, WIDE_AMOUNT

_JSON_OBJECT_TYPE = "map<string,variant>"

# Quotes inside a JSON string are escaped, so this can only match a real key-value pair.
_NUMERIC_CODE_PATTERN = r'("(?:InvoiceNo|StockCode)"\s*:\s*)(0|[1-9]\d*+)(?=\s*[,}])'


def with_repaired_payload(
    df: DataFrame, payload_col: str, output_col: str
) -> DataFrame:
    """Add each payload's repaired JSON as ``output_col``, or null if it is not a strict JSON object.

    Invoice numbers and stock codes written as unquoted digits become strings. When missing or null,
    date, country, stock code and description default to an empty string, an item's total to quantity
    times unit price, and the invoice total to the sum of item totals. Nothing else is imputed.
    """
    quoted = F.regexp_replace(
        F.try_validate_utf8(F.col(payload_col)), _NUMERIC_CODE_PATTERN, '$1"$2"'
    )
    parsed = with_parsed_json(
        with_column_evaluated_once(df, output_col, quoted), output_col, INVOICE_FIELDS
    )
    items = get_json_path(".Items", "array<variant>")
    parsed = with_column_evaluated_once(
        parsed, "_items", F.transform(items, _repair_item)
    )

    def add_item_total(acc: Column, item: Column) -> Column:
        raw_total = F.try_variant_get(item, "$.TotalPrice", "variant")
        return (acc + coerced_value(raw_total, AMOUNT)).cast(WIDE_AMOUNT)

    def replace_items(key: Column, value: Column) -> Column:
        return F.coalesce(F.when(key == "Items", F.to_variant_object("_items")), value)

    defaults = {
        "InvoiceDate": F.lit(""),
        "Country": F.lit(""),
        "InvoiceTotal": F.aggregate(
            "_items", F.lit(0).cast(WIDE_AMOUNT), add_item_total
        ),
    }
    header = _fill_defaults(
        F.transform_values(get_json_path("", _JSON_OBJECT_TYPE), replace_items),
        defaults,
    )
    return with_column_evaluated_once(parsed, output_col, F.to_json(header)).drop(
        "_items", PARSED
    )


def _repair_item(item: Column) -> Column:
    members = item.try_cast(_JSON_OBJECT_TYPE)
    quantity = coerced_value(members["Quantity"], INT)
    defaults = {
        "StockCode": F.lit(""),
        "Description": F.lit(""),
        "TotalPrice": line_total(quantity, coerced_value(members["UnitPrice"], AMOUNT)),
    }
    return F.coalesce(F.to_variant_object(_fill_defaults(members, defaults)), item)


def _fill_defaults(members: Column, defaults: Mapping[str, Column]) -> Column:
    """Fill a JSON object's missing or null members from ``defaults``, ignoring null defaults."""
    values = F.array(*(value.cast("variant") for value in defaults.values()))
    defaults_map = F.map_from_arrays(F.lit(list(defaults)), values)
    non_null_defaults = F.map_filter(defaults_map, lambda _, value: value.isNotNull())

    def apply_default(_: Column, original: Column, default: Column) -> Column:
        return F.coalesce(
            F.when(~F.is_variant_null(original), original), default, original
        )

    return F.map_zip_with(members, non_null_defaults, apply_default)
