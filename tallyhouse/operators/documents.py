"""Serialization and validation of invoice JSON documents."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyhouse.frames import with_column_evaluated_once
from tallyhouse.functions.json_values import coerced_value
from tallyhouse.operators.json_reader import (
    PARSED,
    Field,
    is_too_large,
    with_typed_fields,
    get_raw_elements,
    get_raw_object,
)
from tallyhouse.schemas import AMOUNT, INT, ITEM_ARRAY, LONG, STRING, record

# The document schema: each field's JSON key, column name and data type.
ITEM_FIELDS = (
    Field("StockCode", "stock_code", STRING),
    Field("Description", "description", STRING),
    Field("Quantity", "quantity", INT),
    Field("UnitPrice", "unit_price", AMOUNT),
    Field("TotalPrice", "total_price", AMOUNT),
)
ITEM_LIST = Field("Items", "line_items", ITEM_ARRAY, ITEM_FIELDS)
INVOICE_FIELDS = (
    Field("InvoiceNo", "invoice_no", STRING),
    Field("CustomerID", "customer_id", LONG),
    Field("InvoiceDate", "invoice_date", STRING),
    Field("Country", "country", STRING),
    ITEM_LIST,
    Field("InvoiceTotal", "invoice_total", AMOUNT),
)

# The columns that report why a document failed validation.
VALIDATION_ERRORS = record(
    rejection=STRING,
    faults=ArrayType(record(item_pos=INT, field=STRING, problem=STRING)),
)


def document_members() -> list[Column]:
    """Return the invoice columns aliased to their JSON keys, ready for ``to_json``."""

    def rename_item_fields(item: Column) -> Column:
        renamed = F.struct(*(item[f.column].alias(f.member) for f in ITEM_FIELDS))
        return F.when(item.isNotNull(), renamed)

    items = F.transform("line_items", rename_item_fields)
    return [
        (items if f.elements else F.col(f.column)).alias(f.member)
        for f in INVOICE_FIELDS
    ]


def validate_documents(df: DataFrame, payload_col: str) -> DataFrame:
    """Validate the document in a string or binary column. Supports streaming.

    A document is valid if all its fields, and all fields of every item, are present and correctly
    typed. Nothing else is checked: empty arrays, negative amounts, arbitrary date strings and
    inconsistent totals all pass, and extra fields are ignored.

    Adds the typed invoice columns and ``rejection``: ``unreadable`` if the payload is not JSON,
    ``too_large`` if its fields do not fit in a row, ``invalid`` if it fails validation, otherwise
    null. Only rejected rows keep their payload and get ``faults``: an array of (``item_pos``,
    ``field``, ``problem``), where position 0 is the header.
    """
    header = F.struct(*(field.column for field in INVOICE_FIELDS))
    is_valid = _is_complete(header, INVOICE_FIELDS) & F.forall(
        "line_items", lambda item: _is_complete(item, ITEM_FIELDS)
    )
    reason = F.when(F.isnull(PARSED), "unreadable").when(is_too_large(), "too_large")
    rejection = F.when(~is_valid, reason.otherwise("invalid"))

    header_errors = _field_errors(
        get_raw_object(INVOICE_FIELDS), header, INVOICE_FIELDS, F.lit(0)
    )
    item_errors = F.transform(
        get_raw_elements(ITEM_LIST),
        lambda item, index: _field_errors(
            item, F.get("line_items", index), ITEM_FIELDS, index + 1
        ),
    )
    errors = F.concat(header_errors, F.coalesce(F.flatten(item_errors), F.array()))
    is_rejected = F.isnotnull("rejection")
    diagnostics = {
        "faults": F.when(is_rejected, errors),
        payload_col: F.when(is_rejected, F.col(payload_col)),
    }

    typed_df = with_typed_fields(df, payload_col, INVOICE_FIELDS, coerced_value)
    return (
        with_column_evaluated_once(typed_df, "rejection", rejection)
        .withColumns(diagnostics)
        .drop(PARSED)
    )


def filter_valid(validated_df: DataFrame) -> DataFrame:
    """Return the rows without a ``rejection``."""
    return validated_df.filter(F.isnull("rejection"))


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows with a ``rejection``."""
    return validated_df.filter(F.isnotnull("rejection"))


def _is_complete(typed_object: Column, fields: Sequence[Field]) -> Column:
    return reduce(and_, (typed_object[field.column].isNotNull() for field in fields))


def _field_errors(
    raw_object: Column, typed_object: Column, fields: Sequence[Field], position: Column
) -> Column:
    """Return errors for the null fields of ``typed_object``, using ``raw_object`` to find the cause."""

    def build_error(key: str, problem: Column) -> Column:
        return F.struct(
            position.alias("item_pos"),
            F.lit(key).alias("field"),
            problem.alias("problem"),
        )

    def check_field(field: Field) -> Column:
        value = raw_object[field.member]
        problem = (
            F.when(value.isNull(), "missing")
            .when(F.is_variant_null(value), "null")
            .otherwise("bad_value")
        )
        return F.when(
            typed_object[field.column].isNull(), build_error(field.member, problem)
        )

    object_problem = F.when(is_too_large(), "too_large").otherwise("malformed")
    return F.when(
        raw_object.isNull(), F.array(build_error("", object_problem))
    ).otherwise(F.array_compact(F.array(*map(check_field, fields))))
