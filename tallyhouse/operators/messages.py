"""Encode invoices as keyed log messages and decode them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_iso_timestamp, parse_date_text
from tallyhouse.functions.json_values import exact_value
from tallyhouse.functions.money import coalesce_zero
from tallyhouse.operators.documents import INVOICE_FIELDS, document_members
from tallyhouse.operators.json_reader import (
    PARSED,
    Field,
    is_too_large,
    get_json_path,
    with_typed_fields,
)
from tallyhouse.schemas import BINARY, STRING

MESSAGE_FIELDS = (*INVOICE_FIELDS, Field("received_at", "received_at", STRING))


def encode_messages(invoices: DataFrame, arrival_no_col: str) -> DataFrame:
    """Encode each valid invoice as a message that includes its ``received_at`` timestamp.

    The key is the invoice number, or null if that is empty. ``arrival_no_col`` names a unique
    bigint column that breaks ties between invoices received at the same time. It is kept with
    the message so that the message can be traced to its request or load attempt.
    """
    received_at = format_iso_timestamp(F.col("received_at")).alias("received_at")
    value = F.to_json(F.struct(*document_members(), received_at))
    return invoices.select(
        F.col("received_at").alias("logged_at"),
        F.col(arrival_no_col).alias("arrival_no"),
        F.nullif("invoice_no", F.lit("")).cast(BINARY).alias("message_key"),
        value.cast(BINARY).alias("message_value"),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the typed invoice columns to log messages. Supports streaming.

    Nothing is coerced: a field that is missing, out of range or of the wrong JSON type becomes
    null without affecting the others. ``rejection`` is ``malformed`` if the value is not a JSON
    object, ``too_large`` if its fields do not fit in a row, ``no_number`` if its invoice number is
    not a string, and otherwise null. Items are only converted when the caller selects
    ``line_items``; ``item_count`` does not depend on that conversion.
    """
    typed_df = with_typed_fields(messages, "message_value", MESSAGE_FIELDS, exact_value)
    rejection_reason = (
        F.when(is_too_large(), "too_large")
        .when(get_json_path("", "struct<>").isNull(), "malformed")
        .otherwise("no_number")
    )
    derived_columns = {
        "invoice_date": parse_date_text(F.col("invoice_date")),
        "received_at": parse_date_text(F.col("received_at")),
        "item_count": coalesce_zero(
            F.array_size(get_json_path(".Items", "array<struct<>>"))
        ),
        "key_text": F.try_validate_utf8(F.col("message_key").cast(STRING)),
        "rejection": F.when(F.isnull("invoice_no"), rejection_reason),
    }
    return typed_df.withColumns(derived_columns).drop(PARSED)


def decode_valid_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and keep those with an invoice number, even an empty one."""
    return decode_messages(messages).filter(F.isnotnull("invoice_no"))
