"""Data quality checks on the message log, and reconciliation against the store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.invoices import item_count
from tallyhouse.functions.json_values import json_type
from tallyhouse.functions.money import coalesce_zero
from tallyhouse.operators.documents import INVOICE_FIELDS, ITEM_FIELDS
from tallyhouse.operators.json_reader import get_json_path, with_parsed_json
from tallyhouse.operators.messages import (
    MESSAGE_FIELDS,
    decode_messages,
    decode_valid_messages,
)
from tallyhouse.operators.skew import lookup_join
from tallyhouse.schemas import BINARY, LOG_ORDER
from tallyhouse.workspace import checkpoint

_LOG_POSITION_COLUMNS = ("log_partition", "log_offset")
_JSON_OBJECT_TYPE = "map<string,variant>"


def parse_message_headers(messages: DataFrame) -> DataFrame:
    """Parse every message into flat, typed columns, flagging invalid messages in ``status``."""
    return decode_messages(messages).select(
        *_LOG_POSITION_COLUMNS,
        "key_text",
        F.coalesce("rejection", F.lit("ok")).alias("status"),
        "invoice_no",
        "customer_id",
        "invoice_date",
        "country",
        "item_count",
        "invoice_total",
        "received_at",
    )


def find_duplicate_messages(
    messages: DataFrame, stored_invoices: DataFrame
) -> DataFrame:
    """Find messages the store would reject as duplicates, with the retained invoice's total."""
    valid_messages = checkpoint(
        decode_valid_messages(messages).select(
            *LOG_ORDER, "invoice_no", F.col("invoice_total").alias("offered_total")
        )
    )
    first_messages = valid_messages.groupBy("invoice_no").agg(
        F.min(F.struct(*LOG_ORDER)).alias("first"),
        F.min_by("offered_total", F.struct(*LOG_ORDER)).alias("first_total"),
        F.count("*").alias("offers"),
    )
    stored_totals = stored_invoices.select(
        "invoice_no", F.struct("invoice_total").alias("stored")
    )
    is_stored = F.isnotnull("stored")
    duplicate_keys = first_messages.join(stored_totals, "invoice_no", "left").filter(
        is_stored | (F.col("offers") > 1)
    )
    duplicates = lookup_join(
        valid_messages,
        duplicate_keys,
        ["invoice_no"],
        rows_per_key="offers",
        spread_by=_LOG_POSITION_COLUMNS,
    ).filter(is_stored | (F.struct(*LOG_ORDER) != F.col("first")))
    retained_total = F.when(is_stored, F.col("stored.invoice_total")).otherwise(
        F.col("first_total")
    )
    return duplicates.select(
        *_LOG_POSITION_COLUMNS,
        "invoice_no",
        F.when(is_stored, "already_stored")
        .otherwise("repeated_in_log")
        .alias("reason"),
        "offered_total",
        retained_total.alias("kept_total"),
        (~retained_total.eqNullSafe(F.col("offered_total"))).alias("total_differs"),
    )


def reconcile_log_with_store(
    messages: DataFrame, stored_invoices: DataFrame
) -> DataFrame:
    """Report whether each invoice is in both the log and the store, and whether the two match.

    Compares customer, country, total and item count, using each invoice's first valid message.
    """
    header = F.struct("customer_id", "country", "invoice_total", "item_count")
    log_headers = (
        decode_valid_messages(messages)
        .groupBy("invoice_no")
        .agg(
            F.min_by(header, F.struct(*LOG_ORDER)).alias("log"),
            F.count("*").alias("messages"),
        )
    )
    store_headers = stored_invoices.select("*", item_count()).select(
        "invoice_no", header.alias("store")
    )
    status = (
        F.when(F.isnull("store"), "log_only")
        .when(F.isnull("log"), "store_only")
        .when(F.col("log") == F.col("store"), "same")
        .otherwise("differs")
    )
    return log_headers.join(store_headers, "invoice_no", "full").select(
        "invoice_no",
        status.alias("status"),
        coalesce_zero("messages").alias("message_count"),
        F.col("log.invoice_total").alias("log_total"),
        F.col("store.invoice_total").alias("store_total"),
    )


def message_field_census(messages: DataFrame) -> DataFrame:
    """Count invoice and item fields by name and JSON type, with first and last seen timestamps.

    A field that is not ``in_schema``, or a known field with multiple types, indicates schema drift.
    """
    items = F.coalesce(
        get_json_path(".Items", f"array<{_JSON_OBJECT_TYPE}>"), F.array()
    )
    objects = F.array_prepend(items, get_json_path("", _JSON_OBJECT_TYPE))
    exploded_objects = with_parsed_json(
        messages, "message_value", MESSAGE_FIELDS
    ).select("logged_at", F.posexplode(objects).alias("index", "object"))
    fields = exploded_objects.select(
        "logged_at",
        F.when(F.col("index") == 0, "invoice").otherwise("item").alias("scope"),
        F.explode("object").alias("field_name", "value"),
    )
    value_type = json_type(F.col("value")).alias("json_type")
    field_stats = fields.groupBy("scope", "field_name", value_type).agg(
        F.count("*").alias("occurrences"),
        F.min("logged_at").alias("first_logged_at"),
        F.max("logged_at").alias("last_logged_at"),
    )
    return field_stats.withColumn("in_schema", _is_schema_field())


def log_partition_health(messages: DataFrame) -> DataFrame:
    """Report the offset range, offset gaps and invalid or misplaced messages per log partition.

    A valid message is misplaced if its key is not its invoice number. A resend may then be routed
    to another partition and consumed before the original.
    """
    expected_key = F.nullif("invoice_no", F.lit("")).cast(BINARY)
    has_key_mismatch = F.isnull("rejection") & ~F.col("message_key").eqNullSafe(
        expected_key
    )
    first_offset = F.min("log_offset")
    last_offset = F.max("log_offset")
    return (
        decode_messages(messages)
        .groupBy("log_partition")
        .agg(
            F.count("*").alias("message_count"),
            first_offset.alias("first_offset"),
            last_offset.alias("last_offset"),
            (last_offset - first_offset + 1 - F.count("*")).alias("missing_offsets"),
            F.count("rejection").alias("unusable_messages"),
            F.count_if(has_key_mismatch).alias("misplaced_messages"),
            F.max("logged_at").alias("last_logged_at"),
        )
    )


def amended_resends(messages: DataFrame) -> DataFrame:
    """Find invoices whose last message differs from their first, and list the changed fields.

    The store keeps only the first message, so these corrections have not been applied.
    """
    compare_cols = {field.column: F.col(field.column) for field in INVOICE_FIELDS[1:]}
    compare_cols["line_items"] = F.unhex(F.sha2(F.to_json("line_items"), 256))
    version = F.struct(
        *LOG_ORDER, *(value.alias(name) for name, value in compare_cols.items())
    )
    first_last_versions = (
        decode_valid_messages(messages)
        .select("invoice_no", version.alias("version"))
        .groupBy("invoice_no")
        .agg(
            F.min("version").alias("first"),
            F.max("version").alias("last"),
            F.count("*").alias("message_count"),
        )
    )
    first, last = F.col("first"), F.col("last")
    changed_fields = (
        F.when(~first[name].eqNullSafe(last[name]), name) for name in compare_cols
    )
    return first_last_versions.select(
        "invoice_no",
        "message_count",
        F.concat_ws(",", *changed_fields).alias("changed_fields"),
        first.invoice_total.alias("first_total"),
        last.invoice_total.alias("last_total"),
        last.logged_at.alias("amended_at"),
    ).filter(F.col("changed_fields") != "")


def _is_schema_field() -> Column:
    is_invoice_field, is_item_field = (
        F.col("field_name").isin([field.member for field in fields])
        for fields in (MESSAGE_FIELDS, ITEM_FIELDS)
    )
    return F.when(F.col("scope") == "invoice", is_invoice_field).otherwise(
        is_item_field
    )
