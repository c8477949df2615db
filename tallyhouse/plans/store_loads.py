"""Batch writes to the store, outside the streaming pipeline.

Each job writes the records it did not load to a new version of its ``report``. Jobs are idempotent:
rerunning with the same input leaves the store's content unchanged.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import conform_to_schema
from tallyhouse.functions.dates import parse_date_text
from tallyhouse.functions.invoices import invoice_month
from tallyhouse.operators.lines import (
    invoice_headers,
    filter_valid_lines,
    nest_invoices,
)
from tallyhouse.operators.ordering import number_rows
from tallyhouse.operators.skew import broadcast_if_small
from tallyhouse.operators.uniqueness import (
    deduplicate_keep_last,
    semi_join_on_invoice_no,
)
from tallyhouse.plans.prepare import write_clean_lines
from tallyhouse.schemas import AMOUNT, DIRECT_ENTRY_SCHEMA, INT, STORED_INVOICE_SCHEMA
from tallyhouse.settings import limit_partition_size
from tallyhouse.sources.folders import Report, get_size_in_bytes
from tallyhouse.sources.store import InvoiceStore, month_of_folder
from tallyhouse.workspace import checkpoint, generate_work_path, checkpoint_to_parquet


class InsertCounts(NamedTuple):
    """Counts of input invoices by insert outcome."""

    inserted: int
    duplicates: int
    rejected: int


class UpsertCounts(NamedTuple):
    """Counts of replaced invoices, inserted invoices and rejected entries in an upsert."""

    replaced: int
    inserted: int
    rejected: int


def bulk_load(entries: DataFrame, store: InvoiceStore, report: Report) -> InsertCounts:
    """Insert typed invoices, keeping the lowest ``entry_id`` for each new invoice number.

    Existing invoices are left unchanged. Writes ``duplicates`` and ``quarantine`` (entries with a
    null invoice number) to ``report``.
    """
    valid_entries, invalid_entries = _split_entries(entries)
    plan = store.plan_insert(valid_entries, ["entry_id"])
    report.publish({"quarantine": invalid_entries, "duplicates": plan.duplicates})
    store.insert(plan)
    return InsertCounts(
        plan.inserted,
        report.read("duplicates").count(),
        report.read("quarantine").count(),
    )


def backfill(lines: DataFrame, store: InvoiceStore, report: Report) -> InsertCounts:
    """Nest raw sales lines into invoices and insert those not already in the store.

    An invoice is rejected if any of its totals overflows the store's amount type. Writes two tables
    to ``report``: ``quarantine``, the lines with invalid numeric values, and ``invoices``, every
    invoice header with its status: ``inserted``, ``duplicate`` or ``rejected``.
    """
    folder = generate_work_path(store.spark, "lines")
    classified = write_clean_lines(lines, folder)
    valid_lines = filter_valid_lines(classified)
    rejected_lines = classified.filter(F.col("status") == "rejected")
    with limit_partition_size(store.spark, get_size_in_bytes(store.spark, folder)):
        # Plan the insert from the headers alone so the items are shuffled only once, for nesting.
        headers = checkpoint_to_parquet(_validate_headers(valid_lines))
        plan = store.plan_insert(headers.filter("fits"), ["line_seq"])
        report.publish(
            {
                "quarantine": rejected_lines.select("line_seq", "bad_column", "raw.*"),
                "invoices": _with_status(headers, store.read(plan.state)),
            }
        )
        items = nest_invoices(valid_lines).select("invoice_no", "line_items")
        store.insert(
            plan._replace(
                invoices=items.hint("merge").join(plan.invoices, "invoice_no")
            )
        )
    status_counts = dict(report.read("invoices").groupBy("status").count().collect())
    return InsertCounts(
        plan.inserted,
        status_counts.get("duplicate", 0),
        status_counts.get("rejected", 0),
    )


def upsert(entries: DataFrame, store: InvoiceStore, report: Report) -> UpsertCounts:
    """Upsert corrections, keeping the highest ``entry_id`` for each invoice number.

    A replaced invoice keeps its ``ingest_seq`` and ``received_at``. Only files that contain a
    corrected invoice are rewritten. Writes two tables to ``report``: ``quarantine``, the entries
    with a null invoice number, and ``actions``, which marks each invoice as replaced or inserted.
    """
    valid_entries, invalid_entries = _split_entries(entries)
    state = store.state()
    latest = checkpoint(deduplicate_keep_last(valid_entries, ["entry_id"]))
    existing = semi_join_on_invoice_no(
        store.read_parts(state, state.folders), latest
    ).select(
        "invoice_no",
        "ingest_seq",
        "received_at",
        "file",
        invoice_month().alias("old_month"),
    )
    upserts = checkpoint(latest.join(existing, "invoice_no", "left"))
    is_new = F.isnull("file")
    updates = upserts.filter(~is_new)
    affected_months = F.array_union(
        F.collect_set("old_month"), F.collect_set(invoice_month())
    )
    update_count, files, months = updates.agg(
        F.count("*"), F.collect_set("file"), affected_months
    ).first()
    inserts, insert_count = number_rows(
        upserts.filter(is_new), ["entry_id"], "ingest_seq", start=state.last_seq + 1
    )

    action = F.when(is_new, "inserted").otherwise("replaced").alias("action")
    report.publish(
        {"quarantine": invalid_entries, "actions": upserts.select("invoice_no", action)}
    )
    if update_count or insert_count:
        updated_keys = broadcast_if_small(updates.select("invoice_no"))
        retained_rows = store.read_parts(state, files).join(
            updated_keys, "invoice_no", "left_anti"
        )
        unchanged, updated, inserted = (
            conform_to_schema(df, STORED_INVOICE_SCHEMA)
            for df in (retained_rows, updates, inserts)
        )
        store.write(
            state,
            unchanged.union(updated).union(inserted),
            replacing=files,
            inserted=insert_count,
            corrected=update_count,
            corrected_months=months,
            by_month=any(map(month_of_folder, files)),
        )
    return UpsertCounts(update_count, insert_count, report.read("quarantine").count())


def _validate_headers(valid_lines: DataFrame) -> DataFrame:
    """Return typed invoice headers, with ``fits`` true if all totals can be cast to ``AMOUNT``."""

    def fits_amount_type(column_name: str) -> Column:
        return F.col(column_name).try_cast(AMOUNT).isNotNull()

    headers = invoice_headers(
        valid_lines,
        item_count=F.count("*").cast(INT),
        fits=F.bool_and(fits_amount_type("line_total")),
    )
    return headers.withColumns(
        {
            "invoice_date": parse_date_text(F.col("invoice_date")),
            "fits": F.col("fits") & fits_amount_type("invoice_total"),
        }
    )


def _with_status(headers: DataFrame, stored_invoices: DataFrame) -> DataFrame:
    duplicates = semi_join_on_invoice_no(stored_invoices, headers).select(
        "invoice_no", F.lit("duplicate").alias("status")
    )
    status = F.coalesce(
        "status", F.when(F.col("fits"), "inserted").otherwise("rejected")
    )
    return headers.join(duplicates, "invoice_no", "left").select(
        "invoice_no",
        status.alias("status"),
        "customer_id",
        "invoice_date",
        "country",
        "item_count",
        "invoice_total",
    )


def _split_entries(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split entries into those with a non-null invoice number (even if empty) and the rest."""
    typed = conform_to_schema(entries, DIRECT_ENTRY_SCHEMA)
    return typed.filter(F.isnotnull("invoice_no")), typed.filter(F.isnull("invoice_no"))
