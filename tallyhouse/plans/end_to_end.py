"""End-to-end pipeline from the sales export to revenue per country, run as a single job."""

from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import create_single_row_df
from tallyhouse.functions.money import coalesce_zero
from tallyhouse.plans.admission import PublishCounts, publish_documents
from tallyhouse.plans.prepare import (
    PrepareCounts,
    get_documents_folder,
    prepare_invoices,
)
from tallyhouse.reports.revenue import profile_countries
from tallyhouse.sources import folders
from tallyhouse.sources.message_log import FolderLog
from tallyhouse.sources.store import InvoiceStore
from tallyhouse.streaming.ingest import LogIngest

# Small enough to broadcast a batch's keys, which avoids shuffling either the batch's invoices or
# the invoice numbers already in the store.
INGEST_BATCH_SIZE = 250_000


class StageCounts(NamedTuple):
    """Input, output and rejected row counts for a pipeline stage."""

    stage: str
    rows_in: int
    rows_out: int
    rows_rejected: int


def run_end_to_end(spark: SparkSession, csv_path: str, folder: str) -> folders.Report:
    """Prepare, admit and ingest one export, and report on the resulting store.

    Each stage writes its output under ``folder`` and is skipped once complete, so repeating the
    call resumes an interrupted run. The report contains the tables ``countries`` and ``stages``.
    """
    prepared_path = f"{folder}/prepared"
    log = FolderLog(spark, f"{folder}/log")
    store = InvoiceStore(spark, f"{folder}/store").ensure()
    stages = [
        _run_prepare_stage(spark, csv_path, prepared_path),
        _run_admission_stage(
            spark, get_documents_folder(prepared_path), log, f"{folder}/admitted"
        ),
        _run_ingest_stage(log, store, f"{folder}/ingest"),
    ]
    prepare_df, admit_df, ingest_df = (
        create_single_row_df(spark, **stage._asdict()) for stage in stages
    )
    report = folders.Report(spark, f"{folder}/report")
    report.publish(
        {
            "countries": profile_countries(store.read()),
            "stages": prepare_df.union(admit_df).union(ingest_df),
        }
    )
    return report


def _run_prepare_stage(spark: SparkSession, csv_path: str, output: str) -> StageCounts:
    if not folders.exists(spark, output):
        prepare_invoices(spark, csv_path, output)
    counts = PrepareCounts(**folders.read_metadata(spark, output))
    excluded_count = counts.lines_dropped + counts.lines_rejected
    return StageCounts(
        "prepare", counts.lines_read, counts.invoices_written, excluded_count
    )


def _run_admission_stage(
    spark: SparkSession, source: str, log: FolderLog, output: str
) -> StageCounts:
    if not folders.exists(spark, output):
        publish_documents(spark, source, log, output)
    return StageCounts("admit", *PublishCounts(**folders.read_metadata(spark, output)))


def _run_ingest_stage(log: FolderLog, store: InvoiceStore, folder: str) -> StageCounts:
    ingest = LogIngest(store, folder)
    ingest.catch_up(log.stream(INGEST_BATCH_SIZE))
    input_count, inserted_count = (
        ingest.audit.read()
        .agg(coalesce_zero(F.sum("row_count")), coalesce_zero(F.sum("inserted")))
        .first()
    )
    return StageCounts(
        "ingest", input_count, inserted_count, input_count - inserted_count
    )
