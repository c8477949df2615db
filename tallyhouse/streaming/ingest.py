"""Streaming jobs that ingest invoices into the store from the message log or a drop folder."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.frames import create_single_row_df
from tallyhouse.functions.dates import parse_date_text
from tallyhouse.operators import documents
from tallyhouse.operators.messages import decode_messages
from tallyhouse.schemas import LONG, STRING, record
from tallyhouse.sources.drop_folder import is_document_file
from tallyhouse.sources.live_tables import BatchTable
from tallyhouse.sources.store import PendingInsert, InvoiceStore
from tallyhouse.streaming.job import StreamJob

MirrorWriter = Callable[[DataFrame], None]

_log = logging.getLogger(__name__)

_INVOICE_FIELDS = [
    field for field in schemas.STORED_INVOICE_SCHEMA if field.name != "ingest_seq"
]
_PREVIEW_COLUMNS = ("invoice_no", "customer_id", "country", "invoice_total")
_AUDIT_SCHEMA = record(row_count=LONG, inserted=LONG, duplicates=LONG, rejected=LONG)


class StoreIngest(StreamJob):
    """Inserts the first row for each invoice number and records duplicate and rejected rows.

    ``quarantine`` holds raw invalid input, ``duplicates`` holds invoices whose number already
    exists, and ``audit`` holds row counts for each non-empty batch. The audit row marks these
    outputs as complete and is written before the store commit. Replays are therefore idempotent,
    even though a replayed batch sees its own invoices as duplicates.

    ``mirror`` copies each batch's new invoices to a secondary sink just before the store commit.
    Delivery is at-least-once: it may receive the same invoices again after a restart.

    Subclasses define ``order`` (the input sort columns) and ``quarantined`` (the quarantine schema).
    """

    order: tuple[str, ...]
    quarantined: StructType

    def __init__(
        self, store: InvoiceStore, folder: str, mirror: MirrorWriter | None = None
    ):
        super().__init__(store.spark, folder)
        self.store = store
        self._mirror = mirror
        incoming_schema = StructType(
            [*(self.quarantined[name] for name in self.order), *_INVOICE_FIELDS]
        )
        self._columns = list(
            dict.fromkeys([*self.quarantined.names, *incoming_schema.names])
        )
        self.quarantine = BatchTable(
            self.spark, f"{folder}/quarantine", self.quarantined
        )
        self.duplicates = BatchTable(
            self.spark, f"{folder}/duplicates", incoming_schema
        )
        self.audit = BatchTable(self.spark, f"{folder}/audit", _AUDIT_SCHEMA)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        valid_invoices = documents.filter_valid(batch).select(
            *self.duplicates.schema.names
        )
        if _log.isEnabledFor(logging.DEBUG):
            preview = (
                valid_invoices.orderBy(*self.order).select(*_PREVIEW_COLUMNS).take(5)
            )
            _log.debug("Batch %d begins with %s", batch_id, preview)
        plan = self.store.plan_insert(valid_invoices, self.order)
        if not self.audit.has(batch_id):
            self._account_for(batch, plan, batch_id)
        if self._mirror and plan.inserted:
            self._mirror(plan.invoices)
        self.store.insert(plan)

    def _account_for(
        self, batch: DataFrame, plan: PendingInsert, batch_id: int
    ) -> None:
        row_count, rejected_count = batch.agg(
            F.count("*"), F.count("rejection")
        ).first()
        duplicate_count = row_count - rejected_count - plan.inserted
        if rejected_count:
            self.quarantine.append(documents.rejected(batch), batch_id)
        if duplicate_count:
            self.duplicates.append(plan.duplicates, batch_id)
        audit_row = create_single_row_df(
            self.spark,
            row_count=row_count,
            inserted=plan.inserted,
            duplicates=duplicate_count,
            rejected=rejected_count,
        )
        self.audit.append(audit_row, batch_id)


class LogIngest(StoreIngest):
    """Ingests log messages, keeping the first message per invoice number in log order."""

    order = schemas.LOG_ORDER
    quarantined = StructType([*schemas.MESSAGE_SCHEMA, *record(rejection=STRING)])

    def transform(self, messages: DataFrame) -> DataFrame:
        rejected_value = F.when(F.isnotnull("rejection"), F.col("message_value"))
        decoded = decode_messages(messages).withColumn("message_value", rejected_value)
        return decoded.select(*self._columns)


class FolderIngest(StoreIngest):
    """Ingests invoice files, using each file's modification time as the arrival timestamp.

    ``origins`` records the source file of each stored invoice.
    """

    order = schemas.FILE_ORDER
    quarantined = StructType(
        [*schemas.INVOICE_FILE_SCHEMA, *documents.VALIDATION_ERRORS]
    )

    def __init__(
        self, store: InvoiceStore, folder: str, mirror: MirrorWriter | None = None
    ):
        super().__init__(store, folder, mirror)
        origins_schema = record(invoice_no=STRING, file_name=STRING)
        self.origins = BatchTable(self.spark, f"{folder}/origins", origins_schema)

    def transform(self, files: DataFrame) -> DataFrame:
        validated = documents.validate_documents(
            files.filter(is_document_file()), "content"
        )
        date_cols = {
            "invoice_date": parse_date_text(F.col("invoice_date")),
            "received_at": F.col("modified_at"),
        }
        return validated.withColumns(date_cols).select(*self._columns)

    def _account_for(
        self, batch: DataFrame, plan: PendingInsert, batch_id: int
    ) -> None:
        self.origins.append(plan.invoices, batch_id)
        super()._account_for(batch, plan, batch_id)
