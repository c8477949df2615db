"""Load invoice files: validate each, publish the valid ones and record every outcome."""

import logging
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.frames import (
    conform_to_schema,
    empty,
    observe_metrics,
    create_single_row_df,
)
from tallyhouse.functions.dates import utc_now, utc_now_iso
from tallyhouse.operators import documents
from tallyhouse.operators.messages import encode_messages
from tallyhouse.operators.ordering import number_rows
from tallyhouse.operators.skew import repartition_by_row_number
from tallyhouse.reports import loads
from tallyhouse.schemas import (
    BINARY,
    INT,
    LOAD_ATTEMPT_SCHEMA,
    LOAD_RUN_SCHEMA,
    LONG,
    TIMESTAMP_NTZ,
    STRING,
    record,
)
from tallyhouse.sources import folders
from tallyhouse.sources.drop_folder import DocumentFiles, DropFolder, FileTable
from tallyhouse.sources.message_log import MessageLog

SEND_BATCH_SIZE = 100_000

_log = logging.getLogger(__name__)

# Exceptions raised when a message log fails or is unreachable.
_SEND_EXCEPTIONS = (OSError, RuntimeError, Py4JJavaError, PySparkException)

_ATTEMPT_SCHEMA = StructType(
    [*LOAD_ATTEMPT_SCHEMA, *record(customer_id=LONG, item_count=INT)]
)
_VALIDATED_FILE_SCHEMA = StructType(
    [
        *record(run_id=LONG, attempt_no=LONG, file_name=STRING, content=BINARY),
        *documents.VALIDATION_ERRORS,
        *record(
            **{field.column: field.data_type for field in documents.INVOICE_FIELDS}
        ),
    ]
)


class LoadCounts(NamedTuple):
    """File counts for a load run, which may still be in progress."""

    run_id: int
    files_found: int
    successes: int = 0
    errors: int = 0

    @property
    def attempts(self) -> int:
        """The number of files attempted so far."""
        return self.successes + self.errors


class LoadHistory:
    """The run history of a file loader.

    ``runs/v...`` stores each run's files and validation results before any file is sent. Each
    batch then adds a ``v.../attempts`` folder, which a monitor can read as a stream.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.sends = folders.Versions(spark, path)
        self.begun = folders.Versions(spark, f"{self.sends.path}/runs")

    def runs(self) -> DataFrame:
        """Return one row per run."""
        return self._table(self.begun, "run", LOAD_RUN_SCHEMA)

    def attempts(self) -> DataFrame:
        """Return one row per attempted file, with its outcome and, if valid, its invoice header."""
        return self._table(self.sends, "attempts", _ATTEMPT_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the invalid files with their content and validation errors."""
        rejected = documents.rejected(
            self._table(self.begun, "files", _VALIDATED_FILE_SCHEMA)
        )
        return rejected.select(
            "run_id", "file_name", "content", *documents.VALIDATION_ERRORS.names
        )

    def progress(self) -> tuple[LoadCounts, int]:
        """Return the latest run's counts and its total number of planned attempts."""
        run_id = self.begun.latest()
        run_metadata = self.begun.note(run_id) or {"files_found": 0, "files_to_try": 0}
        last_batch = self.sends.note()
        counts = LoadCounts(run_id, run_metadata["files_found"])
        return (
            LoadCounts(**last_batch) if last_batch.get("run_id") == run_id else counts
        ), run_metadata["files_to_try"]

    def _table(
        self, versions: folders.Versions, name: str, schema: StructType
    ) -> DataFrame:
        if not self.begun.latest():
            raise FileNotFoundError(f"There are no load runs at {self.sends.path}")
        if not versions.latest():
            return empty(self.spark, schema)
        return self.spark.read.schema(schema).parquet(f"{versions.path}/v*/{name}")


class FileLoader:
    """Publishes invoice files to a log in batches of ``send_size`` and records their ``history``.

    Each run sends all its valid files, even if an earlier run sent them; the store deduplicates by
    invoice number. Neither an invalid file nor a log failure aborts a run: the valid files of a
    failed batch are recorded as ``send_error``. The next call resumes an interrupted run instead
    of starting a new one for the same ``origin``, without writing duplicates to a folder log.
    """

    def __init__(
        self,
        spark: SparkSession,
        log: MessageLog,
        history: str,
        send_size: int = SEND_BATCH_SIZE,
    ):
        if send_size < 1:
            raise ValueError("The send size must be positive")
        self.spark = spark
        self.history = LoadHistory(spark, history)
        self._log = log
        self._send_size = send_size

    def load_folder(
        self, folder: str, limit: int | None = None, retry: bool = False
    ) -> LoadCounts:
        """Load the ``.json`` files in a folder; see :meth:`begin`."""
        origin = folders.qualify_path(self.spark, folder)
        return self._run(DropFolder(self.spark, folder), origin, limit, retry)

    def load(self, files: DataFrame, limit: int | None = None) -> LoadCounts:
        """Load files from a DataFrame of ``file_name`` and ``content``; see :meth:`begin`."""
        return self._run(FileTable(files), "", limit, retry=False)

    def begin(
        self,
        files: DocumentFiles,
        limit: int | None = None,
        retry: bool = False,
        origin: str = "",
    ) -> int:
        """Start a run: number, read and validate its files, and return the planned attempt count.

        The run selects the first ``limit`` files by name; ``None`` or 0 means all. With ``retry``,
        only files that the previous run attempted but did not send are considered. Files can be
        modified or deleted during a run, so each is read only once.
        """
        if limit is not None and limit < 0:
            raise ValueError("The file limit cannot be negative")
        run_id = self.history.begun.latest() + 1
        started_at = utc_now()
        listing = files.listing()
        if retry:
            is_unsent = (F.col("run_id") == run_id - 1) & (F.col("outcome") != "sent")
            listing = listing.join(
                self.history.attempts().filter(is_unsent), "file_name", "left_semi"
            )
        numbered, files_found = number_rows(listing, ["file_name"], "attempt_no")
        num_files = min(limit or files_found, files_found)
        selected = repartition_by_row_number(
            numbered.filter(F.col("attempt_no") <= num_files), "attempt_no", num_files
        )
        validated = documents.validate_documents(files.read(selected), "content")
        run_fields = {
            "started_at": started_at,
            "files_found": files_found,
            "file_limit": limit or 0,
        }
        with self.history.begun.publish(run_id) as folder:
            create_single_row_df(self.spark, run_id=run_id, **run_fields).write.parquet(
                f"{folder}/run"
            )
            validated = conform_to_schema(
                validated.withColumn("run_id", F.lit(run_id)), _VALIDATED_FILE_SCHEMA
            )
            validated.write.parquet(f"{folder}/files")
            metadata = {
                "files_found": files_found,
                "files_to_try": num_files,
                "origin": origin,
            }
            folders.write_metadata(self.spark, folder, metadata)
        return num_files

    def send(self, until: int | None = None) -> LoadCounts:
        """Continue the latest run until it completes or its attempt count reaches ``until``."""
        counts, num_files = self.history.progress()
        until = num_files if until is None else min(until, num_files)
        while counts.attempts < until:
            counts = self._send_once(
                counts, min(counts.attempts + self._send_size, until)
            )
            _log.info("Tried %d of %d files: %s", counts.attempts, num_files, counts)
        return counts

    def _run(
        self, files: DocumentFiles, origin: str, limit: int | None, retry: bool
    ) -> LoadCounts:
        counts, num_files = self.history.progress()
        if counts.attempts < num_files:
            counts = self.send()
            if self.history.begun.note()["origin"] == origin:
                return counts
        self.begin(files, limit, retry, origin)
        return self.send()

    def _send_once(self, counts: LoadCounts, last_attempt_no: int) -> LoadCounts:
        batches = self.history.sends
        batch_id = batches.latest() + 1
        files_path = f"{self.history.begun.folder(counts.run_id)}/files"
        batch_df = (
            self.spark.read.schema(_VALIDATED_FILE_SCHEMA)
            .parquet(files_path)
            .filter(F.col("attempt_no").between(counts.attempts + 1, last_attempt_no))
            .withColumn("received_at", self._time_of_send(batch_id))
        )
        messages = encode_messages(documents.filter_valid(batch_df), "attempt_no")
        try:
            self._log.publish(
                messages, folders.qualify_path(self.spark, batches.path), batch_id
            )
            outcome = "sent"
        except _SEND_EXCEPTIONS as error:
            _log.warning(
                "Attempts %d to %d failed: %s",
                counts.attempts + 1,
                last_attempt_no,
                error,
            )
            outcome = "send_error"

        is_sent = F.col("outcome") == "sent"
        attempts, metrics = observe_metrics(
            _build_attempt_records(batch_df, outcome), sent=F.count_if(is_sent)
        )
        with batches.publish(batch_id) as folder:
            attempts.write.parquet(f"{folder}/attempts")
            successes = counts.successes + metrics.get["sent"]
            counts = counts._replace(
                successes=successes, errors=last_attempt_no - successes
            )
            folders.write_metadata(self.spark, folder, counts._asdict())
        return counts

    def _time_of_send(self, batch_id: int) -> Column:
        """Return the batch timestamp, persisted so a resumed batch matches any messages already sent."""
        timestamps = folders.Versions(self.spark, f"{self.history.sends.path}/times")
        if timestamps.latest() < batch_id:
            with timestamps.publish(batch_id) as folder:
                folders.write_metadata(self.spark, folder, {"at": utc_now_iso()})
        return F.lit(timestamps.note(batch_id)["at"]).cast(TIMESTAMP_NTZ)


def publish_load_report(history: LoadHistory, report: folders.Report) -> None:
    """Write each run's ``summary``, and its ``progress`` at every tenth attempt."""
    tables = history.runs(), history.attempts()
    report.publish(
        {
            "summary": loads.summarize_load_runs(*tables),
            "progress": loads.load_progress(*tables),
        }
    )


def _build_attempt_records(batch_df: DataFrame, outcome_if_valid: str) -> DataFrame:
    header = {
        "invoice_no": F.col("invoice_no"),
        "invoice_total": F.col("invoice_total"),
        "customer_id": F.col("customer_id"),
        "item_count": F.array_size("line_items.quantity"),
    }
    return batch_df.select(
        "run_id",
        "attempt_no",
        F.col("received_at").alias("attempted_at"),
        "file_name",
        F.coalesce("rejection", F.lit(outcome_if_valid)).alias("outcome"),
        *(
            F.when(F.isnull("rejection"), value).alias(name)
            for name, value in header.items()
        ),
    )
