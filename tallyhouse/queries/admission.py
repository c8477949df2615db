"""Queries that validate and publish invoice files and requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_iso_timestamp
from tallyhouse.operators.messages import encode_messages
from tallyhouse.plans.admission import publish_requests, validate_requests
from tallyhouse.plans.load_files import FileLoader, publish_load_report
from tallyhouse.plans.repair import repair_requests
from tallyhouse.queries import sql_parts as sql
from tallyhouse.reports import loads, request_checks
from tallyhouse.schemas import INT, LONG, STRING
from tallyhouse.sources.drop_folder import UnpackedFiles
from tallyhouse.sources.folders import Report
from tallyhouse.sources.message_log import FolderLog
from tallyhouse.sources.tables import INVOICE_FILES, INVOICE_REQUESTS, STORED_INVOICES
from tallyhouse.streaming.admission import RequestAdmission
from tallyhouse.streaming.replay import replay_tables
from tallyhouse.workspace import generate_work_path


def load_invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and publish a drop folder's files to the log, and return each file's outcome."""
    loader = _create_loader(spark)
    loader.begin(_create_drop_folder(spark, data_dir))
    loader.send()
    return loader.history.attempts().select(
        "file_name",
        "outcome",
        "invoice_no",
        "customer_id",
        "invoice_total",
        "item_count",
    )


LOAD_INVOICE_FILES_SQL = f"""
WITH {sql.VALIDATED_FILES}
SELECT id AS file_name, outcome, invoice_no, customer_id, invoice_total, item_count FROM documents
"""


def limit_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a trial load of the first 100 invoice files and return their outcomes."""
    loader = _create_loader(spark)
    counts = loader.load(INVOICE_FILES.read(spark, data_dir), limit=100)
    return loader.history.attempts().select(
        F.col("attempt_no").cast(INT),
        "file_name",
        "outcome",
        F.lit(counts.files_found).cast(LONG).alias("files_found"),
    )


LIMIT_LOAD_SQL = f"""
WITH {sql.VALIDATED_FILES}
SELECT (row_number() OVER (ORDER BY id))::INT AS attempt_no, id AS file_name, outcome,
    count(*) OVER () AS files_found
FROM documents QUALIFY attempt_no <= 100
"""


def retry_failed_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a log outage for the middle third of a load, retry, and return all attempts."""
    folder = _create_drop_folder(spark, data_dir)
    loader = _create_loader(spark)
    failing_loader = FileLoader(spark, _UnreachableLog(), loader.history.sends.path)
    file_count = loader.begin(folder)
    loader.send(until=file_count // 3)
    failing_loader.send(until=2 * file_count // 3)
    loader.send()
    loader.begin(folder, retry=True)
    loader.send()
    publish_load_report(
        loader.history, Report(spark, generate_work_path(spark, "report"))
    )
    return loads.with_running_outcomes(loader.history.attempts()).select(
        F.col("run_id").cast(INT).alias("run_no"),
        *("attempt_no", "file_name", "outcome", "invoice_no", "invoice_total"),
        *("successes", "errors"),
    )


RETRY_FAILED_SENDS_SQL = f"""
WITH {sql.VALIDATED_FILES},
numbered AS (
    SELECT *, row_number() OVER (ORDER BY id) AS attempt_no, count(*) OVER () AS n FROM documents),
first_run AS (
    SELECT *, outcome = 'sent' AND 3 * attempt_no > n AND 3 * attempt_no <= 2 * n AS failed
    FROM numbered),
attempts AS (
    SELECT 1 AS run_no, attempt_no, id AS file_name, if(failed, 'send_error', outcome) AS outcome,
        invoice_no, invoice_total
    FROM first_run
    UNION ALL
    SELECT 2, row_number() OVER (ORDER BY id), id, outcome, invoice_no, invoice_total
    FROM first_run WHERE failed OR outcome <> 'sent')
SELECT *, count(*) FILTER (outcome = 'sent') OVER run AS successes,
    count(*) FILTER (outcome <> 'sent') OVER run AS errors
FROM attempts WINDOW run AS (PARTITION BY run_no ORDER BY attempt_no)
"""


def repair_rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess quarantined requests and return the repair status of each."""
    folder = generate_work_path(spark, "repair")
    validated = validate_requests(INVOICE_REQUESTS.read_spread(spark, data_dir), folder)
    log = FolderLog(spark, f"{folder}/log")
    report = Report(spark, f"{folder}/outcome")
    log.publish(encode_messages(validated.invoices, "request_id"))
    repair_requests(
        validated.quarantine, STORED_INVOICES.read(spark, data_dir), log, report
    )
    repaired = report.read("requests").withColumn(
        "item_count", F.array_size("line_items")
    )
    column_names = (
        "invoice_no",
        "customer_id",
        "country",
        "item_count",
        "invoice_total",
    )
    values_if_valid = (
        F.when(F.isnull("rejection"), F.col(name)).alias(name) for name in column_names
    )
    return repaired.select("request_id", "status", *values_if_valid)


def validate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all validation errors for rejected requests, by item and field."""
    requests = INVOICE_REQUESTS.read_spread(spark, data_dir)
    validated = validate_requests(requests, generate_work_path(spark, "validated"))
    return validated.quarantine.select("request_id", F.inline("faults"))


VALIDATE_INVOICES_SQL = f"""
WITH {sql.VALIDATED_REQUESTS}
SELECT id AS request_id, item_pos, field, problem FROM faults
"""


def rejection_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected requests by month and type of validation error."""
    return request_checks.rejection_trend(INVOICE_REQUESTS.read_spread(spark, data_dir))


REJECTION_TREND_SQL = f"""
WITH {sql.VALIDATED_REQUESTS},
arrivals AS (
    SELECT request_id AS id, strftime(arrived_at, '%Y-%m') AS arrival_month,
        count(*) OVER (PARTITION BY arrival_month) AS month_total
    FROM invoice_requests)
SELECT arrival_month, field, problem, count(DISTINCT id) AS requests,
    requests / month_total AS share_of_requests
FROM faults JOIN arrivals USING (id) GROUP BY arrival_month, field, problem, month_total
"""


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid requests to the log and return the keyed, timestamped JSON messages."""
    log = FolderLog(spark, generate_work_path(spark, "log"))
    publish_requests(
        INVOICE_REQUESTS.read_spread(spark, data_dir), log, sender="requests"
    )
    return log.read().select(
        F.col("arrival_no").alias("request_id"),
        "topic",
        F.col("message_key").cast(STRING),
        format_iso_timestamp(F.col("logged_at")).alias("received_at"),
        F.col("message_value").cast(STRING),
    )


def admit_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all requests through the admission stream and return their receipts."""
    folder = generate_work_path(spark, "admission")
    admission = RequestAdmission(spark, FolderLog(spark, f"{folder}/log"), folder)
    replay_tables(admission, data_dir, INVOICE_REQUESTS)
    return admission.receipts.read().drop("batch_id")


ADMIT_INVOICES_SQL = f"""
WITH {sql.VALIDATED_REQUESTS}
SELECT id AS request_id, if(outcome = 'sent', 'success', 'rejected') AS status,
    'Invoice ' || invoice_no || ' sent to Kafka successfully' AS message,
    invoice_no, customer_id, invoice_total AS total, item_count AS items_count,
    if(outcome = 'sent', 'invoices-input', NULL) AS topic,
    if(outcome = 'sent', arrived_at, NULL) AS received_at
FROM documents
"""


class _UnreachableLog:
    """Message log stub that simulates an outage by failing every publish."""

    def publish(
        self,
        messages: DataFrame,
        sender: str | None = None,
        batch_id: int = 0,
        in_order: bool = False,
    ) -> None:
        raise ConnectionError("The log is down")


def _create_drop_folder(spark: SparkSession, data_dir: str) -> UnpackedFiles:
    return UnpackedFiles(
        INVOICE_FILES.read_spread(spark, data_dir), generate_work_path(spark, "drop")
    )


def _create_loader(spark: SparkSession) -> FileLoader:
    folder = generate_work_path(spark, "loader")
    return FileLoader(spark, FolderLog(spark, f"{folder}/log"), f"{folder}/history")
