"""Invoice admission: validate requests, build receipts and publish the valid invoices."""

from contextlib import nullcontext
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_now
from tallyhouse.operators import documents
from tallyhouse.operators.messages import encode_messages
from tallyhouse.schemas import (
    AMOUNT,
    INT,
    LONG,
    TIMESTAMP_NTZ,
    REQUEST_SCHEMA,
    STRING,
    record,
)
from tallyhouse.settings import limit_partition_size
from tallyhouse.sources import folders
from tallyhouse.sources.message_log import MessageLog
from tallyhouse.workspace import cached

# Senders expect this exact wording in the receipt for an accepted invoice.
_ACCEPTED_MESSAGE_TEMPLATE = "Invoice %s sent to Kafka successfully"

RECEIPT_SCHEMA = record(
    request_id=LONG,
    status=STRING,
    message=STRING,
    invoice_no=STRING,
    customer_id=LONG,
    total=AMOUNT,
    items_count=INT,
    topic=STRING,
    received_at=TIMESTAMP_NTZ,
)


class PublishCounts(NamedTuple):
    """Counts of documents read, published and rejected for an input folder."""

    documents_read: int
    published: int
    rejected: int


class ValidationResult(NamedTuple):
    """The output tables of validation: valid invoices and quarantined requests."""

    invoices: DataFrame
    quarantine: DataFrame


def with_validation_results(requests: DataFrame) -> DataFrame:
    """Validate each payload and add its arrival time as ``received_at``. Supports streaming input."""
    validated = documents.validate_documents(requests, "payload")
    return validated.withColumn("received_at", F.col("arrived_at"))


def get_rejected_requests(validated: DataFrame) -> DataFrame:
    """Return the rejected requests as received, with the rejection reason and all validation errors."""
    return documents.rejected(validated).select(
        *REQUEST_SCHEMA.names, "rejection", "faults"
    )


def receipts(validated: DataFrame, topic: str) -> DataFrame:
    """Build a receipt for each validated request. Rejected requests get only an ID and a status."""
    is_accepted = F.isnull("rejection")
    details = {
        "message": F.format_string(_ACCEPTED_MESSAGE_TEMPLATE, "invoice_no"),
        "invoice_no": F.col("invoice_no"),
        "customer_id": F.col("customer_id"),
        "total": F.col("invoice_total"),
        "items_count": F.array_size("line_items"),
        "topic": F.lit(topic),
        "received_at": F.col("received_at"),
    }
    return validated.select(
        "request_id",
        F.when(is_accepted, "success").otherwise("rejected").alias("status"),
        *(F.when(is_accepted, value).alias(name) for name, value in details.items()),
    )


def validate_requests(requests: DataFrame, folder: str) -> ValidationResult:
    """Write the valid invoices to a typed table and quarantine the rest, without publishing."""
    invoice_columns = [field.column for field in documents.INVOICE_FIELDS]
    with cached(with_validation_results(requests)) as validated:
        valid = documents.filter_valid(validated).select(
            "request_id", *invoice_columns, "received_at"
        )
        valid.write.parquet(f"{folder}/invoices")
        get_rejected_requests(validated).write.parquet(f"{folder}/quarantine")
    reader = requests.sparkSession.read
    return ValidationResult(
        reader.parquet(f"{folder}/invoices"), reader.parquet(f"{folder}/quarantine")
    )


def publish_requests(requests: DataFrame, log: MessageLog, sender: str) -> None:
    """Publish the valid requests in one batch. Idempotent per ``sender`` with a folder log."""
    with cached(
        with_validation_results(requests).drop("payload", "faults")
    ) as validated:
        log.publish(
            encode_messages(documents.filter_valid(validated), "request_id"), sender
        )


def publish_documents(
    spark: SparkSession, source: str, log: MessageLog, output: str
) -> PublishCounts:
    """Validate a folder of JSON Lines documents and publish the valid ones with the current time.

    Rejected documents go to ``quarantine`` in the new ``output`` folder. If the job is interrupted
    before that folder is committed, it can be rerun without writing duplicates to a folder log.
    """
    payloads = spark.read.text(source).select(
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("payload"),
    )
    is_compressed = any(
        name.endswith(folders.COMPRESSED) for name in payloads.inputFiles()
    )
    with (
        limit_partition_size(spark) if is_compressed else nullcontext(),
        folders.staged(spark, output) as staging,
        cached(documents.validate_documents(payloads, "payload")) as validated,
    ):
        total_count, rejected_count = validated.agg(
            F.count("*"), F.count("rejection")
        ).first()
        quarantine = documents.rejected(validated).select(
            "payload", *documents.VALIDATION_ERRORS.names
        )
        quarantine.write.parquet(f"{staging}/quarantine")
        timestamped = documents.filter_valid(validated).withColumn(
            "received_at", utc_now()
        )
        sender = folders.qualify_path(spark, output)
        log.publish(encode_messages(timestamped, "position"), sender, in_order=True)
        counts = PublishCounts(
            total_count, total_count - rejected_count, rejected_count
        )
        folders.write_metadata(spark, staging, counts._asdict())
    return counts
