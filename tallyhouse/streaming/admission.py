"""Validate and publish a stream of invoice requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.money import sum_amounts
from tallyhouse.operators import documents
from tallyhouse.operators.messages import encode_messages
from tallyhouse.plans import admission
from tallyhouse.schemas import LONG, REQUEST_SCHEMA, WIDE_AMOUNT, record
from tallyhouse.sources.live_tables import BatchTable, LiveTable
from tallyhouse.sources.message_log import MessageLog
from tallyhouse.streaming.job import StreamJob


class RequestAdmission(StreamJob):
    """Validates requests and publishes the valid ones to the log with their arrival timestamps.

    ``receipts`` has a response for every request, ``quarantine`` holds rejected requests with their
    validation errors, and ``counters`` tracks the running count and revenue of sent invoices.
    """

    def __init__(self, spark: SparkSession, log: MessageLog, folder: str):
        super().__init__(spark, folder)
        self._log = log
        quarantine_schema = StructType([*REQUEST_SCHEMA, *documents.VALIDATION_ERRORS])
        counters_schema = record(total_invoices_sent=LONG, total_revenue=WIDE_AMOUNT)
        self.receipts = BatchTable(
            spark, f"{folder}/receipts", admission.RECEIPT_SCHEMA
        )
        self.quarantine = BatchTable(spark, f"{folder}/quarantine", quarantine_schema)
        self.counters = LiveTable(spark, f"{folder}/counters", counters_schema)

    def transform(self, requests: DataFrame) -> DataFrame:
        return admission.with_validation_results(requests)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Other jobs share the log. The query ID identifies this producer and survives restarts.
        producer_id = (
            self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            or self.folder
        )
        valid_requests = documents.filter_valid(batch)
        self._log.publish(
            encode_messages(valid_requests, "request_id"), producer_id, batch_id
        )
        self.quarantine.append(admission.get_rejected_requests(batch), batch_id)
        self.receipts.append(admission.receipts(batch, self._log.topic), batch_id)
        batch_totals = valid_requests.agg(
            F.count("*").alias("total_invoices_sent"),
            sum_amounts("invoice_total").alias("total_revenue"),
        )
        self.counters.accumulate(batch_totals, batch_id)
