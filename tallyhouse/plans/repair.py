"""Repair quarantined requests and publish the invoices that are still missing."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import observe_metrics
from tallyhouse.operators import documents
from tallyhouse.operators.mending import with_repaired_payload
from tallyhouse.operators.messages import encode_messages
from tallyhouse.operators.uniqueness import get_new_invoices
from tallyhouse.plans.admission import with_validation_results
from tallyhouse.schemas import REQUEST_SCHEMA, REQUEST_ORDER, STRING
from tallyhouse.sources.folders import Report
from tallyhouse.sources.message_log import MessageLog
from tallyhouse.workspace import checkpoint_to_parquet


class RepairCounts(NamedTuple):
    """Request counts by repair status."""

    recovered: int
    duplicate: int
    unrepairable: int


def repair_requests(
    quarantine: DataFrame, stored_invoices: DataFrame, log: MessageLog, report: Report
) -> RepairCounts:
    """Repair and revalidate rejected requests, then publish the first per missing invoice number.

    An invoice number is missing if it is in neither the store nor the log, which contains every
    accepted request. A rerun therefore publishes nothing. Invoices keep their original arrival time.

    Writes two tables to ``report``: ``requests``, with each request's ``status``, typed values and
    ``original`` and ``mended`` payloads, and ``quarantine``, with those that are still invalid.
    """
    repaired = with_repaired_payload(
        quarantine.select(*REQUEST_SCHEMA.names), "payload", "mended"
    )
    payload_columns = {
        "original": F.col("payload"),
        "payload": F.coalesce("mended", "payload"),
    }
    validated = checkpoint_to_parquet(
        with_validation_results(repaired.withColumns(payload_columns)).drop("payload")
    )

    # An empty invoice number is logged with a null message key.
    logged_keys = log.read().select(
        F.coalesce(F.col("message_key").cast(STRING), F.lit(""))
    )
    existing_keys = stored_invoices.select("invoice_no").union(logged_keys)
    candidates = documents.filter_valid(validated).select("invoice_no", *REQUEST_ORDER)
    new_invoices = get_new_invoices(candidates, REQUEST_ORDER, lambda _: existing_keys)
    new_invoices = new_invoices.select("request_id", F.lit("recovered").alias("status"))
    fallback_status = F.when(F.isnull("rejection"), "duplicate").otherwise(
        "unrepairable"
    )
    classified, observation = observe_metrics(
        validated.join(new_invoices, "request_id", "left").withColumn(
            "status", F.coalesce("status", fallback_status)
        ),
        **{
            status: F.count_if(F.col("status") == status)
            for status in RepairCounts._fields
        },
    )
    with report.edition() as add_table:
        invalid = documents.rejected(add_table("requests", classified))
        invalid = invalid.withColumnRenamed("original", "payload")
        add_table(
            "quarantine",
            invalid.select(*REQUEST_SCHEMA.names, *documents.VALIDATION_ERRORS.names),
        )

    counts = RepairCounts(**observation.get)
    if counts.recovered:
        recovered = report.read("requests").filter(F.col("status") == "recovered")
        log.publish(encode_messages(recovered, "request_id"))
    return counts
