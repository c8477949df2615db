"""Streaming monitors for the loader and the log: counters, error rates, traffic and deliveries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.frames import create_single_row_df
from tallyhouse.functions.dates import epoch_micros, utc_now
from tallyhouse.functions.money import (
    sum_amounts,
    coalesce_zero,
    safe_divide,
    round_to_cents,
)
from tallyhouse.operators import deliveries
from tallyhouse.operators.periods import build_periods, with_period_start
from tallyhouse.schemas import (
    ATTEMPT_KEY,
    COUNTER_RESET_SCHEMA,
    DOUBLE,
    LONG,
    TIMESTAMP_NTZ,
    TOPIC,
    WIDE_AMOUNT,
    record,
)
from tallyhouse.sources.live_tables import BatchTable, LiveTable
from tallyhouse.streaming.job import TRIGGER_SECONDS, StreamJob
from tallyhouse.workspace import checkpoint

_COUNTERS_SCHEMA = record(
    total_invoices_sent=LONG, total_revenue=WIDE_AMOUNT, send_errors=LONG
)


class SendCounters(StreamJob):
    """Tracks invoices sent, their revenue and send errors over a stream of load attempts."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counters = LiveTable(spark, f"{folder}/counters", _COUNTERS_SCHEMA)

    def transform(self, attempts: DataFrame) -> DataFrame:
        return _deduplicate_sends(attempts).agg(*_build_send_aggregates())

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.counters.replace(batch, batch_id)

    def read(self) -> DataFrame:
        """Return the current counters as a single row."""
        latest = self.counters.read().agg(
            *(F.max(name).alias(name) for name in _COUNTERS_SCHEMA.names)
        )
        return latest.select(*_format_counters(), F.lit(TOPIC).alias("topic"))


class PeriodCounters(StreamJob):
    """Tracks send counters that reset to zero at each timestamp in the ``resets`` table.

    Attempts are assigned to periods by event time, however late they arrive. The table is reloaded
    for every batch, so resets can be added while the query runs. Attempts that have already been
    counted are not reassigned.
    """

    def __init__(self, spark: SparkSession, resets: str, folder: str):
        super().__init__(spark, folder)
        self._resets = resets
        schema = StructType([*record(period_start=TIMESTAMP_NTZ), *_COUNTERS_SCHEMA])
        self.counters = LiveTable(spark, f"{folder}/counters", schema, ["period_start"])

    def transform(self, attempts: DataFrame) -> DataFrame:
        return _deduplicate_sends(attempts)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with_period = with_period_start(batch, "attempted_at", self._reset_times())
        self.counters.accumulate(
            with_period.groupBy("period_start").agg(*_build_send_aggregates()), batch_id
        )

    def read(self) -> DataFrame:
        """Return one row per period, zero-filled if empty. Period 0 precedes the first reset."""
        counters = self.counters.read().withColumnRenamed(
            "period_start", "counted_from"
        )
        periods = build_periods(self._reset_times()).join(
            counters, F.col("period_start").eqNullSafe(F.col("counted_from")), "left"
        )
        return periods.select("period_no", "period_start", *_format_counters())

    def _reset_times(self) -> DataFrame:
        return (
            self.spark.read.schema(COUNTER_RESET_SCHEMA)
            .parquet(self._resets)
            .select("reset_at")
        )


def reset_counters(spark: SparkSession, resets: str) -> None:
    """Start a new :class:`PeriodCounters` period by appending the current time to ``resets``."""
    now = utc_now()
    create_single_row_df(spark, reset_id=epoch_micros(now), reset_at=now).write.parquet(
        resets, mode="append"
    )


class ErrorRate(StreamJob):
    """Tracks the attempt error rate for each one-minute sliding window that contains a failure."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = record(
            window_start=TIMESTAMP_NTZ, attempts=LONG, errors=LONG, error_rate=DOUBLE
        )
        self.windows = LiveTable(spark, f"{folder}/windows", schema, ["window_start"])

    def transform(self, attempts: DataFrame) -> DataFrame:
        return (
            attempts.select(*ATTEMPT_KEY, "attempted_at", "outcome")
            .dropDuplicates(list(ATTEMPT_KEY))
            .groupBy(F.window("attempted_at", "60 seconds", "10 seconds"))
            .agg(
                F.count("*").alias("attempts"),
                F.count_if(F.col("outcome") != "sent").alias("errors"),
            )
            .filter(F.col("errors") > 0)
            .select(
                F.col("window.start").alias("window_start"),
                "attempts",
                "errors",
                safe_divide(F.col("errors"), F.col("attempts")).alias("error_rate"),
            )
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.windows.update(batch, batch_id)

    def read(self) -> DataFrame:
        """Return the error metrics for each window recorded so far."""
        return self.windows.read()


class LogTraffic(StreamJob):
    """Counts messages and bytes per trigger interval of log time, with an ``audit`` row per batch."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = record(
            interval_start=TIMESTAMP_NTZ, message_count=LONG, value_bytes=LONG
        )
        self.intervals = LiveTable(
            spark, f"{folder}/intervals", schema, ["interval_start"]
        )
        self.audit = BatchTable(spark, f"{folder}/audit", record(row_count=LONG))

    def transform(self, messages: DataFrame) -> DataFrame:
        return messages.select(
            F.window("logged_at", f"{TRIGGER_SECONDS} seconds")["start"].alias(
                "interval_start"
            ),
            coalesce_zero(F.octet_length("message_value")).alias("value_bytes"),
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        traffic = batch.groupBy("interval_start").agg(
            F.count("*").alias("message_count"),
            F.sum("value_bytes").alias("value_bytes"),
        )
        self.intervals.accumulate(traffic, batch_id)
        self.audit.append(
            create_single_row_df(self.spark, row_count=batch.count()), batch_id
        )

    def read(self) -> DataFrame:
        """Return message and byte counts for each non-empty interval."""
        return self.intervals.read()


class DeliveryCheck(StreamJob):
    """Reconciles a stream of send attempts against the message stream.

    A stream-stream outer join would need a watermark, which drops late rows and delays the newest
    results. Instead, each batch recomputes matches for the affected keys and time buckets.
    ``resend`` lists the acknowledged sends that have no matching message yet.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._events = LiveTable(
            spark,
            f"{folder}/events",
            deliveries.DELIVERY_EVENT,
            deliveries.CELL_KEY,
            append_only=True,
        )
        self.deliveries = LiveTable(
            spark, f"{folder}/deliveries", deliveries.DELIVERY, ATTEMPT_KEY
        )
        self.resend = LiveTable(spark, f"{folder}/resend", deliveries.DELIVERY)

    def transform(self, attempts: DataFrame, messages: DataFrame) -> DataFrame:
        return deliveries.delivery_events(attempts, messages)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._events.update(batch, batch_id)
        affected_events = checkpoint(
            deliveries.filter_affected_cells(self._events.candidates(batch), batch)
        )
        self.deliveries.update(deliveries.match_deliveries(affected_events), batch_id)

        reconciled = self.deliveries.read_batch(batch_id)
        still_undelivered = self.resend.read().join(
            reconciled, list(ATTEMPT_KEY), "left_anti"
        )
        undelivered = reconciled.filter(
            (F.col("outcome") == "sent") & (F.col("message_count") == 0)
        )
        self.resend.replace(still_undelivered.unionByName(undelivered), batch_id)

    def read(self) -> DataFrame:
        """Return every send with the count and earliest timestamp of its matching messages."""
        return self.deliveries.read()


def _deduplicate_sends(attempts: DataFrame) -> DataFrame:
    """Deduplicate attempts that reached the send step, filtering first to limit streaming state."""
    sends = attempts.filter(F.col("outcome").isin("sent", "send_error"))
    projected = sends.select(*ATTEMPT_KEY, "attempted_at", "outcome", "invoice_total")
    return projected.dropDuplicates(list(ATTEMPT_KEY))


def _build_send_aggregates() -> list[Column]:
    is_sent = F.col("outcome") == "sent"
    return [
        F.count_if(is_sent).alias("total_invoices_sent"),
        sum_amounts(F.when(is_sent, F.col("invoice_total"))).alias("total_revenue"),
        F.count_if(~is_sent).alias("send_errors"),
    ]


def _format_counters() -> list[Column]:
    return [
        coalesce_zero("total_invoices_sent").alias("total_invoices_sent"),
        round_to_cents(coalesce_zero("total_revenue"))
        .cast(WIDE_AMOUNT)
        .alias("total_revenue"),
        coalesce_zero("send_errors").alias("send_errors"),
    ]
