"""Match send attempts to the log messages they produced.

A message matches an attempt if its key is the attempt's invoice number and it was logged within
the publish timeout after the attempt. Time is split into buckets (cells) of that length, and each
message is assigned to its own cell and the previous one. A cell then contains every message its
attempts can match, so cells can be processed independently and recomputed when late data arrives.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import MICROS_PER_SECOND, epoch_micros
from tallyhouse.functions.money import coalesce_zero
from tallyhouse.operators.skew import lookup_join
from tallyhouse.schemas import ATTEMPT_KEY, BINARY, LONG, TIMESTAMP_NTZ, STRING, record

PUBLISH_TIMEOUT_MICROS = 10 * MICROS_PER_SECOND

CELL_KEY = ("message_key", "cell")
DELIVERY_EVENT = record(
    message_key=BINARY,
    cell=LONG,
    micros=LONG,
    logged_at=TIMESTAMP_NTZ,
    log_offset=LONG,
    run_id=LONG,
    attempt_no=LONG,
    outcome=STRING,
)
DELIVERY = record(
    run_id=LONG,
    attempt_no=LONG,
    outcome=STRING,
    invoice_no=STRING,
    message_count=LONG,
    first_logged_at=TIMESTAMP_NTZ,
)


def delivery_events(attempts: DataFrame, messages: DataFrame) -> DataFrame:
    """Union send attempts with keyed messages and assign them to cells. Supports streaming."""
    cell_start = F.col("micros") - F.pmod("micros", F.lit(PUBLISH_TIMEOUT_MICROS))
    send_events = attempts.filter(F.col("outcome").isin("sent", "send_error")).select(
        F.col("invoice_no").cast(BINARY).alias("message_key"),
        epoch_micros(F.col("attempted_at")).alias("micros"),
        *ATTEMPT_KEY,
        "outcome",
    )
    message_events = messages.filter(F.isnotnull("message_key")).select(
        "message_key",
        epoch_micros(F.col("logged_at")).alias("micros"),
        "logged_at",
        "log_offset",
    )
    return send_events.withColumn("cell", cell_start).unionByName(
        message_events.withColumn(
            "cell", F.explode(F.array(cell_start, cell_start - PUBLISH_TIMEOUT_MICROS))
        ),
        allowMissingColumns=True,
    )


def filter_affected_cells(events: DataFrame, new_events: DataFrame) -> DataFrame:
    """Filter ``events`` to the cells that appear in ``new_events``, including null keys."""
    cell_key = F.struct(*CELL_KEY).alias("_cell")
    affected_events = lookup_join(
        events.select("*", cell_key),
        new_events.groupBy(cell_key).count(),
        ["_cell"],
        rows_per_key="count",
        spread_by=["micros", *ATTEMPT_KEY, "log_offset"],
    )
    return affected_events.select(*events.columns)


def match_deliveries(events: DataFrame) -> DataFrame:
    """Return one ``DELIVERY`` row per attempt in ``events``, which must consist of complete cells.

    Attempts are never joined to individual messages. Events are aggregated per microsecond, which
    bounds the size of a cell, and an attempt's match count is the difference of two running counts.
    """
    event_counts = (
        events.filter(F.isnotnull("message_key"))
        .groupBy(*CELL_KEY, "micros")
        .agg(
            F.count("outcome").alias("sends"),
            F.count("logged_at").alias("messages"),
            F.min("logged_at").alias("logged_at"),
        )
    )
    cell_window = Window.partitionBy(*CELL_KEY)

    def count_messages_up_to(offset: int) -> Column:
        frame = cell_window.orderBy("micros").rangeBetween(
            Window.unboundedPreceding, offset
        )
        return coalesce_zero(F.sum("messages").over(frame))

    matched = event_counts.select(
        *CELL_KEY,
        "micros",
        "sends",
        (count_messages_up_to(PUBLISH_TIMEOUT_MICROS) - count_messages_up_to(-1)).alias(
            "matches"
        ),
        F.min("logged_at")
        .over(cell_window.orderBy(F.desc("micros")))
        .alias("next_logged_at"),
    ).filter((F.col("sends") > 0) & (F.col("matches") > 0))
    send_events = events.filter(F.isnotnull("outcome")).dropDuplicates(
        list(ATTEMPT_KEY)
    )
    joined = lookup_join(
        send_events,
        matched,
        [*CELL_KEY, "micros"],
        rows_per_key="sends",
        spread_by=ATTEMPT_KEY,
        how="left",
    )
    return joined.select(
        *ATTEMPT_KEY,
        "outcome",
        F.col("message_key").cast(STRING).alias("invoice_no"),
        coalesce_zero("matches").alias("message_count"),
        F.col("next_logged_at").alias("first_logged_at"),
    )
