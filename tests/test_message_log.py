"""Tests for the message log and the Kafka and MongoDB connector row formats."""

from collections import defaultdict
from datetime import timedelta, timezone

from pyspark.sql import functions as F

from tallyhouse.schemas import MESSAGE_SCHEMA, TOPIC
from tallyhouse.sources import message_log, mongodb
from tests.support import (
    NOON,
    to_multiset,
    make_dataframe,
    invoice,
    invoices,
    item,
    message,
    to_records,
)

ENCODED_MESSAGE_SCHEMA = (
    "logged_at timestamp_ntz, arrival_no long, message_key binary, message_value binary"
)
KAFKA_SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"


def make_encoded_messages(spark, arrival_numbers):
    """Build out-of-order messages, half of which share one hot key."""
    keys = [b"hot", None, b"hot", b"a", b"hot", b"b"]
    rows = [
        (NOON + timedelta(seconds=n // 4), n, keys[n % 6], b"%d" % n)
        for n in arrival_numbers
    ]
    return make_dataframe(spark, rows[::-1], ENCODED_MESSAGE_SCHEMA)


def test_key_partition_and_order_are_preserved_across_batches(
    spark, many_partitions, tmp_path
):
    log = message_log.FolderLog(spark, str(tmp_path), partitions=3)
    log.publish(make_encoded_messages(spark, range(200)), "sender", 0)
    reopened_log = message_log.FolderLog(spark, str(tmp_path), partitions=5)
    reopened_log.publish(make_encoded_messages(spark, range(200, 300)))

    offsets_by_partition = defaultdict(list)
    partitions_by_key = defaultdict(set)
    for row in to_records(log.read().orderBy("arrival_no")):
        offsets_by_partition[row["log_partition"]].append(row["log_offset"])
        partitions_by_key[row["message_key"]].add(row["log_partition"])
    assert sum(map(len, offsets_by_partition.values())) == 300
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )
    assert all(len(partitions) == 1 for partitions in partitions_by_key.values())


def test_publish_is_idempotent_per_producer_and_batch(spark, tmp_path):
    log = message_log.FolderLog(spark, str(tmp_path))
    for producer_id, batch_id in [("a", 0), ("b", 0), ("a", 0), ("a", 1), ("b", 0)]:
        log.publish(make_encoded_messages(spark, range(2)), producer_id, batch_id)
    assert log.read().count() == 6


def test_open_log_selects_backend_from_uri(spark):
    assert isinstance(
        message_log.open_log(spark, "/logs/invoices"), message_log.FolderLog
    )
    assert message_log.open_log(spark, "kafka://broker:9092/late").topic == "late"
    assert message_log.open_log(spark, "kafka://broker:9092").topic == TOPIC


def test_open_log_parses_connector_options_from_uri(spark):
    log = message_log.open_log(
        spark, "kafka://a:1,b:2/late?kafka.security.protocol=SSL"
    )
    assert log.reader_options(batch_size=500) == {
        "kafka.bootstrap.servers": "a:1,b:2",
        "kafka.security.protocol": "SSL",
        "subscribe": "late",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }


def test_kafka_records_preserve_arrival_order_per_key(spark):
    records = to_records(
        message_log.to_kafka_records(make_encoded_messages(spark, range(60)))
    )
    assert [int(row["value"]) for row in records if row["key"] == b"hot"] == list(
        range(0, 60, 2)
    )


def test_converts_kafka_records_to_log_messages(spark):
    kafka_df = make_dataframe(
        spark,
        [(b"1", b"{}", TOPIC, 2, 9, NOON.replace(tzinfo=timezone.utc))],
        KAFKA_SCHEMA,
    )
    expected_df = make_dataframe(
        spark, [message(9, "{}", "1", partition=2)], MESSAGE_SCHEMA
    )
    assert to_records(message_log.from_kafka_records(kafka_df)) == to_records(
        expected_df
    )


def test_invoices_round_trip_through_mongodb_documents(spark):
    stored_df = invoices(
        spark,
        invoice(1, item(price="300000.01"), None),
        invoice(2, line_items=None, invoice_date=None, received_at=None),
    )
    documents_df = mongodb.to_collection_documents(stored_df).withColumn(
        "_id", F.col("InvoiceNo")
    )
    assert to_multiset(mongodb.from_collection_documents(documents_df)) == to_multiset(
        stored_df
    )
