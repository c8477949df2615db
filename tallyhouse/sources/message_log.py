"""The message log between admission and ingest: a folder of Parquet segments, or a Kafka topic."""

from typing import Protocol
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyhouse.frames import conform_to_schema
from tallyhouse.functions.dates import to_utc_ntz
from tallyhouse.operators.ordering import number_in_lanes, number_lanes_in_place
from tallyhouse.schemas import LOG_ORDER, LONG, MESSAGE_SCHEMA, TOPIC
from tallyhouse.sources.segments import DEFAULT_BATCH_SIZE, SegmentedTable

DEFAULT_PARTITIONS = 16

_ARRIVAL_ORDER = ("logged_at", "arrival_no")
_SEGMENT_ORDER = ("logged_at", "log_partition", "arrival_no")
_LOGGED_MESSAGE_SCHEMA = StructType([*MESSAGE_SCHEMA, StructField("arrival_no", LONG)])


class MessageLog(Protocol):
    """A partitioned log that buffers admitted invoices for the ingest stream."""

    topic: str

    def publish(
        self,
        messages: DataFrame,
        sender: str | None = None,
        batch_id: int = 0,
        in_order: bool = False,
    ) -> None:
        """Append encoded messages, partitioned by key and in arrival order within each key.

        Set ``in_order`` if the messages share one timestamp and come from cached partitions sorted
        by ``arrival_no``. The implementation may then skip a shuffle.
        """

    def read(self) -> DataFrame:
        """Read all messages currently in the log."""

    def stream(self, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
        """Stream the log from the start, with up to about ``batch_size`` messages per batch."""


class FolderLog:
    """A Parquet-backed log with one segment per published batch.

    Publishing is idempotent for a named sender, so a replayed batch creates no duplicates. The
    partition count is fixed by the first batch. ``options`` are passed to Spark's file source.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        topic: str = TOPIC,
        partitions: int = DEFAULT_PARTITIONS,
        **options: str,
    ):
        self.spark = spark
        self.path = path
        self.topic = topic
        self._partitions = int(partitions)
        self._options = options
        self._segments = SegmentedTable(spark, path, _LOGGED_MESSAGE_SCHEMA)

    def publish(
        self,
        messages: DataFrame,
        sender: str | None = None,
        batch_id: int = 0,
        in_order: bool = False,
    ) -> None:
        """Append ``messages``, unless this sender's batch is already committed."""
        version, end_offsets, last_batch_ids = self._end()
        if batch_id <= last_batch_ids.get(sender, -1):
            return
        partition = F.pmod(F.hash("message_key"), F.lit(len(end_offsets))).cast(LONG)
        log_df = messages.withColumns(
            {"log_partition": partition, "topic": F.lit(self.topic)}
        )
        if in_order:
            assign_offsets = number_lanes_in_place
            sort_cols = _ARRIVAL_ORDER
            partition_col = "log_partition"
        else:
            assign_offsets = number_in_lanes
            sort_cols = _SEGMENT_ORDER
            partition_col = None
        numbered_df, new_offsets = assign_offsets(
            log_df, sort_cols, "log_partition", "log_offset", end_offsets
        )
        last_batch_ids |= {sender: batch_id} if sender else {}
        segment_df = conform_to_schema(numbered_df, _LOGGED_MESSAGE_SCHEMA)
        count = sum(new_offsets) - sum(end_offsets)
        self._segments.append(
            segment_df,
            count,
            version + 1,
            partition_col,
            ends=new_offsets,
            senders=last_batch_ids,
        )

    def restore(self, archive_df: DataFrame, num_files: int) -> int:
        """Initialize the log from messages with existing partitions and offsets; return the count."""
        partition_stats = (
            archive_df.groupBy("log_partition")
            .agg(F.max("log_offset"), F.count("*"))
            .collect()
        )
        max_offsets = {partition: offset for partition, offset, _ in partition_stats}
        end_offsets = [
            max_offsets.get(partition, -1) + 1 for partition in range(self._partitions)
        ]
        segment_df = conform_to_schema(
            archive_df.repartitionByRange(num_files, *LOG_ORDER), _LOGGED_MESSAGE_SCHEMA
        )
        count = sum(num_messages for _, _, num_messages in partition_stats)
        self._segments.append(segment_df, count, 1, ends=end_offsets, senders={})
        return count

    def read(self) -> DataFrame:
        """Read all messages, each with the ``arrival_no`` it was published with."""
        return self._segments.read()

    def stream(self, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
        """Stream the log, preserving message order across micro-batch boundaries."""
        return self._segments.stream(batch_size, **self._options).drop("arrival_no")

    def _end(self) -> tuple[int, list[int], dict[str, int]]:
        """Return the latest version, each partition's next offset and each sender's last batch id."""
        version = self._segments.latest()
        metadata = self._segments.note(version)
        return (
            version,
            metadata.get("ends", [0] * self._partitions),
            metadata.get("senders", {}),
        )


class KafkaLog:
    """A Kafka-backed log. Requires Spark's ``spark-sql-kafka`` package on the classpath.

    Delivery is at-least-once: a replayed batch may be sent twice, and the store deduplicates it.
    """

    def __init__(
        self, spark: SparkSession, servers: str, topic: str = TOPIC, **options: str
    ):
        self.spark = spark
        self.topic = topic
        self._options = {"kafka.bootstrap.servers": servers, **options}

    def publish(
        self,
        messages: DataFrame,
        sender: str | None = None,
        batch_id: int = 0,
        in_order: bool = False,
    ) -> None:
        """Send ``messages`` to the topic."""
        writer = to_kafka_records(messages).write.format("kafka")
        writer.options(**self._options, topic=self.topic).save()

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""
        reader = self.spark.read.format("kafka").options(
            subscribe=self.topic, **self._options
        )
        return from_kafka_records(reader.load())

    def stream(self, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
        """Stream the topic from its earliest offsets."""
        reader = self.spark.readStream.format("kafka").options(
            **self.reader_options(batch_size)
        )
        return from_kafka_records(reader.load())

    def reader_options(self, batch_size: int) -> dict[str, str]:
        """Return the Kafka source options. The log's own options override the defaults."""
        defaults = {
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(batch_size),
        }
        return {"subscribe": self.topic, **defaults, **self._options}


def open_log(spark: SparkSession, uri: str) -> MessageLog:
    """Open a Kafka log for ``kafka://servers/topic``, or a folder log for any other URI or path.

    Pass Spark connector options in the query string: ``...?kafka.security.protocol=SSL&...``.
    """
    uri, _, query = uri.partition("?")
    options = dict(parse_qsl(query))
    if not uri.startswith("kafka://"):
        return FolderLog(spark, uri, **options)
    servers, _, topic = uri.removeprefix("kafka://").partition("/")
    return KafkaLog(spark, servers, topic or TOPIC, **options)


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Partition by key and sort messages for the Kafka sink, which only preserves order per task."""
    sorted_df = messages.repartition("message_key").sortWithinPartitions(
        *_ARRIVAL_ORDER
    )
    return sorted_df.select(
        F.col("message_key").alias("key"), F.col("message_value").alias("value")
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to log messages."""
    return records.select(
        F.col("offset").alias("log_offset"),
        F.col("partition").cast(LONG).alias("log_partition"),
        "topic",
        to_utc_ntz(F.col("timestamp")).alias("logged_at"),
        F.col("key").alias("message_key"),
        F.col("value").alias("message_value"),
    )
