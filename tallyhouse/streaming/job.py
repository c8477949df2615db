"""Base class for streaming jobs, providing an output folder, checkpointing and triggers."""

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.workspace import cached

TRIGGER_SECONDS = 10

# Deduplication state is unbounded without a watermark, so keep it off-heap in RocksDB.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

_log = logging.getLogger(__name__)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output tables under ``folder``.

    A new instance on the same folder resumes from the checkpoint. Spark replays a batch that was
    written but not committed, so :meth:`write_batch` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, *sources: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to ``sources``."""

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one cached, non-empty micro-batch of the transformed stream to the job's tables."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Log a micro-batch's row count, and write the batch unless it is empty.

        The batch is cached so that it is parsed only once. The count also forces a stateful query
        to commit its state when a replayed batch has nothing left to write.
        """
        with cached(batch):
            row_count = batch.count()
            _log.info(
                "%s: batch %d has %d rows", type(self).__name__, batch_id, row_count
            )
            if row_count:
                self.write_batch(batch, batch_id)

    def start(
        self, *sources: DataFrame, every: int = TRIGGER_SECONDS
    ) -> StreamingQuery:
        """Start the query in the background with a trigger interval of ``every`` seconds."""
        return self._start(sources, processingTime=f"{every} seconds")

    def catch_up(self, *sources: DataFrame) -> None:
        """Process all available data, in micro-batches sized by the sources, then stop."""
        self._start(sources, availableNow=True).awaitTermination()

    def _start(
        self, sources: tuple[DataFrame, ...], **trigger: str | bool
    ) -> StreamingQuery:
        stream = self.transform(*sources)
        writer = (
            stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self.process)
            .trigger(**trigger)
        )
        # A query copies the session config at startup, so these defaults are only set temporarily.
        conf = stream.sparkSession.conf
        missing_keys = [key for key in _STATE_SETTINGS if conf.get(key, None) is None]
        for key in missing_keys:
            conf.set(key, _STATE_SETTINGS[key])
        try:
            return writer.start()
        finally:
            for key in missing_keys:
                conf.unset(key)
