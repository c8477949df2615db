"""Replay archived tables through a streaming job to backfill its output tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import empty
from tallyhouse.sources import folders
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.job import StreamJob
from tallyhouse.workspace import generate_work_path

_FILES_PER_CORE = 16


class TableReplay:
    """Splits a table into chunks in arrival order and releases them to a stream one at a time.

    ``instalments`` is the target chunk count. A small table may yield fewer, and a large one more
    to avoid overloading the cluster. Chunks span multiple files so that batches run in parallel.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, table: Table, instalments: int
    ):
        self.spark = spark
        self._schema = table.schema
        work_dir = generate_work_path(spark, "replay")
        self._waiting = f"{work_dir}/waiting"
        self._released = f"{work_dir}/released"
        num_files = max(instalments, table.file_count(spark, data_dir))
        files_per_batch = spark.sparkContext.defaultParallelism * _FILES_PER_CORE
        instalments = max(instalments, num_files // files_per_batch)
        partitioned = table.read(spark, data_dir).repartitionByRange(
            num_files, *table.order
        )
        chunk_id = F.floor(F.spark_partition_id() / num_files * instalments)
        chunked = partitioned.withColumn(
            "instalment", F.format_string("%06d", chunk_id)
        )
        chunked.write.partitionBy("instalment").parquet(self._waiting)
        folders.make_folder(spark, self._released)
        names = folders.list_names(spark, self._waiting)
        self._names = [name for name in names if name.startswith("instalment=")]

    @property
    def remaining(self) -> int:
        """The number of chunks not yet released."""
        return len(self._names)

    def release(self) -> DataFrame:
        """Move the next chunk, if any, into the stream's source folder and return its rows."""
        if not self._names:
            return empty(self.spark, self._schema)
        name = self._names.pop(0)
        folders.move(self.spark, f"{self._waiting}/{name}", f"{self._released}/{name}")
        return self.spark.read.schema(self._schema).parquet(f"{self._released}/{name}")

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over the released chunks."""
        reader = self.spark.readStream.schema(self._schema)
        return reader.parquet(self._released, recursiveFileLookup=True)


def replay_tables(
    job: StreamJob, data_dir: str, *tables: Table, instalments: int = 2
) -> None:
    """Replay ``tables`` through ``job``, restarting it from its checkpoint for each chunk."""
    replays = [TableReplay(job.spark, data_dir, table, instalments) for table in tables]
    streams = [replay.stream() for replay in replays]
    while any(replay.remaining for replay in replays):
        for replay in replays:
            replay.release()
        job.catch_up(*streams)
