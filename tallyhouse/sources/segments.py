"""An append-only Parquet table that a stream reads in order, in batches of bounded size.

Spark's file source processes files by modification time, oldest first. Each file here holds a
contiguous range of rows, and mtimes are set to match the row order. A backlog can therefore be
split into batches at any file boundary without reordering rows. Copies must preserve the mtimes.
"""

import time
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.sources import folders

DEFAULT_BATCH_SIZE = 1_000_000

_ESTIMATED_ROW_BYTES = 256
_COMPRESSION = "zstd"


class SegmentedTable(folders.Versions):
    """An append-only table at ``path``, with one segment folder per append."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path)
        self.schema = schema

    def append(
        self,
        rows: DataFrame,
        row_count: int,
        number: int,
        partition_col: str | None = None,
        **metadata: Any,
    ) -> None:
        """Publish ``row_count`` rows as segment ``number``. Their partitions must be in order.

        If ``partition_col`` is given, it must be a low-cardinality column of small integers. Files
        are then ordered by its value first and by Spark partition second.
        """
        previous_metadata = self.note(number - 1)
        with self.publish(number) as folder:
            data_folders = self._write(rows, folder, partition_col)
            next_mtime_ms = max(
                previous_metadata.get("clock", 0), time.time_ns() // 1_000_000
            )
            for data_folder in data_folders:
                next_mtime_ms = folders.set_sequential_mtimes(
                    self.spark, data_folder, next_mtime_ms
                )
            totals = {
                "clock": next_mtime_ms,
                "rows": previous_metadata.get("rows", 0) + row_count,
                "bytes": previous_metadata.get("bytes", 0)
                + folders.get_size_in_bytes(self.spark, folder),
            }
            folders.write_metadata(self.spark, folder, {**metadata, **totals})

    def read(self) -> DataFrame:
        """Read all published rows."""
        folders.make_folder(self.spark, self.path)
        return self.spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(self, batch_size: int = DEFAULT_BATCH_SIZE, **options: str) -> DataFrame:
        """Stream the table in batches of about ``batch_size`` rows, and at least one file each."""
        folders.make_folder(self.spark, self.path)
        metadata = self.note()
        row_bytes = (
            metadata["bytes"] // metadata["rows"] + 1
            if metadata.get("rows")
            else _ESTIMATED_ROW_BYTES
        )
        if "maxFilesPerTrigger" not in options:
            options = {"maxBytesPerTrigger": str(batch_size * row_bytes), **options}
        reader = self.spark.readStream.schema(self.schema).options(**options)
        return reader.parquet(self.path, recursiveFileLookup=True)

    def _write(
        self, rows: DataFrame, folder: str, partition_col: str | None
    ) -> list[str]:
        """Write a segment and return the folders containing its data files, in order."""
        if partition_col is None:
            rows.write.parquet(folder, compression=_COMPRESSION)
            return [folder]
        writer = rows.withColumn("lane", F.col(partition_col)).write.partitionBy("lane")
        writer.parquet(folder, compression=_COMPRESSION)
        names = sorted(folders.list_names(self.spark, folder), key=len)
        return [f"{folder}/{name}" for name in names if name.startswith("lane=")]
