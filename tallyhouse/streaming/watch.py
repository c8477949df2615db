"""Streams each document file in a drop folder exactly once."""

from pyspark.sql import DataFrame

from tallyhouse.frames import conform_to_schema
from tallyhouse.operators.ordering import number_rows
from tallyhouse.operators.skew import repartition_by_row_number
from tallyhouse.schemas import FILE_ORDER, INVOICE_FILE_SCHEMA
from tallyhouse.sources.drop_folder import DropFolder
from tallyhouse.sources.segments import DEFAULT_BATCH_SIZE, SegmentedTable


class FolderWatcher:
    """Copies new files, oldest first, to a Parquet table at ``spool_path`` and streams that table.

    Spark's built-in file source skips empty and hidden files. Spooling also ensures that a
    replayed batch reads the same bytes, even if the producer has since changed its files.
    """

    def __init__(self, folder: DropFolder, spool_path: str):
        self._folder = folder
        self._spool = SegmentedTable(folder.spark, spool_path, INVOICE_FILE_SCHEMA)

    def poll(self) -> int:
        """Ingest all files not yet in the spool, regardless of age, and return their count."""
        new_files = self._folder.listing().join(
            self._spool.read(), "file_name", "left_anti"
        )
        numbered_files, file_count = number_rows(new_files, FILE_ORDER, "place")
        if file_count:
            files = self._folder.read(
                repartition_by_row_number(numbered_files, "place", file_count)
            )
            self._spool.append(
                conform_to_schema(files, INVOICE_FILE_SCHEMA),
                file_count,
                self._spool.latest() + 1,
            )
        return file_count

    def stream(self, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
        """Stream the files from past and future polls, about ``batch_size`` per micro-batch."""
        return self._spool.stream(batch_size)
