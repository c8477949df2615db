"""A folder with one invoice document per file.

Spark's file readers skip empty files and names that start with ``_`` or ``.``, and fail on names
with a colon. A sender's folder can contain all of these, so tasks list and read it with Arrow.
"""

from collections.abc import Iterator
from typing import Protocol

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import to_utc_ntz
from tallyhouse.schemas import BINARY
from tallyhouse.sources import arrow_files, folders
from tallyhouse.workspace import checkpoint

DOCUMENT_EXTENSION = ".json"

# Path separators and other characters that break path handling in other programs.
_UNSAFE_CHARS_PATTERN = r"[%/\\:\x00-\x1f]"
_MAX_FILE_NAME_BYTES = 255
_LISTING_BATCH_SIZE = 10_000
_BATCH_BYTES = 16 << 20

Batches = Iterator[pa.RecordBatch]


class DocumentFiles(Protocol):
    """A source whose files can be listed, numbered and filtered before any content is read."""

    def listing(self) -> DataFrame:
        """Return one row per document file, with its ``file_name``."""

    def read(self, listing_df: DataFrame) -> DataFrame:
        """Add the ``content`` column to the given rows of the listing."""


class DropFolder:
    """All files at ``path`` that end in ``.json``, regardless of the rest of the name."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._uri = folders.qualify_path(spark, path)

    def listing(self) -> DataFrame:
        """Return a snapshot of the folder's files: ``file_name``, ``path`` and ``modified_at``.

        Runs as a single task because a directory listing cannot be split.
        """
        if not folders.exists(self.spark, self.path):
            raise FileNotFoundError(f"There is no folder at {self.path}")
        uri = self._uri
        listing_df = self.spark.range(1, numPartitions=1).mapInArrow(
            lambda _: _list_documents(uri), "path string, micros long"
        )
        return checkpoint(listing_df).select(
            F.substring_index("path", "/", -1).alias("file_name"),
            "path",
            to_utc_ntz(F.timestamp_micros("micros")).alias("modified_at"),
        )

    def read(self, listing_df: DataFrame) -> DataFrame:
        """Add the ``content`` column, which is null if a file is missing or access is denied.

        Each task reads the files in its own partition of ``listing_df``, preserving row order.
        """
        uri = self._uri
        schema = f"{listing_df.schema.toDDL()}, content binary"
        return listing_df.mapInArrow(
            lambda batches: _read_files(batches, uri), schema
        ).drop("path")

    def write(self, files: DataFrame) -> int:
        """Write each row's ``content`` to its ``file_name``, escaped by :func:`sanitize_file_name`.

        Returns the number of files written. Task retries are idempotent.
        """
        folders.make_folder(self.spark, self.path)
        uri = self._uri

        def write_partition(batches: Batches) -> Batches:
            file_system, root = arrow_files.resolve_uri(uri)
            for batch in batches:
                for name, content in zip(*batch.columns, strict=True):
                    with file_system.open_output_stream(
                        f"{root}/{name}", compression=None
                    ) as file:
                        file.write(content.as_py())
                yield pa.record_batch({"written": [batch.num_rows]})

        rows = files.select(
            sanitize_file_name(F.col("file_name")), F.col("content").cast(BINARY)
        )
        counts_df = rows.toDF("name", "content").mapInArrow(
            write_partition, "written long"
        )
        return counts_df.agg(F.sum("written")).first()[0] or 0


class FileTable:
    """Files stored as DataFrame rows of ``file_name`` and ``content``."""

    def __init__(self, files: DataFrame):
        self._files = files.select("file_name", "content")

    def listing(self) -> DataFrame:
        """Return the file names that end in ``.json``."""
        return self._files.select("file_name").filter(is_document_file())

    def read(self, listing_df: DataFrame) -> DataFrame:
        """Add the ``content`` column to the given rows of the listing."""
        return self._files.join(listing_df, "file_name")


class UnpackedFiles(DropFolder):
    """A drop folder created at ``path`` by writing out a DataFrame of files."""

    def __init__(self, files: DataFrame, path: str):
        super().__init__(files.sparkSession, path)
        self.write(files)
        name_on_disk = sanitize_file_name(F.col("file_name")).alias("name_on_disk")
        self._originals = files.select(name_on_disk, "file_name", "modified_at")

    def listing(self) -> DataFrame:
        """Return the folder's files with their original ``file_name`` and ``modified_at``."""
        listing_df = (
            super().listing().select(F.col("file_name").alias("name_on_disk"), "path")
        )
        return listing_df.join(self._originals, "name_on_disk").drop("name_on_disk")


def is_document_file() -> Column:
    """Return whether ``file_name`` has the document extension (case-sensitive)."""
    return F.col("file_name").endswith(DOCUMENT_EXTENSION)


def document_file_name(invoice_no: Column) -> Column:
    """Return the document file name for an invoice number."""
    return F.concat(F.lit("invoice_"), invoice_no, F.lit(DOCUMENT_EXTENSION))


def sanitize_file_name(name: Column) -> Column:
    """Map ``name`` to a portable, collision-free file name.

    Unsafe characters are percent-encoded. The middle of an overlong name is replaced with a hash.
    """

    def encode_char(character: Column) -> Column:
        escape = F.format_string("%%%02X", F.ascii(character))
        return F.when(character.rlike(_UNSAFE_CHARS_PATTERN), escape).otherwise(
            character
        )

    percent_encoded = F.array_join(F.transform(F.split(name, ""), encode_char), "")
    escaped = F.when(name.rlike(_UNSAFE_CHARS_PATTERN), percent_encoded).otherwise(name)
    affixes = F.left(escaped, F.lit(32)), F.right(escaped, F.lit(12))
    shortened = F.concat_ws("%-", affixes[0], F.sha2(name, 256), affixes[1])
    return F.when(F.octet_length(escaped) > _MAX_FILE_NAME_BYTES, shortened).otherwise(
        escaped
    )


def _list_documents(uri: str) -> Batches:
    file_system, root = arrow_files.resolve_uri(uri)
    entries = file_system.get_file_info(FileSelector(root))
    for start in range(0, len(entries), _LISTING_BATCH_SIZE):
        mtimes = {
            path: (entry.mtime_ns or 0) // 1000
            for entry in entries[start : start + _LISTING_BATCH_SIZE]
            if entry.type != FileType.Directory
            and (path := _decode_path(entry)).endswith(DOCUMENT_EXTENSION)
        }
        if mtimes:
            yield pa.record_batch(
                {"path": list(mtimes), "micros": list(mtimes.values())}
            )


def _decode_path(entry: FileInfo) -> str:
    try:
        return entry.path
    except UnicodeDecodeError as error:
        return error.object.decode(errors="backslashreplace")


def _read_files(batches: Batches, uri: str) -> Batches:
    file_system, _ = arrow_files.resolve_uri(uri)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, path in enumerate(batch["path"].to_pylist(), 1):
            contents.append(_read_file_content(file_system, path))
            buffered_bytes += len(contents[-1] or b"")
            if buffered_bytes >= _BATCH_BYTES or end == len(batch):
                rows = batch[end - len(contents) : end]
                yield rows.append_column("content", pa.array(contents, pa.binary()))
                contents, buffered_bytes = [], 0


def _read_file_content(file_system: FileSystem, path: str) -> bytes | None:
    try:
        with file_system.open_input_file(path) as file:
            return file.read()
    except (FileNotFoundError, PermissionError):
        return None
