"""Definitions of the Parquet tables in a data directory, each read with an explicit schema.

Missing columns are read as null and extra columns are ignored. Reading a missing table raises an
error instead of returning an empty DataFrame.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.sources import folders

# By default Spark does not create input splits smaller than this.
_MIN_SPLIT_BYTES = 4 << 20
_BYTES_PER_FILE = 32 << 20


def strict_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    """Return a reader that fails on corrupt or missing files, regardless of session config."""
    return spark.read.schema(schema).options(
        ignoreCorruptFiles=False, ignoreMissingFiles=False
    )


class Table(NamedTuple):
    """A table's name, schema, and the columns that define arrival order."""

    name: str
    schema: StructType
    order: tuple[str, ...]

    def without(self, *columns: str) -> "Table":
        """Return a copy of this definition with ``columns`` pruned from the read schema."""
        fields = [field for field in self.schema if field.name not in columns]
        return self._replace(schema=StructType(fields))

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read all rows of the table."""
        return strict_reader(spark, self.schema).parquet(self.path(data_dir))

    def read_spread(
        self, spark: SparkSession, data_dir: str, *partition_cols: Column
    ) -> DataFrame:
        """Read the table, repartitioning if it is too small for Spark to split across all cores.

        Text compresses well, so even a small file can be expensive to parse. Larger tables are not
        shuffled. Repartitioning co-locates rows with equal ``partition_cols`` values.
        """
        df = self.read(spark, data_dir)
        parallelism = spark.sparkContext.defaultParallelism
        if (
            folders.get_size_in_bytes(spark, self.path(data_dir))
            >= parallelism * _MIN_SPLIT_BYTES
        ):
            return df
        return df.repartition(parallelism, *(partition_cols or self.order))

    def file_count(
        self, spark: SparkSession, data_dir: str, file_bytes: int = _BYTES_PER_FILE
    ) -> int:
        """Return the output file count for a target size of ``file_bytes``, at least one per core."""
        table_bytes = folders.get_size_in_bytes(spark, self.path(data_dir))
        return max(table_bytes // file_bytes + 1, spark.sparkContext.defaultParallelism)


CSV_LINES = Table("csv_lines", schemas.SALES_LINE_SCHEMA, ("line_seq",))
INVOICE_FILES = Table("invoice_files", schemas.INVOICE_FILE_SCHEMA, schemas.FILE_ORDER)
INVOICE_REQUESTS = Table(
    "invoice_requests", schemas.REQUEST_SCHEMA, schemas.REQUEST_ORDER
)
INVOICE_MESSAGES = Table("invoice_messages", schemas.MESSAGE_SCHEMA, schemas.LOG_ORDER)
STORED_INVOICES = Table(
    "stored_invoices", schemas.STORED_INVOICE_SCHEMA, ("ingest_seq",)
)
DIRECT_INVOICES = Table("direct_invoices", schemas.DIRECT_ENTRY_SCHEMA, ("entry_id",))
REVIEW_INVOICES = Table("review_invoices", schemas.REVIEW_ENTRY_SCHEMA, ("review_id",))
LOAD_RUNS = Table("load_runs", schemas.LOAD_RUN_SCHEMA, ("run_id",))
LOAD_ATTEMPTS = Table(
    "load_attempts", schemas.LOAD_ATTEMPT_SCHEMA, ("attempted_at", *schemas.ATTEMPT_KEY)
)
COUNTER_RESETS = Table("counter_resets", schemas.COUNTER_RESET_SCHEMA, ("reset_id",))

ALL_TABLES = (
    CSV_LINES,
    INVOICE_FILES,
    INVOICE_REQUESTS,
    INVOICE_MESSAGES,
    STORED_INVOICES,
    DIRECT_INVOICES,
    REVIEW_INVOICES,
    LOAD_RUNS,
    LOAD_ATTEMPTS,
    COUNTER_RESETS,
)
