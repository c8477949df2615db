"""Convert the sales export into nested JSON invoices.

The output folder contains ``documents``, and ``lines`` partitioned by status: valid lines as a
typed table, and dropped and rejected lines with their raw fields and the reason.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyhouse.frames import observe_metrics
from tallyhouse.operators.documents import INVOICE_FIELDS, ITEM_FIELDS, document_members
from tallyhouse.operators.lines import classify_lines, filter_valid_lines, nest_invoices
from tallyhouse.schemas import AMOUNT, INT, LONG, STRING, WIDE_AMOUNT, record
from tallyhouse.settings import (
    TARGET_PARTITION_BYTES,
    limit_partition_size,
    lent_settings,
)
from tallyhouse.sources import folders
from tallyhouse.sources.csv_files import read_sales_csv, with_numeric_line_seq
from tallyhouse.sources.drop_folder import DropFolder, document_file_name

_log = logging.getLogger(__name__)

# Allow more concurrent writers than there are statuses; otherwise each task sorts its lines by status.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 4}

# Prepared documents have not been validated yet, so their totals may be too large for the store.
_PREPARED_ITEM_SCHEMA = record(
    StockCode=STRING,
    Description=STRING,
    Quantity=INT,
    UnitPrice=AMOUNT,
    TotalPrice=WIDE_AMOUNT,
)
_PREPARED_DOCUMENT_SCHEMA = record(
    InvoiceNo=STRING,
    CustomerID=LONG,
    InvoiceDate=STRING,
    Country=STRING,
    Items=ArrayType(_PREPARED_ITEM_SCHEMA),
    InvoiceTotal=WIDE_AMOUNT,
)


class PrepareCounts(NamedTuple):
    """Line and invoice counts from preparing a sales export."""

    lines_read: int
    lines_dropped: int
    lines_rejected: int
    invoices_written: int


def write_clean_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Classify raw lines in one pass, write them partitioned by status, and read them all back."""
    return _write_by_status(classify_lines(lines), folder)


def prepare_invoices(
    spark: SparkSession,
    csv_path: str,
    output: str,
    *,
    file_per_invoice: bool = False,
    line_breaks: bool = True,
    compression: str = "gzip",
) -> PrepareCounts:
    """Write one UTF-8 JSON document per invoice number. ``output`` must not exist yet.

    By default, documents are written as JSON Lines with the given ``compression``, which may be
    ``none``. With ``file_per_invoice``, each goes to an uncompressed, pretty-printed file named
    after its invoice. That layout suits a drop folder but does not scale to billions of invoices.
    """
    with folders.staged(spark, output) as staging:
        classified, metrics = observe_metrics(
            classify_lines(read_sales_csv(spark, csv_path, line_breaks)),
            lines_read=F.count("*"),
            lines_dropped=F.count_if(F.col("status") == "dropped"),
            lines_rejected=F.count_if(F.col("status") == "rejected"),
        )
        lines = _write_by_status(classified, f"{staging}/lines")
        invoices = nest_invoices(with_numeric_line_seq(filter_valid_lines(lines)))
        folder = get_documents_folder(staging)
        with limit_partition_size(
            spark, folders.get_size_in_bytes(spark, f"{staging}/lines")
        ):
            if file_per_invoice:
                written_count = _write_file_per_invoice(invoices, folder)
            else:
                written_count = _write_jsonl_documents(invoices, folder, compression)
        counts = PrepareCounts(**metrics.get, invoices_written=written_count)
        folders.write_metadata(spark, staging, counts._asdict())
    _log.info("Prepared %s: %s", csv_path, counts)
    return counts


def get_documents_folder(output: str) -> str:
    """Return the folder where :func:`prepare_invoices` writes the documents."""
    return f"{output}/documents"


def read_prepared_items(spark: SparkSession, output: str) -> DataFrame:
    """Read the JSON Lines documents as one row per item, with its invoice header and file name."""
    documents = spark.read.json(
        get_documents_folder(output), _PREPARED_DOCUMENT_SCHEMA, mode="FAILFAST"
    )
    items = (
        documents.select("*", F.posexplode("Items").alias("index", "item"))
        .select("*", "item.*")
        .withColumnsRenamed(
            {f.member: f.column for f in (*INVOICE_FIELDS, *ITEM_FIELDS)}
        )
    )
    return items.select(
        "invoice_no",
        (F.col("index") + 1).alias("item_pos"),
        document_file_name(F.col("invoice_no")).alias("file_name"),
        "customer_id",
        "invoice_date",
        "country",
        *(field.column for field in ITEM_FIELDS),
        "invoice_total",
    )


def _write_by_status(classified: DataFrame, folder: str) -> DataFrame:
    # Tasks read whole row groups, and a default-sized row group would hold over ten million lines.
    writer = classified.write.option(
        "parquet.block.size", TARGET_PARTITION_BYTES // 2
    ).partitionBy("status")
    with lent_settings(classified.sparkSession, _CONCURRENT_WRITER_SETTINGS):
        writer.parquet(folder, compression="zstd")
    written_lines = classified.sparkSession.read.schema(classified.schema).parquet(
        folder
    )
    return written_lines.select(*classified.columns)


def _write_jsonl_documents(invoices: DataFrame, folder: str, compression: str) -> int:
    documents, metrics = observe_metrics(
        invoices.select(*document_members()), written=F.count("*")
    )
    documents.write.json(folder, compression=compression)
    return metrics.get["written"]


def _write_file_per_invoice(invoices: DataFrame, folder: str) -> int:
    pretty_json = F.trim(F.to_json(F.struct(*document_members()), {"pretty": "true"}))
    file_name = document_file_name(F.col("invoice_no"))
    files = invoices.select(file_name.alias("file_name"), pretty_json.alias("content"))
    return DropFolder(invoices.sparkSession, folder).write(files)
