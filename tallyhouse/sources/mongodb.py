"""Import and export invoices between the store and a MongoDB collection.

Requires the MongoDB Spark connector on the classpath. The address and credentials come from the
connector's own settings, ``spark.mongodb.read.connection.uri`` and its ``write`` counterpart. A
``namespace`` is ``database.collection``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, TimestampType

from tallyhouse.frames import conform_to_schema
from tallyhouse.functions.dates import to_utc_ntz, from_utc_ntz
from tallyhouse.operators.documents import INVOICE_FIELDS, document_members
from tallyhouse.operators.ordering import number_rows
from tallyhouse.schemas import (
    AMOUNT,
    DOUBLE,
    INT,
    ITEM_ARRAY,
    LONG,
    STORED_INVOICE_SCHEMA,
    STRING,
    record,
)

COLLECTION_DOCUMENT_SCHEMA = record(
    _id=STRING,
    InvoiceNo=STRING,
    CustomerID=LONG,
    InvoiceDate=TimestampType(),
    Country=STRING,
    Items=ArrayType(
        record(
            StockCode=STRING,
            Description=STRING,
            Quantity=INT,
            UnitPrice=DOUBLE,
            TotalPrice=DOUBLE,
        )
    ),
    InvoiceTotal=DOUBLE,
    received_at=TimestampType(),
)

_TIMESTAMP_COLUMNS = ("invoice_date", "received_at")


def read_collection(spark: SparkSession, namespace: str) -> DataFrame:
    """Read a collection as stored invoices. The collection must be unique on ``InvoiceNo``."""
    reader = spark.read.format("mongodb").schema(COLLECTION_DOCUMENT_SCHEMA)
    return from_collection_documents(reader.load(**_options(namespace)))


def write_collection(invoices: DataFrame, namespace: str) -> None:
    """Upsert stored invoices into a collection by ``InvoiceNo``, so retries are idempotent."""
    writer = to_collection_documents(invoices).write.format("mongodb").mode("append")
    writer.save(**_options(namespace), idFieldList="InvoiceNo")


def from_collection_documents(documents: DataFrame) -> DataFrame:
    """Convert documents with a non-null ``InvoiceNo`` to stored invoices, sequenced by ``_id``."""
    renamed_df = documents.withColumnsRenamed(
        {field.member: field.column for field in INVOICE_FIELDS}
    )
    typed_df = renamed_df.filter(F.isnotnull("invoice_no")).withColumns(
        {
            "line_items": F.col("line_items").try_cast(ITEM_ARRAY),
            "invoice_total": F.col("invoice_total").try_cast(AMOUNT),
            **{name: to_utc_ntz(F.col(name)) for name in _TIMESTAMP_COLUMNS},
        }
    )
    return conform_to_schema(
        number_rows(typed_df, ["_id"], "ingest_seq").rows, STORED_INVOICE_SCHEMA
    )


def to_collection_documents(invoices: DataFrame) -> DataFrame:
    """Convert stored invoices to the document schema, leaving ``_id`` for MongoDB to assign."""
    tz_aware_df = invoices.withColumns(
        {name: from_utc_ntz(F.col(name)) for name in _TIMESTAMP_COLUMNS}
    )
    documents = tz_aware_df.select(*document_members(), "received_at")
    return conform_to_schema(documents, COLLECTION_DOCUMENT_SCHEMA).drop("_id")


def _options(namespace: str) -> dict[str, str]:
    database, _, collection = namespace.partition(".")
    if not collection:
        raise ValueError(f"{namespace!r} is not of the form database.collection")
    return {"database": database, "collection": collection}
