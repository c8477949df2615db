"""Column types and table schemas shared by every stage.

Monetary amounts are decimals, so sums do not depend on partitioning. Timestamps are timezone-naive
and represent UTC, so results do not depend on the session time zone either.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BINARY = BinaryType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
AMOUNT = DecimalType(18, 4)
WIDE_AMOUNT = DecimalType(38, 4)


def record(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ITEM = record(
    stock_code=STRING,
    description=STRING,
    quantity=INT,
    unit_price=AMOUNT,
    total_price=AMOUNT,
)
ITEM_ARRAY = ArrayType(ITEM)

SALES_LINE_SCHEMA = record(
    line_seq=LONG,
    invoice_no=STRING,
    stock_code=STRING,
    description=STRING,
    quantity=STRING,
    invoice_date=STRING,
    unit_price=STRING,
    customer_id=STRING,
    country=STRING,
)

INVOICE_FILE_SCHEMA = record(
    file_name=STRING, modified_at=TIMESTAMP_NTZ, content=BINARY
)

REQUEST_SCHEMA = record(request_id=LONG, arrived_at=TIMESTAMP_NTZ, payload=STRING)

MESSAGE_SCHEMA = record(
    log_offset=LONG,
    log_partition=LONG,
    topic=STRING,
    logged_at=TIMESTAMP_NTZ,
    message_key=BINARY,
    message_value=BINARY,
)

STORED_INVOICE_SCHEMA = record(
    invoice_no=STRING,
    ingest_seq=LONG,
    customer_id=LONG,
    invoice_date=TIMESTAMP_NTZ,
    country=STRING,
    line_items=ITEM_ARRAY,
    invoice_total=AMOUNT,
    received_at=TIMESTAMP_NTZ,
)

DIRECT_ENTRY_SCHEMA = record(
    entry_id=LONG,
    invoice_no=STRING,
    customer_id=LONG,
    invoice_date=TIMESTAMP_NTZ,
    country=STRING,
    line_items=ITEM_ARRAY,
    invoice_total=AMOUNT,
    inserted_at=TIMESTAMP_NTZ,
)

REVIEW_ENTRY_SCHEMA = record(
    review_id=LONG,
    invoice_no=STRING,
    customer_id=LONG,
    invoice_date=TIMESTAMP_NTZ,
    country=STRING,
    line_items=ITEM_ARRAY,
    invoice_total=AMOUNT,
)

LOAD_RUN_SCHEMA = record(
    run_id=LONG, started_at=TIMESTAMP_NTZ, files_found=LONG, file_limit=LONG
)

LOAD_ATTEMPT_SCHEMA = record(
    run_id=LONG,
    attempt_no=LONG,
    attempted_at=TIMESTAMP_NTZ,
    file_name=STRING,
    outcome=STRING,
    invoice_no=STRING,
    invoice_total=AMOUNT,
)

COUNTER_RESET_SCHEMA = record(reset_id=LONG, reset_at=TIMESTAMP_NTZ)

# The topic that accepted invoices are published to.
TOPIC = "invoices-input"

# Sort keys giving the arrival order of each input type. Each is also a unique row key.
LOG_ORDER = ("logged_at", "log_partition", "log_offset")
REQUEST_ORDER = ("arrived_at", "request_id")
FILE_ORDER = ("modified_at", "file_name")

# Deduplication key for the attempt log.
ATTEMPT_KEY = ("run_id", "attempt_no")
