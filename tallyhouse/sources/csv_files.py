"""CSV readers and writers for the sales export (input) and the invoice summary (output)."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.schemas import AMOUNT, INT, LONG, TIMESTAMP_NTZ, STRING, record
from tallyhouse.sources.csv_ranges import RANGE_BYTES, read_records
from tallyhouse.sources.folders import COMPRESSED

# Mappings from internal column names to CSV header names.
SALES_HEADER = {
    "invoice_no": "InvoiceNo",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_date": "InvoiceDate",
    "unit_price": "UnitPrice",
    "customer_id": "CustomerID",
    "country": "Country",
}
SUMMARY_HEADER = {
    "invoice_no": "InvoiceNo",
    "customer_id": "CustomerID",
    "country": "Country",
    "invoice_total": "InvoiceTotal",
    "item_count": "ItemCount",
    "invoice_date": "InvoiceDate",
    "received_at": "ReceivedAt",
}

_SUMMARY_SCHEMA = record(
    InvoiceNo=STRING,
    CustomerID=LONG,
    Country=STRING,
    InvoiceTotal=AMOUNT,
    ItemCount=INT,
    InvoiceDate=TIMESTAMP_NTZ,
    ReceivedAt=TIMESTAMP_NTZ,
)

# By default, Spark escapes quotes with a backslash, trims fields and drops NUL characters.
_RFC_4180_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_SALES_CSV_OPTIONS = {**_RFC_4180_OPTIONS, "encoding": "ISO-8859-1"}
_INVOICE_COLUMNS = ("invoice_no", "invoice_date", "customer_id", "country")
# Safe as sentinels: ISO-8859-1 cannot encode them, so an export would write "?" instead anyway.
_FIELD_MARK, _NULL_MARK = "\u0100", "\u0101"
# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_ROWS_PER_RANGE = 1 << 33
_SUMMARY_CSV_OPTIONS = {
    **_RFC_4180_OPTIONS,
    "encoding": "UTF-8",
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def read_sales_csv(
    spark: SparkSession,
    path: str,
    line_breaks: bool = True,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read the raw lines of a sales export from one file or a folder of files with the same header.

    Columns are matched by header name and read as strings. ``line_seq`` sorts the lines into file
    order; files are ordered by name length, then name, so that 9 comes before 10.

    Large uncompressed files are split across tasks in ranges of ``range_bytes``. If no quoted field
    contains a line break, pass ``line_breaks=False`` to skip the scan for record boundaries.
    """
    header = read_sales_header(spark, path)
    missing_cols = [name for name in SALES_HEADER.values() if name not in header]
    if missing_cols:
        raise ValueError(f"The header of {path} lacks {', '.join(missing_cols)}")
    schema = record(**dict.fromkeys(header, STRING))
    reader = spark.read.options(
        **_SALES_CSV_OPTIONS, multiLine=line_breaks, enforceSchema=False
    )
    raw = reader.csv(path, schema)
    files = raw.inputFiles()
    if line_breaks and not any(name.endswith(COMPRESSED) for name in files):
        text = F.decode("record", _SALES_CSV_OPTIONS["encoding"])
        options = {name: str(value) for name, value in _RFC_4180_OPTIONS.items()}
        raw = read_records(spark, files, header, range_bytes)
        raw = raw.withColumn("fields", F.from_csv(text, schema.toDDL(), options))
    else:
        raw = raw.select(
            "_metadata.file_name",
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("row"),
            F.struct(*SALES_HEADER.values()).alias("fields"),
        )
    name_length = F.length("file_name").alias("name_length")
    sort_key = F.struct(name_length, "file_name", "file_block_start", "row")
    fields = (
        F.col("fields")[csv_name].alias(name) for name, csv_name in SALES_HEADER.items()
    )
    return raw.select(sort_key.alias("line_seq"), *fields)


def with_numeric_line_seq(lines: DataFrame) -> DataFrame:
    """Replace the ``line_seq`` of :func:`read_sales_csv` with a bigint that sorts the same way.

    This avoids shuffling the file name with every row. The input is read twice, so materialize it
    first. One row per file or byte range is collected to the driver.
    """
    with_range = lines.withColumn("_range", F.col("line_seq").dropFields("row"))
    ranges = with_range.select("_range").distinct().orderBy("_range").toArrow()
    ranges = ranges.append_column("_range_no", pa.array(range(len(ranges)), pa.int64()))
    numbered = with_range.join(
        F.broadcast(lines.sparkSession.createDataFrame(ranges)), "_range"
    )
    line_seq = (
        F.col("_range_no") * _ROWS_PER_RANGE + F.col("line_seq.row") % _ROWS_PER_RANGE
    )
    return numbered.withColumn("line_seq", line_seq).select(*lines.columns)


def read_sales_header(spark: SparkSession, path: str) -> list[str]:
    """Return all column names of a sales export, including unused ones."""
    return spark.read.options(**_SALES_CSV_OPTIONS).csv(path).columns


def write_sales_csv(
    lines: DataFrame, folder: str, files: int, compression: str = "none"
) -> None:
    """Write raw lines as a sales export, in ``line_seq`` order across up to ``files`` files."""

    def encode_field(name: str) -> Column:
        text = F.col(name).cast(STRING)
        for sentinel in (_FIELD_MARK, _NULL_MARK):
            text = F.replace(text, F.lit(sentinel), F.lit("?"))
        return F.coalesce(text, F.lit(_NULL_MARK))

    # Pack each line into one string, invoice-level fields adjacent, for better shuffle compression.
    names = list(dict.fromkeys([*_INVOICE_COLUMNS, *SALES_HEADER]))
    packed = lines.select(
        "line_seq", F.concat_ws(_FIELD_MARK, *map(encode_field, names)).alias("line")
    )
    ordered = packed.repartitionByRange(files, "line_seq").sortWithinPartitions(
        "line_seq"
    )
    fields = (
        F.nullif(F.col("fields")[names.index(name)], F.lit(_NULL_MARK)).alias(csv_name)
        for name, csv_name in SALES_HEADER.items()
    )
    output = ordered.select(F.split("line", _FIELD_MARK).alias("fields")).select(
        *fields
    )
    output.write.options(**_SALES_CSV_OPTIONS).csv(folder, compression=compression)


def write_summary_csv(summary: DataFrame, folder: str) -> None:
    """Write invoice summaries. Nulls and empty strings are both written as empty fields."""
    output = summary.select(
        *(F.col(name).alias(csv_name) for name, csv_name in SUMMARY_HEADER.items())
    )
    output.write.options(**_SUMMARY_CSV_OPTIONS).csv(folder)


def read_summary_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported summaries. Empty fields become null, except in ``invoice_no``."""
    reader = spark.read.schema(_SUMMARY_SCHEMA).options(**_SUMMARY_CSV_OPTIONS)
    summary = reader.csv(folder, multiLine=True, mode="FAILFAST").toDF(*SUMMARY_HEADER)
    return summary.fillna({"invoice_no": ""})
