"""Queries over the raw sales lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans import prepare, store_loads
from tallyhouse.plans.end_to_end import run_end_to_end
from tallyhouse.queries import sql_parts as sql
from tallyhouse.reports import estimates, export_checks
from tallyhouse.settings import TARGET_PARTITION_BYTES
from tallyhouse.sources import folders
from tallyhouse.sources.csv_files import write_sales_csv
from tallyhouse.sources.store import InvoiceStore
from tallyhouse.sources.tables import CSV_LINES, STORED_INVOICES
from tallyhouse.workspace import generate_work_path


def preview_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw lines of the export."""
    return export_checks.preview_lines(CSV_LINES.read(spark, data_dir))


PREVIEW_LINES_SQL = "SELECT * FROM csv_lines ORDER BY line_seq LIMIT 5"


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the export's lines, missing keys and invoices left after dropping missing-key lines."""
    return export_checks.profile_input(CSV_LINES.read(spark, data_dir))


INPUT_PROFILE_SQL = f"""
SELECT count(*) AS line_count,
    'InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country'
        AS column_names,
    count(*) FILTER (no_number) AS missing_invoice_no,
    count(*) FILTER (no_customer) AS missing_customer_id,
    count(*) FILTER (NOT no_number AND NOT no_customer) AS keyed_lines,
    count(DISTINCT invoice_no) FILTER (NOT no_number AND NOT no_customer) AS invoice_count
FROM (SELECT invoice_no, {sql.missing("invoice_no")} AS no_number,
          {sql.missing("customer_id")} AS no_customer
      FROM csv_lines)
"""


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line and label it kept, dropped (missing key) or rejected (invalid number)."""
    lines = _read_raw_lines(spark, data_dir)
    return prepare.write_clean_lines(lines, generate_work_path(spark, "lines")).select(
        "line_seq",
        "status",
        "bad_column",
        "invoice_no",
        "customer_id",
        "quantity",
        "unit_price",
        "line_total",
    )


CLEAN_LINES_SQL = f"""
WITH {sql.USABLE_LINES}
SELECT line_seq,
    CASE WHEN kept.line_seq IS NOT NULL THEN 'kept'
        WHEN {sql.missing("raw.invoice_no")} OR {sql.missing("raw.customer_id")} THEN 'dropped'
        ELSE 'rejected' END AS status,
    CASE WHEN {sql.missing("raw.invoice_no")} THEN 'invoice_no'
        WHEN {sql.parse_truncated_integer("raw.customer_id", "BIGINT")} IS NULL THEN 'customer_id'
        WHEN {sql.parse_truncated_integer("raw.quantity", "INT")} IS NULL THEN 'quantity'
        WHEN {sql.parse_number("raw.unit_price")} IS NULL THEN 'unit_price' END AS bad_column,
    kept.invoice_no, kept.customer_id, kept.quantity, kept.unit_price,
    line_total::DECIMAL(38,4) AS line_total
FROM csv_lines raw LEFT JOIN usable_lines kept USING (line_seq)
"""


def prepare_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the export to nested JSON invoices and read them back as one row per item."""
    output_dir = generate_work_path(spark, "prepared")
    prepare.prepare_invoices(spark, _export_as_csv(spark, data_dir), output_dir)
    return prepare.read_prepared_items(spark, output_dir)


PREPARE_INVOICES_SQL = f"""
WITH {sql.NESTED_INVOICES}
SELECT invoice_no,
    (row_number() OVER (PARTITION BY invoice_no ORDER BY line.line_seq))::INT AS item_pos,
    'invoice_' || invoice_no || '.json' AS file_name,
    header.customer_id, header.invoice_date, header.country,
    stock_code, description, quantity, unit_price, line_total::DECIMAL(38,4) AS total_price,
    invoice_total
FROM usable_lines line JOIN nested_invoices header USING (invoice_no)
"""


def csv_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline (CSV, JSON, admission, log, store) and return revenue per country."""
    work_dir = generate_work_path(spark, "end-to-end")
    return run_end_to_end(spark, _export_as_csv(spark, data_dir), work_dir).read(
        "countries"
    )


CSV_TO_DASHBOARD_SQL = f"""
WITH {sql.NESTED_INVOICES}
SELECT country, count(*) AS invoice_count, sum(item_count)::BIGINT AS item_count,
    count(DISTINCT customer_id) AS customer_count, sum(invoice_total) AS revenue,
    min({sql.parse_timestamp("invoice_date")}) AS first_date,
    max({sql.parse_timestamp("invoice_date")}) AS last_date
FROM nested_invoices WHERE fits GROUP BY country
"""


def backfill_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the store from the export and return each invoice's load status."""
    work_dir = generate_work_path(spark, "backfill")
    store = InvoiceStore(spark, f"{work_dir}/store").create(
        STORED_INVOICES.read(spark, data_dir)
    )
    report = folders.Report(spark, f"{work_dir}/outcome")
    store_loads.backfill(_read_raw_lines(spark, data_dir), store, report)
    return report.read("invoices")


BACKFILL_FROM_CSV_SQL = f"""
WITH {sql.NESTED_INVOICES}
SELECT invoice_no,
    CASE WHEN invoice_no IN (SELECT invoice_no FROM stored_invoices) THEN 'duplicate'
        WHEN fits THEN 'inserted' ELSE 'rejected' END AS status,
    customer_id, {sql.parse_timestamp("invoice_date")} AS invoice_date, country, item_count, invoice_total
FROM nested_invoices
"""


def header_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices whose lines have conflicting customer, date or country values."""
    return export_checks.find_header_conflicts(_read_raw_lines(spark, data_dir))


HEADER_CONFLICTS_SQL = f"""
WITH {sql.NESTED_INVOICES}
SELECT invoice_no, header.line_seq AS header_line_seq, count(*) AS line_count,
    count(*) FILTER (line.customer_id <> header.customer_id) AS other_customer_lines,
    count(*) FILTER (line.invoice_date <> header.invoice_date) AS other_date_lines,
    count(*) FILTER (line.country <> header.country) AS other_country_lines
FROM usable_lines line JOIN nested_invoices header USING (invoice_no)
GROUP BY ALL HAVING other_customer_lines + other_date_lines + other_country_lines > 0
"""


def dropped_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue per country from lines dropped for a missing invoice number or customer ID."""
    return export_checks.dropped_revenue(_read_raw_lines(spark, data_dir))


DROPPED_REVENUE_SQL = f"""
SELECT country, count(*) AS line_count, coalesce(sum(worth), 0) AS revenue,
    count(*) FILTER (dropped) AS dropped_lines,
    coalesce(sum(worth) FILTER (dropped), 0) AS dropped_revenue
FROM (SELECT if({sql.missing("country")}, 'Unknown', country) AS country,
          {sql.missing("invoice_no")} OR {sql.missing("customer_id")} AS dropped,
          {sql.LINE_VALUE} AS worth
      FROM csv_lines)
GROUP BY country
"""


def recoverable_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices where a dropped line's missing customer ID can be inferred from other lines."""
    return export_checks.recoverable_lines(CSV_LINES.read(spark, data_dir))


RECOVERABLE_LINES_SQL = f"""
WITH named AS (
    SELECT invoice_no, any_value(customer) AS customer_id
    FROM (SELECT invoice_no, {sql.parse_truncated_integer("customer_id", "BIGINT")} AS customer FROM csv_lines)
    WHERE NOT {sql.missing("invoice_no")} GROUP BY invoice_no HAVING count(DISTINCT customer) = 1),
lost AS (
    SELECT invoice_no, {sql.LINE_VALUE} AS worth FROM csv_lines WHERE {sql.missing("customer_id")})
SELECT invoice_no, customer_id, count(*) AS recoverable_lines, sum(worth) AS recoverable_revenue
FROM named JOIN lost USING (invoice_no) WHERE worth IS NOT NULL GROUP BY ALL
"""


def linked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of customer accounts linked by shared invoices."""
    return export_checks.find_linked_customers(_read_raw_lines(spark, data_dir))


LINKED_CUSTOMERS_SQL = f"""
WITH RECURSIVE {sql.USABLE_LINES},
seen AS (SELECT DISTINCT invoice_no, customer_id FROM usable_lines),
links AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS other
    FROM seen a JOIN seen b USING (invoice_no)),
reach AS (
    SELECT * FROM links
    UNION
    SELECT reach.customer_id, links.other FROM reach JOIN links ON reach.other = links.customer_id)
SELECT customer_id, min(other) AS group_id, count(*) OVER (PARTITION BY min(other)) AS group_size
FROM reach GROUP BY customer_id
"""


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that appear in at least 1 in 500 raw lines, with approximate counts."""
    return estimates.find_frequent_products(CSV_LINES.read(spark, data_dir))


def _read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    # Partition adjacent lines together so most invoices still aggregate map-side before a shuffle.
    return CSV_LINES.read_spread(spark, data_dir, F.floor(F.col("line_seq") / 1000))


def _export_as_csv(spark: SparkSession, data_dir: str) -> str:
    export_dir = generate_work_path(spark, "export")
    num_files = CSV_LINES.file_count(spark, data_dir, TARGET_PARTITION_BYTES)
    write_sales_csv(
        CSV_LINES.read(spark, data_dir), export_dir, num_files, compression="gzip"
    )
    return export_dir
