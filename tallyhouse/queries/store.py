"""Queries that write to a copy of the invoice store or run data quality checks on it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans import maintenance, sales_mart, standardize, store_loads
from tallyhouse.queries import sql_parts as sql
from tallyhouse.reports import store_checks, tracing
from tallyhouse.reports.browse import select_invoice_headers, origin
from tallyhouse.sources.folders import Report
from tallyhouse.sources.store import InvoiceStore
from tallyhouse.sources.tables import (
    CSV_LINES,
    DIRECT_INVOICES,
    INVOICE_FILES,
    INVOICE_MESSAGES,
    INVOICE_REQUESTS,
    STORED_INVOICES,
)
from tallyhouse.workspace import generate_work_path

_FRAGMENTATION_FACTOR = 4


def bulk_load_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new direct invoices, deduplicated by invoice number, and return all stored headers."""
    store = _copy_store(spark, data_dir)
    last_seq = store.state().last_seq
    store_loads.bulk_load(
        DIRECT_INVOICES.read(spark, data_dir), store, _create_report(spark)
    )
    return select_invoice_headers(store.read(), origin(last_seq, "direct"))


_WITH_NEW_ENTRIES = """loaded AS (
    SELECT *, 'store' AS origin FROM stored_invoices
    UNION ALL BY NAME
    SELECT *, 'direct' AS origin FROM direct_invoices ANTI JOIN stored_invoices USING (invoice_no)
    WHERE invoice_no IS NOT NULL QUALIFY entry_id = min(entry_id) OVER (PARTITION BY invoice_no))"""

BULK_LOAD_STORE_SQL = f"""
WITH {_WITH_NEW_ENTRIES}
SELECT invoice_no, origin, customer_id, invoice_date, country, {sql.ITEM_COUNT} AS item_count,
    invoice_total, received_at
FROM loaded
"""


def upsert_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert direct invoices as corrections and return each stored header with its merge action."""
    store = _copy_store(spark, data_dir)
    report = _create_report(spark)
    store_loads.upsert(DIRECT_INVOICES.read(spark, data_dir), store, report)
    merged = store.read().join(report.read("actions"), "invoice_no", "left")
    return select_invoice_headers(
        merged, F.coalesce("action", F.lit("kept")).alias("action")
    )


UPSERT_INVOICES_SQL = f"""
WITH winners AS (
    SELECT * FROM direct_invoices WHERE invoice_no IS NOT NULL
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY invoice_no)),
merged AS (
    SELECT *, 'kept' AS action FROM stored_invoices ANTI JOIN winners USING (invoice_no)
    UNION ALL BY NAME
    SELECT winners.*, received_at, if(ingest_seq IS NULL, 'inserted', 'replaced') AS action
    FROM winners LEFT JOIN stored_invoices USING (invoice_no))
SELECT invoice_no, action, customer_id, invoice_date, country, {sql.ITEM_COUNT} AS item_count,
    invoice_total, received_at
FROM merged
"""


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a store with many small files, compact it and summarize each month partition."""
    num_partitions = _FRAGMENTATION_FACTOR * STORED_INVOICES.file_count(spark, data_dir)
    fragmented_invoices = STORED_INVOICES.read(spark, data_dir).repartition(
        num_partitions, "ingest_seq"
    )
    store = InvoiceStore(spark, generate_work_path(spark, "store")).create(
        fragmented_invoices
    )
    maintenance.compact(store)
    return maintenance.summarize_month_partitions(store)


COMPACT_STORE_SQL = f"""
WITH {sql.INVOICES}
SELECT invoice_month, count(*) AS invoice_count, sum(item_count)::BIGINT AS item_count,
    sum(total) AS revenue, min(invoice_no) AS first_invoice_no, max(invoice_no) AS last_invoice_no
FROM invoices GROUP BY invoice_month
"""


def refresh_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize revenue by month and country, then refresh it after a bulk load."""
    store = _copy_store(spark, data_dir)
    report = _create_report(spark)
    maintenance.refresh_monthly_revenue(store, report)
    store_loads.bulk_load(
        DIRECT_INVOICES.read(spark, data_dir), store, _create_report(spark)
    )
    return maintenance.refresh_monthly_revenue(store, report)


REFRESH_MONTHLY_REVENUE_SQL = f"""
WITH {_WITH_NEW_ENTRIES}
SELECT {sql.INVOICE_MONTH} AS invoice_month, coalesce(country, 'Unknown') AS country,
    count(*) AS invoice_count, coalesce(sum(invoice_total), 0) AS revenue,
    count(*) FILTER (origin = 'direct') AS added_invoices
FROM loaded GROUP BY ALL
"""


def build_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales mart and join item facts to the date, SCD2 customer and product dimensions."""
    mart = _create_report(spark)
    sales_mart.build_sales_mart(STORED_INVOICES.read(spark, data_dir), mart)
    return sales_mart.join_facts_to_dimensions(mart).select(
        *("invoice_no", "item_pos", "invoice_day"),
        *("customer_key", "customer_id", "customer_version", "customer_country"),
        *("valid_from", "valid_to"),
        *("product_key", "stock_code", "quantity", "total_price"),
    )


# Matches the build_sales_mart result without its two surrogate keys, whose values are arbitrary.
SALES_FACTS_SQL = f"""
WITH {sql.ITEMS},
moves AS (
    SELECT * FROM stored_invoices
    WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL AND country IS NOT NULL
    WINDOW history AS (PARTITION BY customer_id ORDER BY invoice_date, ingest_seq)
    QUALIFY country IS DISTINCT FROM lag(country) OVER history),
versions AS (
    SELECT customer_id, (row_number() OVER history)::INT AS customer_version,
        country AS customer_country, invoice_date AS valid_from,
        lead(invoice_date) OVER history AS valid_to
    FROM moves WINDOW history AS (PARTITION BY customer_id ORDER BY invoice_date, ingest_seq))
SELECT invoice_no, item_pos, invoice_date::DATE AS invoice_day, items.customer_id,
    customer_version, customer_country, valid_from, valid_to, stock_code, quantity, total_price
FROM items LEFT JOIN versions
    ON items.customer_id = versions.customer_id AND valid_from <= invoice_date
QUALIFY row_number() OVER (PARTITION BY invoice_no, item_pos ORDER BY customer_version DESC) = 1
"""


def standardize_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each country and stock code spelling to its canonical form, with totals for that form."""
    invoices = STORED_INVOICES.read(spark, data_dir)
    return standardize.standardize_store(
        invoices, generate_work_path(spark, "standardized")
    )


STANDARDIZE_STORE_SQL = f"""
WITH {sql.ITEMS},
spellings AS (
    SELECT field, spelling, count(*) AS occurrences, coalesce(sum(amount), 0) AS revenue
    FROM (SELECT 'country', country, invoice_total FROM stored_invoices
          UNION ALL
          SELECT 'stock_code', stock_code, total_price FROM items) AS uses(field, spelling, amount)
    WHERE spelling IS NOT NULL GROUP BY ALL)
SELECT field, spelling,
    first(spelling) OVER (name ORDER BY occurrences DESC, spelling) AS standard_spelling,
    occurrences, (sum(occurrences) OVER name)::BIGINT AS merged_occurrences,
    sum(revenue) OVER name AS merged_revenue
FROM spellings WINDOW name AS (PARTITION BY field, lower(trim(spelling, ' ')))
"""


def audit_invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored invoices whose amounts are missing or do not reconcile."""
    return store_checks.audit_invoice_totals(STORED_INVOICES.read(spark, data_dir))


AUDIT_INVOICE_TOTALS_SQL = f"""
WITH {sql.ITEMS}
SELECT invoice_no, held.invoice_total, coalesce(sum(total_price), 0) AS items_total,
    coalesce(held.invoice_total, 0) - items_total AS difference,
    (count(*) FILTER (quantity * unit_price::DECIMAL(28,4) <> total_price))::INT AS wrong_items,
    (count(item_pos) FILTER (quantity IS NULL OR unit_price IS NULL OR total_price IS NULL))::INT
        AS incomplete_items
FROM stored_invoices held LEFT JOIN items USING (invoice_no)
GROUP BY invoice_no, held.invoice_total
HAVING held.invoice_total IS NULL OR difference <> 0 OR wrong_items + incomplete_items > 0
"""


def double_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sales stored under different invoice numbers."""
    return store_checks.double_billing(STORED_INVOICES.read(spark, data_dir))


DOUBLE_BILLING_SQL = f"""
WITH {sql.INVOICES}
SELECT invoice_no, first(invoice_no) OVER twins AS original_invoice_no, customer_id, invoice_day,
    invoice_total
FROM invoices WHERE customer_id IS NOT NULL AND invoice_day IS NOT NULL AND item_count > 0
WINDOW twins AS (
    PARTITION BY customer_id, invoice_day,
        list_sort([(item.stock_code, item.quantity, item.unit_price) FOR item IN line_items])
    ORDER BY ingest_seq)
QUALIFY row_number() OVER twins > 1
"""


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ingestion lag from ``invoice_date`` to ``received_at``, by day received."""
    return store_checks.ingest_lag(STORED_INVOICES.read(spark, data_dir))


INGEST_LAG_SQL = """
SELECT received_day, len(lags) AS invoice_count, lags[1] AS min_lag,
    lags[(len(lags) * 50 + 99) // 100] AS median_lag,
    lags[(len(lags) * 95 + 99) // 100] AS p95_lag, lags[-1] AS max_lag
FROM (SELECT received_at::DATE AS received_day,
          list_sort(list(floor((epoch_us(received_at) - epoch_us(invoice_date)) / 1e6)::BIGINT))
              AS lags
      FROM stored_invoices WHERE invoice_date IS NOT NULL AND received_at IS NOT NULL GROUP BY ALL)
"""


def unstored_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find upstream invoices missing from the store, with the last pipeline stage each reached."""
    return tracing.unstored_invoices(
        CSV_LINES.read(spark, data_dir),
        INVOICE_FILES.read(spark, data_dir),
        INVOICE_REQUESTS.read(spark, data_dir),
        INVOICE_MESSAGES.read(spark, data_dir),
        STORED_INVOICES.read(spark, data_dir),
    )


UNSTORED_INVOICES_SQL = f"""
SELECT invoice_no, coalesce(l.n, 0) AS usable_lines, coalesce(f.n, 0) AS valid_files,
    coalesce(r.n, 0) AS valid_requests, coalesce(m.n, 0) AS messages,
    CASE WHEN m.n > 0 THEN 'log' WHEN r.n > 0 THEN 'admission' WHEN f.n > 0 THEN 'folder'
        ELSE 'export' END AS last_stage
FROM (WITH {sql.USABLE_LINES} SELECT invoice_no, count(*) AS n FROM usable_lines GROUP BY ALL) l
FULL JOIN (WITH {sql.VALIDATED_FILES}
    SELECT invoice_no, count(*) AS n FROM documents GROUP BY ALL) f USING (invoice_no)
FULL JOIN (WITH {sql.VALIDATED_REQUESTS}
    SELECT invoice_no, count(*) AS n FROM documents GROUP BY ALL) r USING (invoice_no)
FULL JOIN (WITH {sql.DECODED_MESSAGES}
    SELECT invoice_no, count(*) AS n FROM decoded_messages GROUP BY ALL) m USING (invoice_no)
WHERE invoice_no IS NOT NULL AND invoice_no NOT IN (SELECT invoice_no FROM stored_invoices)
"""


def _copy_store(spark: SparkSession, data_dir: str) -> InvoiceStore:
    store = InvoiceStore(spark, generate_work_path(spark, "store"))
    return store.create(STORED_INVOICES.read(spark, data_dir))


def _create_report(spark: SparkSession) -> Report:
    return Report(spark, generate_work_path(spark, "report"))
