"""Queries for the dashboard pages: overview, invoice details, analytics and raw data."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import dashboard
from tallyhouse.queries import sql_parts as sql
from tallyhouse.reports import browse, overview
from tallyhouse.sources.csv_files import read_summary_csv
from tallyhouse.sources.folders import Report
from tallyhouse.sources.tables import STORED_INVOICES
from tallyhouse.workspace import generate_work_path


def overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the overview (KPIs, rankings and recent invoices) and return its five KPIs."""
    report = Report(spark, generate_work_path(spark, "overview"))
    dashboard.publish_overview(STORED_INVOICES.read(spark, data_dir), report)
    return report.read("headline")


OVERVIEW_REPORT_SQL = f"""
WITH {sql.INVOICES},
figures AS (
    SELECT count(*) AS total_invoices, coalesce(sum(total), 0) AS total_revenue,
        coalesce(sum(item_count), 0)::BIGINT AS total_items,
        count(DISTINCT [customer_id]) AS unique_customers,
        count(DISTINCT [country]) AS unique_countries
    FROM invoices)
SELECT * EXCLUDE (rounded), format('{{:,}}', total_invoices) AS invoices_text,
    if(rounded < 0, '$-', '$') || format('{{:,}}', trunc(abs(rounded))::HUGEINT)
        || right(rounded::VARCHAR, 3) AS revenue_text,
    format('{{:,}}', total_items) AS items_text,
    format('{{:,}}', unique_customers) AS customers_text
FROM (SELECT *, {sql.round_to_cents("total_revenue")} AS rounded FROM figures)
"""


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by revenue."""
    return overview.top_countries(STORED_INVOICES.read(spark, data_dir))


TOP_COUNTRIES_SQL = f"""
WITH {sql.INVOICES}
SELECT (row_number() OVER (ORDER BY sum(total) DESC, country_name))::INT AS place,
    country_name AS country, sum(total) AS revenue
FROM invoices GROUP BY country_name QUALIFY place <= 10
"""


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by total spend."""
    return overview.top_customers(STORED_INVOICES.read(spark, data_dir))


TOP_CUSTOMERS_SQL = f"""
WITH {sql.INVOICES}
SELECT (row_number() OVER (ORDER BY sum(total) DESC, customer_id NULLS LAST))::INT AS place,
    customer_id, sum(total) AS total_spent
FROM invoices GROUP BY customer_id QUALIFY place <= 10
"""


def recent_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently ingested invoices, formatted for display."""
    return overview.recent_invoices(STORED_INVOICES.read(spark, data_dir))


RECENT_INVOICES_SQL = f"""
WITH {sql.INVOICES}
SELECT (row_number() OVER (ORDER BY ingest_seq DESC))::INT AS place, invoice_no, customer_id,
    country, item_count, {sql.format_dollars("total")} AS total_text, invoice_date
FROM invoices QUALIFY place <= 10
"""


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by country, grouping invoices with no country under ``Unknown``."""
    return overview.revenue_by_country(STORED_INVOICES.read(spark, data_dir))


REVENUE_BY_COUNTRY_SQL = f"""
WITH {sql.INVOICES}
SELECT country_name AS country, sum(total) AS revenue FROM invoices GROUP BY country_name
"""


def spend_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total spend and invoice count for each customer."""
    return overview.aggregate_spend_by_customer(STORED_INVOICES.read(spark, data_dir))


SPEND_BY_CUSTOMER_SQL = f"""
WITH {sql.INVOICES}
SELECT customer_id, sum(total) AS total_spent, count(*) AS invoice_count FROM invoices GROUP BY ALL
"""


def invoice_details(
    spark: SparkSession, data_dir: str, *, invoice_no: str = "700200"
) -> DataFrame:
    """Return the header and line items for the given invoice number."""
    return browse.invoice_details(STORED_INVOICES.read(spark, data_dir), invoice_no)


INVOICE_DETAILS_SQL = f"""
WITH {sql.INVOICES}, {sql.ITEMS}
SELECT invoice_no, coalesce(item_pos, 0) AS item_pos, invoices.customer_id, invoices.country,
    invoices.invoice_date, item_count, {sql.format_dollars("total")} AS total_text,
    stock_code, description, quantity, {sql.format_dollars("unit_price")} AS unit_price_text,
    {sql.format_dollars("total_price")} AS total_price_text
FROM invoices LEFT JOIN items USING (invoice_no) WHERE invoice_no = '700200'
"""


def invoice_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line items of all stored invoices, with their positions and formatted amounts."""
    return browse.invoice_items(STORED_INVOICES.read(spark, data_dir))


INVOICE_ITEMS_SQL = f"""
WITH {sql.ITEMS}
SELECT invoice_no, item_pos, stock_code, description, quantity, unit_price, total_price,
    {sql.format_dollars("unit_price")} AS unit_price_text, {sql.format_dollars("total_price")} AS total_price_text
FROM items
"""


def analytics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish country shares, totals and the histogram, and return the top ten countries' shares."""
    report = Report(spark, generate_work_path(spark, "analytics"))
    dashboard.publish_analytics(STORED_INVOICES.read(spark, data_dir), report)
    return report.read("country_shares")


ANALYTICS_REPORT_SQL = f"""
WITH {sql.INVOICES},
leaders AS (
    SELECT (row_number() OVER (ORDER BY sum(total) DESC, country))::INT AS place, country,
        sum(total) AS revenue, count(*) AS invoice_count
    FROM invoices WHERE country IS NOT NULL GROUP BY country QUALIFY place <= 10)
SELECT *, if(revenue > 0, revenue / sum(greatest(revenue, 0)) OVER (), NULL) AS revenue_share,
    invoice_count / sum(invoice_count) OVER () AS invoice_share
FROM leaders
"""


def country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue and invoice count for each country."""
    return overview.country_stats(STORED_INVOICES.read(spark, data_dir))


COUNTRY_STATS_SQL = f"""
WITH {sql.INVOICES}
SELECT country, sum(total) AS revenue, count(*) AS invoice_count
FROM invoices WHERE country IS NOT NULL GROUP BY country
"""


def total_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of invoice totals with 50 equal-width bins."""
    return overview.total_histogram(STORED_INVOICES.read(spark, data_dir))


TOTAL_HISTOGRAM_SQL = f"""
WITH {sql.INVOICES},
extent AS (
    SELECT min(total) AS smallest, (max(total)::DECIMAL(28,4) - min(total)) * 0.02 AS width
    FROM invoices HAVING count(*) > 0),
bins AS (
    SELECT bin::INT AS bin, (smallest + bin::INT * width)::DECIMAL(20,6) AS lo,
        (lo + width)::DECIMAL(20,6) AS hi, bin = 49 OR width = 0 AS is_last
    FROM (SELECT *, unnest(range(if(width = 0, 1, 50))) AS bin FROM extent))
SELECT bin, lo, hi,
    (SELECT count(*) FROM invoices WHERE total >= lo AND (total < hi OR is_last)) AS invoice_count
FROM bins
"""


def invoice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flat summary row per stored invoice."""
    return browse.invoice_summary(STORED_INVOICES.read(spark, data_dir))


INVOICE_SUMMARY_SQL = f"""
WITH {sql.INVOICES}
SELECT invoice_no, customer_id, country, total AS invoice_total, item_count, invoice_date,
    received_at
FROM invoices
"""


def country_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filterable country with its maximum total and count of invoices shown by default."""
    return browse.get_country_filter_options(STORED_INVOICES.read(spark, data_dir))


COUNTRY_FILTER_OPTIONS_SQL = f"""
WITH {sql.INVOICES}
SELECT country, (row_number() OVER (ORDER BY country))::INT AS place, max(total) AS max_total,
    count(*) FILTER (total >= 0) AS shown_invoices
FROM invoices WHERE country IS NOT NULL GROUP BY country
"""


def filter_invoices(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str | None = "Ostmarn",
    min_total: browse.Bound = 100,
    max_total: browse.Bound = 1000,
) -> DataFrame:
    """Filter invoices by country and range of totals, and include the number of matches."""
    invoices = STORED_INVOICES.read(spark, data_dir)
    return browse.list_invoices_with_count(
        browse.filter_invoices(invoices, country, min_total, max_total)
    )


FILTER_INVOICES_SQL = f"""
WITH {sql.INVOICES}
SELECT invoice_no, customer_id, country, invoice_total, item_count, invoice_date, received_at,
    count(*) OVER () AS matching_invoices
FROM invoices WHERE country = 'Ostmarn' AND total BETWEEN 100 AND 1000
"""


def export_invoices_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export invoice summaries to CSV, excluding credit notes, and read them back."""
    folder = generate_work_path(spark, "export")
    dashboard.export_invoices(STORED_INVOICES.read(spark, data_dir), folder)
    return read_summary_csv(spark, folder)


EXPORT_INVOICES_CSV_SQL = f"""
WITH {sql.INVOICES}
SELECT invoice_no, customer_id, nullif(country, '') AS country, total AS invoice_total, item_count,
    invoice_date, received_at
FROM invoices WHERE total >= 0
"""
