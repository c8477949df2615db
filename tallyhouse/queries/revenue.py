"""Revenue queries by time period and country."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.forecast import backtest_forecast
from tallyhouse.queries import sql_parts as sql
from tallyhouse.reports import estimates, revenue
from tallyhouse.sources.folders import Report
from tallyhouse.sources.tables import STORED_INVOICES
from tallyhouse.workspace import generate_work_path


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales metrics by month and country, with subtotals and a grand total."""
    return revenue.revenue_rollup(STORED_INVOICES.read(spark, data_dir))


REVENUE_ROLLUP_SQL = f"""
WITH {sql.INVOICES}
SELECT ['month_country', 'month', 'country', 'all'][grouping(invoice_month, country_name) + 1]
        AS level,
    invoice_month, country_name AS country, count(*) AS invoice_count, sum(total) AS revenue,
    sum(item_count)::BIGINT AS item_count, count(DISTINCT [customer_id]) AS unique_customers
FROM invoices GROUP BY CUBE (invoice_month, country_name) HAVING count(*) > 0
"""


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per country, with a 7-day rolling sum and a 7-day lag."""
    return revenue.daily_revenue_trend(STORED_INVOICES.read(spark, data_dir))


DAILY_REVENUE_TREND_SQL = f"""
WITH {sql.INVOICES},
daily AS (
    SELECT country_name AS country, invoice_day, count(*) AS invoice_count, sum(total) AS revenue
    FROM invoices WHERE invoice_day IS NOT NULL GROUP BY ALL)
SELECT today.*,
    sum(past.revenue) FILTER (past.invoice_day > today.invoice_day - 7) AS revenue_7_days,
    coalesce(sum(past.revenue) FILTER (past.invoice_day = today.invoice_day - 7), 0)
        AS revenue_week_before
FROM daily today JOIN daily past ON past.country = today.country
    AND past.invoice_day BETWEEN today.invoice_day - 7 AND today.invoice_day
GROUP BY ALL
"""


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer counts by month and country from persisted sketches."""
    report = Report(spark, generate_work_path(spark, "sketches"))
    report.publish(
        {
            "sketches": estimates.build_customer_sketches(
                STORED_INVOICES.read(spark, data_dir)
            )
        }
    )
    return estimates.unique_customers(report.read("sketches"))


def approx_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of invoice totals per country."""
    return estimates.total_quantiles(STORED_INVOICES.read(spark, data_dir))


def forecast_daily_revenue(
    spark: SparkSession, data_dir: str, *, cutoff: date = date(2023, 12, 4)
) -> DataFrame:
    """Return a four-week daily revenue forecast per country, alongside actuals."""
    report = Report(spark, generate_work_path(spark, "forecast"))
    return backtest_forecast(STORED_INVOICES.read(spark, data_dir), cutoff, report)
