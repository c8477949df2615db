"""Queries that replay tables through the streaming jobs and return the final result."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.items import unnest_items
from tallyhouse.queries import sql_parts as sql
from tallyhouse.reports.browse import select_invoice_headers, origin
from tallyhouse.schemas import ITEM
from tallyhouse.sources.drop_folder import UnpackedFiles
from tallyhouse.sources.message_log import FolderLog
from tallyhouse.sources.segments import DEFAULT_BATCH_SIZE
from tallyhouse.sources.store import InvoiceStore
from tallyhouse.sources.tables import (
    COUNTER_RESETS,
    INVOICE_FILES,
    INVOICE_MESSAGES,
    LOAD_ATTEMPTS,
    STORED_INVOICES,
)
from tallyhouse.streaming import monitors, sales
from tallyhouse.streaming.dashboard import LiveDashboard
from tallyhouse.streaming.ingest import FolderIngest, LogIngest
from tallyhouse.streaming.replay import TableReplay, replay_tables
from tallyhouse.streaming.watch import FolderWatcher
from tallyhouse.workspace import generate_work_path


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message log into a new store and return the stored line items."""
    store = InvoiceStore(spark, generate_work_path(spark, "store")).create()
    replay_tables(
        LogIngest(store, generate_work_path(spark, "ingest")),
        data_dir,
        INVOICE_MESSAGES,
    )
    header_cols = [
        "customer_id",
        "invoice_date",
        "country",
        "invoice_total",
        "received_at",
    ]
    items = unnest_items(store.read(), "invoice_no", *header_cols, keep_empty=True)
    return items.select("invoice_no", "item_pos", *header_cols, *ITEM.names)


STREAM_INGEST_SQL = f"""
WITH {sql.FIRST_MESSAGE_ITEMS}
SELECT invoice_no, coalesce(item_pos, 0) AS item_pos, customer_id, invoice_date, country,
    invoice_total, received_at, stock_code, description, quantity, unit_price, total_price
FROM first_messages LEFT JOIN first_message_items USING (invoice_no)
"""


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt and restart ingestion into a populated store, then return its invoice headers.

    The first job commits one batch and writes a second without checkpointing it. The restarted
    job must skip the first batch, reprocess the second idempotently and read the rest.
    """
    stored_invoices = STORED_INVOICES.read(spark, data_dir)
    store = InvoiceStore(spark, generate_work_path(spark, "store")).create(
        stored_invoices
    )
    last_seq = store.state().last_seq
    work_dir = generate_work_path(spark, "ingest")
    replay = TableReplay(spark, data_dir, INVOICE_MESSAGES, instalments=3)

    interrupted_job = LogIngest(store, work_dir)
    replay.release()
    interrupted_job.catch_up(replay.stream())
    interrupted_job.process(interrupted_job.transform(replay.release()), batch_id=1)

    restarted_job = LogIngest(store, work_dir)
    restarted_job.catch_up(replay.stream())
    while replay.remaining:
        replay.release()
        restarted_job.catch_up(replay.stream())
    return select_invoice_headers(store.read(), origin(last_seq, "log"))


STREAM_RESUME_SQL = f"""
WITH {sql.FIRST_MESSAGES}, {sql.INVOICES}
SELECT invoice_no, origin, customer_id, invoice_date, country, item_count, invoice_total,
    received_at
FROM (SELECT *, 'store' AS origin FROM invoices
      UNION ALL BY NAME
      SELECT *, 'log' AS origin FROM first_messages ANTI JOIN invoices USING (invoice_no))
"""


def live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the entire log backlog into a populated store and return the dashboard."""
    work_dir = generate_work_path(spark, "dashboard")
    store = InvoiceStore(spark, f"{work_dir}/store").create(
        STORED_INVOICES.read(spark, data_dir)
    )
    log = FolderLog(spark, f"{work_dir}/log")
    num_files = INVOICE_MESSAGES.file_count(spark, data_dir)
    backlog_size = log.restore(
        INVOICE_MESSAGES.read(spark, data_dir), max(num_files, 3)
    )
    job = LiveDashboard(store, work_dir)
    job.refresh()
    job.catch_up(log.stream(batch_size=_get_backlog_batch_size(backlog_size)))
    return job.read()


LIVE_DASHBOARD_SQL = f"""
WITH {sql.FIRST_MESSAGES},
held AS (
    SELECT *, coalesce(invoice_total, 0) AS total
    FROM (FROM stored_invoices
          UNION ALL BY NAME
          FROM first_messages ANTI JOIN stored_invoices USING (invoice_no))),
panels AS (
    SELECT 'total' AS panel, 1 AS place, NULL AS label, count(*) AS invoice_count,
        coalesce(sum(total), 0) AS amount
    FROM held
    UNION ALL
    SELECT 'countries', row_number() OVER (ORDER BY sum(total) DESC, name), name, count(*),
        sum(total)
    FROM (SELECT *, coalesce(country, 'Unknown') AS name FROM held) GROUP BY name
    UNION ALL
    SELECT 'customers', row_number() OVER (ORDER BY sum(total) DESC, customer_id NULLS LAST),
        customer_id::VARCHAR, count(*), sum(total)
    FROM held GROUP BY customer_id
    UNION ALL
    SELECT 'recent', row_number() OVER (ORDER BY log_rank DESC NULLS LAST, ingest_seq DESC),
        invoice_no, 1, total
    FROM held
    UNION ALL
    SELECT 'choices', row_number() OVER (ORDER BY country), country, count(*), max(total)
    FROM held WHERE country IS NOT NULL GROUP BY country)
SELECT * REPLACE (place::INT AS place) FROM panels WHERE place <= 10 OR panel = 'choices'
"""


def stream_folder_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream invoice files from a watched folder into a new store and return their headers."""
    work_dir = generate_work_path(spark, "watch")
    store = InvoiceStore(spark, f"{work_dir}/store").create()
    source_files = UnpackedFiles(
        INVOICE_FILES.read_spread(spark, data_dir), f"{work_dir}/drop"
    )
    watcher = FolderWatcher(source_files, f"{work_dir}/spool")
    job = FolderIngest(store, work_dir)
    job.catch_up(watcher.stream(batch_size=_get_backlog_batch_size(watcher.poll())))
    return select_invoice_headers(
        store.read().join(job.origins.read(), "invoice_no"), "file_name"
    )


STREAM_FOLDER_TO_STORE_SQL = f"""
WITH {sql.VALIDATED_FILES}
SELECT invoice_no, id AS file_name, customer_id, invoice_date, country, item_count, invoice_total,
    modified_at AS received_at
FROM documents WHERE outcome = 'sent'
QUALIFY row_number() OVER (PARTITION BY invoice_no ORDER BY modified_at, id) = 1
"""


def stream_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message log and return all countries ranked by revenue."""
    job = sales.CountryRevenue(spark, generate_work_path(spark, "country-revenue"))
    replay_tables(job, data_dir, INVOICE_MESSAGES)
    return job.read()


STREAM_COUNTRY_REVENUE_SQL = f"""
WITH {sql.FIRST_MESSAGES}
SELECT country, (row_number() OVER (ORDER BY revenue DESC, country))::INT AS place, invoice_count,
    revenue
FROM (SELECT coalesce(country, 'Unknown') AS country, count(*) AS invoice_count,
          coalesce(sum(invoice_total), 0) AS revenue
      FROM first_messages GROUP BY ALL)
"""


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend per customer, seeded from the store and updated incrementally from the log."""
    job = sales.CustomerTotals(spark, generate_work_path(spark, "customer-totals"))
    job.start_from(STORED_INVOICES.read(spark, data_dir))
    replay_tables(job, data_dir, INVOICE_MESSAGES)
    return job.read()


STREAM_CUSTOMER_TOTALS_SQL = f"""
WITH {sql.FIRST_MESSAGES}
SELECT customer_id, count(*) AS invoice_count, coalesce(sum(invoice_total), 0) AS total_spent,
    max(invoice_date) AS last_invoice_date
FROM (FROM stored_invoices
      UNION ALL BY NAME
      FROM first_messages ANTI JOIN stored_invoices USING (invoice_no))
GROUP BY customer_id
"""


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message log and return revenue per invoice day, including late-arriving data."""
    job = sales.DailyRevenue(spark, generate_work_path(spark, "daily-revenue"))
    replay_tables(job, data_dir, INVOICE_MESSAGES)
    return job.read()


STREAM_DAILY_REVENUE_SQL = f"""
WITH {sql.FIRST_MESSAGES}
SELECT invoice_date::DATE AS invoice_day, count(*) AS invoice_count,
    coalesce(sum(invoice_total), 0) AS revenue,
    count(*) FILTER (logged_at > invoice_date + INTERVAL 168 HOUR) AS late_invoices
FROM first_messages GROUP BY ALL
"""


def stream_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message log and return units and revenue per product."""
    job = sales.ProductSales(spark, generate_work_path(spark, "product-sales"))
    replay_tables(job, data_dir, INVOICE_MESSAGES)
    return job.read()


STREAM_PRODUCT_SALES_SQL = f"""
WITH {sql.FIRST_MESSAGE_ITEMS}
SELECT stock_code, count(*) AS line_count, count(DISTINCT invoice_no) AS invoice_count,
    coalesce(sum(quantity), 0)::BIGINT AS net_units, coalesce(sum(total_price), 0) AS revenue
FROM first_message_items WHERE stock_code IS NOT NULL GROUP BY stock_code
"""


def stream_approx_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message log and return the five overview KPIs, approximating distinct counts."""
    job = sales.ApproximateOverview(spark, generate_work_path(spark, "overview"))
    replay_tables(job, data_dir, INVOICE_MESSAGES)
    return job.read()


def stream_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's message and byte counts for each ten-second trigger interval."""
    job = monitors.LogTraffic(spark, generate_work_path(spark, "log-traffic"))
    replay_tables(job, data_dir, INVOICE_MESSAGES)
    return job.read()


STREAM_BATCH_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 10 SECOND, logged_at) AS interval_start, count(*) AS message_count,
    coalesce(sum(octet_length(message_value)), 0)::BIGINT AS value_bytes
FROM invoice_messages GROUP BY ALL
"""


def stream_ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals of invoices sent, their revenue and send errors."""
    job = monitors.SendCounters(spark, generate_work_path(spark, "send-counters"))
    replay_tables(job, data_dir, LOAD_ATTEMPTS)
    return job.read()


_SENT_REVENUE = "coalesce(sum(invoice_total) FILTER (outcome = 'sent'), 0)"
_SEND_COUNTERS = f"""count(*) FILTER (outcome = 'sent') AS total_invoices_sent,
    {sql.round_to_cents(_SENT_REVENUE)}::DECIMAL(38,4) AS total_revenue,
    count(*) FILTER (outcome = 'send_error') AS send_errors"""

STREAM_INGEST_STATS_SQL = f"""
WITH {sql.ATTEMPTS}
SELECT {_SEND_COUNTERS}, 'invoices-input' AS topic FROM attempts
"""


def stream_stats_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the send counters for each period between counter resets."""
    resets_path = COUNTER_RESETS.path(data_dir)
    job = monitors.PeriodCounters(
        spark, resets_path, generate_work_path(spark, "period-counters")
    )
    replay_tables(job, data_dir, LOAD_ATTEMPTS)
    return job.read()


STREAM_STATS_RESET_SQL = f"""
WITH {sql.ATTEMPTS},
periods AS (
    SELECT (row_number() OVER (ORDER BY reset_at NULLS FIRST))::INT - 1 AS period_no,
        reset_at AS period_start
    FROM (SELECT reset_at FROM counter_resets UNION SELECT NULL)),
placed AS (
    SELECT *, (SELECT count(*) FROM periods WHERE period_start <= attempted_at) AS period_no
    FROM attempts)
SELECT periods.period_no, period_start, {_SEND_COUNTERS}
FROM periods LEFT JOIN placed USING (period_no) GROUP BY periods.period_no, period_start
"""


def stream_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load error rate for each one-minute sliding window that contains a failure."""
    job = monitors.ErrorRate(spark, generate_work_path(spark, "error-rate"))
    replay_tables(job, data_dir, LOAD_ATTEMPTS)
    return job.read()


STREAM_ERROR_RATE_SQL = f"""
WITH {sql.ATTEMPTS}
SELECT time_bucket(INTERVAL 10 SECOND, attempted_at) - to_seconds(back) AS window_start,
    count(*) AS attempts, count(*) FILTER (outcome <> 'sent') AS errors,
    errors / count(*) AS error_rate
FROM (SELECT *, unnest(range(0, 60, 10)) AS back FROM attempts)
GROUP BY window_start HAVING errors > 0
"""


def stream_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each send attempt to the messages logged within the publish timeout."""
    job = monitors.DeliveryCheck(spark, generate_work_path(spark, "delivery-check"))
    replay_tables(
        job, data_dir, LOAD_ATTEMPTS, INVOICE_MESSAGES.without("message_value")
    )
    return job.read()


STREAM_DELIVERY_CHECK_SQL = f"""
WITH {sql.ATTEMPTS}
SELECT run_id, attempt_no, outcome, invoice_no, count(logged_at) AS message_count,
    min(logged_at) AS first_logged_at
FROM attempts LEFT JOIN invoice_messages
    ON message_key = encode(invoice_no)
    AND logged_at BETWEEN attempted_at AND attempted_at + INTERVAL 10 SECOND
WHERE outcome IN ('sent', 'send_error') GROUP BY ALL
"""


def _get_backlog_batch_size(backlog_size: int) -> int:
    """Return a batch size that splits even a small backlog into multiple batches."""
    return min(2 * backlog_size // 3 + 1, DEFAULT_BATCH_SIZE)
