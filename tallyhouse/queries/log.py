"""Batch queries over the message log."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.queries import sql_parts as sql
from tallyhouse.reports import log_checks
from tallyhouse.sources.folders import Report
from tallyhouse.sources.tables import INVOICE_MESSAGES, STORED_INVOICES
from tallyhouse.workspace import generate_work_path


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all logged messages, including invalid ones, into flat, typed columns."""
    return log_checks.parse_message_headers(
        INVOICE_MESSAGES.read_spread(spark, data_dir)
    )


PARSE_MESSAGES_SQL = f"""
WITH {sql.DECODED_MESSAGES}
SELECT log_partition, log_offset, try(decode(message_key)) AS key_text,
    CASE WHEN doc IS NULL THEN 'malformed' WHEN invoice_no IS NULL THEN 'no_number' ELSE 'ok' END
        AS status,
    invoice_no, customer_id, invoice_date, country, item_count, invoice_total, received_at
FROM decoded_messages
"""


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the messages the store skips as duplicates, compared with the retained invoice."""
    messages = INVOICE_MESSAGES.read_spread(spark, data_dir)
    duplicates = log_checks.find_duplicate_messages(
        messages, STORED_INVOICES.read(spark, data_dir)
    )
    report = Report(spark, generate_work_path(spark, "duplicates"))
    report.publish({"duplicates": duplicates})
    return report.read("duplicates")


DUPLICATE_MESSAGES_SQL = f"""
WITH {sql.FIRST_MESSAGES}
SELECT offer.log_partition, offer.log_offset, invoice_no,
    if(ingest_seq IS NULL, 'repeated_in_log', 'already_stored') AS reason,
    offer.invoice_total AS offered_total,
    if(ingest_seq IS NULL, earliest.invoice_total, held.invoice_total) AS kept_total,
    offered_total IS DISTINCT FROM kept_total AS total_differs
FROM decoded_messages offer
JOIN first_messages earliest USING (invoice_no)
LEFT JOIN stored_invoices held USING (invoice_no)
WHERE ingest_seq IS NOT NULL OR offer.log_rank > earliest.log_rank
"""


def reconcile_log_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each invoice number as log-only, store-only, matching or mismatched."""
    messages = INVOICE_MESSAGES.read_spread(spark, data_dir)
    return log_checks.reconcile_log_with_store(
        messages, STORED_INVOICES.read(spark, data_dir)
    )


RECONCILE_LOG_WITH_STORE_SQL = f"""
WITH {sql.FIRST_MESSAGES}, {sql.INVOICES}
SELECT invoice_no,
    CASE WHEN ingest_seq IS NULL THEN 'log_only' WHEN log_rank IS NULL THEN 'store_only'
        WHEN (sent.customer_id, sent.country, sent.invoice_total, sent.item_count)
            IS DISTINCT FROM (held.customer_id, held.country, held.invoice_total, held.item_count)
        THEN 'differs' ELSE 'same' END AS status,
    coalesce(messages, 0) AS message_count,
    sent.invoice_total AS log_total, held.invoice_total AS store_total
FROM first_messages sent
JOIN (SELECT invoice_no, count(*) AS messages FROM decoded_messages GROUP BY ALL) USING (invoice_no)
FULL JOIN invoices held USING (invoice_no)
"""


def message_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types found in messages, with first and last seen times."""
    return log_checks.message_field_census(
        INVOICE_MESSAGES.read_spread(spark, data_dir)
    )


MESSAGE_FIELD_CENSUS_SQL = f"""
WITH {sql.DECODED_MESSAGES},
objects AS (
    SELECT logged_at, 'invoice' AS scope, doc AS object FROM message_objects
    UNION ALL
    SELECT logged_at, 'item', unnest(json_extract(doc, '$.Items[*]')) FROM message_objects),
members AS (
    SELECT logged_at, scope, unnest(json_keys(object)) AS field_name,
        unnest(json_type(object, '$.*')) AS kind
    FROM objects WHERE json_type(object) = 'OBJECT')
SELECT scope, field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(kind)
        ELSE 'number' END AS json_type,
    count(*) AS occurrences, min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at,
    if(scope = 'item',
        field_name IN ('StockCode', 'Description', 'Quantity', 'UnitPrice', 'TotalPrice'),
        field_name IN ('InvoiceNo', 'CustomerID', 'InvoiceDate', 'Country', 'Items',
            'InvoiceTotal', 'received_at')) AS in_schema
FROM members GROUP BY ALL
"""


def log_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log partition's offset range, gaps, and unusable or misplaced message counts."""
    return log_checks.log_partition_health(
        INVOICE_MESSAGES.read_spread(spark, data_dir)
    )


LOG_PARTITION_HEALTH_SQL = f"""
WITH {sql.DECODED_MESSAGES}
SELECT log_partition, count(*) AS message_count, min(log_offset) AS first_offset,
    max(log_offset) AS last_offset, coalesce(sum(step - 1), 0)::BIGINT AS missing_offsets,
    count(*) FILTER (invoice_no IS NULL) AS unusable_messages,
    count(invoice_no) FILTER (message_key IS DISTINCT FROM encode(nullif(invoice_no, '')))
        AS misplaced_messages,
    max(logged_at) AS last_logged_at
FROM (SELECT *, log_offset - lag(log_offset) OVER (PARTITION BY log_partition ORDER BY log_offset)
          AS step
      FROM decoded_messages)
GROUP BY log_partition
"""


def amended_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices that were resent with changes, which the store has not applied."""
    return log_checks.amended_resends(INVOICE_MESSAGES.read_spread(spark, data_dir))


AMENDED_RESENDS_SQL = f"""
WITH {sql.DECODED_MESSAGES},
versions AS (
    SELECT *, {sql.MESSAGE_ITEMS} AS line_items, count(*) OVER (PARTITION BY invoice_no) AS n,
        row_number() OVER (PARTITION BY invoice_no ORDER BY log_rank) AS version
    FROM decoded_messages)
SELECT invoice_no, a.n AS message_count,
    concat_ws(',',
        if(a.customer_id IS DISTINCT FROM z.customer_id, 'customer_id', NULL),
        if(a.invoice_date IS DISTINCT FROM z.invoice_date, 'invoice_date', NULL),
        if(a.country IS DISTINCT FROM z.country, 'country', NULL),
        if(a.line_items IS DISTINCT FROM z.line_items, 'line_items', NULL),
        if(a.invoice_total IS DISTINCT FROM z.invoice_total, 'invoice_total', NULL))
        AS changed_fields,
    a.invoice_total AS first_total, z.invoice_total AS last_total, z.logged_at AS amended_at
FROM versions a JOIN versions z USING (invoice_no)
WHERE a.version = 1 AND z.version = z.n AND changed_fields <> ''
"""
