"""CLI subcommand implementations.

Each takes a SparkSession followed by its arguments: positional ones are paths or names, and
keyword-only ones become options. A ``log`` is a folder or ``kafka://servers/topic``, with connector
options as a URL query string. A ``job`` is the folder for a stream's checkpoints and tables. A
MongoDB ``namespace`` is ``database.collection``.
"""

from collections.abc import Mapping
from decimal import Decimal
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.models.catalog import MODELS, get_next_cutoff
from tallyhouse.models.forecast import forecast_revenue
from tallyhouse.plans import dashboard, maintenance, store_loads
from tallyhouse.plans.admission import PublishCounts, publish_documents
from tallyhouse.plans.end_to_end import run_end_to_end
from tallyhouse.plans.load_files import (
    SEND_BATCH_SIZE,
    FileLoader,
    LoadCounts,
    LoadHistory,
)
from tallyhouse.plans.prepare import PrepareCounts, prepare_invoices
from tallyhouse.plans.repair import RepairCounts, repair_requests
from tallyhouse.plans.sales_mart import build_sales_mart
from tallyhouse.plans.standardize import standardize_store
from tallyhouse.plans.store_loads import InsertCounts, UpsertCounts
from tallyhouse.queries import get_all_queries
from tallyhouse.reports import (
    browse,
    customers,
    estimates,
    export_checks,
    loads,
    products,
    revenue,
    store_checks,
)
from tallyhouse.schemas import LOAD_ATTEMPT_SCHEMA, REQUEST_SCHEMA
from tallyhouse.sources import mongodb
from tallyhouse.sources.csv_files import read_sales_csv, read_sales_header
from tallyhouse.sources.drop_folder import DropFolder
from tallyhouse.sources.folders import Report, Versions, staged
from tallyhouse.sources.message_log import open_log
from tallyhouse.sources.segments import DEFAULT_BATCH_SIZE
from tallyhouse.sources.store import InvoiceStore, read_invoices
from tallyhouse.streaming import monitors, sales
from tallyhouse.streaming.admission import RequestAdmission
from tallyhouse.streaming.dashboard import LiveDashboard
from tallyhouse.streaming.ingest import FolderIngest, LogIngest
from tallyhouse.streaming.job import TRIGGER_SECONDS, StreamJob
from tallyhouse.streaming.watch import FolderWatcher

Choice = TypeVar("Choice")

_BYTES_PER_BATCH = 256 << 20

_ANALYSES = (
    revenue.revenue_rollup,
    revenue.daily_revenue_trend,
    estimates.total_quantiles,
    customers.customer_statement,
    customers.customer_rfm,
    customers.cohort_retention,
    customers.revenue_concentration,
    products.top_products_per_country,
    products.product_catalog,
    products.price_history,
    products.match_returns,
    products.product_pairs,
    products.product_families,
    products.frequent_baskets,
    store_checks.audit_invoice_totals,
    store_checks.double_billing,
    store_checks.ingest_lag,
)
_LOG_VIEWS = {
    "countries": sales.CountryRevenue,
    "days": sales.DailyRevenue,
    "products": sales.ProductSales,
    "overview": sales.ApproximateOverview,
    "traffic": monitors.LogTraffic,
}


def profile(
    spark: SparkSession, csv: str, *, no_line_breaks: bool = False
) -> list[DataFrame]:
    """Show the size, header, missing keys and first lines of a sales export."""
    lines = read_sales_csv(spark, csv, line_breaks=not no_line_breaks)
    return [
        export_checks.profile_input(lines, read_sales_header(spark, csv)),
        export_checks.preview_lines(lines).drop("line_seq"),
    ]


def prepare(
    spark: SparkSession,
    csv: str,
    output: str,
    *,
    file_per_invoice: bool = False,
    no_line_breaks: bool = False,
    compression: str = "gzip",
) -> PrepareCounts:
    """Convert a sales export to nested JSON invoices."""
    return prepare_invoices(
        spark,
        csv,
        output,
        file_per_invoice=file_per_invoice,
        line_breaks=not no_line_breaks,
        compression=compression,
    )


def publish(
    spark: SparkSession, documents: str, log: str, output: str
) -> PublishCounts:
    """Validate a folder of JSON Lines invoices and publish the valid ones."""
    return publish_documents(spark, documents, open_log(spark, log), output)


def load(
    spark: SparkSession,
    folder: str,
    log: str,
    history: str,
    *,
    limit: int = 0,
    retry: bool = False,
    send_size: int = SEND_BATCH_SIZE,
) -> LoadCounts:
    """Validate a folder of invoice files and publish the valid ones, or resume a stopped run."""
    loader = FileLoader(spark, open_log(spark, log), history, send_size)
    return loader.load_folder(folder, limit, retry)


def load_report(spark: SparkSession, history: str) -> list[DataFrame]:
    """Summarise load runs, send outages, and the files that are still unsent."""
    load_history = LoadHistory(spark, history)
    runs = load_history.runs()
    attempts = load_history.attempts()
    return [
        loads.summarize_load_runs(runs, attempts),
        loads.find_send_outages(attempts),
        loads.find_files_to_retry(attempts),
    ]


def load_progress(spark: SparkSession, history: str, *, every: int = 10) -> DataFrame:
    """Show each run's successes, errors and throughput over time, latest first."""
    load_history = LoadHistory(spark, history)
    progress = loads.load_progress(load_history.runs(), load_history.attempts(), every)
    return progress.orderBy("run_id", "attempt_no", ascending=False)


def admit(
    spark: SparkSession, requests: str, log: str, job: str, *, follow: bool = False
) -> DataFrame:
    """Validate, respond to and publish the requests that arrive in a Parquet folder."""
    admission = RequestAdmission(spark, open_log(spark, log), job)
    _run(admission, follow, _read_table_stream(spark, requests, REQUEST_SCHEMA))
    return admission.counters.read()


def repair(
    spark: SparkSession, quarantine: str, store: str, log: str, outcome: str
) -> RepairCounts:
    """Repair the requests quarantined during admission and publish the missing invoices."""
    rejected = spark.read.parquet(quarantine)
    stored = read_invoices(spark, store)
    return repair_requests(
        rejected, stored, open_log(spark, log), Report(spark, outcome)
    )


def ingest(
    spark: SparkSession,
    log: str,
    store: str,
    job: str,
    *,
    follow: bool = False,
    batch_size: int = DEFAULT_BATCH_SIZE,
    mirror_to: str | None = None,
) -> DataFrame:
    """Stream the message log into the store."""
    mirror = (
        partial(mongodb.write_collection, namespace=mirror_to) if mirror_to else None
    )
    stream = LogIngest(InvoiceStore(spark, store).ensure(), job, mirror)
    _run(stream, follow, open_log(spark, log).stream(batch_size))
    return stream.audit.read().orderBy("batch_id", ascending=False)


def live_dashboard(
    spark: SparkSession,
    log: str,
    store: str,
    job: str,
    *,
    follow: bool = False,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Stream the message log into the store, and publish the dashboard after every batch."""
    stream = LiveDashboard(InvoiceStore(spark, store).ensure(), job)
    stream.refresh()
    _run(stream, follow, open_log(spark, log).stream(batch_size))
    return stream.read().orderBy("panel", "place")


def watch(
    spark: SparkSession,
    folder: str,
    store: str,
    job: str,
    *,
    follow: bool = False,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Stream files from a drop folder directly into the store."""
    stream = FolderIngest(InvoiceStore(spark, store).ensure(), job)
    watcher = FolderWatcher(DropFolder(spark, folder), f"{job}/spool")
    watcher.poll()
    if follow:
        streaming_query = stream.start(watcher.stream(batch_size))
        while not streaming_query.awaitTermination(TRIGGER_SECONDS):
            watcher.poll()
    else:
        stream.catch_up(watcher.stream(batch_size))
    return stream.audit.read().orderBy("batch_id", ascending=False)


def run_all(spark: SparkSession, csv: str, folder: str) -> list[DataFrame]:
    """Run the end-to-end pipeline from a sales export to revenue per country."""
    return run_end_to_end(spark, csv, folder).read_together("stages", "countries")


def create_store(
    spark: SparkSession, store: str, *, copy_of: str | None = None
) -> None:
    """Create a store, either empty or as a copy of another store or a Parquet table."""
    InvoiceStore(spark, store).create(
        read_invoices(spark, copy_of) if copy_of else None
    )


def bulk_load(
    spark: SparkSession, entries: str, store: str, outcome: str
) -> InsertCounts:
    """Insert typed invoices from a Parquet table, skipping those already in the store."""
    target = InvoiceStore(spark, store)
    return store_loads.bulk_load(
        spark.read.parquet(entries), target, Report(spark, outcome)
    )


def upsert(spark: SparkSession, entries: str, store: str, outcome: str) -> UpsertCounts:
    """Upsert corrected invoices from a Parquet table into the store."""
    target = InvoiceStore(spark, store)
    return store_loads.upsert(
        spark.read.parquet(entries), target, Report(spark, outcome)
    )


def backfill(
    spark: SparkSession,
    csv: str,
    store: str,
    outcome: str,
    *,
    no_line_breaks: bool = False,
) -> InsertCounts:
    """Insert invoices from a sales export, skipping those already in the store."""
    lines = read_sales_csv(spark, csv, line_breaks=not no_line_breaks)
    return store_loads.backfill(
        lines, InvoiceStore(spark, store), Report(spark, outcome)
    )


def compact(
    spark: SparkSession, store: str, *, everything: bool = False
) -> dict[str, int]:
    """Compact the store's small files into a few files per invoice month."""
    return {
        "invoices_rewritten": maintenance.compact(
            InvoiceStore(spark, store), everything
        )
    }


def standardize(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Write a copy of the store with one spelling per country and product; show what changed."""
    mapping = standardize_store(read_invoices(spark, store), output)
    return mapping.filter(mapping.spelling != mapping.standard_spelling)


def sales_mart(spark: SparkSession, store: str, mart: str) -> None:
    """Rebuild the line item fact table and the customer, product and date dimensions."""
    build_sales_mart(read_invoices(spark, store), Report(spark, mart))


def superseded(spark: SparkSession, path: str) -> list[str]:
    """List the paths of a store, report or live table that are no longer needed."""
    return Versions(spark, path).superseded()


def import_mongodb(spark: SparkSession, namespace: str, store: str) -> None:
    """Create a store from a MongoDB collection."""
    InvoiceStore(spark, store).create(mongodb.read_collection(spark, namespace))


def export_mongodb(spark: SparkSession, store: str, namespace: str) -> None:
    """Copy the store to a MongoDB collection."""
    mongodb.write_collection(read_invoices(spark, store), namespace)


def overview(spark: SparkSession, store: str, report: str) -> list[DataFrame]:
    """Refresh the tables of the overview page."""
    page = Report(spark, report)
    dashboard.publish_overview(read_invoices(spark, store), page)
    return page.read_together(
        "headline", "top_countries", "top_customers", "recent_invoices"
    )


def analytics(spark: SparkSession, store: str, report: str) -> list[DataFrame]:
    """Refresh the tables of the analytics page."""
    page = Report(spark, report)
    dashboard.publish_analytics(read_invoices(spark, store), page)
    return page.read_together("country_shares", "total_histogram")


def monthly_revenue(spark: SparkSession, store: str, report: str) -> DataFrame:
    """Refresh the saved report of revenue per month and country."""
    return maintenance.refresh_monthly_revenue(
        InvoiceStore(spark, store), Report(spark, report)
    )


def invoice(spark: SparkSession, store: str, number: str) -> DataFrame:
    """Show one invoice and its line items."""
    return browse.invoice_details(read_invoices(spark, store), number).orderBy(
        "item_pos"
    )


def countries(spark: SparkSession, store: str) -> DataFrame:
    """List the countries to filter by, each with its largest total and number of invoices."""
    return browse.get_country_filter_options(read_invoices(spark, store)).orderBy(
        "place"
    )


def find(
    spark: SparkSession,
    store: str,
    *,
    country: str | None = None,
    min_total: Decimal = Decimal(0),
    max_total: Decimal | None = None,
) -> DataFrame:
    """Show and count invoices, filtered by country and a range of totals."""
    invoices = read_invoices(spark, store)
    return browse.list_invoices_with_count(
        browse.filter_invoices(invoices, country, min_total, max_total)
    )


def export(
    spark: SparkSession,
    store: str,
    folder: str,
    *,
    country: str | None = None,
    min_total: Decimal = Decimal(0),
    max_total: Decimal | None = None,
) -> dict[str, int]:
    """Export invoice summaries as CSV."""
    invoices = read_invoices(spark, store)
    exported_count = dashboard.export_invoices(
        invoices, folder, country, min_total, max_total
    )
    return {"invoices_exported": exported_count}


def analyse(
    spark: SparkSession, name: str, store: str, *, output: str | None = None
) -> DataFrame | None:
    """Run an analysis such as customer_rfm on a store; show its result or write it as Parquet."""
    analysis = _resolve_choice(
        {function.__name__: function for function in _ANALYSES}, name
    )
    return _write_or_return(analysis(read_invoices(spark, store)), output)


def train(spark: SparkSession, name: str, store: str, model: str) -> None:
    """Learn and save a model: segments, repeat-purchase, recommendations or unusual-invoices."""
    _resolve_choice(MODELS, name).train(read_invoices(spark, store), model)


def apply(
    spark: SparkSession, name: str, store: str, model: str, *, output: str | None = None
) -> DataFrame | None:
    """Apply a saved model to a store; show its result or write it as Parquet."""
    return _write_or_return(
        _resolve_choice(MODELS, name).apply(read_invoices(spark, store), model), output
    )


def forecast(
    spark: SparkSession, store: str, *, output: str | None = None
) -> DataFrame | None:
    """Forecast each country's daily revenue for the four weeks after the latest invoice."""
    invoices = read_invoices(spark, store)
    return _write_or_return(
        forecast_revenue(revenue.daily_revenue(invoices), get_next_cutoff(invoices)),
        output,
    )


def live(
    spark: SparkSession, view: str, log: str, job: str, *, follow: bool = False
) -> DataFrame:
    """Maintain a streaming view of the log: countries, days, products, overview or traffic."""
    stream = _resolve_choice(_LOG_VIEWS, view)(spark, job)
    _run(stream, follow, open_log(spark, log).stream())
    return stream.read()


def live_customers(
    spark: SparkSession, store: str, log: str, job: str, *, follow: bool = False
) -> DataFrame:
    """Maintain a running total of spend per customer, bootstrapped from the store."""
    stream = sales.CustomerTotals(spark, job)
    stream.start_from(read_invoices(spark, store))
    _run(stream, follow, open_log(spark, log).stream())
    return stream.read()


def counters(
    spark: SparkSession,
    attempts: str,
    job: str,
    *,
    resets: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Count invoices sent, revenue and send errors, overall or between resets."""
    if resets:
        stream = monitors.PeriodCounters(spark, resets, job)
    else:
        stream = monitors.SendCounters(spark, job)
    _run(stream, follow, _read_attempt_stream(spark, attempts))
    return stream.read()


def reset_counters(spark: SparkSession, resets: str) -> None:
    """Reset the counters to zero, preserving the values for earlier periods."""
    monitors.reset_counters(spark, resets)


def error_rate(
    spark: SparkSession, attempts: str, job: str, *, follow: bool = False
) -> DataFrame:
    """Monitor the failure rate of load attempts over a one-minute sliding window."""
    stream = monitors.ErrorRate(spark, job)
    _run(stream, follow, _read_attempt_stream(spark, attempts))
    return stream.read()


def delivery_check(
    spark: SparkSession, attempts: str, log: str, job: str, *, follow: bool = False
) -> DataFrame:
    """List the acknowledged sends that never reached the log."""
    stream = monitors.DeliveryCheck(spark, job)
    _run(
        stream,
        follow,
        _read_attempt_stream(spark, attempts),
        open_log(spark, log).stream(),
    )
    return stream.resend.read()


def query(
    spark: SparkSession, name: str, data_dir: str, *, output: str | None = None
) -> DataFrame | None:
    """Run a predefined query over a folder of tables; show its result or write it as Parquet."""
    return _write_or_return(
        _resolve_choice(get_all_queries(), name)(spark, data_dir), output
    )


def _write_or_return(result: DataFrame, output: str | None) -> DataFrame | None:
    if output is None:
        return result
    with staged(result.sparkSession, output) as staging_path:
        result.write.parquet(staging_path)
    return None


def _run(job: StreamJob, follow: bool, *sources: DataFrame) -> None:
    if follow:
        job.start(*sources).awaitTermination()
    else:
        job.catch_up(*sources)


def _read_attempt_stream(spark: SparkSession, path: str) -> DataFrame:
    return _read_table_stream(spark, path, LOAD_ATTEMPT_SCHEMA)


def _read_table_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", _BYTES_PER_BATCH
    )
    return reader.parquet(path)


def _resolve_choice(choices: Mapping[str, Choice], name: str) -> Choice:
    if name not in choices:
        raise ValueError(f"{name!r} is not one of: {', '.join(sorted(choices))}")
    return choices[name]
