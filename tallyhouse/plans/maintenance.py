"""Maintenance jobs for the invoice store and its derived tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.invoices import country_or_unknown, invoice_month, item_count
from tallyhouse.functions.money import sum_amounts
from tallyhouse.schemas import LONG
from tallyhouse.sources.folders import Report
from tallyhouse.sources.store import InvoiceStore, StoreSnapshot, month_of_folder

MIN_INVOICES_PER_TASK = 5000
MAX_INVOICES_PER_TASK = 1_000_000


def compact(store: InvoiceStore, everything: bool = False) -> int:
    """Compact the stream's small files into a few per invoice month and return the row count.

    Only data added since the last compaction is rewritten, unless ``everything`` is set to include
    the existing month partitions. Rows are range-partitioned by month and invoice number, so a
    large month is split across tasks. The new layout is committed only if the row counts match.
    """
    snapshot = store.state()
    # A running stream keeps merging the newest folders, so rewrite them in a separate, short pass.
    tail_folders = store.small_tail(snapshot)
    candidates = (
        name for name in snapshot.folders if everything or month_of_folder(name) is None
    )
    row_count = _rewrite_by_month(
        store, snapshot, [name for name in candidates if name not in tail_folders]
    )
    snapshot = store.state()
    return row_count + _rewrite_by_month(store, snapshot, store.small_tail(snapshot))


def summarize_month_partitions(store: InvoiceStore) -> DataFrame:
    """Summarize the month partitions of a compacted store, grouped by the month in their path."""
    snapshot = store.state()
    invoices = store.read_parts(
        snapshot, [name for name in snapshot.folders if month_of_folder(name)]
    )
    return invoices.groupBy(
        F.regexp_extract("file", "=([^/]+)/", 1).alias("invoice_month")
    ).agg(
        F.count("*").alias("invoice_count"),
        F.sum(item_count()).alias("item_count"),
        sum_amounts("invoice_total").alias("revenue"),
        F.min("invoice_no").alias("first_invoice_no"),
        F.max("invoice_no").alias("last_invoice_no"),
    )


def refresh_monthly_revenue(store: InvoiceStore, report: Report) -> DataFrame:
    """Incrementally refresh and return the saved revenue per month and country.

    The report records a high-water mark of the store and merges in only newer invoices;
    ``added_invoices`` counts those merged since it was built. Months corrected since the last
    refresh are recomputed without scanning the other month partitions.
    """
    snapshot = store.state()
    last_refresh = report.note()
    high_water_mark = {"version": snapshot.version, "last_seq": snapshot.last_seq}
    if "version" not in last_refresh:
        monthly_revenue = _aggregate_monthly_revenue(
            store.read(snapshot), added=F.lit(0)
        )
        report.publish({"monthly_revenue": monthly_revenue}, **high_water_mark)
        return report.read("monthly_revenue")

    stale_months = [
        month
        for month, version in snapshot.corrected_months.items()
        if version > last_refresh["version"]
    ]
    if stale_months or last_refresh["last_seq"] < snapshot.last_seq:
        folder_names = [
            name
            for name in snapshot.folders
            if month_of_folder(name) in (None, *stale_months)
        ]
        invoices_to_recompute = store.read_parts(
            snapshot, folder_names if stale_months else []
        )
        new_invoices = store.read_since(
            snapshot, last_refresh["version"], last_refresh["last_seq"]
        )
        is_stale = F.col("invoice_month").isin(stale_months)
        metric_columns = ("invoice_count", "revenue", "added_invoices")
        monthly_revenue = (
            report.read("monthly_revenue")
            .unionByName(_aggregate_monthly_revenue(new_invoices, added=F.count("*")))
            .filter(~is_stale)
            .unionByName(
                _aggregate_monthly_revenue(
                    invoices_to_recompute, added=F.lit(0)
                ).filter(is_stale)
            )
            .groupBy("invoice_month", "country")
            .agg(*(F.sum(name).alias(name) for name in metric_columns))
        )
        report.publish({"monthly_revenue": monthly_revenue}, **high_water_mark)
    return report.read("monthly_revenue")


def _rewrite_by_month(
    store: InvoiceStore, snapshot: StoreSnapshot, folder_names: list[str]
) -> int:
    if not folder_names:
        return 0
    invoices = store.read_parts(snapshot, folder_names).drop("file")
    row_count = invoices.count()
    parallelism = min(
        row_count // MIN_INVOICES_PER_TASK, store.spark.sparkContext.defaultParallelism
    )
    num_partitions = max(row_count // MAX_INVOICES_PER_TASK + 1, parallelism)
    repartitioned = invoices.repartitionByRange(
        num_partitions, invoice_month(), "invoice_no"
    )
    store.write(snapshot, repartitioned, replacing=folder_names, by_month=True)
    return row_count


def _aggregate_monthly_revenue(invoices: DataFrame, added: Column) -> DataFrame:
    return invoices.groupBy(invoice_month(), country_or_unknown()).agg(
        F.count("*").alias("invoice_count"),
        sum_amounts("invoice_total").alias("revenue"),
        added.cast(LONG).alias("added_invoices"),
    )
