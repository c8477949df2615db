"""Write the tables that back the dashboard pages.

A DataFrame lists its files once, at creation, and store files are immutable. All tables of a page
therefore reflect the same snapshot of the store, even while the stream continues to write.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import observe_metrics
from tallyhouse.reports import browse, overview
from tallyhouse.sources import folders
from tallyhouse.sources.csv_files import write_summary_csv

_log = logging.getLogger(__name__)


def publish_overview(invoices: DataFrame, report: folders.Report) -> None:
    """Write ``headline``, ``top_countries``, ``top_customers`` and ``recent_invoices``."""
    report.publish(
        {
            "headline": overview.compute_headline_metrics(invoices),
            "top_countries": overview.top_countries(invoices),
            "top_customers": overview.top_customers(invoices),
            "recent_invoices": overview.recent_invoices(invoices),
        }
    )


def publish_analytics(invoices: DataFrame, report: folders.Report) -> None:
    """Write ``country_stats``, ``total_histogram`` and ``country_shares``."""
    with report.edition() as add_table:
        stats = add_table("country_stats", overview.country_stats(invoices))
        add_table("country_shares", overview.country_shares(stats))
        add_table("total_histogram", overview.total_histogram(invoices))


def export_invoices(
    invoices: DataFrame,
    folder: str,
    country: str | None = None,
    min_total: browse.Bound = 0,
    max_total: browse.Bound = None,
) -> int:
    """Export summaries of the matching invoices as CSV and return the row count.

    The default lower bound of 0 excludes credit notes. ``folder`` must not exist yet.
    """
    matching = browse.filter_invoices(invoices, country, min_total, max_total)
    summaries, metrics = observe_metrics(
        browse.invoice_summary(matching), exported=F.count("*")
    )
    with folders.staged(invoices.sparkSession, folder) as staging:
        write_summary_csv(summaries, staging)
    exported_count = metrics.get["exported"]
    _log.info("Exported %d invoices to %s", exported_count, folder)
    return exported_count
