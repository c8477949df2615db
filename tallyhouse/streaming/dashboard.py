"""Streaming ingestion that refreshes all dashboard panels from a single store snapshot."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.invoices import country_or_unknown, total_or_zero
from tallyhouse.functions.money import sum_amounts, coalesce_zero
from tallyhouse.operators.ordering import number_rows
from tallyhouse.reports.overview import get_top_k_rows
from tallyhouse.schemas import INT, LONG, STRING, WIDE_AMOUNT
from tallyhouse.sources.folders import Report
from tallyhouse.sources.store import InvoiceStore
from tallyhouse.streaming.ingest import LogIngest

_TOP_N = 10


class LiveDashboard(LogIngest):
    """Streams the log into a store and publishes the dashboard after every batch.

    Each dashboard version saves its aggregates by customer and country, and records the store
    snapshot they cover. The next refresh reads only newer invoices, so a restart never causes
    double counting. Readers see the previous version until the new one is committed.
    """

    def __init__(self, store: InvoiceStore, folder: str):
        super().__init__(store, folder)
        self.dashboard = Report(self.spark, f"{folder}/dashboard")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        super().write_batch(batch, batch_id)
        self.refresh()

    def read(self) -> DataFrame:
        """Read the ``total``, ``countries``, ``customers``, ``recent`` and ``choices`` panels."""
        return self.dashboard.read("panels")

    def refresh(self) -> None:
        """Publish a new version if the store has changed. Corrections force a full recompute."""
        snapshot = self.store.state()
        last_refresh = self.dashboard.note()
        is_incremental = last_refresh.get("corrections") == snapshot.corrections
        if is_incremental and last_refresh["last_seq"] == snapshot.last_seq:
            return
        since = (
            (last_refresh["version"], last_refresh["last_seq"])
            if is_incremental
            else (0, 0)
        )
        new_invoices = self.store.read_since(snapshot, *since).withColumns(
            {
                "invoice_count": F.lit(1),
                "amount": total_or_zero(),
                "largest": total_or_zero(),
            }
        )
        totals = new_invoices.select(
            "customer_id", "country", "invoice_count", "amount", "largest"
        )
        latest = new_invoices.select(
            "invoice_no", "ingest_seq", "invoice_count", "amount"
        )
        if is_incremental:
            previous_totals, previous_latest = self.dashboard.read_together(
                "sums", "latest"
            )
            totals = totals.unionByName(previous_totals)
            latest = latest.unionByName(previous_latest)

        metadata = {"version": snapshot.version, "last_seq": snapshot.last_seq}
        with self.dashboard.edition(
            **metadata, corrections=snapshot.corrections
        ) as write_table:
            totals = write_table(
                "sums", _aggregate_totals(totals, "customer_id", "country")
            )
            latest = write_table(
                "latest", latest.orderBy(F.desc("ingest_seq")).limit(_TOP_N)
            )
            write_table("panels", _build_panels(totals, latest))


def _aggregate_totals(totals: DataFrame, *keys: Column | str) -> DataFrame:
    return totals.groupBy(*keys).agg(
        coalesce_zero(F.sum("invoice_count")).alias("invoice_count"),
        sum_amounts("amount").alias("amount"),
        F.max("largest").alias("largest"),
    )


def _build_panels(totals: DataFrame, latest: DataFrame) -> DataFrame:
    def to_panel(name: str, df: DataFrame, label_col: str | None = None) -> DataFrame:
        return df.select(
            F.lit(name).alias("panel"),
            F.col("place").cast(INT),
            (F.col(label_col) if label_col else F.lit(None))
            .cast(STRING)
            .alias("label"),
            F.col("invoice_count").cast(LONG),
            F.col("amount").cast(WIDE_AMOUNT),
        )

    def get_top_n(df: DataFrame, key: str) -> DataFrame:
        return get_top_k_rows(df, [F.desc("amount"), F.asc_nulls_last(key)], _TOP_N)

    country_totals = _aggregate_totals(totals.dropna(subset="country"), "country")
    choices = number_rows(
        country_totals.withColumn("amount", F.col("largest")), ["country"], "place"
    )
    panels = [
        to_panel("total", _aggregate_totals(totals).withColumn("place", F.lit(1))),
        to_panel(
            "countries",
            get_top_n(_aggregate_totals(totals, country_or_unknown()), "country"),
            "country",
        ),
        to_panel(
            "customers",
            get_top_n(_aggregate_totals(totals, "customer_id"), "customer_id"),
            "customer_id",
        ),
        to_panel(
            "recent",
            get_top_k_rows(latest, [F.desc("ingest_seq")], _TOP_N),
            "invoice_no",
        ),
        to_panel("choices", choices.rows, "country"),
    ]
    return reduce(DataFrame.union, panels)
