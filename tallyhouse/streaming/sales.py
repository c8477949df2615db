"""Streaming sales aggregates over the message stream, deduplicated by invoice number."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.invoices import (
    country_or_unknown,
    invoice_day,
    select_item_fields,
)
from tallyhouse.functions.money import sum_amounts, coalesce_zero
from tallyhouse.operators.messages import decode_valid_messages
from tallyhouse.operators.ordering import number_rows
from tallyhouse.operators.uniqueness import get_new_invoices
from tallyhouse.reports.estimates import SKETCH_BITS
from tallyhouse.schemas import (
    BINARY,
    DATE,
    INT,
    LOG_ORDER,
    LONG,
    TIMESTAMP_NTZ,
    STRING,
    WIDE_AMOUNT,
    record,
)
from tallyhouse.sources.live_tables import (
    BEFORE_FIRST_BATCH,
    LiveTable,
    open_invoice_number_index,
)
from tallyhouse.streaming.job import StreamJob
from tallyhouse.workspace import checkpoint

LATE_AFTER_HOURS = 168


class LiveSales(StreamJob):
    """Incrementally aggregates the first message per invoice number, in log order, into ``totals``.

    Spark's streaming ``dropDuplicates`` keeps an arbitrary duplicate within a batch, and resent
    invoices may be amended. Each batch is therefore deduplicated against an index of processed
    invoice numbers. New invoices are merged into the affected totals first, and only then added
    to the index. Steps that already completed are skipped on replay.

    Subclasses define ``facts`` (the required invoice columns), ``keys`` (the grouping key schema)
    and ``figures`` (the metric schema).
    """

    facts: tuple[str, ...]
    keys: StructType
    figures: StructType

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        totals_schema = StructType([*self.keys, *self.figures])
        self._ledger = open_invoice_number_index(spark, f"{folder}/ledger")
        self.totals = LiveTable(
            spark, f"{folder}/totals", totals_schema, self.keys.names
        )

    @abstractmethod
    def summarise(self, invoices: DataFrame) -> DataFrame:
        """Aggregate ``invoices`` into metrics per grouping key."""

    def merges(self) -> dict[str, Column]:
        """Return the merge expressions for non-additive metrics."""
        return {}

    def read(self) -> DataFrame:
        """Return the current aggregates."""
        return self.totals.read()

    def transform(self, messages: DataFrame) -> DataFrame:
        columns = dict.fromkeys(["invoice_no", *LOG_ORDER, *self.facts])
        return decode_valid_messages(messages).select(*columns)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_invoices = checkpoint(
            get_new_invoices(batch_df, LOG_ORDER, self._ledger.candidates)
        )
        self.totals.accumulate(self.summarise(new_invoices), batch_id, **self.merges())
        self._ledger.update(new_invoices, batch_id)


class CountryRevenue(LiveSales):
    """Ranks all countries by revenue in the ``ranking`` table."""

    facts = ("country", "invoice_total")
    keys = record(country=STRING)
    figures = record(invoice_count=LONG, revenue=WIDE_AMOUNT)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        ranking_schema = StructType([*self.keys, *record(place=INT), *self.figures])
        self.ranking = LiveTable(spark, f"{folder}/ranking", ranking_schema)

    def summarise(self, invoices: DataFrame) -> DataFrame:
        return invoices.groupBy(country_or_unknown()).agg(
            F.count("*").alias("invoice_count"),
            sum_amounts("invoice_total").alias("revenue"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        super().write_batch(batch_df, batch_id)
        ranked = number_rows(
            self.totals.read(), [F.desc("revenue"), "country"], "place"
        )
        self.ranking.replace(ranked.rows, batch_id)

    def read(self) -> DataFrame:
        return self.ranking.read()


class CustomerTotals(LiveSales):
    """Tracks invoice count, total spend and latest invoice date per customer."""

    facts = ("customer_id", "invoice_date", "invoice_total")
    keys = record(customer_id=LONG)
    figures = record(
        invoice_count=LONG, total_spent=WIDE_AMOUNT, last_invoice_date=TIMESTAMP_NTZ
    )

    def start_from(self, stored_invoices: DataFrame) -> None:
        """Seed the state from stored invoices. This is a no-op once the stream has run."""
        if not self._ledger.has(BEFORE_FIRST_BATCH):
            self.totals.seed(self.summarise(stored_invoices))
            self._ledger.seed(stored_invoices)

    def summarise(self, invoices: DataFrame) -> DataFrame:
        return invoices.groupBy("customer_id").agg(
            F.count("*").alias("invoice_count"),
            sum_amounts("invoice_total").alias("total_spent"),
            F.max("invoice_date").alias("last_invoice_date"),
        )

    def merges(self) -> dict[str, Column]:
        return {"last_invoice_date": F.max("last_invoice_date")}


class DailyRevenue(LiveSales):
    """Tracks revenue per invoice day. Late-arriving invoices update their day with no cutoff."""

    facts = ("invoice_date", "invoice_total", "logged_at")
    keys = record(invoice_day=DATE)
    figures = record(invoice_count=LONG, revenue=WIDE_AMOUNT, late_invoices=LONG)

    def summarise(self, invoices: DataFrame) -> DataFrame:
        delay = F.col("logged_at") - F.col("invoice_date")
        is_late = delay > F.make_dt_interval(hours=F.lit(LATE_AFTER_HOURS))
        return invoices.groupBy(invoice_day()).agg(
            F.count("*").alias("invoice_count"),
            sum_amounts("invoice_total").alias("revenue"),
            F.count_if(is_late).alias("late_invoices"),
        )


class ProductSales(LiveSales):
    """Tracks line count, invoice count, net units and revenue per product."""

    facts = ("line_items",)
    keys = record(stock_code=STRING)
    figures = record(
        line_count=LONG, invoice_count=LONG, net_units=LONG, revenue=WIDE_AMOUNT
    )

    def transform(self, messages: DataFrame) -> DataFrame:
        pruned_items = select_item_fields("stock_code", "quantity", "total_price")
        return super().transform(messages).withColumn("line_items", pruned_items)

    def summarise(self, invoices: DataFrame) -> DataFrame:
        items = invoices.select("invoice_no", F.inline("line_items"))
        return (
            items.filter(F.isnotnull("stock_code"))
            .groupBy("stock_code")
            .agg(
                F.count("*").alias("line_count"),
                F.count_distinct("invoice_no").alias("invoice_count"),
                coalesce_zero(F.sum("quantity")).alias("net_units"),
                sum_amounts("total_price").alias("revenue"),
            )
        )


class ApproximateOverview(LiveSales):
    """Tracks five overview metrics. Distinct counts are approximate and count null as one value."""

    facts = ("customer_id", "country", "item_count", "invoice_total")
    keys = record()
    figures = record(
        total_invoices=LONG,
        total_revenue=WIDE_AMOUNT,
        total_items=LONG,
        approx_customers=LONG,
        approx_countries=LONG,
        customer_sketch=BINARY,
        country_sketch=BINARY,
    )

    def summarise(self, invoices: DataFrame) -> DataFrame:
        def build_hll_sketch(column_name: str) -> Column:
            # Hash first, because HLL sketches ignore nulls and empty strings.
            return F.hll_sketch_agg(F.xxhash64(column_name), SKETCH_BITS)

        return invoices.agg(
            F.count("*").alias("total_invoices"),
            sum_amounts("invoice_total").alias("total_revenue"),
            F.sum("item_count").alias("total_items"),
            build_hll_sketch("customer_id").alias("customer_sketch"),
            build_hll_sketch("country").alias("country_sketch"),
        )

    def merges(self) -> dict[str, Column]:
        customer_sketch = F.hll_union_agg("customer_sketch")
        country_sketch = F.hll_union_agg("country_sketch")
        return {
            "customer_sketch": customer_sketch,
            "country_sketch": country_sketch,
            "approx_customers": F.hll_sketch_estimate(customer_sketch),
            "approx_countries": F.hll_sketch_estimate(country_sketch),
        }

    def read(self) -> DataFrame:
        output_columns = [
            field.name for field in self.figures if field.dataType != BINARY
        ]
        return self.totals.read().agg(
            *(coalesce_zero(F.max(name)).alias(name) for name in output_columns)
        )
