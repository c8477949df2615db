"""Customer reports: statements, RFM scores, cohort retention and revenue concentration."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import days_between, format_month
from tallyhouse.functions.invoices import total_or_zero
from tallyhouse.functions.money import sum_amounts, safe_divide
from tallyhouse.operators.ordering import (
    partition_sum,
    max_before,
    running_sum,
    with_running_aggregates,
)
from tallyhouse.reports.overview import aggregate_spend_by_customer
from tallyhouse.schemas import DATE, WIDE_AMOUNT
from tallyhouse.workspace import checkpoint

_MAX_SCORE = 5


def filter_purchases(invoices: DataFrame) -> DataFrame:
    """Return invoices that have a customer, a date and a positive total."""
    return invoices.filter(
        F.isnotnull("customer_id")
        & F.isnotnull("invoice_date")
        & (F.col("invoice_total") > 0)
    )


def customer_statement(invoices: DataFrame) -> DataFrame:
    """List each customer's dated invoices with a running total and days since the previous one.

    Invoices are numbered by date, with ties broken by ingestion order.
    """
    dated_invoices = invoices.filter(
        F.isnotnull("customer_id") & F.isnotnull("invoice_date")
    )
    statement = with_running_aggregates(
        dated_invoices.select(
            "invoice_no", "customer_id", "invoice_date", "ingest_seq", total_or_zero()
        ),
        ["customer_id"],
        ["invoice_date", "ingest_seq"],
        statement_pos=running_sum(F.lit(1)),
        running_total=running_sum(F.col("invoice_total").cast(WIDE_AMOUNT)),
        previous_date=max_before(F.col("invoice_date")),
    )
    return statement.select(
        "invoice_no",
        "customer_id",
        "statement_pos",
        "invoice_date",
        "invoice_total",
        "running_total",
        days_between(F.col("previous_date"), F.col("invoice_date")).alias(
            "days_since_previous"
        ),
    )


def compute_rfm_metrics(invoices: DataFrame) -> DataFrame:
    """Compute ``recency_days``, ``frequency`` and ``monetary`` for each customer.

    Recency is relative to the latest purchase across all customers.
    """
    customers = checkpoint(
        filter_purchases(invoices)
        .groupBy("customer_id")
        .agg(
            F.max("invoice_date").alias("last_purchase"),
            F.count("*").alias("frequency"),
            sum_amounts("invoice_total").alias("monetary"),
        )
    )
    reference_date = customers.agg(F.max("last_purchase")).scalar()
    recency = days_between(F.col("last_purchase"), reference_date).alias("recency_days")
    return customers.select("customer_id", recency, "frequency", "monetary")


def customer_rfm(invoices: DataFrame) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM).

    Scores are quintiles: 1 + floor(5 * fraction of customers ranked strictly lower), so ties get
    the same score. Only distinct values are ranked, to find each score's lower bound. Customers
    are then compared with those twelve thresholds, which avoids sorting or joining them.
    """
    customers = compute_rfm_metrics(invoices)
    metrics = {
        "r_score": (-F.col("recency_days")).cast(WIDE_AMOUNT),
        "f_score": F.col("frequency").cast(WIDE_AMOUNT),
        "m_score": F.col("monetary"),
    }
    quintiles = range(1, _MAX_SCORE)

    metric_values = customers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    ranked = with_running_aggregates(
        metric_values.groupBy("score", "merit").count(),
        ["score"],
        ["merit"],
        not_better=running_sum(F.col("count")),
        everyone=partition_sum(F.col("count")),
    )
    count_below = F.col("not_better") - F.col("count")

    def compute_threshold(score: str, quintile: int) -> Column:
        meets_quintile = (F.col("score") == score) & (
            count_below * _MAX_SCORE >= F.col("everyone") * quintile
        )
        return F.min(F.when(meets_quintile, F.col("merit"))).alias(
            f"{score}_{quintile}"
        )

    def count_thresholds_met(score: str) -> Column:
        conditions = (
            metrics[score] >= F.col("thresholds")[f"{score}_{q}"] for q in quintiles
        )
        return sum(F.when(condition, 1).otherwise(0) for condition in conditions)

    thresholds = ranked.agg(
        F.struct(*(compute_threshold(score, q) for score in metrics for q in quintiles))
    )
    return (
        customers.withColumn("thresholds", thresholds.scalar())
        .withColumns({score: count_thresholds_met(score) + 1 for score in metrics})
        .drop("thresholds")
    )


def cohort_retention(invoices: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    month = F.trunc(F.col("invoice_date").cast(DATE), "month").alias("month")
    # Both windows run over monthly aggregates, so neither grows with a customer's invoice count.
    monthly_activity = (
        filter_purchases(invoices)
        .groupBy("customer_id", month)
        .agg(sum_amounts("invoice_total").alias("spent"))
        .withColumn(
            "first_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    cohorts = monthly_activity.groupBy(
        format_month(F.col("first_month")).alias("cohort_month"),
        F.months_between("month", "first_month").cast("int").alias("months_since"),
    ).agg(F.count("*").alias("active_customers"), F.sum("spent").alias("revenue"))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        "months_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        safe_divide(F.col("active_customers"), cohort_size).alias("retention"),
        "revenue",
    )


def revenue_concentration(invoices: DataFrame) -> DataFrame:
    """Rank customers with positive spend and compute their cumulative share of that spend."""
    spend = F.col("total_spent")
    customers = aggregate_spend_by_customer(
        invoices.filter(F.isnotnull("customer_id"))
    ).filter(spend > 0)
    ranked = with_running_aggregates(
        customers.select("customer_id", "total_spent"),
        [],
        [spend.desc(), "customer_id"],
        place=running_sum(F.lit(1)),
        cumulative_spent=running_sum(spend),
        all_spent=partition_sum(spend),
    )
    share = safe_divide(F.col("cumulative_spent"), F.col("all_spent")).alias(
        "cumulative_share"
    )
    return ranked.select(
        "customer_id", "place", "total_spent", "cumulative_spent", share
    )
