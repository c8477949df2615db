"""Reports on load runs, built from the loader's logs.

The attempt log may have duplicate or missing rows. Every report deduplicates attempts and treats
any outcome other than ``sent`` as an error.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import seconds_between
from tallyhouse.functions.money import sum_amounts, coalesce_zero
from tallyhouse.operators.ordering import (
    max_before,
    running_sum,
    with_running_aggregates,
)
from tallyhouse.schemas import ATTEMPT_KEY


def summarize_load_runs(runs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return file counts, outcome counts, elapsed time and throughput for each run in ``runs``."""
    run_stats = (
        _deduplicate_attempts(attempts, "attempted_at", "outcome")
        .groupBy("run_id")
        .agg(*_outcome_counts(), F.max("attempted_at").alias("attempted_at"))
    )
    file_limit = F.when(F.col("file_limit") > 0, F.col("file_limit"))
    return runs.join(run_stats, "run_id", "left").select(
        "run_id",
        "files_found",
        F.least("files_found", file_limit).alias("files_to_process"),
        coalesce_zero(F.col("successes") + F.col("errors")).alias("attempts"),
        coalesce_zero("successes").alias("successes"),
        coalesce_zero("errors").alias("errors"),
        _elapsed_seconds().alias("elapsed_seconds"),
        _rate_per_second("successes").alias("successes_per_second"),
    )


def load_progress(
    runs: DataFrame, attempts: DataFrame, interval: int = 10
) -> DataFrame:
    """Report cumulative outcomes and throughput every ``interval`` attempts for the given runs."""
    attempt_no = F.col("attempt_no")
    buckets = (
        _deduplicate_attempts(attempts, "attempted_at", "outcome")
        .withColumn(
            "attempted_at", F.when(attempt_no % interval == 0, F.col("attempted_at"))
        )
        .groupBy(
            "run_id",
            (attempt_no + F.pmod(-attempt_no, F.lit(interval))).alias("attempt_no"),
        )
        .agg(*_outcome_counts(), F.max("attempted_at").alias("attempted_at"))
    )
    # Sort each run's row before its buckets and forward-fill started_at to avoid a skewed join.
    progress = with_running_aggregates(
        buckets.unionByName(
            runs.select("run_id", "started_at"), allowMissingColumns=True
        ),
        ["run_id"],
        [attempt_no.asc_nulls_first()],
        successes=running_sum(F.col("successes")),
        errors=running_sum(F.col("errors")),
        started_at=max_before(F.col("started_at")),
    )
    return progress.filter(
        F.isnotnull("attempted_at") & F.isnotnull("started_at")
    ).select(
        *ATTEMPT_KEY,
        "successes",
        "errors",
        coalesce_zero(_rate_per_second("attempt_no")).alias("attempts_per_second"),
    )


def with_running_outcomes(attempts: DataFrame) -> DataFrame:
    """Deduplicate attempts and add inclusive running ``successes`` and ``errors`` per run."""
    sent_flag = (F.col("outcome") == "sent").cast("int")
    aggregates = {
        "successes": running_sum(sent_flag),
        "errors": running_sum(1 - sent_flag),
    }
    return with_running_aggregates(
        attempts.distinct(), ["run_id"], ["attempt_no"], **aggregates
    )


def find_files_to_retry(attempts: DataFrame) -> DataFrame:
    """Find files that were never sent successfully, with their attempt count and latest attempt."""
    file_stats = (
        _deduplicate_attempts(attempts, "file_name", "attempted_at", "outcome")
        .groupBy("file_name")
        .agg(
            *_outcome_counts(),
            F.max(F.struct("attempted_at", *ATTEMPT_KEY, "outcome")).alias("last"),
        )
    )
    return file_stats.filter(F.col("successes") == 0).select(
        "file_name",
        F.col("errors").alias("attempts"),
        F.col("last.outcome").alias("last_outcome"),
        F.col("last.run_id").alias("last_run_id"),
        F.col("last.attempted_at").alias("last_attempted_at"),
    )


def find_send_outages(attempts: DataFrame) -> DataFrame:
    """Group each run's consecutive send errors into outages, with their span and unsent revenue.

    Any other outcome ends an outage; a missing row does not. This is a gaps-and-islands grouping:
    errors belong to the same outage if the same number of other outcomes precede them.
    """
    is_send_error = F.col("outcome") == "send_error"
    attempts_with_streak = with_running_aggregates(
        _deduplicate_attempts(attempts, "outcome", "attempted_at", "invoice_total"),
        ["run_id"],
        ["attempt_no"],
        streak=running_sum((~is_send_error).cast("int")),
    )
    errors = attempts_with_streak.filter(is_send_error)
    outages = errors.groupBy("run_id", "streak").agg(
        F.min("attempt_no").alias("first_attempt_no"),
        F.max("attempt_no").alias("last_attempt_no"),
        F.count("*").alias("failed_attempts"),
        F.min("attempted_at").alias("first_failed_at"),
        F.max("attempted_at").alias("last_failed_at"),
        sum_amounts("invoice_total").alias("held_revenue"),
    )
    return outages.drop("streak")


def _deduplicate_attempts(attempts: DataFrame, *columns: str) -> DataFrame:
    return attempts.select(*ATTEMPT_KEY, *columns).distinct()


def _outcome_counts() -> list[Column]:
    is_sent = F.col("outcome") == "sent"
    return [
        F.count_if(is_sent).alias("successes"),
        F.count_if(~is_sent).alias("errors"),
    ]


def _elapsed_seconds() -> Column:
    return seconds_between(F.col("started_at"), F.col("attempted_at")).cast("double")


def _rate_per_second(count_col: str) -> Column:
    return F.when(_elapsed_seconds() > 0, F.try_divide(count_col, _elapsed_seconds()))
