"""Queries over the loader's runs and attempts."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.queries import sql_parts as sql
from tallyhouse.reports import loads
from tallyhouse.sources.tables import LOAD_ATTEMPTS, LOAD_RUNS


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file, success and error counts, elapsed time and throughput of each load run."""
    return loads.summarize_load_runs(
        LOAD_RUNS.read(spark, data_dir), LOAD_ATTEMPTS.read(spark, data_dir)
    )


LOAD_SUMMARY_SQL = f"""
WITH {sql.ATTEMPTS}
SELECT run_id, files_found,
    if(file_limit > 0, least(files_found, file_limit), files_found) AS files_to_process,
    count(outcome) AS attempts, count(*) FILTER (outcome = 'sent') AS successes,
    count(*) FILTER (outcome <> 'sent') AS errors,
    (epoch_us(max(attempted_at)) - epoch_us(started_at)) / 1e6 AS elapsed_seconds,
    if(elapsed_seconds > 0, successes / elapsed_seconds, NULL) AS successes_per_second
FROM load_runs LEFT JOIN attempts USING (run_id)
GROUP BY run_id, files_found, file_limit, started_at
"""


def load_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative successes, errors and throughput at every tenth attempt of each run."""
    return loads.load_progress(
        LOAD_RUNS.read(spark, data_dir), LOAD_ATTEMPTS.read(spark, data_dir)
    )


LOAD_PROGRESS_SQL = f"""
WITH {sql.ATTEMPTS}
SELECT run_id, attempt_no,
    count(*) FILTER (outcome = 'sent') OVER so_far AS successes,
    count(*) FILTER (outcome <> 'sent') OVER so_far AS errors,
    if(attempted_at > started_at,
        attempt_no / ((epoch_us(attempted_at) - epoch_us(started_at)) / 1e6), 0)
        AS attempts_per_second
FROM attempts JOIN load_runs USING (run_id)
WINDOW so_far AS (PARTITION BY run_id ORDER BY attempt_no)
QUALIFY attempt_no % 10 = 0
"""


def retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that were attempted but never sent successfully in any run."""
    return loads.find_files_to_retry(LOAD_ATTEMPTS.read(spark, data_dir))


RETRY_LIST_SQL = f"""
WITH {sql.ATTEMPTS}
SELECT file_name, count(*) OVER (PARTITION BY file_name) AS attempts, outcome AS last_outcome,
    run_id AS last_run_id, attempted_at AS last_attempted_at
FROM attempts WHERE file_name NOT IN (SELECT file_name FROM attempts WHERE outcome = 'sent')
QUALIFY row_number() OVER (
    PARTITION BY file_name ORDER BY attempted_at DESC, run_id DESC, attempt_no DESC) = 1
"""


def send_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sequence of consecutive send errors, with its time range and affected revenue."""
    return loads.find_send_outages(LOAD_ATTEMPTS.read(spark, data_dir))


SEND_OUTAGES_SQL = f"""
WITH {sql.ATTEMPTS}
SELECT run_id, min(attempt_no) AS first_attempt_no, max(attempt_no) AS last_attempt_no,
    count(*) AS failed_attempts, min(attempted_at) AS first_failed_at,
    max(attempted_at) AS last_failed_at, coalesce(sum(invoice_total), 0) AS held_revenue
FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY attempt_no)
          - row_number() OVER (PARTITION BY run_id, outcome ORDER BY attempt_no) AS island
      FROM attempts)
WHERE outcome = 'send_error' GROUP BY run_id, island
"""
