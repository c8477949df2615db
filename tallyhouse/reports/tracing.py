"""Trace invoices through the pipeline stages that lead to the store."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.documents import filter_valid, validate_documents
from tallyhouse.operators.lines import classify_lines, filter_valid_lines
from tallyhouse.operators.messages import decode_valid_messages
from tallyhouse.sources.drop_folder import is_document_file

# Maps each stage, in pipeline order, to the column holding its row count per invoice.
STAGE_COUNT_COLUMNS = {
    "export": "usable_lines",
    "folder": "valid_files",
    "admission": "valid_requests",
    "log": "messages",
    "store": "stored",
}


def unstored_invoices(
    lines: DataFrame,
    files: DataFrame,
    requests: DataFrame,
    messages: DataFrame,
    stored: DataFrame,
) -> DataFrame:
    """Return invoices that are valid in an upstream stage but missing from the store.

    ``last_stage`` is the furthest stage reached, which indicates the job to run to load the
    invoice. All five inputs are unioned and counted in one shuffle, rather than joined.
    """
    stage_dfs = {
        "export": filter_valid_lines(classify_lines(lines)),
        "folder": filter_valid(
            validate_documents(files.filter(is_document_file()), "content")
        ),
        "admission": filter_valid(validate_documents(requests, "payload")),
        "log": decode_valid_messages(messages),
        "store": stored,
    }
    invoice_stages = reduce(
        DataFrame.union,
        (
            df.select("invoice_no", F.lit(stage).alias("stage"))
            for stage, df in stage_dfs.items()
        ),
    )
    counts = invoice_stages.groupBy("invoice_no").agg(
        *(
            F.count_if(F.col("stage") == stage).alias(name)
            for stage, name in STAGE_COUNT_COLUMNS.items()
        )
    )
    stages_reached = (
        F.when(F.col(name) > 0, stage)
        for stage, name in reversed(STAGE_COUNT_COLUMNS.items())
    )
    unstored = counts.filter(F.col("stored") == 0)
    return unstored.withColumn("last_stage", F.coalesce(*stages_reached)).drop("stored")
