"""Tests that writing lines partitioned by status uses constant memory."""

from tallyhouse.plans.prepare import write_clean_lines
from tallyhouse.schemas import SALES_LINE_SCHEMA
from tests.support import make_dataframe, line, task_figures


def test_lines_are_partitioned_by_status_without_sorting(spark, tmp_path):
    overrides = [{}, {"quantity": "two"}, {"customer_id": ""}]
    rows = [line(seq, **overrides[seq % 3]) for seq in range(60)]
    with task_figures(spark) as metrics:
        written_df = write_clean_lines(
            make_dataframe(spark, rows, SALES_LINE_SCHEMA), f"{tmp_path}/lines"
        )
    assert metrics["memory"] == 0
    counts = dict(written_df.groupBy("status").count().collect())
    assert counts == {"kept": 20, "dropped": 20, "rejected": 20}
