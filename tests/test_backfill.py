"""Tests for backfills that are too large for broadcast joins."""

import pyarrow.parquet as pq

from tallyhouse.plans.prepare import write_clean_lines
from tallyhouse.plans.store_loads import backfill
from tallyhouse.schemas import SALES_LINE_SCHEMA
from tallyhouse.sources.folders import Report
from tallyhouse.sources.store import InvoiceStore
from tests.support import (
    make_dataframe,
    invoice,
    invoices,
    item,
    line,
    generate_incompressible_text,
    to_records,
    task_figures,
)


def test_items_are_shuffled_once_and_stored_in_file_order(
    spark, many_partitions, tmp_path
):
    rows = [
        line(
            seq, str(50 - seq % 50), description=generate_incompressible_text(seq, 4000)
        )
        for seq in range(200)
    ]
    store = InvoiceStore(spark, f"{tmp_path}/store").create(invoices(spark, invoice(1)))
    with task_figures(spark) as metrics:
        counts = backfill(
            make_dataframe(spark, rows, SALES_LINE_SCHEMA),
            store,
            Report(spark, f"{tmp_path}/out"),
        )
    assert counts == (49, 1, 0)
    assert metrics["shuffled"] < 1.4 * 200 * 4000

    inserted_rows = to_records(store.read().orderBy("ingest_seq"))[1:]
    assert [(row["ingest_seq"], row["invoice_no"]) for row in inserted_rows] == [
        (seq + 2, str(50 - seq)) for seq in range(49)
    ]
    assert [row["line_items"] for row in inserted_rows] == [
        [item("A", 2, "2.55", description=row["description"]) for row in rows[seq::50]]
        for seq in range(49)
    ]


def test_large_clean_lines_file_has_multiple_row_groups(spark, tmp_path):
    rows = [
        line(seq, description=generate_incompressible_text(seq, 4000))
        for seq in range(5000)
    ]
    write_clean_lines(
        make_dataframe(spark, rows, SALES_LINE_SCHEMA).repartition(1),
        f"{tmp_path}/lines",
    )
    (part_file,) = tmp_path.glob("lines/status=kept/part-*")
    assert pq.read_metadata(part_file).num_row_groups > 1
