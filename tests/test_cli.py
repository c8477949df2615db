"""End-to-end CLI tests covering each stage from a CSV export to a report."""

import json

import pytest

from tallyhouse.cli import main
from tallyhouse.schemas import REQUEST_SCHEMA, SALES_LINE_SCHEMA
from tallyhouse.sources.csv_files import write_sales_csv
from tests.support import (
    NOON,
    make_document,
    make_dataframe,
    invoice,
    invoices,
    item,
    line,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(command):
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def test_pipeline_runs_from_csv_export_to_dashboard(spark, tmp_path, run):
    rows = [
        line(1),
        line(2, description="LAMP"),
        line(3, "C2", quantity="-1"),
        line(4, ""),
    ]
    write_sales_csv(
        make_dataframe(spark, rows, SALES_LINE_SCHEMA), f"{tmp_path}/csv", files=1
    )

    assert "LAMP" in run("profile @csv")
    assert (
        json.loads(run("prepare @csv @out --file-per-invoice"))["invoices_written"] == 2
    )
    assert (
        json.loads(run("load @out/documents @log @history --limit 5"))["successes"] == 2
    )
    assert "successes_per_second" in run("load-report @history")
    assert "attempts_per_second" in run("load-progress @history --every 2")
    run("ingest @log?maxFilesPerTrigger=1 @store @ingest")
    assert "10.2000" in run("countries @store")
    assert "7.6500" in run("live-dashboard @log @store @live --batch-size 10")
    run("watch @out/documents @watched @watch")
    assert "LAMP" in run("invoice @watched 1")
    run("sales-mart @store @mart")
    assert "standard_spelling" in run("standardize @store @cleaned")
    assert "$7.65" in run("overview @store @report")
    assert "LAMP" in run("invoice @store 1")
    assert "C2" in run("find @store --min-total -9 --max-total 0 --country Ostmarn")
    assert "7.6500" in run("analyse revenue_rollup @store")
    assert "7.6500" in run("counters @history/v*/attempts @counters")
    assert "sent" not in run("delivery-check @history/v*/attempts @log @deliveries")
    assert json.loads(run("export @store @default")) == {"invoices_exported": 1}
    assert json.loads(run("export @store @all --min-total -2.55")) == {
        "invoices_exported": 2
    }


@pytest.mark.parametrize(
    ("model", "column"),
    [
        ("segments", "segment"),
        ("repeat-purchase", "probability"),
        ("recommendations", "stock_code"),
        ("unusual-invoices", "measure"),
    ],
)
def test_model_can_be_retrained_at_same_path_and_applied(
    spark, tmp_path, run, model, column
):
    rows = [
        invoice(n, item("AB"[n % 2], price=str(n % 7)), customer_id=n % 6)
        for n in range(12)
    ]
    invoices(spark, *rows).write.parquet(f"{tmp_path}/store")
    for _ in range(2):
        run(f"train {model} @store @model")
    run(f"apply {model} @store @model --output @result")
    assert spark.read.parquet(f"{tmp_path}/result").dropna(subset=column).count() > 0


def test_forecast_starts_after_latest_invoice(spark, tmp_path, run):
    invoices(spark, invoice(1, item())).write.parquet(f"{tmp_path}/store")
    output = run("forecast @store")
    assert "2023-05-05" in output and "2023-05-04" not in output


def test_repairs_rejected_request(spark, tmp_path, run):
    make_dataframe(
        spark, [(1, NOON, make_document(Country=None))], REQUEST_SCHEMA
    ).write.parquet(f"{tmp_path}/posted")
    run("create-store @store")
    run("admit @posted @log @job")
    assert (
        json.loads(run("repair @job/quarantine @store @log @outcome"))["recovered"] == 1
    )


def test_runs_query_by_name(spark, sample_dir, tmp_path, run):
    run(f"query top_countries {sample_dir} --output @result")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 10


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("query nothing @", "is not one of"),
        ("compact @nowhere", "There is no store"),
        ("prepare @nothing.csv @out", "Path does not exist"),
        ("export @a @b --min-total much", "is not an amount"),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, capsys, command, complaint):
    with pytest.raises(SystemExit):
        run(command)
    assert complaint in capsys.readouterr().err
