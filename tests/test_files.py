"""Tests for CSV files, drop folders, and the jobs that read and write them."""

import csv
import json
import os
import random
from decimal import Decimal

import pytest

from tallyhouse.plans.dashboard import export_invoices
from tallyhouse.plans.load_files import FileLoader
from tallyhouse.plans.prepare import prepare_invoices, read_prepared_items
from tallyhouse.reports import loads
from tallyhouse.schemas import SALES_LINE_SCHEMA
from tallyhouse.sources.csv_files import (
    read_sales_csv,
    read_summary_csv,
    write_sales_csv,
)
from tallyhouse.sources.message_log import FolderLog
from tests.stops import fail_before_each_write
from tests.support import (
    to_multiset,
    make_document,
    make_dataframe,
    invoice,
    invoices,
    line,
    to_records,
)

CSV_EXPORT = """\
Country,Note,CustomerID,UnitPrice,InvoiceDate,Quantity,Description,StockCode,InvoiceNo
Nowhere,,,1,1/2/2023 8:00,1,NO CUSTOMER,A,5
Calvérie,,12345.0,2.55,1/2/2023 8:01,6,"TRAY 7"" , CAFÉ",B,5
Ostmarn,,9,1,1/2/2023 8:02,-1,,C,../6/2
Elsewhere,,8,0.001,1/2/2023 8:03,1,"TWO
LINES",D,5
Ostmarn,,9,1,1/2/2023 8:04,two,BAD,E,7
"""


@pytest.fixture
def export(tmp_path):
    path = tmp_path / "export.csv"
    path.write_bytes(CSV_EXPORT.encode("latin-1"))
    return str(path)


def generate_csv_fuzz_texts(alphabet):
    """Generate short random strings from `alphabet` to fuzz CSV special-character handling."""
    rng = random.Random(8)
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(3000)]


def test_sales_csv_round_trip_preserves_latin1_text_and_order(spark, tmp_path):
    texts = generate_csv_fuzz_texts("a ,\"\\\r\n\t#'é\x85\xa0ÿ\x1a\x00")
    lines = [
        line(seq, text, description=text, country=text)
        for seq, text in enumerate(texts)
    ]
    write_sales_csv(
        make_dataframe(spark, lines[::-1], SALES_LINE_SCHEMA),
        f"{tmp_path}/csv",
        files=12,
    )
    actual = to_records(read_sales_csv(spark, f"{tmp_path}/csv").orderBy("line_seq"))
    assert [{**row, "line_seq": seq} for seq, row in enumerate(actual)] == lines


def test_compressed_export_matches_uncompressed_export(spark, tmp_path):
    texts = generate_csv_fuzz_texts("a ,\"\\\r\n\t#'é\x85\xa0ÿ\x1a\x00")
    texts += [None, "", "long" * 300_000, "\u0100", "\u0101", "a\u0100\u0101\u0102"]
    lines = [
        line(seq, text, description=text, country=text)
        for seq, text in enumerate(texts)
    ]
    rows_by_codec = {}
    for codec in ("none", "gzip"):
        write_sales_csv(
            make_dataframe(spark, lines[::-1], SALES_LINE_SCHEMA),
            f"{tmp_path}/{codec}",
            12,
            codec,
        )
        rows = to_records(
            read_sales_csv(spark, f"{tmp_path}/{codec}").orderBy("line_seq")
        )
        rows_by_codec[codec] = [
            {**row, "line_seq": seq} for seq, row in enumerate(rows)
        ]
    assert rows_by_codec["gzip"] == rows_by_codec["none"]
    assert rows_by_codec["gzip"][:3001] == lines[:3001]
    assert [row["country"] for row in rows_by_codec["gzip"][-3:]] == ["?", "?", "a???"]


def test_documents_are_compressed_and_preserve_item_order(spark, tmp_path):
    lines = [line(seq, str(seq % 7), quantity=str(seq)) for seq in range(1400)]
    write_sales_csv(
        make_dataframe(spark, lines[::-1], SALES_LINE_SCHEMA),
        f"{tmp_path}/csv",
        files=12,
    )
    prepare_invoices(spark, f"{tmp_path}/csv", f"{tmp_path}/out")
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("out/documents/part-*"))
        < 1400 * 20
    )

    items_df = read_prepared_items(spark, f"{tmp_path}/out")
    assert sorted(
        to_multiset(items_df.select("quantity", "invoice_no", "item_pos")).elements()
    ) == [(seq, str(seq % 7), seq // 7 + 1) for seq in range(1400)]
    prepare_invoices(spark, f"{tmp_path}/csv", f"{tmp_path}/plain", compression="none")
    assert list(tmp_path.glob("plain/documents/part-*.json"))
    assert to_multiset(read_prepared_items(spark, f"{tmp_path}/plain")) == to_multiset(
        items_df
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_csv_is_split_across_tasks(spark, tmp_path, line_end):
    texts = [
        *generate_csv_fuzz_texts('a ,"\r\né')[:1000],
        "many\n" * 2000,
        "wide" * 2000,
    ]
    quoted = ['"' + text.replace('"', '""') + '"' for text in texts]
    rows = [f'{text},,1,1,,1,7" TRAY,{text},{seq}' for seq, text in enumerate(quoted)]
    path = tmp_path / "one file.csv"
    path.write_bytes(
        line_end.join([CSV_EXPORT.partition("\n")[0], "", *rows]).encode("latin-1")
    )
    actual = to_records(
        read_sales_csv(spark, str(path), range_bytes=3001).orderBy("line_seq")
    )
    assert [
        (row["country"], row["description"], row["stock_code"]) for row in actual
    ] == [(text, '7" TRAY', text) for text in texts]
    assert len({row["line_seq"]["file_block_start"] for row in actual}) > 10


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(CSV_EXPORT)
    (tmp_path / "b.csv").write_text(CSV_EXPORT.replace("Country,Note", "Note,Country"))
    with pytest.raises(Exception, match="header of [ab].csv differs"):
        read_sales_csv(spark, str(tmp_path)).count()


def test_csv_without_multiline_fields_is_split_and_preserves_order(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 5000)
    lines = [line(seq, str(seq)) for seq in range(1000)]
    write_sales_csv(
        make_dataframe(spark, lines, SALES_LINE_SCHEMA), f"{tmp_path}/csv", files=1
    )
    lines_df = read_sales_csv(session, f"{tmp_path}/csv", line_breaks=False)
    actual = to_records(lines_df.orderBy("line_seq"))
    assert [row["invoice_no"] for row in actual] == [row["invoice_no"] for row in lines]
    assert len({row["line_seq"]["file_block_start"] for row in actual}) > 5


def test_rejects_export_with_missing_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text(CSV_EXPORT.replace("UnitPrice", "Price"))
    with pytest.raises(ValueError, match="lacks UnitPrice"):
        read_sales_csv(spark, str(tmp_path))


def test_file_per_invoice_names_files_by_invoice_number(spark, export, tmp_path):
    output_dir = tmp_path / "our é output"
    counts = prepare_invoices(spark, export, str(output_dir), file_per_invoice=True)
    assert counts == (5, 1, 1, 2)
    names = sorted(path.name for path in (output_dir / "documents").iterdir())
    assert names == ["invoice_..%2F6%2F2.json", "invoice_5.json"]

    document = json.loads((output_dir / "documents" / "invoice_5.json").read_bytes())
    assert (document["CustomerID"], document["Country"]) == (12345, "Calvérie")
    assert [item["Description"] for item in document["Items"]] == [
        'TRAY 7" , CAFÉ',
        "TWO\nLINES",
    ]
    assert document["InvoiceTotal"] == 15.301

    quarantine_df = spark.read.parquet(f"{output_dir}/lines/status=rejected")
    assert list(to_multiset(quarantine_df.select("bad_column", "raw.quantity"))) == [
        ("quantity", "two")
    ]
    with pytest.raises(FileExistsError):
        prepare_invoices(spark, export, str(output_dir))


def test_loader_accounts_for_every_file(spark, tmp_path):
    drop_dir = tmp_path / "drop"
    (drop_dir / "old").mkdir(parents=True)
    # The invalid files are synthetic test data.
    files = {"a.json": "", "b.json": make_document("1"), "c.json": "{", "d.json": "{}"}
    files |= {
        "e.json": make_document("1"),
        "f.JSON": make_document("2"),
        "old/g.json": make_document("3"),
    }
    for name, text in files.items():
        (drop_dir / name).write_text(text)
    log = FolderLog(spark, f"{tmp_path}/log")
    loader = FileLoader(spark, log, f"{tmp_path}/history")

    assert loader.load_folder(str(drop_dir), limit=3) == (1, 5, 1, 2)
    assert log.read().count() == 1
    assert loader.load_folder(str(drop_dir), limit=0) == (2, 5, 2, 3)
    assert log.read().count() == 3

    rejections_df = (
        loader.history.quarantine()
        .filter("run_id = 2")
        .select("file_name", "rejection")
    )
    assert dict(rejections_df.collect()) == {
        "a.json": "unreadable",
        "c.json": "unreadable",
        "d.json": "invalid",
    }
    summary_df = loads.summarize_load_runs(
        loader.history.runs(), loader.history.attempts()
    )
    assert dict(summary_df.select("run_id", "files_to_process").collect()) == {
        1: 3,
        2: 5,
    }
    retries_df = loads.find_files_to_retry(loader.history.attempts()).select(
        "file_name", "attempts"
    )
    assert dict(retries_df.collect()) == {"a.json": 2, "c.json": 2, "d.json": 1}


def test_long_invoice_numbers_get_unique_file_names(spark, tmp_path):
    invoice_numbers = ["é" * 130 + middle + "9" * 130 for middle in "ab"]
    lines_df = make_dataframe(
        spark,
        [line(seq, invoice_no) for seq, invoice_no in enumerate(invoice_numbers)],
        SALES_LINE_SCHEMA,
    )
    write_sales_csv(lines_df, f"{tmp_path}/csv", files=1)
    prepare_invoices(spark, f"{tmp_path}/csv", f"{tmp_path}/out", file_per_invoice=True)
    files = (tmp_path / "out" / "documents").glob("invoice_*.json")
    assert (
        sorted(json.loads(file.read_bytes())["InvoiceNo"] for file in files)
        == invoice_numbers
    )


def test_loader_handles_hidden_and_special_file_names(spark, tmp_path):
    (drop_dir := tmp_path / "drop").mkdir()
    names = ["_b.json", ".c.json", "x:y.json", "50% [a].json"]
    for name in [*names, os.fsdecode(b"\xff.json")]:
        (drop_dir / name).write_text(make_document())
    (drop_dir / "empty.json").touch()
    loader = FileLoader(
        spark, FolderLog(spark, f"{tmp_path}/log"), f"{tmp_path}/history"
    )
    assert loader.load_folder(str(drop_dir)) == (1, 6, 4, 2)
    sent_df = loader.history.attempts().filter("outcome = 'sent'")
    assert {row["file_name"] for row in to_records(sent_df)} == set(names)


@pytest.fixture
def six_files(tmp_path):
    (drop_dir := tmp_path / "drop").mkdir()
    for number in range(1, 7):
        (drop_dir / f"{number}.json").write_text(
            make_document(str(number)) if number != 4 else "{}"
        )
    return str(drop_dir)


def test_loader_sends_each_file_once_despite_failure_before_each_write(
    spark, six_files, tmp_path, monkeypatch
):
    log = FolderLog(spark, f"{tmp_path}/log")
    fault_injector = fail_before_each_write(monkeypatch)
    loader = FileLoader(spark, log, f"{tmp_path}/history", send_size=3)
    assert fault_injector.retry(lambda: loader.load_folder(six_files)) == (1, 6, 5, 1)
    assert fault_injector.count == 7
    sent_df = (
        loader.history.attempts()
        .filter("outcome = 'sent'")
        .select("attempt_no", "attempted_at")
    )
    assert to_multiset(log.read().select("arrival_no", "logged_at")) == to_multiset(
        sent_df
    )
    assert len({attempted_at for _, attempted_at in to_multiset(sent_df)}) == 2


def test_failed_sends_are_recorded_and_can_be_retried(spark, six_files, tmp_path):
    (tmp_path / "no folder").touch()
    log = FolderLog(spark, f"{tmp_path}/log")
    history_path = f"{tmp_path}/history"
    failing_loader = FileLoader(
        spark, FolderLog(spark, f"{tmp_path}/no folder/log"), history_path
    )
    assert failing_loader.load_folder(six_files, limit=4) == (1, 6, 0, 4)
    outage = loads.find_send_outages(failing_loader.history.attempts()).first()
    assert (outage.failed_attempts, outage.held_revenue) == (3, Decimal("15.3"))

    assert FileLoader(spark, log, history_path).load_folder(six_files, retry=True) == (
        2,
        4,
        3,
        1,
    )
    assert log.read().count() == 3
    remaining_df = loads.find_files_to_retry(failing_loader.history.attempts()).select(
        "file_name", "last_outcome"
    )
    assert list(to_multiset(remaining_df)) == [("4.json", "invalid")]


def test_summary_export_round_trip_preserves_text(spark, tmp_path):
    texts = generate_csv_fuzz_texts('a ,"\\\r\n\t#é🎁\u2028\ufeff')
    rows = [
        invoice(seq, invoice_no=f"{text}{seq}", country=text)
        for seq, text in enumerate(texts)
    ]
    stored_df = invoices(spark, *rows)
    assert export_invoices(stored_df, f"{tmp_path}/out") == len(rows)
    exported_df = read_summary_csv(spark, f"{tmp_path}/out")
    columns = ["invoice_no", "country"]
    assert to_multiset(exported_df.select(columns)) == to_multiset(
        stored_df.select(columns)
    )


def test_summary_export_applies_filters_and_writes_standard_csv(spark, tmp_path):
    totals = [None, *map(Decimal, [-2, -1, 5, "5.0001"])]
    rows = [
        invoice(seq, invoice_total=total, country='A, "B"')
        for seq, total in enumerate(totals)
    ]
    export_invoices(
        invoices(spark, *rows, invoice(9)), f"{tmp_path}/out", 'A, "B"', -1, 5
    )
    part_files = (tmp_path / "out").glob("*.csv")
    actual = [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]
    assert sorted(
        (row["InvoiceNo"], row["InvoiceTotal"], row["Country"]) for row in actual
    ) == [
        ("0", "0.0000", 'A, "B"'),
        ("2", "-1.0000", 'A, "B"'),
        ("3", "5.0000", 'A, "B"'),
    ]
    header = (
        "InvoiceNo,CustomerID,Country,InvoiceTotal,ItemCount,InvoiceDate,ReceivedAt"
    )
    assert ",".join(actual[0]) == header
