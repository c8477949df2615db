"""Test the invoice store and its batch jobs for uniqueness, idempotency and failure recovery."""

import shutil
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from tallyhouse.plans import maintenance, store_loads
from tallyhouse.plans.dashboard import publish_overview
from tallyhouse.plans.end_to_end import run_end_to_end
from tallyhouse.schemas import DIRECT_ENTRY_SCHEMA, SALES_LINE_SCHEMA
from tallyhouse.sources import live_tables
from tallyhouse.sources.csv_files import write_sales_csv
from tallyhouse.sources.folders import Report, Versions, write_metadata
from tallyhouse.sources.store import InvoiceStore, StoreChanged, read_invoices
from tests.stops import InjectedFailure, fail_before_each_write
from tests.support import (
    to_multiset,
    make_dataframe,
    invoice,
    invoices,
    item,
    line,
    to_records,
)

STORED_ROWS = [
    invoice(1, item(), None, invoice_date=datetime(2023, 1, 31, 23, 59)),
    invoice(2, line_items=None, invoice_date=datetime(2023, 2, 1)),
    invoice(3, invoice_date=None),
]


@pytest.fixture
def store(spark, tmp_path):
    return InvoiceStore(spark, f"{tmp_path}/store").create(
        invoices(spark, *STORED_ROWS)
    )


@pytest.fixture
def report(spark, tmp_path):
    return Report(spark, f"{tmp_path}/report")


def make_entries_df(spark, *rows):
    return make_dataframe(spark, rows, DIRECT_ENTRY_SCHEMA)


def read_invoices_by_number(store):
    rows = to_records(store.read())
    for unique_column in ("invoice_no", "ingest_seq"):
        assert len({row[unique_column] for row in rows}) == len(rows)
    return {row["invoice_no"]: row for row in rows}


def add(store, *rows):
    store.insert(store.plan_insert(make_entries_df(store.spark, *rows), ["entry_id"]))


def test_reading_missing_store_or_creating_existing_store_raises(
    spark, store, tmp_path
):
    with pytest.raises(FileNotFoundError):
        InvoiceStore(spark, f"{tmp_path}/nowhere").read()
    with pytest.raises(AnalysisException):
        read_invoices(spark, f"{tmp_path}/nowhere")
    with pytest.raises(FileExistsError):
        store.create()


def test_plain_parquet_table_is_read_with_store_schema(spark, tmp_path):
    make_dataframe(
        spark, [("1", "x")], "invoice_no string, extra string"
    ).write.parquet(f"{tmp_path}/t")
    assert list(to_multiset(read_invoices(spark, f"{tmp_path}/t"))) == [
        ("1", *[None] * 7)
    ]


def test_bulk_load_inserts_each_new_invoice_once(spark, store, report):
    incoming_df = make_entries_df(
        spark,
        invoice(7, item("NEW"), invoice_no="z"),
        invoice(8, invoice_no="z"),
        invoice(9, invoice_no=""),
        invoice(10, invoice_no="1"),
        invoice(11, invoice_no=None),
    )
    before = read_invoices_by_number(store)
    assert store_loads.bulk_load(incoming_df, store, report) == (2, 2, 1)
    after = read_invoices_by_number(store)
    assert {invoice_no: after[invoice_no] for invoice_no in before} == before
    assert (after["z"]["ingest_seq"], after[""]["ingest_seq"]) == (4, 5)
    assert (after["z"]["line_items"], after["z"]["received_at"]) == (
        [item("NEW")],
        None,
    )
    assert sorted(to_multiset(report.read("duplicates").select("entry_id"))) == [
        (8,),
        (10,),
    ]

    assert store_loads.bulk_load(incoming_df, store, report) == (0, 4, 1)
    assert read_invoices_by_number(store) == after


def test_backfill_nests_line_items_and_is_idempotent(spark, store, report):
    rows = [
        line(3, "8", stock_code="SECOND"),
        line(1, "8", stock_code="FIRST"),
        line(2, "1"),
        line(4, "9", quantity="two"),
        line(5, "big", quantity="100", unit_price="9999999999999"),
    ]
    assert store_loads.backfill(
        make_dataframe(spark, rows, SALES_LINE_SCHEMA), store, report
    ) == (1, 1, 1)
    after = read_invoices_by_number(store)
    assert sorted(after) == ["1", "2", "3", "8"]
    assert [line_item["stock_code"] for line_item in after["8"]["line_items"]] == [
        "FIRST",
        "SECOND",
    ]
    assert list(
        to_multiset(report.read("quarantine").select("line_seq", "quantity"))
    ) == [(4, "two")]

    assert store_loads.backfill(
        make_dataframe(spark, rows, SALES_LINE_SCHEMA), store, report
    ) == (0, 2, 1)
    assert read_invoices_by_number(store) == after


def test_second_concurrent_insert_fails(spark, store):
    plans = [
        store.plan_insert(make_entries_df(spark, invoice(9)), ["entry_id"])
        for _ in range(2)
    ]
    store.insert(plans[0])
    with pytest.raises(StoreChanged):
        store.insert(plans[1])
    assert len(read_invoices_by_number(store)) == 4


def test_files_scanned_per_insert_stay_bounded(spark, store, monkeypatch):
    monkeypatch.setattr("tallyhouse.sources.store.TIDY_AFTER", 3)
    monkeypatch.setattr(live_tables, "FOLD_AFTER", 2)
    store = InvoiceStore(spark, store.path)
    file_counts = []
    for number in range(10, 22):
        incoming_df = make_entries_df(
            spark, invoice(number), invoice(99, invoice_no=str(number // 2 + 5))
        )
        file_counts.append(
            len(store.taken_numbers(store.state(), incoming_df).inputFiles())
        )
        store.insert(store.plan_insert(incoming_df.coalesce(1), ["entry_id"]))
    assert sorted(map(int, read_invoices_by_number(store))) == [1, 2, 3, *range(10, 22)]
    assert max(file_counts) <= 4 and len(store.state().folders) <= 3


def test_latest_version_is_resolved_without_directory_listing(spark, tmp_path):
    versions = Versions(spark, str(tmp_path))
    for version in (99, 100):
        with versions.publish(version) as folder:
            write_metadata(spark, folder, {})
    (tmp_path / versions.name(500)).mkdir()
    assert versions.latest() == 100
    (tmp_path / versions.name(101)).mkdir()
    assert versions.latest() == 500


def test_single_row_upsert_rewrites_only_one_file(spark, tmp_path, report):
    stored_df = invoices(spark, *map(invoice, range(160))).repartition(16, "ingest_seq")
    store = InvoiceStore(spark, f"{tmp_path}/store").create(stored_df)

    def get_active_files():
        state = store.state()
        return {
            row["file"] for row in to_records(store.read_parts(state, state.folders))
        }

    initial_state = store.state()
    initial_files = get_active_files()
    store_loads.upsert(
        make_entries_df(spark, invoice(7, country="Fixed")), store, report
    )
    assert (len(initial_files), len(initial_files & get_active_files())) == (16, 15)
    assert (
        len(after := read_invoices_by_number(store)) == 160
        and after["7"]["country"] == "Fixed"
    )
    with pytest.raises(StoreChanged):
        store.write(
            initial_state, store.read(initial_state), replacing=initial_state.folders
        )
    (superseded_file,) = initial_files - get_active_files()
    assert Versions(spark, store.path).superseded() == [
        f"{store.path}/{superseded_file}"
    ]
    maintenance.compact(store)
    assert read_invoices_by_number(store) == after and not store.state().replaced


def test_refresh_after_upsert_reads_only_affected_partitions(
    spark, store, report, tmp_path
):
    maintenance.compact(store)
    maintenance.refresh_monthly_revenue(store, report)
    correction_df = make_entries_df(spark, invoice(1, invoice_total=Decimal(77)))
    store_loads.upsert(correction_df, store, Report(spark, f"{tmp_path}/outcome"))
    # Deliberately corrupt an unaffected month's partition so that reading it fails the test.
    for file in tmp_path.glob("store/*/invoice_month=2023-02/part-*"):
        file.write_text("not Parquet")
    refreshed_df = maintenance.refresh_monthly_revenue(store, report)
    revenue = dict(refreshed_df.select("invoice_month", "revenue").collect())
    assert revenue == {"2023-02": 0, "2023-05": 77, "undated": 0}


def test_compaction_allows_concurrent_inserts_but_not_rewrites(spark, store):
    initial_state = store.state()
    add(store, invoice(8))
    pending_insert = store.plan_insert(make_entries_df(spark, invoice(9)), ["entry_id"])
    store.write(
        initial_state,
        store.read(initial_state),
        replacing=initial_state.folders,
        by_month=True,
    )
    store.insert(pending_insert)
    with pytest.raises(StoreChanged):
        store.write(
            initial_state, store.read(initial_state), replacing=initial_state.folders
        )
    assert sorted(read_invoices_by_number(store)) == ["1", "2", "3", "8", "9"]


def test_two_writers_cannot_publish_the_same_version(spark, tmp_path):
    versions = Versions(spark, str(tmp_path))
    with pytest.raises(FileExistsError), versions.publish(1) as slow_writer_path:
        write_metadata(spark, slow_writer_path, {"writer": "slow"})
        with versions.publish(1) as quick_writer_path:
            write_metadata(spark, quick_writer_path, {"writer": "quick"})
    assert versions.note() == {"writer": "quick"}


def test_compaction_preserves_rows_and_enables_partition_pruning(spark, store):
    before = read_invoices_by_number(store)
    assert maintenance.compact(store) == 3
    assert maintenance.compact(store) == 0
    assert read_invoices_by_number(store) == before
    assert Versions(spark, store.path).superseded() == [f"{store.path}/v0000000001"]

    add(store, invoice(8, invoice_date=datetime(2023, 2, 9)), invoice(9))
    february_df = store.read_months("2023-02", "2023-03")
    assert sorted(row["invoice_no"] for row in to_records(february_df)) == ["2", "8"]
    assert not any(
        "2023-01" in path or "undated" in path for path in february_df.inputFiles()
    )

    assert maintenance.compact(store) == 2
    assert maintenance.compact(store, everything=True) == 5
    assert len(store.state().folders) == len(store.read().inputFiles()) == 4


def test_store_remains_usable_after_superseded_folders_are_removed(spark, store):
    stale_store = InvoiceStore(spark, store.path)
    maintenance.compact(store)
    assert len(read_invoices_by_number(stale_store)) == 3
    add(store, invoice(8))
    maintenance.compact(store)
    for folder in Versions(spark, store.path).superseded():
        shutil.rmtree(folder)
    add(stale_store, invoice(8), invoice(9))
    assert sorted(read_invoices_by_number(store)) == ["1", "2", "3", "8", "9"]


def test_rewrite_that_loses_rows_is_not_committed(store):
    state = store.state()
    with pytest.raises(RuntimeError, match="2 invoices instead of 3"):
        store.write(state, store.read().limit(2), replacing=state.folders)
    assert store.state() == state


def test_upsert_rewrites_only_affected_partitions(spark, store, report):
    maintenance.compact(store)
    before = read_invoices_by_number(store)
    initial_files = set(store.read().inputFiles())
    corrections_df = make_entries_df(
        spark,
        invoice(7, invoice_no="1"),
        invoice(8, item("FIXED"), invoice_no="1", country=None),
        invoice(9),
        invoice(10, invoice_no=None),
    )
    assert store_loads.upsert(corrections_df, store, report) == (1, 1, 1)
    after = read_invoices_by_number(store)
    assert (after["1"]["line_items"], after["1"]["country"]) == ([item("FIXED")], None)
    assert all(
        after["1"][column] == before["1"][column]
        for column in ("ingest_seq", "received_at")
    )
    assert (after["2"], after["3"]) == (before["2"], before["3"])
    assert len(initial_files & set(store.read().inputFiles())) == 2
    assert Versions(spark, store.path).superseded() == [
        f"{store.path}/v0000000001",
        f"{store.path}/v0000000002/invoice_month=2023-01",
    ]

    assert store_loads.upsert(corrections_df, store, report) == (2, 0, 1)
    assert read_invoices_by_number(store) == after


@pytest.mark.parametrize("job", ["upsert", "compact"])
def test_failed_rewrite_leaves_store_unchanged(spark, store, report, monkeypatch, job):
    def run_job():
        if job == "upsert":
            return store_loads.upsert(
                make_entries_df(spark, invoice(1), invoice(9)), store, report
            )
        return maintenance.compact(store)

    before = read_invoices_by_number(store)
    fail_before_each_write(monkeypatch, within=store.path)
    with pytest.raises(InjectedFailure):
        run_job()
    assert read_invoices_by_number(store) == before
    assert run_job() == {"upsert": (1, 1, 0), "compact": 3}[job]


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(
    spark, store, report, tmp_path
):
    def rebuild_report(name):
        revenue_df = maintenance.refresh_monthly_revenue(
            store, Report(spark, f"{tmp_path}/{name}")
        )
        return to_multiset(revenue_df.drop("added_invoices"))

    maintenance.refresh_monthly_revenue(store, report)
    add(
        store,
        invoice(8, item(), invoice_date=datetime(2023, 1, 2)),
        invoice(9, country=None),
    )
    refreshed_df = maintenance.refresh_monthly_revenue(store, report)
    assert to_multiset(refreshed_df.drop("added_invoices")) == rebuild_report("first")
    assert to_multiset(
        maintenance.refresh_monthly_revenue(store, report)
    ) == to_multiset(refreshed_df)

    correction_df = make_entries_df(spark, invoice(1, invoice_total=Decimal(77)))
    store_loads.upsert(correction_df, store, Report(spark, f"{tmp_path}/outcome"))
    corrected_df = maintenance.refresh_monthly_revenue(store, report)
    assert to_multiset(corrected_df.drop("added_invoices")) == rebuild_report("second")


def test_overview_shows_consistent_snapshot_until_refreshed(store, report):
    snapshot_df = store.read()
    add(store, invoice(9))
    publish_overview(snapshot_df, report)
    assert report.read("headline").first().total_invoices == 3
    assert report.read("recent_invoices").count() == 3
    publish_overview(store.read(), report)
    assert report.read("headline").first().total_invoices == 4


def test_read_error_fails_refresh_and_preserves_previous_overview(
    spark, store, report, tmp_path
):
    publish_overview(store.read(), report)
    # Add a deliberately corrupt file and read it in a session configured to ignore corrupt files.
    (tmp_path / "store" / "v0000000001" / "damaged.parquet").write_text("not Parquet")
    lenient_session = spark.newSession()
    lenient_session.conf.set("spark.sql.files.ignoreCorruptFiles", True)
    with pytest.raises(Exception, match="damaged.parquet"):
        publish_overview(read_invoices(lenient_session, store.path), report)
    assert report.read("headline").first().total_invoices == 3


def test_end_to_end_pipeline_recovers_from_failure_at_each_write(
    spark, tmp_path, monkeypatch
):
    rows = [line(1), line(2), line(3, "2", country=""), line(4, "3", customer_id="")]
    rows.append(line(5, "big", quantity="100", unit_price="9999999999999"))
    write_sales_csv(
        make_dataframe(spark, rows, SALES_LINE_SCHEMA), f"{tmp_path}/csv", files=2
    )

    def run_pipeline():
        return run_end_to_end(spark, f"{tmp_path}/csv", f"{tmp_path}/job")

    injector = fail_before_each_write(monkeypatch)
    for _ in range(2):
        stages_df, countries_df = injector.retry(run_pipeline).read_together(
            "stages", "countries"
        )
        assert sorted(to_multiset(stages_df)) == [
            ("admit", 3, 2, 1),
            ("ingest", 2, 2, 0),
            ("prepare", 5, 3, 1),
        ]
        revenue = dict(countries_df.select("country", "revenue").collect())
        assert revenue == {"Ostmarn": Decimal("10.2"), "": Decimal("5.1")}
    assert injector.count >= 7
