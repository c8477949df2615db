"""Test that streaming results are unaffected by batch boundaries, late data, failures and restarts.

All messages and files, including the malformed ones, are synthetic test data.
"""

import os
import time
from datetime import timedelta, timezone
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tallyhouse import schemas
from tallyhouse.plans.admission import publish_requests
from tallyhouse.schemas import LONG, STRING, record
from tallyhouse.sources import live_tables
from tallyhouse.sources.drop_folder import DropFolder
from tallyhouse.sources.folders import Versions
from tallyhouse.sources.live_tables import BatchTable, LiveTable
from tallyhouse.sources.message_log import FolderLog
from tallyhouse.sources.store import InvoiceStore
from tallyhouse.sources.tables import (
    COUNTER_RESETS,
    INVOICE_FILES,
    INVOICE_MESSAGES,
    INVOICE_REQUESTS,
    LOAD_ATTEMPTS,
)
from tallyhouse.streaming import monitors, sales
from tallyhouse.streaming.admission import RequestAdmission
from tallyhouse.streaming.dashboard import LiveDashboard
from tallyhouse.streaming.ingest import FolderIngest, LogIngest
from tallyhouse.streaming.replay import TableReplay
from tallyhouse.streaming.watch import FolderWatcher
from tests.stops import fail_after_each_batch, fail_before_each_write
from tests.support import (
    NOON,
    make_arrow_table,
    make_attempt,
    to_multiset,
    make_document,
    make_dataframe,
    message,
    to_records,
)


class StreamInput:
    """A Parquet streaming source backed by a folder that tests append rows to."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.folder, self.schema = folder, schema
        self.stream = spark.readStream.schema(schema).parquet(str(folder))

    def drop(self, rows):
        staging_path = self.folder / "_writing"
        pq.write_table(make_arrow_table(rows, self.schema), staging_path)
        staging_path.rename(self.folder / f"{time.time_ns()}.parquet")


def create_store(spark, folder):
    return InvoiceStore(spark, f"{folder}/store").ensure()


JOBS = {
    "log ingest": (
        lambda spark, path, _: LogIngest(create_store(spark, path), path),
        [INVOICE_MESSAGES],
    ),
    "dashboard": (
        lambda spark, path, _: LiveDashboard(create_store(spark, path), path),
        [INVOICE_MESSAGES],
    ),
    "folder ingest": (
        lambda spark, path, _: FolderIngest(create_store(spark, path), path),
        [INVOICE_FILES],
    ),
    "admission": (
        lambda spark, path, _: RequestAdmission(
            spark, FolderLog(spark, f"{path}/log"), path
        ),
        [INVOICE_REQUESTS],
    ),
    "countries": (
        lambda spark, path, _: sales.CountryRevenue(spark, path),
        [INVOICE_MESSAGES],
    ),
    "overview": (
        lambda spark, path, _: sales.ApproximateOverview(spark, path),
        [INVOICE_MESSAGES],
    ),
    "traffic": (
        lambda spark, path, _: monitors.LogTraffic(spark, path),
        [INVOICE_MESSAGES],
    ),
    "counters": (
        lambda spark, path, _: monitors.SendCounters(spark, path),
        [LOAD_ATTEMPTS],
    ),
    "periods": (
        lambda spark, path, resets_path: monitors.PeriodCounters(
            spark, resets_path, path
        ),
        [LOAD_ATTEMPTS],
    ),
    "error rate": (
        lambda spark, path, _: monitors.ErrorRate(spark, path),
        [LOAD_ATTEMPTS],
    ),
    "deliveries": (
        lambda spark, path, _: monitors.DeliveryCheck(spark, path),
        [LOAD_ATTEMPTS, INVOICE_MESSAGES],
    ),
}


def read_job_outputs(job):
    """Return each of the job's outputs as a multiset, excluding details that depend on batch boundaries."""
    outputs = {
        name: table.read().drop("batch_id", "customer_sketch", "country_sketch")
        for name, table in vars(job).items()
        if isinstance(table, BatchTable | LiveTable | InvoiceStore | FolderLog)
    }
    if isinstance(job, LiveDashboard):
        outputs["panels"] = job.read()
    if "audit" in outputs:
        outputs["audit"] = outputs["audit"].groupBy().sum()
    return {name: to_multiset(df) for name, df in outputs.items()}


@pytest.mark.parametrize("name", JOBS)
def test_job_restarted_at_every_step_matches_single_uninterrupted_batch(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    job_factory, tables = JOBS[name]
    sources = [
        StreamInput(spark, tmp_path / table.name, table.schema) for table in tables
    ]
    streams = [source.stream for source in sources]

    def create_job(folder):
        return job_factory(
            spark, f"{tmp_path}/{folder}", COUNTER_RESETS.path(awkward_dir)
        )

    injector = fail_before_each_write(monkeypatch, within=f"{tmp_path}/stopped")
    for batch_index in range(2):
        for source, table in zip(sources, tables):
            rows = to_records(table.read(spark, awkward_dir).orderBy(*table.order))
            ordered_batch = [rows[: len(rows) // 2], rows[len(rows) // 2 :]][
                batch_index
            ]
            # Attempts can arrive out of order, so split their duplicates across batches.
            source.drop(
                rows[batch_index::2] if table is LOAD_ATTEMPTS else ordered_batch
            )
        injector.retry(
            lambda: fail_after_each_batch(create_job("stopped"), injector).catch_up(
                *streams
            )
        )
    assert injector.count >= 4

    baseline_job = create_job("unbroken")
    baseline_job.catch_up(*streams)
    assert read_job_outputs(create_job("stopped")) == read_job_outputs(baseline_job)


def test_running_ingest_accounts_for_every_message(spark, tmp_path):
    log = StreamInput(spark, tmp_path / "log", schemas.MESSAGE_SCHEMA)
    mirrored_rows = []
    ingest = LogIngest(
        create_store(spark, tmp_path),
        f"{tmp_path}/job",
        lambda new_df: mirrored_rows.extend(to_records(new_df)),
    )
    batches = [
        [
            message(1, make_document("1", InvoiceTotal=2)),
            message(0, make_document("1")),
            message(2, "{"),
        ],
        [],
        [
            message(3, make_document("1")),
            message(4, make_document("0", InvoiceDate="1990-01-01")),
        ],
    ]
    query = ingest.start(log.stream, every=1)
    try:
        for batch in batches:
            log.drop(batch)
            query.processAllAvailable()
    finally:
        query.stop()

    stored_df = ingest.store.read().select("ingest_seq", "invoice_no", "invoice_total")
    assert sorted(to_multiset(stored_df)) == [
        (1, "1", Decimal("5.1")),
        (2, "0", Decimal("5.1")),
    ]
    assert [row["invoice_no"] for row in mirrored_rows] == ["1", "0"]
    assert sorted(to_multiset(ingest.duplicates.read().select("log_offset"))) == [
        (1,),
        (3,),
    ]
    quarantined_df = ingest.quarantine.read().select("message_value", "rejection")
    assert list(to_multiset(quarantined_df)) == [(b"{", "malformed")]
    assert sorted(to_multiset(ingest.audit.read().drop("batch_id"))) == [
        (2, 1, 1, 0),
        (3, 1, 1, 1),
    ]


def test_folder_watcher_emits_each_file_once_regardless_of_age(spark, tmp_path):
    def write_file(name, text, modified_at):
        path = tmp_path / "drop" / name
        path.parent.mkdir(exist_ok=True)
        path.write_text(text)
        os.utime(path, (0, modified_at.replace(tzinfo=timezone.utc).timestamp()))

    ingest = FolderIngest(create_store(spark, tmp_path), f"{tmp_path}/job")
    old_mtime = NOON - timedelta(days=4000)
    write_file("a.json", make_document("1"), NOON + timedelta(seconds=1))
    write_file("b é.json", make_document("1"), NOON)
    write_file("c.txt", make_document("2"), NOON)
    watcher = FolderWatcher(DropFolder(spark, f"{tmp_path}/drop"), f"{tmp_path}/spool")
    assert watcher.poll() == 2
    ingest.catch_up(watcher.stream())
    write_file("d.json", make_document("3"), old_mtime)
    write_file("e.json", "{}", NOON)
    write_file("empty.json", "", NOON)
    for name in (special_names := ["_b.json", ".c.json", "x:y.json"]):
        write_file(name, make_document(name), NOON)
    assert (watcher.poll(), watcher.poll()) == (6, 0)
    ingest.catch_up(watcher.stream())

    stored_df = ingest.store.read().join(ingest.origins.read(), "invoice_no")
    arrival_times = dict(stored_df.select("file_name", "received_at").collect())
    assert arrival_times == {"b é.json": NOON, "d.json": old_mtime} | dict.fromkeys(
        special_names, NOON
    )
    assert (ingest.duplicates.read().count(), ingest.quarantine.read().count()) == (
        1,
        2,
    )


def test_backlog_is_processed_in_order_in_bounded_batches(
    spark, many_partitions, tmp_path
):
    requests = [
        (
            n,
            NOON + timedelta(seconds=n // 25),
            make_document(str(n % 40), InvoiceTotal=n),
        )
        for n in range(70, -1, -1)
    ]
    log = FolderLog(spark, f"{tmp_path}/log")
    publish_requests(
        make_dataframe(spark, requests, schemas.REQUEST_SCHEMA), log, "sender"
    )
    ingest = LogIngest(create_store(spark, tmp_path), f"{tmp_path}/job")
    ingest.catch_up(log.stream(batch_size=35))
    batch_sizes = [row["row_count"] for row in to_records(ingest.audit.read())]
    assert sum(batch_sizes) == 71 and max(batch_sizes) <= 35
    stored_rows = to_records(ingest.store.read().orderBy("ingest_seq"))
    first_messages = to_records(
        log.read().filter("arrival_no < 40").orderBy(*schemas.LOG_ORDER)
    )
    assert [row["invoice_total"] for row in stored_rows] == [
        row["arrival_no"] for row in first_messages
    ]


def test_state_store_defaults_to_rocksdb_without_changing_session_conf(spark, tmp_path):
    attempts = StreamInput(spark, tmp_path / "attempts", schemas.LOAD_ATTEMPT_SCHEMA)
    attempts.drop([make_attempt(1)])
    monitors.SendCounters(spark, f"{tmp_path}/job").catch_up(attempts.stream)
    assert (
        "RocksDBStateStoreProvider" in (tmp_path / "job/progress/offsets/0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_admission_publishes_and_counts_accepted_requests(spark, tmp_path):
    requests = StreamInput(spark, tmp_path / "requests", schemas.REQUEST_SCHEMA)
    requests.drop(
        [(1, NOON, make_document("1")), (2, NOON, make_document("1")), (3, NOON, "[]")]
    )
    log = FolderLog(spark, f"{tmp_path}/log")
    first_job, second_job = (
        RequestAdmission(spark, log, f"{tmp_path}/{name}")
        for name in ("first", "second")
    )
    first_job.catch_up(requests.stream)
    assert list(to_multiset(first_job.counters.read())) == [(2, Decimal("10.2"))]
    assert list(
        to_multiset(first_job.quarantine.read().select("payload", "rejection"))
    ) == [("[]", "invalid")]
    second_job.catch_up(requests.stream)
    assert log.read().count() == 4


def test_late_message_removes_attempt_from_resend_table(spark, tmp_path):
    attempts = StreamInput(spark, tmp_path / "attempts", schemas.LOAD_ATTEMPT_SCHEMA)
    log = StreamInput(spark, tmp_path / "log", schemas.MESSAGE_SCHEMA)
    delivery_check = monitors.DeliveryCheck(spark, f"{tmp_path}/job")
    attempts.drop([make_attempt(1), make_attempt(2), make_attempt(3, "send_error")])
    delivery_check.catch_up(attempts.stream, log.stream)
    assert sorted(to_multiset(delivery_check.resend.read().select("invoice_no"))) == [
        ("1",),
        ("2",),
    ]
    log.drop([message(0, None, key="1", at=NOON + timedelta(seconds=10))])
    delivery_check.catch_up(attempts.stream, log.stream)
    assert sorted(to_multiset(delivery_check.resend.read().select("invoice_no"))) == [
        ("2",)
    ]


def test_counter_reset_starts_new_period_and_preserves_previous_period(spark, tmp_path):
    attempts = StreamInput(spark, tmp_path / "attempts", schemas.LOAD_ATTEMPT_SCHEMA)
    counters = monitors.PeriodCounters(spark, f"{tmp_path}/resets", f"{tmp_path}/job")
    (tmp_path / "resets").mkdir()
    attempts.drop([make_attempt(1)])
    counters.catch_up(attempts.stream)
    monitors.reset_counters(spark, f"{tmp_path}/resets")
    attempts.drop([make_attempt(2), make_attempt(3, at=NOON.replace(year=2999))])
    counters.catch_up(attempts.stream)
    sent_counts_df = counters.read().select("period_no", "total_invoices_sent")
    assert dict(sent_counts_df.collect()) == {0: 2, 1: 1}


def test_live_table_writes_only_deltas_and_compacts_periodically(spark, tmp_path):
    schema = record(key=STRING, n=LONG)
    table = LiveTable(spark, str(tmp_path), schema, ["key"], fold_after=2)
    for batch_id, keys in enumerate([[None], ["a", "b", None], ["a"], ["c"]]):
        table.accumulate(
            make_dataframe(spark, [(key, 1) for key in keys], schema), batch_id
        )
        assert table.read_batch(batch_id).count() == len(keys)
    assert dict(table.read().collect()) == {"a": 2, "b": 1, None: 2, "c": 1}
    assert len(Versions(spark, str(tmp_path)).superseded()) == 2


def test_compaction_skips_large_base_folder(spark, tmp_path):
    schema = record(key=STRING, n=LONG)
    table = LiveTable(spark, str(tmp_path), schema, ["key"], fold_after=2)
    table.seed(make_dataframe(spark, [(str(key), 1) for key in range(5000)], schema))
    seed_files = set(table.read().inputFiles())
    for batch_id in range(3):
        table.accumulate(make_dataframe(spark, [("7", 1)], schema), batch_id)
    assert seed_files < set(table.read().inputFiles())
    assert dict(table.read().groupBy("n").count().collect()) == {1: 4999, 4: 1}


@pytest.mark.parametrize("touched", [2, 1500])
def test_batch_reads_only_buckets_containing_its_keys(
    spark, tmp_path, monkeypatch, touched
):
    monkeypatch.setattr(live_tables, "ROWS_PER_BUCKET", 200)
    schema = record(key=STRING, n=LONG)
    table = LiveTable(spark, str(tmp_path), schema, ["key"], fold_after=2)
    rows = [(None, 1), *((str(key), 1) for key in range(1999))]
    table.seed(make_dataframe(spark, rows, schema))
    batch_df = make_dataframe(spark, rows[:touched], schema)
    assert len(table.read().inputFiles()) == 16
    assert len(table.candidates(batch_df).inputFiles()) <= touched
    for batch_id in range(2):
        table.accumulate(batch_df, batch_id)
    assert dict(table.read().groupBy("n").count().collect()) == {
        1: 2000 - touched,
        3: touched,
    }


def test_replay_emits_every_row_in_order(spark, sample_dir):
    replay = TableReplay(spark, sample_dir, INVOICE_MESSAGES, instalments=5)
    assert replay.remaining == 5
    sort_columns = INVOICE_MESSAGES.order
    replayed_rows = [
        row
        for _ in range(5)
        for row in sorted(to_multiset(replay.release().select(*sort_columns)))
    ]
    assert replayed_rows == sorted(
        to_multiset(INVOICE_MESSAGES.read(spark, sample_dir).select(*sort_columns))
    )
