"""Tests that invoices move from documents through the log to the store without being shuffled."""

import pytest

from tallyhouse.plans.admission import publish_documents
from tallyhouse.schemas import LOG_ORDER
from tallyhouse.settings import TARGET_PARTITION_BYTES, limit_partition_size
from tallyhouse.sources.message_log import FolderLog
from tallyhouse.sources.store import InvoiceStore
from tallyhouse.streaming.ingest import LogIngest
from tests.support import (
    to_multiset,
    make_document,
    invoice,
    invoices,
    item,
    generate_incompressible_text,
    to_records,
    task_figures,
)


def test_documents_are_published_in_log_order_without_a_shuffle(spark, tmp_path):
    (source_dir := tmp_path / "documents").mkdir()
    for part in range(3):
        texts = (
            make_document(str(n), Country=generate_incompressible_text(n, 4000))
            for n in range(part, 120, 3)
        )
        (source_dir / f"{part}.json").write_text("\n".join(texts))
    log = FolderLog(spark, f"{tmp_path}/log")
    with task_figures(spark) as metrics:
        for run in "ab":
            assert publish_documents(
                spark, str(source_dir), log, f"{tmp_path}/{run}"
            ) == (120, 120, 0)
    assert metrics["shuffled"] < 120 * 4000 / 10

    messages = to_records(
        log.read().orderBy("logged_at", "log_partition", "arrival_no")
    )
    for partition in range(16):
        offsets = [
            row["log_offset"] for row in messages if row["log_partition"] == partition
        ]
        assert offsets == list(range(len(offsets)))
    assert messages == to_records(log.read().orderBy(*LOG_ORDER))

    ingest = LogIngest(
        InvoiceStore(spark, f"{tmp_path}/store").create(), f"{tmp_path}/ingest"
    )
    ingest.catch_up(log.stream(batch_size=90))
    stored_rows = to_records(ingest.store.read().orderBy("ingest_seq"))
    assert ingest.audit.read().count() >= 3
    assert [row["invoice_no"].encode() for row in stored_rows] == [
        row["message_key"] for row in messages[:120]
    ]


def test_store_compaction_does_not_shuffle_invoices(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyhouse.sources.store.TIDY_AFTER", 2)
    rows = [
        invoice(n, item(description=generate_incompressible_text(n, 4000)))
        for n in range(1, 41)
    ]
    store = InvoiceStore(spark, f"{tmp_path}/store").create(invoices(spark, *rows[:20]))
    store.write(store.state(), invoices(spark, *rows[20:]), inserted=20)
    with task_figures(spark) as metrics:
        store.tidy()
    assert metrics["shuffled"] < 40 * 4000 / 10
    assert len(store.read().inputFiles()) == 1
    assert to_multiset(store.read()) == to_multiset(invoices(spark, *rows))


def test_partition_count_scales_with_input_and_session_config_is_restored(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1b")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b")
    original_conf = session.conf.getAll
    with pytest.raises(KeyError), limit_partition_size(
        session, 20 * TARGET_PARTITION_BYTES
    ):
        df = session.range(1000).selectExpr("id % 500").distinct()
        assert df.rdd.getNumPartitions() >= 20
        raise KeyError
    assert session.conf.getAll == original_conf
