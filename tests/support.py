"""Shared test data builders and comparison helpers."""

import json
import random
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.sources.tables import ALL_TABLES

NOON = datetime(2023, 5, 4, 12)


def make_arrow_table(rows, schema):
    """Build an Arrow table from dict or tuple rows and a Spark schema."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(spark, rows, schema):
    """Build a DataFrame via Arrow so that reading it does not require a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(folder, **tables):
    """Write every table to ``folder`` as Parquet, leaving unspecified tables empty."""
    for table in ALL_TABLES:
        pq.write_table(
            make_arrow_table(tables.get(table.name, []), table.schema),
            table.path(folder),
        )
    return str(folder)


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            connection.read_parquet(table.path(data_dir)).create_view(table.name)
        return pa.table(connection.sql(statement))


def to_records(data):
    """Convert a DataFrame or Arrow table to a list of dicts."""
    return (data if isinstance(data, pa.Table) else data.toArrow()).to_pylist()


def to_multiset(data):
    """Convert rows to a multiset of tuples, rounding doubles to 12 significant digits."""
    return Counter(map(_to_hashable, to_records(data)))


def _to_hashable(value):
    if isinstance(value, dict):
        return _to_hashable(list(value.values()))
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    return float(f"{value:.12g}") if isinstance(value, float) else value


@contextmanager
def task_figures(spark):
    """Sum a block's shuffle writes (``shuffled``) and peak execution memory (``memory``) in bytes."""
    sc = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_stage_id = sc.dagScheduler().nextStageId()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        stage = sc.statusStore().lastStageAttempt(stage_id)
        metrics["shuffled"] += stage.shuffleWriteBytes()
        metrics["memory"] += stage.peakExecutionMemory()


def generate_incompressible_text(seed, length):
    """Generate random text that shuffle compression cannot shrink."""
    return random.Random(seed).randbytes(length // 2).hex()


def item(code="A", quantity=1, price="2.5", **changes):
    """Build a stored line item whose total matches its quantity and price."""
    price = Decimal(price)
    fields = {"stock_code": code, "description": f"ITEM {code}", "quantity": quantity}
    return {**fields, "unit_price": price, "total_price": quantity * price, **changes}


def invoice(seq, *items, **changes):
    """Build a stored invoice or direct entry whose total matches its line items."""
    return {
        "invoice_no": str(seq),
        "ingest_seq": seq,
        "entry_id": seq,
        "customer_id": 1,
        "invoice_date": NOON,
        "country": "Ostmarn",
        "line_items": list(items),
        "invoice_total": sum(
            (line_item and line_item["total_price"] or 0 for line_item in items),
            Decimal(0),
        ),
        "received_at": NOON,
        **changes,
    }


def invoices(spark, *rows):
    """Build a DataFrame of stored invoices."""
    return make_dataframe(spark, rows, schemas.STORED_INVOICE_SCHEMA)


def make_document_item(**changes):
    """Build a valid line item for an invoice document."""
    fields = {"StockCode": "A", "Description": "TRAY", "Quantity": 2}
    return {**fields, "UnitPrice": 2.55, "TotalPrice": 5.1, **changes}


def make_document(number="1", **changes):
    """Build a valid invoice document as a JSON string."""
    header = {"InvoiceNo": number, "CustomerID": 7, "InvoiceDate": "5/4/2023 9:05"}
    other_fields = {
        "Country": "Ostmarn",
        "Items": [make_document_item()],
        "InvoiceTotal": 5.1,
    }
    return json.dumps({**header, **other_fields, **changes}, ensure_ascii=False)


def message(offset, value, key=None, at=NOON, partition=0):
    """Build a message log record, encoding string keys and values as UTF-8."""
    return {
        "log_offset": offset,
        "log_partition": partition,
        "topic": schemas.TOPIC,
        "logged_at": at,
        "message_key": key.encode() if isinstance(key, str) else key,
        "message_value": value.encode() if isinstance(value, str) else value,
    }


def make_attempt(number, outcome="sent", run=1, at=NOON, **changes):
    """Build an attempt log row."""
    return {
        "run_id": run,
        "attempt_no": number,
        "attempted_at": at,
        "file_name": f"invoice_{number}.json",
        "outcome": outcome,
        "invoice_no": str(number),
        "invoice_total": Decimal("1.005"),
        **changes,
    }


def line(seq, number="1", **changes):
    """Build a valid raw sales line."""
    return {
        "line_seq": seq,
        "invoice_no": number,
        "stock_code": "A",
        "description": "TRAY",
        "quantity": "2",
        "invoice_date": "5/4/2023 9:05",
        "unit_price": "2.55",
        "customer_id": "7",
        "country": "Ostmarn",
        **changes,
    }
