"""Helpers for building small test corpora from meaningless synthetic text."""

import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallyhouse.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from tests.support import make_arrow_table, make_dataframe, to_records

TABLES = (DOCUMENTS, EMBEDDINGS, LABELS, PAGES)

EDGE_CASE_TEXTS = [None, "", " \t\n", "one", "É é \x00 🎁\x0b漢字\r\n", "x" * 70_000]

# Names that collide with the operators' intermediate columns, plus one containing a dot.
CONFLICTING_COLUMNS = "id ID_ variant count size _found _found_held _record _words _run _position a.b".split()


def generate_random_words(rng, count, vocabulary=100_000):
    """Return ``count`` random words drawn from a vocabulary of the given size."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def split(text):
    """Split ``text`` into words on ASCII whitespace, treating None as empty."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, rows):
    """Build a three-partition DataFrame from (doc_id, text) or (doc_id, text, lang, source) rows."""
    return make_dataframe(spark, list(rows), DOCUMENTS.schema).repartition(3)


def with_conflicting_columns(df, *output_columns):
    """Add columns that an operator must preserve, and ``output_columns`` that it must overwrite."""
    return df.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, *output_columns)}
    )


def collect_and_check_columns(result_df):
    """Collect the rows, asserting that the :func:`with_conflicting_columns` columns are preserved."""
    rows = to_records(result_df)
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def write_corpus(data_dir, **tables):
    """Write the given rows to a corpus directory. Omitted tables are written empty."""
    for table in TABLES:
        pq.write_table(
            make_arrow_table(tables.get(table.name, []), table.schema),
            table.path(data_dir),
        )
    return str(data_dir)


def run_sql(data_dir, statement):
    """Run a DuckDB statement against a corpus directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(table.path(data_dir)).create_view(table.name)
        return pa.table(connection.sql(statement))
