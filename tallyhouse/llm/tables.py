"""Definitions of the Parquet tables in a corpus folder."""

from pyspark.sql.types import (
    ArrayType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from tallyhouse.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    StructType()
    .add("doc_id", LongType())
    .add("text", StringType())
    .add("lang", StringType())
    .add("source", StringType())
    .add("n_chars", LongType()),
    ("doc_id",),
)
LABELS = Table(
    "labels",
    StructType().add("doc_id", LongType()).add("quality", IntegerType()),
    ("doc_id",),
)
EMBEDDINGS = Table(
    "embeddings",
    StructType()
    .add("vec_id", LongType())
    .add("embedding", ArrayType(FloatType()))
    .add("label", IntegerType()),
    ("vec_id",),
)
PAGES = Table(
    "pages",
    StructType()
    .add("page_id", LongType())
    .add("url", StringType())
    .add("html", StringType()),
    ("page_id",),
)
