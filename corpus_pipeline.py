"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` that consumes the previous stage's output.
Its result is checkpointed to Parquet before the next stage starts, so losing an executor recomputes
at most part of one stage. All stages except the last return the ``documents`` columns. Every stage
ignores extra columns, never truncates its input texts, and returns empty output for empty input.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.
"""

import argparse
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.languages import UNDETERMINED, LanguageModel
from tallyhouse.llm.mixing import SourceMixer
from tallyhouse.llm.near_duplicates import find_near_duplicates
from tallyhouse.llm.packing import pack_documents, assemble_sequences
from tallyhouse.llm.queries import SOURCE_WEIGHTS
from tallyhouse.llm.substrings import deduplicate_substrings
from tallyhouse.llm.tables import DOCUMENTS
from tallyhouse.session import build_session
from tallyhouse.workspace import checkpoint_to_parquet

MIN_LANGUAGE_SCORE = 0.5
NEAR_DUPLICATE_SIMILARITY = 0.8
MIN_REPEAT_WORDS = 50
MAX_EPOCHS = 3
SEQUENCE_WORDS = 2048
SOURCES_PER_SEQUENCE = 4

_COLUMNS = DOCUMENTS.schema.names


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents without a confident language prediction, and fill in missing labels.

    Null, empty and letterless texts are dropped, as are texts in a script or cipher that the
    labelled documents do not cover. Duplicate rows are kept or dropped together.
    """
    predictions = LanguageModel.fit(docs).identify(docs)
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return (
        predictions.filter(is_known)
        .withColumn("lang", F.coalesce("lang", "lang_pred"))
        .select(_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Texts with no words and rows with a null id are kept, as are all copies of a retained row.
    """
    clustered = find_near_duplicates(docs, threshold=NEAR_DUPLICATE_SIMILARITY)
    return clustered.filter("kept").select(_COLUMNS)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each long passage, and drop documents that lose all words.

    Texts with no words and rows with a null id are unchanged. Duplicate rows get the same edits.
    """
    deduped = deduplicate_substrings(docs, window=MIN_REPEAT_WORDS)
    all_removed = (F.col("n_removed") > 0) & (F.col("n_removed") == F.col("n_words"))
    return (
        deduped.filter(~all_removed)
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(_COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source's documents so its share of words matches its weight.

    The null source is ordered last. Texts with no words are dropped, and duplicate rows are
    counted separately.
    """
    mixer = SourceMixer(docs)
    targets = mixer.targets(
        dict(zip(mixer.sizes, cycle(SOURCE_WEIGHTS))), max_epochs=MAX_EPOCHS
    )
    return mixer.whole_documents(mixer.schedule(targets)).select(_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence. Copies of a document never share a sequence.

    Texts with no words are skipped, and texts longer than a sequence are split across several.
    """
    placements = pack_documents(
        docs, capacity=SEQUENCE_WORDS, max_sources=SOURCES_PER_SEQUENCE
    )
    return assemble_sequences(docs, placements)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the ``STAGES`` to the ``documents`` table in ``sf_dir``, and return the sequences."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
