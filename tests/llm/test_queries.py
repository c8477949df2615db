"""Tests for corpus queries (reference SQL, edge cases, empty tables) and the end-to-end pipeline."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.llm.__main__ import main
from tallyhouse.llm.tables import DOCUMENTS
from tallyhouse.workspace import checkpoint_to_parquet
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    run_sql,
    split,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import to_multiset, to_records

SQL_STATEMENTS = {
    queries.substring_dedup: queries.SUBSTRING_DEDUP_SQL,
    queries.near_dedup: queries.NEAR_DEDUP_SQL,
    queries.embedding_dedup: queries.EMBEDDING_DEDUP_SQL,
}
WITHOUT_SQL = [
    queries.hilbert_shards,
    queries.language_mixtures,
    queries.license_scan,
    queries.quality_rules,
    queries.source_mix,
    queries.main_texts,
    queries.packed_sequences,
]


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    texts = list(enumerate(EDGE_CASE_TEXTS * 2))
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=[
            (n, text, [None, "en"][n % 2], [None, "", "é"][n % 3]) for n, text in texts
        ],
        labels=[(n, [None, 0, 1][n % 3]) for n, _ in texts],
        pages=[(n, None, text) for n, text in texts],
    )


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("tables", ["sample_dir", "empty_corpus"])
@pytest.mark.parametrize("query", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    result = query(spark, data_dir).toArrow()
    expected = run_sql(data_dir, SQL_STATEMENTS[query])
    assert result.column_names == expected.column_names
    assert result.schema.types == expected.schema.types
    assert to_multiset(result) == to_multiset(expected)


@pytest.mark.parametrize("query", WITHOUT_SQL)
def test_query_preserves_edge_case_rows_and_handles_empty_input(
    spark, odd_corpus, empty_corpus, query
):
    edge_case_df = query(spark, odd_corpus)
    empty_df = query(spark, empty_corpus)
    assert sorted(row[0] for row in to_multiset(edge_case_df).elements()) == list(
        range(2 * len(EDGE_CASE_TEXTS))
    )
    assert empty_df.dtypes == edge_case_df.dtypes and not to_records(empty_df)


def test_cli_runs_query(spark, odd_corpus, tmp_path):
    main(["license_scan", odd_corpus, f"{tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").count() == 2 * len(EDGE_CASE_TEXTS)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(9)
    texts, passage = {
        doc_id: generate_random_words(rng, 150) for doc_id in range(60)
    }, generate_random_words(rng, 55)
    texts[1] += passage
    texts |= {60: ["12", "34"], 61: texts[0], 62: [*texts[0], "more"]}
    texts[63] = generate_random_words(rng, 150) + passage
    rows = [
        (n, " ".join(words), "en" if n else None, "ab"[n % 2])
        for n, words in texts.items()
    ]
    data_dir = write_corpus(tmp_path, documents=rows)

    docs = DOCUMENTS.read(spark, data_dir)
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.schema == DOCUMENTS.schema
        results.append(
            to_records(docs := checkpoint_to_parquet(stage(spark, docs, data_dir)))
        )
    language_tagged, near_deduped, substring_deduped, mixed, sequences = results

    assert {row["doc_id"]: row["lang"] for row in language_tagged} == dict.fromkeys(
        texts.keys() - {60}, "en"
    )
    assert sorted(row["doc_id"] for row in near_deduped) == [*range(60), 63]
    expected = {doc_id: texts[doc_id] for doc_id in range(60)} | {63: texts[63][:150]}
    assert {row["doc_id"]: split(row["text"]) for row in substring_deduped} == expected
    assert all(row["n_chars"] == len(row["text"]) for row in substring_deduped)

    total_words = sum(map(len, expected.values()))
    words_by_source = Counter(
        row["source"] for row in mixed for _ in split(row["text"])
    )
    assert words_by_source == pytest.approx(
        {"a": total_words / 3, "b": 2 * total_words / 3}, abs=103
    )
    packed = Counter(
        pair for seq in sequences for pair in zip(seq["doc_ids"], seq["texts"])
    )
    assert packed == Counter((row["doc_id"], row["text"]) for row in mixed)
    assert all(len(set(seq["doc_ids"])) == len(seq["doc_ids"]) for seq in sequences)


@pytest.mark.parametrize(
    ("stage", "survivors"),
    [
        ("language_id", [3, 3, 6, None]),
        ("near_dedup", [0, 1, 2, 3, 3, 4, 5, None]),
        ("substring_dedup", [0, 1, 2, 3, 3, 4, 5, 6, None]),
        ("source_mix", [3, 3, 4, 5, 6, None]),
        ("packing", [3, 3, 4, 5, 6, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_ignores_extra_columns(
    spark, stage, survivors
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (6, "ONE", "en"), (None, "one")]
    docs = with_conflicting_columns(
        documents(spark, rows), "kept", "score", "n_words", "bin_id"
    )
    result = to_records(dict(corpus_pipeline.STAGES)[stage](spark, docs, ""))
    retained_ids = [
        doc_id for row in result for doc_id in row.get("doc_ids") or [row["doc_id"]]
    ]
    assert Counter(retained_ids) == Counter(survivors)


def test_pipeline_runs_on_empty_corpus(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0
