"""Tests for best-fit packing: brute-force comparison, constraints and text round trips."""

import io
import random
from collections import Counter, defaultdict
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from tallyhouse.llm.packing import pack_documents, assemble_sequences
from tallyhouse.workspace import checkpoint_to_parquet
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    split,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_dataframe, to_records

SIZED_DOCUMENT_SCHEMA = "doc_id long, source string, family int, tokens int"


def pack(rows, **options):
    return pack_documents(
        rows, tokens=F.col("tokens"), cluster=F.col("family"), **options
    )


def group_by_bin(placements):
    bins = defaultdict(list)
    for chunk in to_records(placements.dropna(subset="bin_id").orderBy("bin_offset")):
        assert chunk["bin_offset"] == sum(
            previous["n_tokens"] for previous in bins[chunk["bin_id"]]
        )
        bins[chunk["bin_id"]].append(chunk)
    return list(bins.values())


def test_assigns_each_chunk_to_best_fitting_eligible_bin(spark):
    rng = random.Random(2)
    sizes = sorted(rng.sample(range(1, 700), 300), reverse=True)
    rows = [(n, rng.choice("aabcde"), rng.randrange(12), n) for n in sizes]

    def satisfies_constraints(bin_rows):
        _, sources, clusters, tokens = zip(*bin_rows)
        has_conflict = (
            {"a", "b"} <= set(sources)
            or sources.count("c") > 1
            or len(set(sources)) > 2
        )
        return (
            sum(tokens) <= 1000
            and len(set(clusters)) == len(bin_rows)
            and not has_conflict
        )

    expected = []
    for row in rows:
        eligible_bins = [
            bin_rows for bin_rows in expected if satisfies_constraints([*bin_rows, row])
        ]
        if eligible_bins:
            max(
                eligible_bins, key=lambda bin_rows: sum(other[3] for other in bin_rows)
            ).append(row)
        else:
            expected.append([row])

    options = {
        "capacity": 1000,
        "max_sources": 2,
        "apart": [("a", "b"), ("c", "c"), ("d", "z")],
    }
    bins = group_by_bin(
        pack(make_dataframe(spark, rows, SIZED_DOCUMENT_SCHEMA), **options)
    )
    actual = sorted([chunk["doc_id"] for chunk in bin_rows] for bin_rows in bins)
    assert actual == sorted([row[0] for row in bin_rows] for bin_rows in expected)


def test_pooled_packing_fills_bins_and_is_independent_of_partitioning(
    spark, many_partitions
):
    rng = random.Random(3)
    rows = [
        (n, rng.choice("aaabcdef"), n % 900, rng.randint(1, 160)) for n in range(3000)
    ]
    df = make_dataframe(spark, rows, SIZED_DOCUMENT_SCHEMA)
    options = {"capacity": 256, "max_sources": 3, "pool_size": 500}
    placements = pack(df.repartition(5), **options)
    assert to_multiset(pack(df.repartition(2), **options)) == to_multiset(placements)
    bins = group_by_bin(placements)
    assert sorted(chunk["doc_id"] for bin_rows in bins for chunk in bin_rows) == list(
        range(3000)
    )
    assert all(sum(chunk["n_tokens"] for chunk in bin_rows) <= 256 for bin_rows in bins)
    assert all(
        len({chunk["doc_id"] % 900 for chunk in bin_rows}) == len(bin_rows)
        for bin_rows in bins
    )
    assert sum(row[3] for row in rows) > 0.98 * 256 * len(bins)


def test_packs_every_word_of_edge_case_rows_exactly_once(spark):
    long_doc_words = generate_random_words(random.Random(1), 2500)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (6, " ".join(long_doc_words)),
        (None, "no id"),
        *[(7, "a\nb")] * 3,
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "bin_id", "n_tokens", "cluster"
    )
    placements = pack_documents(docs, capacity=1000)
    assert sorted(
        to_multiset(placements.filter("bin_id IS NULL").select("doc_id"))
    ) == [(0,), (1,), (2,)]

    sequences = to_records(assemble_sequences(docs, placements))
    assert all(
        len(split(" ".join(seq["texts"]))) == seq["n_tokens"] <= 1000
        for seq in sequences
    )
    assert all(seq["doc_ids"].count(7) <= 1 for seq in sequences)
    chunk_counts = Counter(
        pair for seq in sequences for pair in zip(seq["doc_ids"], seq["texts"])
    )
    unsplit_docs = [
        (doc_id, text.strip("\r\n")) for doc_id, text in rows[3:] if doc_id != 6
    ]
    long_doc_chunks = [
        (6, " ".join(long_doc_words[start : start + 1000])) for start in (0, 1000, 2000)
    ]
    assert chunk_counts == Counter(unsplit_docs + long_doc_chunks)


def test_preserves_texts_of_documents_with_same_id_and_size(spark):
    rows = [
        (None, "a b"),
        (None, "c d"),
        (1, "e f"),
        (1, "g h"),
        *[(2, "i j k l m")] * 2500,
    ]
    docs = documents(spark, rows)
    sequences = to_records(assemble_sequences(docs, pack_documents(docs, capacity=4)))
    chunk_counts = Counter(
        pair for seq in sequences for pair in zip(seq["doc_ids"], seq["texts"])
    )
    assert chunk_counts == Counter(rows[:4] + [(2, "i j k l"), (2, "m")] * 2500)


def test_texts_are_shuffled_once_for_join_and_once_to_group_by_bin(
    spark, many_partitions
):
    docs = checkpoint_to_parquet(
        documents(spark, [(doc_id, f"text {doc_id}") for doc_id in range(50)])
    )
    sequences = assemble_sequences(docs, pack_documents(docs))
    sequences.collect()
    with redirect_stdout(io.StringIO()) as output:
        sequences.explain()
    final_plan = output.getvalue().partition("== Initial Plan ==")[0]
    # The third shuffle is for the chunk placements, which contain no text.
    assert final_plan.count("Exchange hashpartitioning") == 3
