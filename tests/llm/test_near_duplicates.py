"""Compare the Chosen Path and hyperplane LSH similarity joins with brute-force results."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm import near_duplicates
from tallyhouse.llm.near_duplicates import find_near_duplicates
from tallyhouse.llm.similar_vectors import find_similar_vectors
from tallyhouse.operators import components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_and_check_columns,
    documents,
    generate_random_words,
    split,
    with_conflicting_columns,
)
from tests.support import make_dataframe, to_records

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def shingles(text):
    words = [word.encode().lower() for word in split(text)]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def find_connected_components(ids, edges):
    component_ids = {node: node for node in ids}
    for src, dst in edges:
        low, high = sorted((component_ids[src], component_ids[dst]))
        if low != high:
            component_ids = {
                node: low if root == high else root
                for node, root in component_ids.items()
            }
    return component_ids


def families():
    """Generate a large cluster (a third of all texts), an edit chain, templated texts and edge cases."""
    rng = random.Random(7)

    def replace_words(words, num_edits):
        positions = rng.sample(range(len(words)), num_edits)
        return [
            generate_random_words(rng, 1)[0] if i in positions else word
            for i, word in enumerate(words)
        ]

    base_words = generate_random_words(rng, 200)
    template = generate_random_words(rng, 60)
    chain = [generate_random_words(rng, 120)]
    word_lists = [replace_words(base_words, rng.randint(0, 5)) for _ in range(60)]
    for _ in range(25):
        chain.append(replace_words(chain[-1], 2))
    word_lists += chain + [
        template + generate_random_words(rng, rng.randint(4, 40)) for _ in range(60)
    ]
    texts = [" ".join(words) for words in word_lists] + EDGE_CASE_TEXTS * 2
    texts += ["Two  WORDS", "two\nwords", "words two", "É", "é"]
    long_doc_words = generate_random_words(rng, 40_000)
    texts += [" ".join(long_doc_words), " ".join(replace_words(long_doc_words, 30))]
    return dict(zip(rng.sample(range(-999, 999), len(texts)), texts))


@pytest.mark.parametrize("crowded", [False, True])
def test_document_components_match_brute_force(spark, request, monkeypatch, crowded):
    if crowded:
        request.getfixturevalue("many_partitions")
        monkeypatch.setattr(near_duplicates, "GROUP_DOCUMENTS", 6)
    texts = families()
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2)
        if (overlap := len(a & b))
        and Fraction(overlap, len(a) + len(b) - overlap) >= Fraction(4, 5)
    ]
    docs = documents(spark, texts.items())
    rows = to_records(find_near_duplicates(docs, leaf_size=16 if crowded else 512))
    assert {
        row["doc_id"]: row["component_id"] for row in rows
    } == find_connected_components(texts, edges)
    assert all(row["n_shingles"] == len(shingle_sets[row["doc_id"]]) for row in rows)
    assert all(row["kept"] == (row["doc_id"] == row["component_id"]) for row in rows)


def test_finds_pairs_at_threshold_but_not_below(spark):
    rng, rows = random.Random(1), []
    for pair_id in range(1200):
        words = generate_random_words(rng, 104)
        prefix_length = 89 if pair_id < 1000 else 88
        rows += [
            (2 * pair_id, " ".join(words)),
            (2 * pair_id + 1, " ".join(words[:prefix_length])),
        ]
    result = to_records(find_near_duplicates(documents(spark, rows), threshold=0.85))
    matched_pair_ids = [row["doc_id"] // 2 for row in result if not row["kept"]]
    assert len(matched_pair_ids) >= 999 and max(matched_pair_ids) < 1000


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "a b"), (2, "A B"), (2, "c d e f g h")]
    docs = with_conflicting_columns(documents(spark, rows), "kept")
    result = collect_and_check_columns(find_near_duplicates(docs))
    assert Counter(
        (row["doc_id"], row["n_shingles"], row["component_id"], row["kept"])
        for row in result
    ) == {
        (1, 1, 1, True): 2,
        (None, 1, None, True): 1,
        (2, 1, 1, False): 1,
        (2, 2, 2, True): 1,
    }


@pytest.mark.parametrize("group_size", [512, 25])
def test_vector_links_and_components_match_brute_force(
    spark, request, monkeypatch, group_size
):
    if group_size < 100:
        request.getfixturevalue("many_partitions")
        monkeypatch.setattr(components, "EDGES_PER_TASK", 50)
    rng = np.random.default_rng(3)
    centroids = rng.standard_normal((60, 32))
    vectors = centroids[[0] * 150 + list(range(60)) * 5] + 0.14 * rng.standard_normal(
        (450, 32)
    )
    vectors[100:130], vectors[130] = vectors[100], 3 * vectors[100]
    labels = np.arange(450) % 7 == 0
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(450, dtype=bool)
    )

    df = make_dataframe(
        spark,
        zip(range(450), vectors.tolist(), labels.astype(int).tolist()),
        VECTOR_SCHEMA,
    )
    rows = to_records(find_similar_vectors(df, within="label", group_size=group_size))
    assert {row["vec_id"]: row["n_links"] for row in rows} == dict(
        enumerate(adjacency.sum(axis=1))
    )
    expected = find_connected_components(range(450), np.argwhere(adjacency))
    assert {row["vec_id"]: row["component_id"] for row in rows} == expected


def test_invalid_and_unmatched_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    isolated_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2, 10)
    ]
    isolated_rows += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0, 0.0, 0.0], 1),
    ]
    isolated_rows += [(33, [1.0, 0.0], 2), (34, [-1.0, 0.0], 1), (None, [1.0, 0.0], 1)]
    parallel_rows = [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [1e300, 0.0], 1),
        (3, [1e-300, 0.0], 1),
    ]
    df = with_conflicting_columns(
        make_dataframe(spark, isolated_rows + parallel_rows, VECTOR_SCHEMA), "n_links"
    )
    rows = collect_and_check_columns(find_similar_vectors(df, within="label"))
    assert Counter(
        (row["vec_id"], row["n_links"], row["component_id"], row["kept"])
        for row in rows
    ) == Counter(
        [(vec_id, 0, vec_id, True) for vec_id, _, _ in isolated_rows]
        + [(vec_id, 2, 1, vec_id == 1) for vec_id, _, _ in parallel_rows]
    )
