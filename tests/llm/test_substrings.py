"""Compare the FM-index and substring deduplication with brute-force results."""

import random
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm.batches import counts_to_offsets
from tallyhouse.llm.fm_index import FmIndex, WaveletTree
from tallyhouse.llm.substrings import deduplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_and_check_columns,
    documents,
    generate_random_words,
    split,
    with_conflicting_columns,
)
from tests.support import to_records


@pytest.mark.parametrize("size", [1, 64, 65, 5000])
def test_wavelet_tree_rank_matches_prefix_counts(size):
    symbols = np.random.default_rng(size).zipf(1.5, size) % 300
    alphabet = np.unique(symbols)
    positions = np.repeat(np.arange(size + 1)[:, None], len(alphabet), axis=1)
    expected = np.vstack(
        [0 * alphabet, np.cumsum(symbols[:, None] == alphabet, axis=0)]
    )
    assert (WaveletTree(symbols).rank(alphabet, positions) == expected).all()


def test_wavelet_tree_size_is_within_one_bit_per_symbol_of_entropy():
    symbols = np.random.default_rng(1).zipf(1.4, 100_000) % 4096
    probabilities = np.unique(symbols, return_counts=True)[1] / len(symbols)
    bits = 8 * sum(level.blocks.nbytes for level in WaveletTree(symbols).levels)
    assert bits / len(symbols) < 1 - (probabilities * np.log2(probabilities)).sum() < 8


@pytest.mark.parametrize("seed", range(30))
def test_matching_statistics_match_brute_force(seed):
    rng = random.Random(seed)
    alphabet = "abcdef"[: 1 + seed % 6]
    passages = ["".join(rng.choices(alphabet, k=rng.randint(1, 25))) for _ in range(12)]
    indexed_passages = [*passages[:8], alphabet]
    corpus = "|".join([*indexed_passages, *passages[8:]])

    def encode(texts):
        joined = "|".join(texts)
        positions = np.array(
            [pos for pos, letter in enumerate(joined) if letter != "|"]
        )
        symbols = np.array([ord(joined[pos]) - ord("a") + 1 for pos in positions])
        return symbols, counts_to_offsets([len(text) for text in texts]), positions

    def get_longest_previous_match_length(pos):
        suffix = corpus[pos:].partition("|")[0]
        indexed_text = "|".join(indexed_passages)
        return sum(
            0 <= indexed_text.find(suffix[: length + 1]) < pos
            for length in range(len(suffix))
        )

    encoded_corpus = encode(corpus.split("|"))
    statistics = FmIndex(*encode(indexed_passages)).matching_statistics(*encoded_corpus)
    assert statistics.tolist() == [
        get_longest_previous_match_length(pos) for pos in encoded_corpus[2]
    ]


def compute_expected_removals(texts, window):
    seen, removed = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, removed[doc_id] = split(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed[doc_id].update(range(start, start + window))
            seen.add(ngram)
    return removed


def generate_overlapping_texts():
    """Generate texts with duplicates, repeated phrases, shared passages and irregular whitespace.

    A third of the texts contain the same boilerplate.
    """
    rng = random.Random(4)
    boilerplate = generate_random_words(rng, 26)
    word_lists = [generate_random_words(rng, 30_000, vocabulary=40)]
    for i in range(240):
        source_words = rng.choice(word_lists)
        start = rng.randrange(len(source_words))
        shared_passage = source_words[start : start + rng.randint(15, 60)]
        repeated_words = [
            boilerplate,
            shared_passage,
            generate_random_words(rng, rng.randint(1, 4)) * 12,
        ][i % 3]
        padding = generate_random_words(rng, rng.randint(0, 30)), generate_random_words(
            rng, rng.randint(0, 30)
        )
        word_lists.append(
            word_lists[-3]
            if i % 7 == 6
            else [*padding[0], *repeated_words, *padding[1]]
        )
    texts = [
        "".join(word + rng.choice("    \n\t") for word in words) for words in word_lists
    ]
    texts += [*EDGE_CASE_TEXTS, *[texts[5]] * 40]
    return dict(zip(rng.sample(range(-(2**62), 2**62, 2**40), len(texts)), texts))


@pytest.mark.parametrize(
    ("window", "shard_words"), [(20, 300_000), (20, 2000), (3, 5000)]
)
def test_deduplication_matches_brute_force_at_any_shard_size(
    spark, many_partitions, window, shard_words
):
    session = spark.newSession()
    texts = generate_overlapping_texts()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    expected = compute_expected_removals(texts, window)
    docs = documents(session, texts.items())
    rows = to_records(
        deduplicate_substrings(docs, window=window, shard_words=shard_words)
    )
    assert len(rows) == len(texts)
    for row in rows:
        words, removed_positions = split(texts[row["doc_id"]]), expected[row["doc_id"]]
        assert {
            pos for span in row["removed_spans"] for pos in range(*span.values())
        } == removed_positions
        assert split(row["text"]) == [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(removed_positions),
        )
        assert removed_positions or row["text"] == texts[row["doc_id"]]


def test_deduplicates_shared_window_when_batch_count_exceeds_shard_capacity(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    docs = documents(
        session, [(doc_id, f"own{doc_id} a b c") for doc_id in range(60, 0, -1)]
    )
    rows = to_records(deduplicate_substrings(docs, window=3, shard_words=10))
    removed_counts = {row["doc_id"]: row["n_removed"] for row in rows}
    assert removed_counts == {1: 0} | dict.fromkeys(range(2, 61), 3)


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (None, "a b c"),
        (2, "x\ny a b c z"),
        (2, "a b q"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "n_words")
    result = collect_and_check_columns(deduplicate_substrings(docs, window=3))
    assert Counter((row["doc_id"], row["text"], row["n_words"]) for row in result) == {
        (1, "a b c", 3): 2,
        (None, "a b c", 3): 1,
        (2, "x\ny z", 6): 1,
        (2, "a b q", 3): 1,
    }
