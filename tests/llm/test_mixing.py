"""Tests for source mixing: token targets, proportional scheduling and block packing."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.mixing import SourceMixer, capped_targets, ranked_slots
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_and_check_columns,
    documents,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_dataframe, to_records


def test_redistributes_excess_until_no_source_exceeds_cap():
    sizes = {"a": 10, "b": 70, "c": 920, "empty": 0, "unwanted": 50}
    targets = capped_targets(
        sizes, {"a": 3, "b": 1, "c": 2, "empty": 1}, 1000, max_epochs=3
    )
    assert targets == {"a": 30, "b": 210, "c": 760, "empty": 0, "unwanted": 0}
    assert capped_targets({"a": 10}, {"a": 1}, 1000, max_epochs=2) == {"a": 20}


@pytest.mark.parametrize("blocks", [[5000, 0, 3000, 1999, 1], [4096, 4096], [1]])
def test_every_schedule_prefix_preserves_source_proportions(
    spark, many_partitions, blocks
):
    slots = np.array(
        sorted(
            to_multiset(ranked_slots(spark, blocks).select("slot", "number", "rank"))
        )
    )
    assert slots[:, 0].tolist() == list(range(sum(blocks)))
    for source_index, block_count in enumerate(blocks):
        source_mask = slots[:, 1] == source_index
        assert slots[source_mask, 2].tolist() == list(range(block_count))
        assert (
            np.abs(
                source_mask.cumsum() - (slots[:, 0] + 1) * block_count / sum(blocks)
            ).max()
            < 6
        )


def test_blocks_are_full_and_match_token_targets_exactly(spark, many_partitions):
    rng = random.Random(6)
    sources = ["hot"] * 12 + ["b", "b", "c", None, None]
    rows = [(n, sources[n % 17], rng.randint(0, 90)) for n in range(900)] + [
        (900, "b", 2000)
    ]
    docs = make_dataframe(spark, rows, "doc_id long, source string, tokens int")
    mixer = SourceMixer(docs.repartition(4), tokens=F.col("tokens"))
    assert list(mixer.sizes) == ["b", "c", "hot", None]
    targets = mixer.targets({"hot": 1, "b": 2, "c": 3, None: 1})
    schedule = mixer.schedule(targets, block_tokens=64)

    tokens_by_slot = Counter()
    sources_by_slot = defaultdict(set)
    doc_offsets = Counter()
    for chunk in to_records(schedule.orderBy("slot", "offset")):
        doc_epoch = chunk["doc_id"], chunk["use"]
        assert (chunk["offset"], chunk["first_token"]) == (
            tokens_by_slot[chunk["slot"]],
            doc_offsets[doc_epoch],
        )
        tokens_by_slot[chunk["slot"]] += chunk["n_tokens"]
        doc_offsets[doc_epoch] += chunk["n_tokens"]
        sources_by_slot[chunk["slot"]].add(chunk["source"])
    assert (
        list(tokens_by_slot) == list(range(len(tokens_by_slot)))
        and max(map(len, sources_by_slot.values())) == 1
    )
    assert (
        max(tokens_by_slot.values()) == 64
        and sum(size < 64 for size in tokens_by_slot.values()) <= 4
    )

    tokens_by_source = Counter()
    for row in to_records(mixer.tokens_taken(schedule)):
        epochs = targets[row["source"]] / mixer.sizes[row["source"]]
        assert (
            np.floor(epochs) * row["size"]
            <= row["taken"]
            <= np.ceil(epochs) * row["size"]
        )
        tokens_by_source[row["source"]] += row["taken"]
    assert tokens_by_source == {
        source: round(target) for source, target in targets.items()
    }
    assert targets["c"] == 3 * mixer.sizes["c"]

    repartitioned_mixer = SourceMixer(docs.repartition(2), tokens=F.col("tokens"))
    assert to_multiset(
        repartitioned_mixer.schedule(targets, block_tokens=64)
    ) == to_multiset(schedule)
    assert to_multiset(
        repartitioned_mixer.schedule(targets, block_tokens=64, seed=1)
    ) != to_multiset(schedule)


def test_mixes_edge_case_rows_as_whole_documents(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a b", None, "s"),
        *[(7, "c d e", None, "s")] * 2,
    ]
    mixer = SourceMixer(with_conflicting_columns(documents(spark, rows)))
    assert mixer.sizes == {"s": 8, None: 6}
    schedule = mixer.schedule({"s": 16, None: 6}, block_tokens=4)
    sampled_tokens = Counter(
        (row["doc_id"], row["taken"])
        for row in to_records(mixer.tokens_taken(schedule))
    )
    assert sampled_tokens == Counter(
        [*enumerate([0, 0, 0, 1, 4, 1]), (None, 4), (7, 6), (7, 6)]
    )
    mixed_rows = collect_and_check_columns(mixer.whole_documents(schedule))
    assert Counter(row["doc_id"] for row in mixed_rows) == {
        3: 1,
        4: 1,
        5: 1,
        None: 2,
        7: 4,
    }


def test_rejects_too_many_sources(spark):
    with pytest.raises(ValueError, match="more than 2 sources"):
        SourceMixer(
            documents(spark, [(n, "a", None, str(n)) for n in range(3)]), max_sources=2
        )
