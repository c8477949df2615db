"""Exact substring deduplication across a corpus, using one FM-index per shard.

Querying every shard with every document would take quadratic time, so the corpus is partitioned
by content, such that identical word windows always land in the same shard:

1. Each window's *anchor* is its minimizer: the shorter n-gram within it with the smallest hash.
   Identical windows have the same anchor. Adjacent windows usually share one and form a *passage*.
2. Passages are partitioned by anchor. A passage with a unique anchor cannot match anything and is
   filtered out first, which keeps most of the corpus out of the shuffle.
3. Each shard builds a compressed FM-index and queries it with its passages. Backward search gives
   matching statistics against earlier text, and matches of at least one window are reported.

Hashes are only used for routing; the index compares the actual words, so the result is exact.

Boilerplate can produce *hot* anchors (the ``crowded`` column) that occur in a third of all
documents. Their passages are deduplicated before the shuffle and then partitioned by individual
window, so that this skew does not push a shard over its size limit.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    TokenizedTexts,
    counts_to_offsets,
    concat_ranges,
    run_offsets,
    slices_by_size,
)
from tallyhouse.llm.columns import unique_column_name, with_struct_fields, with_lookup
from tallyhouse.llm.fm_index import FmIndex

# A phrase repeated back to back also repeats its anchor. Start a new passage every this many words.
_MAX_REPEAT_PERIOD = 16

# ``variant`` is a hash of the full text, which distinguishes documents that share an id.
_PASSAGE_SCHEMA = (
    "route long, id long, variant long, start long, n_words long, text binary"
)
_MATCH_SCHEMA = "id long, variant long, start long, end long"
_DEDUP_SCHEMA = "text binary, n_words long, n_removed long, spans array<struct<start: long, end: long>>"
_DEDUP_ARROW_TYPE = pa.struct(
    {
        "text": pa.binary(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)

Batches = Iterator[pa.RecordBatch]


def deduplicate_substrings(
    docs: DataFrame,
    *,
    window: int = 50,
    shard_words: int = 300_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same document, based
    on the original input. Remaining whitespace is preserved. Adds ``n_words`` (before removal),
    ``n_removed`` and ``removed_spans`` (half-open ranges of zero-based word positions).
    ``shard_words`` is the size of one index; it bounds task memory and does not affect the result.

    Null, empty and short texts are unchanged. Duplicate rows count as one document and all get the
    same result; different texts with the same id are ordered by hash. Rows with a null id are
    excluded from matching and left unchanged. Empty input returns an empty DataFrame.
    """
    if window < 1 or shard_words < 1:
        raise ValueError("window and shard_words must be positive")
    doc_id = F.col(id_column).cast("long")
    text = F.col(text_column).cast("binary")
    variant = F.xxhash64(text)
    lookup_column = unique_column_name(docs, "_found")

    shared_anchors = (
        docs.select(doc_id.alias("id"), text.alias("text"))
        .dropna()
        .mapInArrow(partial(_extract_anchors, window=window), "anchor long, id long")
        .repartitionByRange("anchor", "id")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_filter_shared_anchors, crowd=shard_words // (16 * window)),
            "id long, anchor long, crowded boolean",
        )
        .groupBy("id")
        .agg(
            F.collect_set(F.when(~F.col("crowded"), F.col("anchor"))).alias("quiet"),
            F.collect_set(F.when(F.col("crowded"), F.col("anchor"))).alias("crowded"),
        )
    )
    matches = (
        with_lookup(docs, lookup_column, shared_anchors, id=doc_id)
        .select(
            doc_id.alias("id"),
            variant.alias("variant"),
            text.alias("text"),
            f"{lookup_column}.*",
        )
        .mapInArrow(partial(_route_passages, window=window), _PASSAGE_SCHEMA)
        .repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(
            partial(_search_shards, window=window, shard_words=shard_words),
            _MATCH_SCHEMA,
        )
        .groupBy("id")
        .agg(F.collect_set(F.struct("variant", "start", "end")).alias("matches"))
    )
    deduped = F.arrow_udf(_remove_matched_spans, _DEDUP_SCHEMA)(
        text, variant, F.col(lookup_column)["matches"]
    )
    result = F.struct(
        deduped["text"].cast("string").alias(text_column),
        deduped["n_words"].alias("n_words"),
        deduped["n_removed"].alias("n_removed"),
        deduped["spans"].alias("removed_spans"),
    )
    return with_struct_fields(
        with_lookup(docs, lookup_column, matches, id=doc_id), result
    ).drop(lookup_column)


class _Passages(NamedTuple):
    """Per-passage arrays: text index, first word, window count, anchor and repeated-anchor flag."""

    owner: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    refrain: np.ndarray


def _find_passages(words: TokenizedTexts, window: int) -> _Passages:
    anchor_words = max(1, 2 * window // 5)
    positions = np.arange(max(0, len(words.starts) - anchor_words + 1))
    hashes = words.hashes(positions, anchor_words).view(np.int64)

    # Pack the position into the low 32 bits, so the minimum key also gives the anchor's position.
    min_keys = (hashes >> 32 << 32) | positions
    covered = 1
    n_candidates = window - anchor_words + 1
    while step := min(covered, n_candidates - covered):
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered += step

    counts = np.maximum(words.counts - window + 1, 0)
    text_idx = np.repeat(np.arange(len(counts)), counts)
    starts = concat_ranges(words.offsets[:-1], counts)
    anchor_pos = min_keys[starts] & 0xFFFFFFFF
    anchor = hashes[anchor_pos]
    boundaries = run_offsets(
        text_idx, anchor, (anchor_pos - words.offsets[text_idx]) // _MAX_REPEAT_PERIOD
    )
    first, last = boundaries[:-1], boundaries[1:] - 1
    anchor_repeats = anchor_pos[first] != anchor_pos[last]
    return _Passages(
        text_idx[first],
        starts[first],
        np.diff(boundaries),
        anchor[first],
        anchor_repeats,
    )


def _extract_anchors(batches: Batches, window: int) -> Batches:
    for batch in batches:
        for chunk in slices_by_size(batch["text"]):
            passages = _find_passages(TokenizedTexts(batch["text"][chunk]), window)
            ids = batch["id"][chunk].to_numpy()[passages.owner]
            repeats = 1 + passages.refrain
            anchors = passages.anchor.repeat(repeats)
            yield pa.record_batch({"anchor": anchors, "id": ids.repeat(repeats)})


def _filter_shared_anchors(batches: Batches, crowd: int) -> Batches:
    """Keep a sorted partition's repeated anchors, flagging counts above ``crowd`` as hot.

    The first and last anchors may span partition boundaries. Every task treats its boundary
    anchors as hot, so the tasks agree without needing a global count.
    """
    pending = last_hot_anchor = None
    for batch in filter(len, batches):
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        anchors = rows["anchor"].to_numpy()
        if pending is None:
            last_hot_anchor = anchors[0]
        offsets = run_offsets(anchors)
        counts = np.repeat(np.diff(offsets), np.diff(offsets))
        is_hot = (counts > crowd) | (anchors == last_hot_anchor)
        if is_hot[-1]:
            last_hot_anchor = anchors[-1]
        flush_end = int(offsets[-1] if is_hot[-1] else offsets[-2])
        shared_idx = np.flatnonzero((is_hot | (counts > 1))[:flush_end])
        yield _flag_hot_anchors(rows.take(shared_idx), is_hot[shared_idx])
        pending = rows[flush_end:]
    if pending is not None:
        yield _flag_hot_anchors(pending, np.ones(len(pending), bool))


def _flag_hot_anchors(rows: pa.RecordBatch, is_hot: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"id": rows["id"], "anchor": rows["anchor"], "crowded": is_hot}
    )


def _route_passages(batches: Batches, window: int) -> Batches:
    """Extract the passages with a shared anchor and assign each a partition key, ``route``."""
    for batch in batches:
        batch = batch.filter(batch["quiet"].is_valid())
        hot_batches = []
        for chunk in slices_by_size(batch["text"]):
            docs = batch[chunk]
            words = TokenizedTexts(docs["text"])
            passages = _find_passages(words, window)
            yield _extract_passages(
                docs, words, passages, docs["quiet"].flatten(), window
            )
            hot_batches.append(
                _extract_passages(
                    docs, words, passages, docs["crowded"].flatten(), window
                )
            )
        if hot_batches:
            yield from _repartition_hot_anchors(pa.concat_batches(hot_batches), window)


def _extract_passages(
    docs: pa.RecordBatch,
    words: TokenizedTexts,
    passages: _Passages,
    anchors: pa.Array,
    window: int,
) -> pa.RecordBatch:
    mask = pc.is_in(passages.anchor, anchors).to_numpy(zero_copy_only=False)
    text_idx = passages.owner[mask]
    starts = passages.first[mask]
    n_words = passages.windows[mask] + window - 1
    return pa.record_batch(
        {
            "route": passages.anchor[mask],
            "id": docs["id"].take(text_idx),
            "variant": docs["variant"].take(text_idx),
            "start": starts - words.offsets[text_idx],
            "n_words": n_words,
            "text": pa.array(words.excerpts(starts, n_words), pa.binary()),
        }
    )


def _repartition_hot_anchors(passages: pa.RecordBatch, window: int) -> Batches:
    """Deduplicate passages and windows locally, then route each distinct window by its hash."""
    distinct, duplicates = _split_duplicates(passages)
    yield _clear_text(duplicates)
    for chunk in slices_by_size(distinct["text"]):
        windows, duplicates = _split_duplicates(
            _explode_windows(distinct[chunk], window)
        )
        yield from (windows, _clear_text(duplicates))


def _clear_text(duplicates: pa.RecordBatch) -> pa.RecordBatch:
    """Null the text to shrink the shuffle. Known duplicates need no search, so any route works."""
    overrides = {
        "route": duplicates["id"],
        "text": pa.nulls(len(duplicates), pa.binary()),
    }
    return pa.record_batch(
        {
            name: overrides.get(name, duplicates[name])
            for name in duplicates.schema.names
        }
    )


def _explode_windows(passages: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = TokenizedTexts(passages["text"])
    counts = words.counts - window + 1
    passage_idx = np.repeat(np.arange(len(counts)), counts)
    starts = concat_ranges(words.offsets[:-1], counts)
    return pa.record_batch(
        {
            "route": words.hashes(starts, window).view(np.int64),
            "id": passages["id"].take(passage_idx),
            "variant": passages["variant"].take(passage_idx),
            "start": concat_ranges(passages["start"].to_numpy(), counts),
            "n_words": np.full(len(starts), window),
            "text": pa.array(words.excerpts(starts, window), pa.binary()),
        }
    )


def _group_by_text(
    passages: pa.RecordBatch,
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Return passages grouped by text (earliest first), their origins and a first-occurrence mask.

    An origin packs a passage's document and start position into one integer, in corpus order.
    """
    passages = passages.sort_by(
        [(key, "ascending") for key in ("id", "variant", "start")]
    )
    sizes = np.diff(
        run_offsets(passages["id"].to_numpy(), passages["variant"].to_numpy())
    )
    origins = (np.repeat(np.arange(len(sizes)), sizes) << 32) + passages[
        "start"
    ].to_numpy()
    texts = passages["text"].dictionary_encode().indices.to_numpy()
    order = np.argsort(texts, kind="stable")
    return passages.take(order), origins[order], np.diff(texts[order], prepend=-1) != 0


def _split_duplicates(
    passages: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split into first occurrences and later duplicates. Rows with the same origin count once."""
    passages, origins, is_first = _group_by_text(passages)
    is_new_origin = np.diff(origins, prepend=-1) != 0
    return passages.filter(is_first), passages.filter(is_new_origin & ~is_first)


def _search_shards(batches: Batches, window: int, shard_words: int) -> Batches:
    """Split a partition sorted by route into shards at route boundaries, and search each shard."""
    pending = None
    for batch in batches:
        yield _to_full_matches(batch.filter(batch["text"].is_null()))
        batch = batch.drop_null()
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        while (word_offsets := counts_to_offsets(pending["n_words"].to_numpy()))[
            -1
        ] > shard_words:
            boundaries = run_offsets(pending["route"].to_numpy())[1:-1]
            if not len(boundaries):
                # One route fills the shard: it is a single window emitted by many upstream tasks.
                pending, duplicates = _split_duplicates(pending)
                yield _to_full_matches(duplicates)
                break
            split_idx = int(
                boundaries[np.abs(word_offsets[boundaries] - shard_words).argmin()]
            )
            yield _search_shard(pending[:split_idx], window)
            pending = pending[split_idx:]
    if pending is not None and len(pending):
        yield _search_shard(pending, window)


def _to_full_matches(duplicates: pa.RecordBatch) -> pa.RecordBatch:
    end = pc.add(duplicates["start"], duplicates["n_words"])
    return duplicates.select(["id", "variant", "start"]).append_column("end", end)


def _search_shard(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Index the distinct passages and return every passage's matches of at least one window."""
    passages, origins, is_first = _group_by_text(shard)
    counts = passages["n_words"].to_numpy()
    texts = (
        passages["text"]
        .filter(is_first)
        .cast(pa.large_binary())
        .view(pa.large_string())
    )
    token_ids = (
        pc.ascii_split_whitespace(texts)
        .flatten()
        .dictionary_encode()
        .indices.to_numpy()
        + 1
    )
    index_offsets = counts_to_offsets(counts[is_first])
    index = FmIndex(
        token_ids, index_offsets, concat_ranges(origins[is_first], counts[is_first])
    )

    symbols = token_ids[concat_ranges(index_offsets[np.cumsum(is_first) - 1], counts)]
    offsets = counts_to_offsets(counts)
    origins = concat_ranges(origins, counts)
    lengths = index.matching_statistics(symbols, offsets, origins)

    # Skip matches that are only a suffix of the previous match, as they are redundant.
    match_idx = np.flatnonzero((lengths >= window) & (np.diff(lengths, prepend=0) >= 0))
    passage_idx = np.searchsorted(offsets, match_idx, side="right") - 1
    start = origins[match_idx] & 0xFFFFFFFF
    return pa.record_batch(
        {
            "id": passages["id"].take(passage_idx),
            "variant": passages["variant"].take(passage_idx),
            "start": start,
            "end": start + lengths[match_idx],
        }
    )


def _remove_matched_spans(
    texts: pa.Array, variants: pa.Array, matches: pa.Array
) -> pa.Array:
    results = [pa.array([], _DEDUP_ARROW_TYPE)]
    for chunk in slices_by_size(texts):
        words = TokenizedTexts(texts[chunk])
        spans_by_text = _merge_matches(words, variants[chunk], matches[chunk])
        rows = [
            (
                text and _without(text, words, text_idx, spans),
                count,
                sum(b - a for a, b in spans),
                spans,
            )
            for text_idx, (text, count, spans) in enumerate(
                zip(texts[chunk].to_pylist(), words.counts.tolist(), spans_by_text)
            )
        ]
        results.append(pa.array(rows, _DEDUP_ARROW_TYPE))
    return pa.concat_arrays(results)


def _merge_matches(
    words: TokenizedTexts, variants: pa.Array, matches: pa.Array
) -> list[list[tuple[int, int]]]:
    """Merge each text's overlapping or adjacent matches into disjoint spans."""
    text_idx = np.repeat(
        np.arange(len(matches)), matches.value_lengths().fill_null(0).to_numpy()
    )
    variant, start, end = (field.to_numpy() for field in matches.flatten().flatten())
    is_same_variant = variant == variants.to_numpy()[text_idx]

    # Pad each text by one position so that spans from adjacent texts are not merged.
    offsets = counts_to_offsets(words.counts + 1)
    deltas = np.zeros(offsets[-1], np.int32)
    np.add.at(deltas, (offsets[text_idx] + start)[is_same_variant], 1)
    np.add.at(deltas, (offsets[text_idx] + end)[is_same_variant], -1)
    boundaries = np.flatnonzero(np.diff(np.cumsum(deltas) > 0, prepend=False)).reshape(
        -1, 2
    )
    span_text_idx = np.searchsorted(offsets, boundaries[:, 0], side="right") - 1
    spans = [[] for _ in range(len(matches))]
    for idx, span in zip(
        span_text_idx.tolist(), (boundaries - offsets[span_text_idx, None]).tolist()
    ):
        spans[idx].append(tuple(span))
    return spans


def _without(
    text: bytes, words: TokenizedTexts, text_idx: int, spans: list[tuple[int, int]]
) -> bytes:
    """Remove each span and its trailing whitespace, trimming the result if anything was removed."""
    if not spans:
        return text
    first, last = words.offsets[text_idx : text_idx + 2]
    byte_offsets = np.append(words.starts[first:last], words.ends[last - 1])
    boundaries = byte_offsets[
        [0, *(boundary for span in spans for boundary in span), -1]
    ].tolist()
    return b"".join(
        words.data[a:b] for a, b in zip(boundaries[0::2], boundaries[1::2])
    ).rstrip()
