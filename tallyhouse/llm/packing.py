"""Packs documents into training sequences using best-fit bin packing with conflict constraints.

As in Ding et al., "Fewer Truncations Improve Language Modeling" (2024), only documents longer than
a sequence are split. The chunks are hash-partitioned into pools of bounded size, which spreads a
large source or duplicate cluster across all pools. Each pool is packed independently, longest
chunk first.

Open bins are sorted by remaining capacity, and each has one bitmap for its sources and one for its
duplicate clusters. The search for a chunk's bin starts at the tightest fit and scans forward until
it finds a bin whose bitmaps satisfy the constraints.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import TokenizedTexts, slices_by_size, iter_sorted_groups
from tallyhouse.llm.columns import integer_divide, word_count
from tallyhouse.workspace import checkpoint_to_parquet

Source = str | None

_PIECE = (
    "doc_id",
    "variant",
    "source",
    "cluster",
    "size",
    "copy",
    "first_token",
    "n_tokens",
)

# Text for a row's duplicates is extracted in bundles limited to roughly this many words or copies.
_CHUNK_WORDS = 1 << 20
_CHUNK_COPIES = 1024


def pack_documents(
    docs: DataFrame,
    *,
    capacity: int = 2048,
    max_sources: int | None = None,
    apart: Iterable[tuple[Source, Source]] = (),
    tokens: Column | None = None,
    cluster: Column | None = None,
    pool_size: int = 8192,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Pack all tokens into sequences of at most ``capacity``, returning one row per document chunk.

    Each row places ``n_tokens`` tokens, starting at the document's ``first_token``, at
    ``bin_offset`` in sequence ``bin_id``. The document is identified by ``doc_id``, ``variant`` (a
    hash of its text, if there is a text column), ``source``, ``cluster`` (a hash), ``size`` and
    ``copy``. Bin ids are not consecutive.

    No bin contains two chunks from the same cluster, more than ``max_sources`` sources, or both
    sources of a pair in ``apart``. A source paired with itself is limited to one chunk per bin.
    ``tokens`` defaults to the text's word count, and ``cluster`` to the text itself.

    Null is a valid source and a valid id, and a null cluster never conflicts. A document with no
    tokens, such as a null or empty text, gets one row with a null bin. Duplicate rows are all
    packed, with ``copy`` numbered from 0. Ties are broken by hash. Empty input returns an empty
    DataFrame.
    """
    if capacity < 1 or pool_size < 1 or (max_sources is not None and max_sources < 1):
        raise ValueError("capacity, pool_size and max_sources must be positive")
    tokens = word_count(text_column) if tokens is None else tokens
    cluster = F.col(text_column) if cluster is None else cluster
    text_hash = F.xxhash64(text_column) if text_column in docs.columns else F.lit(None)
    doc_metadata = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        text_hash.cast("long").alias("variant"),
        F.col(source_column).cast("string").alias("source"),
        F.when(cluster.isNotNull(), F.xxhash64(cluster)).alias("cluster"),
        F.greatest(tokens.cast("long"), F.lit(0)).alias("size"),
    )
    chunk_starts = F.sequence(
        F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(capacity)
    )
    chunks = checkpoint_to_parquet(
        doc_metadata.groupBy(*doc_metadata.columns)
        .count()
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("count") - 1)))
        .withColumn("first_token", F.explode(chunk_starts))
        .withColumn(
            "n_tokens", F.least(F.col("size") - F.col("first_token"), F.lit(capacity))
        )
        .select(*_PIECE)
    )
    n_pools = chunks.count() // pool_size + 1
    chunk_hash = F.xxhash64(*_PIECE)
    pack = partial(
        _pack_pools,
        pools=n_pools,
        capacity=capacity,
        max_sources=max_sources,
        apart=list(apart),
    )
    return (
        chunks.withColumn("pool", F.pmod(chunk_hash, F.lit(n_pools)))
        .repartition("pool")
        .sortWithinPartitions("pool", F.desc("n_tokens"), chunk_hash, *_PIECE)
        .mapInArrow(pack, f"{chunks.schema.toDDL()}, bin_id long, bin_offset long")
    )


def assemble_sequences(
    docs: DataFrame,
    placements: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Assemble sequences from bins that were packed by word count.

    Returns ``bin_id``, ``n_tokens``, ``doc_ids`` and ``texts``, with both arrays in packing order.
    Different texts with the same id, or a null id, are extracted separately. Heavily duplicated
    rows are distributed across tasks.
    """
    join_key = F.struct("doc_id", "variant").alias("key")
    copies_per_bundle = F.least(
        integer_divide(F.lit(_CHUNK_WORDS), F.col("size")) + 1, F.lit(_CHUNK_COPIES)
    )
    chunk = F.struct("bin_id", "bin_offset", "first_token", "n_tokens")
    bundles = checkpoint_to_parquet(
        placements.dropna(subset="bin_id")
        .groupBy(
            join_key, integer_divide(F.col("copy"), copies_per_bundle).alias("bundle")
        )
        .agg(
            F.collect_list(chunk).alias("pieces"), F.count_if(chunk["first_token"] == 0)
        )
        .toDF("key", "bundle", "pieces", "copies")
    )
    # Match the checkpointed join key's type: even a nullability mismatch would reshuffle the texts.
    texts = (
        docs.select(F.col(id_column).cast("long"), F.xxhash64(text_column), text_column)
        .toDF("doc_id", "variant", "text")
        .groupBy(join_key.cast(bundles.schema["key"].dataType).alias("key"))
        .agg(F.min("text").cast("binary").alias("text"))
    )
    # Almost every text has a single bundle, so only the additional bundles are repartitioned.
    first_bundles = texts.join(bundles.filter("bundle = 0"), "key")
    extra_bundles = texts.join(bundles.filter("bundle > 0"), "key").repartition(
        "key", "bundle"
    )
    excerpts = (
        first_bundles.union(extra_bundles)
        .select("key.doc_id", "text", "pieces", "copies")
        .mapInArrow(
            _extract_pieces,
            "bin_id long, place long, doc_id long, n_tokens long, text binary",
        )
    )
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("place", "doc_id", "text"))
    ).alias("all")
    bins = excerpts.repartition("bin_id").groupBy("bin_id")
    return bins.agg(F.sum("n_tokens").alias("n_tokens"), sorted_chunks).select(
        "bin_id",
        "n_tokens",
        F.col("all.doc_id").alias("doc_ids"),
        F.col("all.text").cast("array<string>").alias("texts"),
    )


@dataclass
class _Bin:
    sources: int = 0
    clusters: int = 0


@dataclass
class _BinPool:
    """The bins of one pool. ``by_room`` lists open bins as sorted (remaining capacity, bin index)."""

    capacity: int
    max_sources: int | None
    bins: list[_Bin] = field(default_factory=list)
    by_room: list[tuple[int, int]] = field(default_factory=list)

    def place(
        self, size: int, source: int, conflicts: int, cluster: int
    ) -> tuple[int, int]:
        """Add a chunk with the given bitmaps to its best-fit bin; return the bin index and offset."""
        remaining, bin_index = self._take_tightest(size, source, conflicts, cluster)
        self.bins[bin_index].sources |= source
        self.bins[bin_index].clusters |= cluster
        if remaining > size:
            insort(self.by_room, (remaining - size, bin_index))
        return bin_index, self.capacity - remaining

    def _take_tightest(
        self, size: int, source: int, conflicts: int, cluster: int
    ) -> tuple[int, int]:
        for position in range(bisect_left(self.by_room, (size, 0)), len(self.by_room)):
            candidate = self.bins[self.by_room[position][1]]
            if candidate.clusters & cluster or candidate.sources & conflicts:
                continue
            if (
                not self.max_sources
                or (candidate.sources | source).bit_count() <= self.max_sources
            ):
                return self.by_room.pop(position)
        self.bins.append(_Bin())
        return self.capacity, len(self.bins) - 1


def _pack_pools(
    batches: Iterator[pa.RecordBatch],
    pools: int,
    capacity: int,
    max_sources: int | None,
    apart: Sequence[tuple[Source, Source]],
) -> Iterator[pa.RecordBatch]:
    for chunks in iter_sorted_groups(batches, "pool"):
        columns = chunks.select(["n_tokens", "source", "cluster"]).to_pydict()
        sizes, sources, clusters = columns.values()
        source_bits = {
            source: 1 << bit for bit, source in enumerate(dict.fromkeys(sources))
        }
        conflicts = defaultdict(int)
        for source_a, source_b in apart:
            conflicts[source_a] |= source_bits.get(source_b, 0)
            conflicts[source_b] |= source_bits.get(source_a, 0)
        # Only clusters with multiple chunks in the pool can conflict, so only they need a bit.
        repeated_clusters = [
            c for c, count in Counter(clusters).items() if count > 1 and c is not None
        ]
        cluster_bits = {
            cluster: 1 << bit for bit, cluster in enumerate(repeated_clusters)
        }

        pool = _BinPool(capacity, max_sources)
        placements = np.zeros((len(chunks), 2), np.int64)
        for row, (size, source, cluster) in enumerate(zip(sizes, sources, clusters)):
            if size:
                bitmaps = (
                    source_bits[source],
                    conflicts[source],
                    cluster_bits.get(cluster, 0),
                )
                placements[row] = pool.place(size, *bitmaps)
        is_empty = np.equal(sizes, 0)
        bin_ids = placements[:, 0] * pools + chunks["pool"].to_numpy()
        yield (
            chunks.select(_PIECE)
            .append_column("bin_id", pa.array(bin_ids, mask=is_empty))
            .append_column("bin_offset", pa.array(placements[:, 1], mask=is_empty))
        )


def _extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slices_by_size(
            batch["text"], times=batch["copies"].to_numpy()
        ):
            docs = batch[row_slice]
            words = TokenizedTexts(docs["text"])
            chunk_counts = docs["pieces"].value_lengths().fill_null(0).to_numpy()
            doc_indices = np.repeat(np.arange(len(docs)), chunk_counts)
            bin_id, offset, first_token, n_tokens = docs["pieces"].flatten().flatten()
            texts = words.excerpts(
                words.offsets[doc_indices] + first_token.to_numpy(), n_tokens.to_numpy()
            )
            doc_id = docs["doc_id"].take(doc_indices)
            yield pa.record_batch(
                [bin_id, offset, doc_id, n_tokens, pa.array(texts, pa.binary())],
                names=["bin_id", "place", "doc_id", "n_tokens", "text"],
            )
