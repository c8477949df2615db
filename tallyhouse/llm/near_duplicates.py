"""Clusters near-duplicate documents with a chosen-path set similarity join.

Follows Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each tree
node uses its own random permutations of the shingles and routes every document to a child keyed by
its MinHash values. Two documents collide on one such MinHash token with probability equal to their
Jaccard similarity. Small nodes are compared exhaustively on their full shingle sets, large nodes
are split again, and enough independent trees are built to reach a target recall.

Spark builds all trees level by level. Only connected components are needed, so pairs are never
materialized: each comparison emits a spanning forest, and a node is pruned once all its documents
are connected. A node counts as small if few of its documents are *outside* its largest component,
so a very large near-duplicate cluster takes linear time. Nodes are distributed to tasks in tiles
of bounded size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    GOLDEN_GAMMA,
    TokenizedTexts,
    counts_to_offsets,
    concat_ranges,
    run_offsets,
    mix64,
    slices_by_size,
    iter_sorted_groups,
)
from tallyhouse.llm.columns import unique_column_name, with_lookup
from tallyhouse.operators.components import component_labels, find_component_roots
from tallyhouse.operators.skew import broadcast_if_small, lookup_join
from tallyhouse.workspace import checkpoint_to_parquet

# A tile is a pair of groups, each limited to roughly this many documents or shingles, whichever
# is reached first.
GROUP_DOCUMENTS = 256
GROUP_SHINGLES = 200_000

# Trees in the initial pass. They connect most duplicates, so the other trees can skip those nodes.
_SCOUT_TREES = 2
# When only one probe document is replicated to every tile, smaller groups add parallelism for free.
_FINER_AROUND_ONE = 4
_SHINGLES_PER_PRODUCT = 4096

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class LshForestParams:
    """Forest parameters that find a pair at similarity ``threshold`` with probability ``recall``."""

    threshold: float
    recall: float

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")

    @property
    def tokens(self) -> int:
        """MinHash tokens per level. Each level costs a shuffle, so several are combined."""
        return max(
            (count for count in range(1, 9) if self.threshold**count >= 0.4), default=1
        )

    @property
    def branches(self) -> int:
        """MinHash bands per large node: enough for a pair to share 1.5 children on average."""
        return math.ceil(1.5 / self.threshold**self.tokens)

    @property
    def trees(self) -> int:
        """Number of trees needed for the target recall, even if a pair's nodes split indefinitely."""
        p_collision = self.threshold**self.tokens
        p_survival = 1.0
        for _ in range(100):
            p_survival = 1 - (1 - p_collision * p_survival) ** self.branches
        p_miss = 1 - p_collision * p_survival
        return math.ceil(math.log(1 - self.recall) / math.log(p_miss)) if p_miss else 1


def find_near_duplicates(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.999,
    leaf_size: int = 512,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the connected component's minimum id) and ``kept``.

    Each document is represented by the set of 64-bit hashes of its ASCII-lowercased shingles of
    ``shingle_words`` words; a shorter text is a single shingle. Two documents match if the Jaccard
    similarity of their full sets is at least ``threshold``. There are no false positives, and a
    true match is found with probability at least ``recall``. ``leaf_size`` is the size limit for
    comparing a node exhaustively.

    A text that is null or has no words matches nothing and is kept. Duplicate rows get the same
    result, and different texts with the same id may share their matches. Rows with a null id are
    excluded from matching and kept with a null component. Empty input returns an empty DataFrame.
    """
    if shingle_words < 1 or leaf_size < 1:
        raise ValueError("shingle_words and leaf_size must be positive")
    forest = LshForestParams(threshold, recall)
    doc_id = F.col(id_column).cast("long")
    text = F.col(text_column).cast("binary")
    text_hash = F.xxhash64(text)
    texts = docs.select(
        doc_id.alias("id"), text_hash.alias("variant"), text.alias("text")
    )

    sketches = checkpoint_to_parquet(
        texts.mapInArrow(
            partial(_compute_sketches, forest=forest, shingle_words=shingle_words),
            "id long, variant long, n_shingles long, digest binary, nodes array<long>",
        )
    )
    eligible = sketches.filter(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
    distinct_sets = checkpoint_to_parquet(
        eligible.groupBy("digest")
        .agg(
            F.min(F.struct("id", "variant", "n_shingles", "nodes")).alias("first"),
            F.count("*").alias("copies"),
        )
        .select("digest", "copies", "first.*")
    )
    labels = _cluster_with_lsh_forest(
        distinct_sets, texts, forest, shingle_words, leaf_size
    )

    components = (
        distinct_sets.join(labels, "id", "left")
        .filter((F.col("copies") > 1) | F.col("class").isNotNull())
        .select("digest", "copies", F.coalesce("class", "id").alias("class"))
    )
    results = lookup_join(
        sketches,
        components,
        ["digest"],
        rows_per_key="copies",
        spread_by=["id"],
        how="left",
    )
    results = results.select("id", "variant", "n_shingles", "class").distinct()
    lookup_column = unique_column_name(docs, "_found")
    component_id = F.when(
        doc_id.isNotNull(), F.coalesce(F.col(lookup_column)["class"], doc_id)
    )
    output_columns = {
        "n_shingles": F.col(lookup_column)["n_shingles"],
        "component_id": component_id,
        "kept": component_id.eqNullSafe(doc_id),
    }
    joined = with_lookup(docs, lookup_column, results, id=doc_id, variant=text_hash)
    return joined.withColumns(output_columns).drop(lookup_column)


def _cluster_with_lsh_forest(
    sets: DataFrame,
    texts: DataFrame,
    forest: LshForestParams,
    shingle_words: int,
    leaf_size: int,
) -> DataFrame:
    """Return the component label (``class``) of each ``id`` in ``sets`` connected to a smaller id."""
    load = F.greatest(F.col("n_shingles") / GROUP_SHINGLES, F.lit(1 / GROUP_DOCUMENTS))
    assignments = sets.select(
        "id",
        "variant",
        F.least(load, F.lit(1)).cast("decimal(9,8)").alias("load"),
        F.lit(math.inf).alias("pair_budget"),
        F.posexplode("nodes").alias("tree", "node"),
    )
    shared_nodes = assignments.groupBy("node").count().filter(F.col("count") > 1)
    frontier = checkpoint_to_parquet(
        lookup_join(
            assignments, shared_nodes, ["node"], rows_per_key="count", spread_by=["id"]
        ).drop("count")
    )
    candidate_keys = broadcast_if_small(
        checkpoint_to_parquet(frontier.select("id", "variant").distinct())
    )
    texts = checkpoint_to_parquet(
        texts.join(candidate_keys, ["id", "variant"], "left_semi").distinct()
    )
    compare = partial(
        _compare_tiles, threshold=forest.threshold, shingle_words=shingle_words
    )

    def update_labels(members: DataFrame, labels: DataFrame) -> DataFrame:
        group_assignments = broadcast_if_small(members.drop("load", "pairs", "leaf"))
        tiles = texts.join(group_assignments, ["id", "variant"]).withColumn(
            "tile", F.explode(_assign_tiles())
        )
        partitioned = (
            tiles.select("tile", "id", "text")
            .repartition("tile")
            .sortWithinPartitions("tile")
        )
        edges = partitioned.mapInArrow(compare, "id long, class long").union(labels)
        return component_labels(edges).toDF("id", "class")

    labels = frontier.select("id", F.col("id").alias("class")).limit(0)
    initial_frontier = frontier.filter(F.col("tree") < _SCOUT_TREES)
    labels = update_labels(
        _group_unresolved_nodes(initial_frontier, labels, leaf_size=0), labels
    )
    while not (
        members := _group_unresolved_nodes(frontier, labels, leaf_size)
    ).isEmpty():
        labels = update_labels(members, labels)
        non_leaf_members = members.filter(~F.col("leaf")).select(
            "id", "variant", "load", "pairs", "node"
        )
        if non_leaf_members.isEmpty():
            break
        children = texts.join(non_leaf_members, ["id", "variant"]).mapInArrow(
            partial(_split_nodes, forest=forest, shingle_words=shingle_words),
            "id long, variant long, load decimal(9,8), pair_budget double, nodes array<long>",
        )
        frontier = checkpoint_to_parquet(
            children.withColumn("node", F.explode("nodes")).drop("nodes")
        )
    return broadcast_if_small(labels)


def _group_unresolved_nodes(
    frontier: DataFrame, labels: DataFrame, leaf_size: int
) -> DataFrame:
    """Return the members of nodes that still span multiple components, each assigned a ``group``.

    The first ``probe_groups`` of a node's ``groups`` must be compared with all the others. In a
    ``leaf``, they contain every document outside the largest component. Otherwise they contain one
    document from that component, so its near-duplicates are merged before the node splits. A node
    with more pairs than its ``pair_budget`` (an equal share of its parent's pairs) is also a leaf,
    because splitting has only added work.
    """
    members = frontier.join(broadcast_if_small(labels), "id", "left")
    members = members.withColumn("class", F.coalesce("class", "id"))
    components = members.groupBy("node", "class").agg(
        F.count("*").alias("size"),
        F.sum("load").alias("load"),
        F.min("id").alias("first"),
    )
    nodes = components.groupBy("node").agg(
        F.sum("size").alias("size"),
        F.sum("load").alias("node_load"),
        F.max(F.struct("size", -F.col("class"), "class", "load", "first")).alias(
            "main"
        ),
    )
    largest = F.col("main")
    n_outside = F.col("size") - largest["size"]
    members = lookup_join(
        members,
        nodes.filter(n_outside > 0),
        ["node"],
        rows_per_key="size",
        spread_by=["id"],
    )

    n_pairs = n_outside.cast("double") * F.col("size")
    is_leaf = (n_outside < leaf_size) | (n_pairs > F.col("pair_budget"))
    is_probe = F.when(is_leaf, F.col("class") != largest["class"]).otherwise(
        F.col("id") == largest["first"]
    )
    probe_groups = F.ceil(
        F.when(is_leaf, F.col("node_load") - largest["load"]).otherwise(1)
    ).cast("long")
    other_load = F.when(is_leaf, largest["load"]).otherwise(
        F.col("node_load") * _FINER_AROUND_ONE
    )
    other_groups = F.ceil(other_load).cast("long")
    member_hash = F.xxhash64("node", "id")
    group = F.when(is_probe, F.pmod(member_hash, probe_groups))
    return checkpoint_to_parquet(
        members.select(
            *("node", "id", "variant", "load"),
            n_pairs.alias("pairs"),
            is_leaf.alias("leaf"),
            group.otherwise(probe_groups + F.pmod(member_hash, other_groups)).alias(
                "group"
            ),
            probe_groups.alias("probe_groups"),
            (probe_groups + other_groups).alias("groups"),
        )
    )


def _assign_tiles() -> Column:
    """Return a member's tile ids, one for each group that its own group is compared with."""
    group = F.col("group")
    group_limit = F.when(group < F.col("probe_groups"), F.col("groups")).otherwise(
        F.col("probe_groups")
    )
    other_groups = F.array_remove(F.sequence(F.lit(0), group_limit - 1), group)
    return F.transform(
        other_groups,
        lambda other: F.xxhash64(
            "node", F.least(group, other), F.greatest(group, other)
        ),
    )


class _ShingleSets(NamedTuple):
    """Each text's distinct shingle hashes, concatenated into one array, and the size of each set."""

    shingles: np.ndarray
    sizes: np.ndarray

    def reduce(self, how: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce the per-shingle ``values`` within each set, returning 0 for empty sets."""
        reduced = np.zeros(len(self.sizes), np.uint64)
        non_empty = self.sizes > 0
        reduced[non_empty] = how.reduceat(
            values, counts_to_offsets(self.sizes)[:-1][non_empty]
        )
        return reduced


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> _ShingleSets:
    words = TokenizedTexts(texts, lower_ascii=True)
    widths = np.clip(words.counts, 1, shingle_words)
    counts = words.counts - widths + 1
    shingles = words.hashes(
        concat_ranges(words.offsets[:-1], counts), np.repeat(widths, counts)
    )
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_indices = run_offsets(shingles, np.repeat(np.arange(len(counts)), counts))[
        :-1
    ]
    return _ShingleSets(
        shingles[distinct_indices], np.diff(np.searchsorted(distinct_indices, offsets))
    )


def _hash_child_nodes(
    sets: _ShingleSets, parents: np.ndarray, branches: int, tokens: int
) -> pa.Array:
    """Return each set's child node ids, one per branch. Each id is a hash of the full path."""
    salted = mix64(sets.shingles ^ np.repeat(parents, sets.sizes))
    multipliers = (
        mix64(np.arange(1, branches * tokens + 1, dtype=np.uint64) * GOLDEN_GAMMA) | 1
    )
    path_hashes = []
    for band in multipliers.reshape(branches, tokens):
        path_hash = parents
        for multiplier in band:
            path_hash = mix64(path_hash + sets.reduce(np.minimum, salted * multiplier))
        path_hashes.append(path_hash.view(np.int64))
    offsets = np.arange(len(parents) + 1, dtype=np.int32) * branches
    return pa.ListArray.from_arrays(offsets, np.column_stack(path_hashes).ravel())


def _compute_sketches(
    batches: Batches, forest: LshForestParams, shingle_words: int
) -> Batches:
    """Compute each document's shingle set size, 128-bit set digest and top-level node per tree."""
    for batch in batches:
        for row_slice in slices_by_size(batch["text"]):
            docs = batch[row_slice]
            sets = _build_shingle_sets(docs["text"], shingle_words)
            hashes = sets.shingles, mix64(sets.shingles)
            digest_halves = [sets.reduce(np.add, values) for values in hashes]
            digests = [digest.tobytes() for digest in np.column_stack(digest_halves)]
            roots = np.zeros(len(docs), np.uint64)
            yield pa.record_batch(
                {
                    "id": docs["id"],
                    "variant": docs["variant"],
                    "n_shingles": sets.sizes,
                    "digest": pa.array(digests, pa.binary(), mask=sets.sizes == 0),
                    "nodes": _hash_child_nodes(
                        sets, roots, forest.trees, forest.tokens
                    ),
                }
            )


def _split_nodes(
    batches: Batches, forest: LshForestParams, shingle_words: int
) -> Batches:
    for batch in batches:
        for row_slice in slices_by_size(batch["text"]):
            docs = batch[row_slice]
            sets = _build_shingle_sets(docs["text"], shingle_words)
            parents = docs["node"].to_numpy()
            nodes = _hash_child_nodes(
                sets, parents.view(np.uint64), forest.branches, forest.tokens
            )
            budget = pa.array(docs["pairs"].to_numpy() / forest.branches)
            projected = docs.select(["id", "variant", "load"])
            yield projected.append_column("pair_budget", budget).append_column(
                "nodes", nodes
            )


def _compare_tiles(batches: Batches, threshold: float, shingle_words: int) -> Batches:
    """Emit an edge from each document to the root of its connected component within the tile."""
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    edges = []
    for tile in iter_sorted_groups(batches, "tile"):
        sets = _build_shingle_sets(tile["text"], shingle_words)
        ids = tile["id"].to_numpy()
        intersection_sizes = _intersection_sizes(sets)
        union_sizes = sets.sizes[:, None] + sets.sizes - intersection_sizes
        is_similar = (
            intersection_sizes * min_jaccard.denominator
            >= union_sizes * min_jaccard.numerator
        )
        roots = find_component_roots(len(ids), np.stack(is_similar.nonzero()))
        edges += np.column_stack([ids, ids[roots]])[ids != ids[roots]].tolist()
        if len(edges) >= 10_000:
            yield _link_batch(edges)
            edges = []
    yield _link_batch(edges)


def _link_batch(edges: list[list[int]]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["id", "class"]
    )


def _intersection_sizes(sets: _ShingleSets) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying binary membership matrices.

    Only off-diagonal entries are valid.
    """
    n_sets = len(sets.sizes)
    order = np.argsort(sets.shingles)
    doc_freqs = np.diff(run_offsets(sets.shingles[order]))
    rows = np.repeat(np.arange(n_sets), sets.sizes)[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = counts_to_offsets(doc_freqs)
    intersections = np.zeros((n_sets, n_sets), np.int64)
    for start in range(0, len(doc_freqs), _SHINGLES_PER_PRODUCT):
        block_freqs = doc_freqs[start : start + _SHINGLES_PER_PRODUCT]
        columns = np.repeat(np.arange(len(block_freqs)), block_freqs)
        membership = np.zeros((n_sets, len(block_freqs)), np.float32)
        membership[
            rows[offsets[start] : offsets[start + len(block_freqs)]], columns
        ] = 1
        intersections += (membership @ membership.T).astype(np.int64)
    return intersections
