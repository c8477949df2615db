"""Clusters near-duplicate embeddings using random-hyperplane LSH (Charikar, 2002).

Each hash table buckets a vector by the signs of its dot products with random hyperplane normals.
Vectors in the same bucket are compared by exact cosine similarity, and matches are grouped into
connected components.

Candidate pairs are never materialised as rows. Identical vectors are deduplicated first. Large
buckets are split into tiles of bounded size and distributed across tasks. Each tile emits only
per-vector link counts and a spanning forest. To avoid double counting, a pair is counted only in
the first table where it collides.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import iter_sorted_groups
from tallyhouse.llm.columns import unique_column_name, with_lookup
from tallyhouse.operators.components import component_labels, find_component_roots
from tallyhouse.operators.skew import lookup_join, repartition_by_keys
from tallyhouse.workspace import checkpoint, checkpoint_to_parquet

_LINK_COUNT_COLUMNS = ["id", "variant", "links", "root"]

Batches = Iterator[pa.RecordBatch]


def compute_lsh_params(
    n_vectors: int, threshold: float, recall: float
) -> tuple[int, int]:
    """Return the hyperplanes per table and table count needed for ``recall`` at ``threshold``.

    Targets at least 16 buckets per vector, so most vectors land in singleton buckets and are never
    shuffled for comparison. The hyperplane count is capped so that a pair at ``threshold`` still
    has at least a 10% collision probability per table.
    """
    bit_match_prob = 1 - math.acos(threshold) / math.pi
    target_bits = min(n_vectors.bit_length() + 4, 62)
    n_bits = max(
        count for count in range(1, target_bits + 1) if bit_match_prob**count >= 0.1
    )
    miss_prob = 1 - bit_match_prob**n_bits
    return n_bits, (
        math.ceil(math.log(1 - recall) / math.log(miss_prob)) if miss_prob else 1
    )


def find_similar_vectors(
    df: DataFrame,
    *,
    threshold: float = 0.98,
    recall: float = 0.9999,
    group_size: int = 512,
    within: str | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Add ``n_links``, ``component_id`` (the minimum id in the connected component) and ``kept``.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``
    and they match on the optional blocking column ``within``. There are no false positives, and
    each true link is found with probability at least ``recall``. A tile compares two groups of up
    to ``group_size`` vectors.

    A vector is kept with no links if it is null, empty or zero, contains a null, NaN or infinity,
    or has a null ``within`` value or id. A null id also gives a null component. Vectors of
    different lengths are never linked. Duplicate rows count once and get the same result; different
    vectors with the same id may share a component. Empty input returns an empty DataFrame.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and group_size > 0):
        raise ValueError(
            "threshold must lie in (0, 1], recall in (0, 1) and group_size above 0"
        )
    vector_id = F.col(id_column).cast("long")
    vector = F.col(vector_column)
    block_key = F.col(within) if within else F.lit(0)
    variant_hash = F.xxhash64(block_key, block_key.isNull(), vector, F.size(vector))
    valid_df = df.filter(
        vector_id.isNotNull() & block_key.isNotNull() & _is_finite_nonzero(vector)
    ).select(
        vector_id.alias("id"),
        variant_hash.alias("variant"),
        F.to_json(
            F.struct(block_key.alias("within"), F.size(vector).alias("size"))
        ).alias("block"),
        vector.alias("vector"),
    )
    digest = F.struct("variant", F.xxhash64("vector", "block").alias("check"))
    valid_df = checkpoint(valid_df.distinct().withColumn("digest", digest))
    deduped_df = checkpoint_to_parquet(
        valid_df.groupBy("digest")
        .agg(
            F.min_by(F.struct("id", "variant", "block", "vector"), "id").alias("first"),
            F.count("*").alias("copies"),
        )
        .select("digest", "copies", "first.*")
    )

    n_bits, n_tables = compute_lsh_params(deduped_df.count(), threshold, recall)
    tiles_df = _assign_tiles(deduped_df, n_bits, n_tables, group_size)
    tile_links_df = checkpoint(
        tiles_df.mapInArrow(
            partial(_compare_tiles, threshold=threshold),
            ", ".join(f"{name} long" for name in _LINK_COUNT_COLUMNS),
        )
    )
    link_counts_df = tile_links_df.groupBy("id", "variant").agg(
        F.sum("links").alias("links")
    )
    components_df = component_labels(tile_links_df.select("id", "root")).toDF(
        "id", "component"
    )
    linked_df = (
        deduped_df.join(link_counts_df, ["id", "variant"], "left")
        .join(components_df, "id", "left")
        .select(
            "digest",
            "copies",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
            F.coalesce("component", "id").alias("component"),
        )
        .filter(F.col("links") > 0)
    )
    results_df = lookup_join(
        valid_df, linked_df, ["digest"], rows_per_key="copies", spread_by=["id"]
    )
    results_df = results_df.select("id", "variant", "links", "component")

    lookup_column = unique_column_name(df, "_found")
    component_id = F.coalesce(F.col(lookup_column)["component"], vector_id)
    output_columns = {
        "n_links": F.coalesce(F.col(lookup_column)["links"], F.lit(0)),
        "component_id": component_id,
        "kept": component_id.eqNullSafe(vector_id),
    }
    joined_df = with_lookup(
        df, lookup_column, results_df, id=vector_id, variant=variant_hash
    )
    return joined_df.withColumns(output_columns).drop(lookup_column)


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value.cast("double")) < math.inf)
    return is_finite & F.exists(vector, lambda value: value != 0)


def _assign_tiles(
    vectors_df: DataFrame, n_bits: int, n_tables: int, group_size: int
) -> DataFrame:
    """Replicate each vector to its tiles in every non-singleton bucket, sorted by tile.

    Each bucket is split into groups. A tile holds one group (``side`` 0) or two (-1 and 1).
    """

    def compute_lsh_keys(vectors: pa.Array) -> pa.Array:
        sizes = vectors.value_lengths().to_numpy()
        keys = np.zeros((len(vectors), n_tables), np.int64)
        for size in np.unique(sizes).tolist():
            unit_vectors = _normalize_vectors(vectors.filter(sizes == size))
            for table, planes in enumerate(_hyperplanes(n_tables, size, n_bits)):
                keys[sizes == size, table] = (unit_vectors @ planes > 0) @ (
                    1 << np.arange(n_bits)
                )
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * n_tables
        return pa.ListArray.from_arrays(offsets, keys.ravel())

    keys = F.arrow_udf(compute_lsh_keys, "array<long>")("vector")
    hashed_df = checkpoint_to_parquet(
        vectors_df.drop("digest").withColumn("keys", keys)
    )
    bucketed_df = hashed_df.select(
        "id", "variant", "block", F.posexplode("keys").alias("table", "key")
    )
    bucketed_df = bucketed_df.withColumn(
        "bucket", F.xxhash64("block", "table", "key")
    ).drop("block", "key")
    shared_buckets_df = bucketed_df.groupBy("bucket").count().filter(F.col("count") > 1)
    candidates_df = lookup_join(
        bucketed_df,
        shared_buckets_df,
        ["bucket"],
        rows_per_key="count",
        spread_by=["id"],
    )

    # Split medium-sized buckets more finely than memory requires to increase parallelism.
    n_groups = F.greatest(
        F.ceil(F.col("count") / group_size), F.floor(F.sqrt("count") / 4)
    )
    group = F.pmod(F.xxhash64("id", "variant"), n_groups)
    other_group = F.col("other")
    tiles_df = (
        candidates_df.join(hashed_df, ["id", "variant"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_groups - 1)))
        .select(
            *("id", "variant", "copies", "vector"),
            F.xxhash64("block").alias("block"),
            F.xxhash64(
                "bucket", F.least(group, other_group), F.greatest(group, other_group)
            ).alias("tile"),
            F.signum(group - other_group).cast("int").alias("side"),
            F.slice("keys", 1, F.col("table")).alias("earlier_keys"),
        )
    )
    return repartition_by_keys(tiles_df, "tile").sortWithinPartitions("tile", "block")


def _hyperplanes(n_tables: int, n_dims: int, n_bits: int) -> np.ndarray:
    """Generate Gaussian hyperplane normals, with a fixed seed so they match across tasks."""
    return np.random.RandomState(n_dims).standard_normal((n_tables, n_dims, n_bits))


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(list_array), len(values) // len(list_array))


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    values = _to_matrix(vectors).astype(np.float64)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def _compare_tiles(batches: Batches, threshold: float) -> Batches:
    """Yield the link count and local component root of each vector with new links in a tile."""
    rows = []
    for tile in iter_sorted_groups(batches, "tile", "block"):
        endpoints = _find_new_links(tile, threshold)
        if endpoints.size:
            ids = tile["id"].to_numpy()
            copies = tile["copies"].to_numpy()
            link_counts = np.zeros(len(tile), np.int64)
            np.add.at(link_counts, endpoints.ravel(), copies[endpoints[::-1].ravel()])
            root_ids = ids[find_component_roots(len(tile), endpoints)]
            rows += np.column_stack([ids, tile["variant"], link_counts, root_ids])[
                link_counts > 0
            ].tolist()
        if len(rows) >= 10_000:
            yield _link_count_batch(rows)
            rows = []
    yield _link_count_batch(rows)


def _find_new_links(tile: pa.RecordBatch, threshold: float) -> np.ndarray:
    """Return the tile's link endpoint indices, skipping pairs that collided in earlier tables."""
    side = tile["side"].to_numpy()
    order = side if side.any() else np.arange(len(tile))
    is_new_pair = order[:, None] < order
    for keys in _to_matrix(tile["earlier_keys"]).T:
        is_new_pair &= keys[:, None] != keys
        if not is_new_pair.any():
            return np.zeros((2, 0), int)
    unit_vectors = _normalize_vectors(tile["vector"])
    return np.stack(
        (is_new_pair & (unit_vectors @ unit_vectors.T >= threshold)).nonzero()
    )


def _link_count_batch(rows: list[list[int]]) -> pa.RecordBatch:
    columns = np.array(rows, np.int64).reshape(-1, len(_LINK_COUNT_COLUMNS)).T
    return pa.record_batch(list(columns), names=_LINK_COUNT_COLUMNS)
