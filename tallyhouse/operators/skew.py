"""Join and repartitioning helpers for skewed keys and unevenly sized inputs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import observe_metrics
from tallyhouse.functions.money import coalesce_zero
from tallyhouse.workspace import checkpoint

MAX_BROADCAST_BYTES = 32 << 20

_SALTS_PER_PARTITION = 16
_FEWEST_ROWS_PER_TASK = 100


def repartition_by_keys(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition by ``keys`` before a step with a high per-row cost.

    The explicit partition count stops AQE from coalescing partitions that look small.
    """
    return rows.repartition(_get_shuffle_partitions(rows), *keys)


def repartition_by_range(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Like :func:`repartition_by_keys`, but by range: only large groups of the first key are split."""
    return rows.repartitionByRange(_get_shuffle_partitions(rows), *keys)


def repartition_by_row_number(rows: DataFrame, number: str, count: int) -> DataFrame:
    """Partition rows numbered 1 to ``count`` into evenly sized, contiguous ranges."""
    num_partitions = max(
        min(_get_shuffle_partitions(rows), count // _FEWEST_ROWS_PER_TASK), 1
    )
    partition_id = (F.col(number) - 1) / (count // num_partitions + 1)
    return rows.repartitionById(num_partitions, partition_id.cast("int"))


def measured(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Checkpoint ``rows`` and check in the same pass whether they are small enough to broadcast."""
    rows, metrics = observe_metrics(rows, is_small=fits_broadcast())
    return checkpoint(rows), metrics.get["is_small"]


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to stored or checkpointed ``rows`` if their measured size is small.

    Spark greatly overestimates size after a join or aggregation. By the time it knows the actual
    size, it has already shuffled the large side of the join.
    """
    return F.broadcast(rows) if rows.agg(fits_broadcast()).first()[0] else rows


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    rows_per_key: str,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform a skew-safe ``inner`` or ``left`` join to a ``lookup`` with one row per key.

    The lookup is materialized eagerly and measured. If it is small, it is broadcast and ``rows``
    are not shuffled. Otherwise each hot key is salted with a hash of ``spread_by``, and its lookup
    row is replicated for every salt value.

    ``rows_per_key`` is a column of ``lookup`` with the approximate row count for each key. It only
    affects salting and cannot change the result.
    """
    lookup, metrics = observe_metrics(
        lookup, is_small=fits_broadcast(), weight=F.sum(rows_per_key)
    )
    lookup = checkpoint(lookup)
    total_weight = metrics.get["weight"] or 0
    if metrics.get["is_small"]:
        return rows.join(F.broadcast(lookup), list(keys), how)

    # Allocate a fixed salt budget across keys by weight. This bounds both the replicated lookup
    # rows and the number of keys with multiple salts, which are the only keys broadcast.
    salt_budget = _get_shuffle_partitions(rows) * _SALTS_PER_PARTITION
    num_salts = F.greatest(
        F.ceil(F.col(rows_per_key) * (salt_budget / max(total_weight, 1))), F.lit(1)
    )
    weighted_lookup = lookup.withColumn("_salts", num_salts)
    hot_keys = weighted_lookup.filter(F.col("_salts") > 1).select(*keys, "_salts")
    # Rows with a null key never match, but a left join would still send them all to one task.
    null_key_salts = (F.when(F.isnull(key), salt_budget) for key in keys)
    salt = F.pmod(
        F.xxhash64(*spread_by), F.coalesce("_salts", *null_key_salts, F.lit(1))
    )
    salted_rows = rows.join(F.broadcast(hot_keys), list(keys), "left").withColumn(
        "_salt", salt
    )
    salted_lookup = weighted_lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    joined = salted_rows.drop("_salts").join(
        salted_lookup.hint("merge"), [*keys, "_salt"], how
    )
    return joined.drop("_salt", "_salts")


def fits_broadcast() -> Column:
    """Return an aggregate that checks whether the total JSON size is within ``MAX_BROADCAST_BYTES``."""
    return (
        coalesce_zero(F.sum(F.octet_length(F.to_json(F.struct("*")))))
        <= MAX_BROADCAST_BYTES
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
