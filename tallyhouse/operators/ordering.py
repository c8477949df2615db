"""Row numbering and running aggregates that never require a whole group in one task.

A regular window sorts each group on a single core. Here the rows are range-partitioned into slices
of similar size, so a large group spans many slices. Each slice is processed independently and
adjusted with a one-row summary of the others. The slices are checkpointed because their boundaries
come from sampling and must be identical for every consumer and across retries.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import coalesce_zero
from tallyhouse.operators.skew import measured
from tallyhouse.workspace import checkpoint

_SLICE_COLUMN = "_slice"

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 1 << 33


class NumberedRows(NamedTuple):
    """A DataFrame with row numbers, and its total row count."""

    rows: DataFrame
    total: int


def number_rows(
    rows: DataFrame,
    order: Sequence[Column | str],
    name: str,
    start: int = 1,
    as_keys: bool = False,
) -> NumberedRows:
    """Add a bigint column of consecutive row numbers in the given sort order.

    Set ``as_keys`` if the rows are keys to be joined back to a wide table. They then get a broadcast
    hint if small enough. This avoids sorting the wide table and, for a small batch, shuffling it.
    """
    position_columns = {
        _SLICE_COLUMN: F.spark_partition_id(),
        name: F.monotonically_increasing_id() % _ROWS_PER_PARTITION,
    }
    indexed = rows.orderBy(*order).withColumns(position_columns)
    sliced, is_small = measured(indexed) if as_keys else (checkpoint(indexed), False)
    slice_counts = dict(sliced.groupBy(_SLICE_COLUMN).count().collect())
    ordered_counts = (
        slice_counts.get(index, 0) for index in range(max(slice_counts, default=0))
    )
    offsets = F.lit(np.fromiter(accumulate(ordered_counts, initial=start), np.int64))
    numbered = sliced.withColumn(
        name, F.col(name) + F.get(offsets, _SLICE_COLUMN)
    ).drop(_SLICE_COLUMN)
    return NumberedRows(
        F.broadcast(numbered) if is_small else numbered, sum(slice_counts.values())
    )


def number_in_lanes(
    rows: DataFrame, order: Sequence[str], lane: str, name: str, starts: Sequence[int]
) -> tuple[DataFrame, list[int]]:
    """Number rows by ``order`` within each of a few lanes, starting lane ``n`` at ``starts[n]``.

    Returns the rows, range-partitioned by ``order``, and the next row number for each lane.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(lane, *order)
    sliced = checkpoint(
        ordered.withColumns(_local_position_columns(lane, name, len(starts)))
    )
    return _apply_slice_offsets(
        sliced, dict(sliced.groupBy(_SLICE_COLUMN).count().collect()), name, starts
    )


def number_lanes_in_place(
    rows: DataFrame, order: Sequence[str], lane: str, name: str, starts: Sequence[int]
) -> tuple[DataFrame, list[int]]:
    """Like :func:`number_in_lanes`, for cached rows already range-partitioned by ``order``.

    The rows are neither shuffled nor copied. Each output partition is sorted by lane.
    """
    position_columns = _local_position_columns(lane, name, len(starts))
    slice_counts = dict(
        rows.withColumns(position_columns).groupBy(_SLICE_COLUMN).count().collect()
    )
    sliced = rows.sortWithinPartitions(lane, *order).withColumns(position_columns)
    return _apply_slice_offsets(sliced, slice_counts, name, starts)


def _local_position_columns(lane: str, name: str, num_lanes: int) -> dict[str, Column]:
    return {
        _SLICE_COLUMN: F.spark_partition_id() * num_lanes + F.col(lane).cast("int"),
        name: F.monotonically_increasing_id() % _ROWS_PER_PARTITION,
    }


def _apply_slice_offsets(
    sliced: DataFrame, slice_counts: dict[int, int], name: str, starts: Sequence[int]
) -> tuple[DataFrame, list[int]]:
    """Convert partition-local positions to per-lane row numbers using each slice's row count."""
    sizes = np.zeros(
        (max(slice_counts, default=0) // len(starts) + 1, len(starts)), np.int64
    )
    sizes.put(list(slice_counts), list(slice_counts.values()))
    offsets = F.lit(
        (np.array(starts) + sizes.cumsum(axis=0) - sizes.cumsum(axis=1)).ravel()
    )
    numbered = sliced.withColumn(
        name, F.col(name) + F.get(offsets, _SLICE_COLUMN)
    ).drop(_SLICE_COLUMN)
    return numbered, (starts + sizes.sum(axis=0)).tolist()


class RunningAggregate(NamedTuple):
    """An aggregate over the ordered rows of a group; see :func:`with_running_aggregates`.

    ``fold`` aggregates ``value`` from the start of a slice up to ``last_row``, and the group's
    per-slice aggregates up to ``last_slice``. ``merge`` combines the cross-slice result with the
    within-slice result.
    """

    value: Column
    fold: Callable[[str], Column]
    last_row: int
    last_slice: int
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define a cumulative sum that includes the current row and treats null as 0."""
    return RunningAggregate(
        coalesce_zero(value),
        F.sum,
        Window.currentRow,
        -1,
        lambda carry, local: coalesce_zero(carry) + local,
    )


def max_before(value: Column) -> RunningAggregate:
    """Define a maximum over all preceding rows, which is null if there are none."""
    return RunningAggregate(value, F.max, -1, -1, F.greatest)


def partition_sum(value: Column) -> RunningAggregate:
    """Define a sum over the row's entire group."""
    return RunningAggregate(
        value, F.sum, Window.unboundedFollowing, Window.unboundedFollowing, F.coalesce
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add a column per aggregate, computed in ``order`` within each group of ``keys``.

    Null is treated as a regular key value, and empty ``keys`` means a single group. Ties in
    ``order`` are broken arbitrarily.
    """
    sliced = checkpoint(
        rows.withColumns(
            {name: aggregate.value for name, aggregate in aggregates.items()}
        )
        .repartitionByRange(*keys, *order)
        .withColumn(_SLICE_COLUMN, F.spark_partition_id())
    )
    carry_over = _compute_carry_over(sliced, keys, aggregates)
    joined = sliced.withColumn("_part", F.struct(_SLICE_COLUMN, *keys)).join(
        F.broadcast(carry_over), "_part", "left"
    )
    slice_window = Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(*order)

    def merge_carry_over(name: str, aggregate: RunningAggregate) -> Column:
        frame = slice_window.rowsBetween(Window.unboundedPreceding, aggregate.last_row)
        return aggregate.merge(
            F.col("_carried")[name], aggregate.fold(name).over(frame)
        )

    result_columns = {
        name: merge_carry_over(name, aggregate)
        for name, aggregate in aggregates.items()
    }
    return joined.withColumns(result_columns).drop(_SLICE_COLUMN, "_part", "_carried")


def _compute_carry_over(
    sliced: DataFrame, keys: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Compute the cross-slice aggregates for each slice of a group that spans multiple slices.

    Only the first and last group of a slice can cross its boundaries, so the result has at most
    two rows per slice regardless of data size.
    """
    partial_aggregates = sliced.groupBy(*keys, _SLICE_COLUMN).agg(
        *(aggregate.fold(name).alias(name) for name, aggregate in aggregates.items())
    )
    group_window = Window.partitionBy(*keys)
    carry_over_columns = [
        aggregate.fold(name)
        .over(
            group_window.orderBy(_SLICE_COLUMN).rowsBetween(
                Window.unboundedPreceding, aggregate.last_slice
            )
        )
        .alias(name)
        for name, aggregate in aggregates.items()
    ]
    return (
        partial_aggregates.select(
            F.struct(_SLICE_COLUMN, *keys).alias("_part"),
            F.struct(*carry_over_columns).alias("_carried"),
            F.count("*").over(group_window).alias("_parts"),
        )
        .filter(F.col("_parts") > 1)
        .drop("_parts")
    )
