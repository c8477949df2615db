"""Clusters rows along a Hilbert curve to enable data skipping on multiple columns.

Each dimension is quantised into cells of roughly equal row count. The curve only steps between
adjacent cells, so any index range covers a compact region of the grid. Rows are sorted by Hilbert
index and range-partitioned into equal-sized splits, one per file; consecutive splits form a shard.

Split boundaries are computed on a narrow projection of the dimensions, and the full rows are
shuffled once. Only cell boundaries and one row per file are collected to the driver. No Python
runs on the executors.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyhouse.llm.columns import (
    array_literal,
    count_at_most,
    integer_divide,
    unique_column_name,
    with_struct_fields,
)
from tallyhouse.operators.ordering import running_sum, with_running_aggregates
from tallyhouse.workspace import checkpoint_to_parquet

# A row's position is its Hilbert index followed by a hash salt, so a cell can span several files.
_INDEX_BITS = 32
_HASH_BITS = 31


class _FileSplit(NamedTuple):
    """The shard, start position and row count of one output file."""

    shard: int
    start: int
    rows: int


def write_shards(
    rows: DataFrame,
    path: str,
    dimensions: Sequence[Column | str],
    *,
    size: Column,
    shards: int,
    bits: int = 8,
    file_size: int = 256 << 20,
    id_column: str = "doc_id",
) -> DataFrame:
    """Write ``rows`` to the new directory ``path``, partitioned by shard, and read them back.

    Adds ``curve_index``, ``shard`` (zero-based) and ``slot`` (zero-based row number within the
    shard, in curve order). The total ``size`` of each shard and file is within one row of an equal
    share, and files are capped at roughly ``file_size``. Pass a constant size to balance row
    counts. Each dimension has ``2 ** bits`` cells; numbers sort by value, other types as strings.

    Null dimension values sort first, and a size that is null or below 1 is treated as 1. Rows are
    salted with a hash of their id and size, so even a heavily skewed cell can be split; only rows
    with the same id (including null) and size are guaranteed to stay together within a cell. Empty
    input returns an empty DataFrame.
    """
    if shards < 1 or not 0 < bits * len(dimensions) <= _INDEX_BITS:
        raise ValueError(
            f"Need a shard, and 1 to {_INDEX_BITS} bits over all dimensions"
        )
    size = F.greatest(size.cast("long"), F.lit(1))
    salt = F.shiftrightunsigned(F.xxhash64(id_column, size), 64 - _HASH_BITS)
    dim_types = [
        "double" if isinstance(field.dataType, NumericType) else "string"
        for field in rows.select(*dimensions).schema
    ]
    dim_columns = [
        _cast_dimension(dimension, dtype)
        for dimension, dtype in zip(dimensions, dim_types)
    ]
    dim_names = [f"dimension_{i}" for i in range(len(dim_columns))]
    dims_df = checkpoint_to_parquet(
        rows.select(size, salt, *dim_columns).toDF("size", "spreader", *dim_names)
    )
    row_count, total_size = dims_df.agg(F.count("*"), F.sum("size")).first()
    boundaries = _compute_cell_boundaries(
        dims_df, dict(zip(dim_names, dim_types)), row_count, bits
    )

    def compute_position(coordinates: Sequence[Column], tiebreaker: Column) -> Column:
        cells = [
            count_at_most(*spec) for spec in zip(boundaries, coordinates, dim_types)
        ]
        return F.shiftleft(hilbert_index(cells, bits), _HASH_BITS) + tiebreaker

    position = compute_position([F.col(name) for name in dim_names], F.col("spreader"))
    splits = _plan_file_splits(
        dims_df.withColumn("position", position), total_size or 1, shards, file_size
    )

    position_column = unique_column_name(rows, "_position")
    split_column = unique_column_name(rows, "_run")
    assigned_df = with_struct_fields(
        rows, F.struct(compute_position(dim_columns, salt).alias(position_column))
    )
    assigned_df = assigned_df.withColumn(
        split_column,
        count_at_most([s.start for s in splits[1:]], F.col(position_column)),
    )
    assigned_df = assigned_df.withColumn(
        "shard", array_literal([s.shard for s in splits], "int")[F.col(split_column)]
    )
    row_offset = (
        F.row_number().over(
            Window.partitionBy("shard", split_column).orderBy(position_column)
        )
        - 1
    )
    sharded_df = (
        assigned_df.repartitionById(len(splits), split_column)
        .withColumn(
            "slot",
            array_literal(_first_slots(splits))[F.col(split_column)] + row_offset,
        )
        .withColumn("curve_index", F.shiftright(position_column, _HASH_BITS))
        .sortWithinPartitions("shard", split_column, position_column)
        .drop(position_column, split_column)
    )
    sharded_df.write.partitionBy("shard").parquet(path)
    return rows.sparkSession.read.schema(sharded_df.schema).parquet(path)


def file_ranges(
    sharded_df: DataFrame, dimensions: Mapping[str, Column | str]
) -> DataFrame:
    """Return pruning statistics per ``file``: ``n_rows``, ``min_<name>`` and ``max_<name>``."""
    min_max_aggs = [
        agg_func(dimension).alias(f"{prefix}_{name}")
        for name, dimension in dimensions.items()
        for prefix, agg_func in (("min", F.min), ("max", F.max))
    ]
    file_path = sharded_df.metadataColumn("_metadata")["file_path"].alias("file")
    return sharded_df.groupBy("shard", file_path).agg(
        F.count("*").alias("n_rows"), *min_max_aggs
    )


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert index of a point whose coordinates have ``bits`` bits each.

    Starting from the most significant bit, the point's orthant is transformed into the current
    cube's frame and decoded as a Gray code, giving the next index digit and frame (Hamilton,
    "Compact Hilbert Indices").
    """
    n_dims = len(cells)
    digits, entries, rotations = (
        array_literal(table) for table in _orthant_tables(n_dims)
    )

    def rotate_right(corner: Column, shift: Column) -> Column:
        repeated_bits = corner * ((1 << n_dims) + 1)
        return F.call_function("shiftright", repeated_bits, shift.cast("int")) % (
            1 << n_dims
        )

    def encode_level(state: Column, level: Column) -> Column:
        orthant = sum(
            F.getbit(state["cells"][axis], level) * (1 << axis)
            for axis in range(n_dims)
        )
        gray_code = rotate_right(
            orthant.cast("long").bitwiseXOR(state["entry"]), state["turn"]
        )
        entry = rotate_right(entries[gray_code], n_dims - state["turn"])
        return F.struct(
            state["cells"].alias("cells"),
            (F.shiftleft(state["index"], n_dims) + digits[gray_code]).alias("index"),
            state["entry"].bitwiseXOR(entry).alias("entry"),
            ((state["turn"] + rotations[gray_code]) % n_dims).alias("turn"),
        )

    zeros = (F.lit(0).cast("long").alias(name) for name in ("index", "entry", "turn"))
    levels = array_literal(range(bits - 1, -1, -1), "int")
    return F.aggregate(
        levels, F.struct(F.array(*cells).alias("cells"), *zeros), encode_level
    )["index"]


def _orthant_tables(n_dims: int) -> list[tuple[int, ...]]:
    """Build digit, entry corner and rotation lookup tables, indexed by orthant Gray code."""

    def to_gray_code(number: int) -> int:
        return number ^ (number >> 1)

    def build_table_row(digit: int) -> tuple[int, int, int]:
        if digit == 0:
            return 0, 0, 1
        odd = (digit - 1) | 1
        return digit, to_gray_code(odd - 1), (odd ^ (odd + 1)).bit_length()

    return list(
        zip(*map(build_table_row, sorted(range(1 << n_dims), key=to_gray_code)))
    )


def _cast_dimension(dimension: Column | str, dtype: str) -> Column:
    return (F.col(dimension) if isinstance(dimension, str) else dimension).cast(dtype)


def _compute_cell_boundaries(
    dims_df: DataFrame, dim_types: Mapping[str, str], row_count: int, bits: int
) -> list[list]:
    """Return, per dimension, the minimum value in or above each cell except the first.

    Each value is assigned to a cell by its midpoint rank, so frequent values leave empty cells.
    """
    dim_structs = [
        F.struct(
            F.lit(name).alias("name"),
            *(
                (F.col(name) if dtype == field_type else F.lit(None))
                .cast(field_type)
                .alias(field_type)
                for field_type in ("double", "string")
            ),
        )
        for name, dtype in dim_types.items()
    ]
    value_counts_df = (
        dims_df.select(F.inline(F.array(*dim_structs)))
        .groupBy("name", "double", "string")
        .count()
    )
    cumulative_df = with_running_aggregates(
        value_counts_df,
        ["name"],
        ["double", "string"],
        upto=running_sum(F.col("count")),
    )
    cell = integer_divide(
        (2 * F.col("upto") - F.col("count")) * (1 << bits), 2 * max(row_count, 1)
    )
    cell_min_df = (
        cumulative_df.dropna(how="all", subset=["double", "string"])
        .groupBy("name", cell.alias("cell"))
        .agg(F.min("double").alias("double"), F.min("string").alias("string"))
    )
    boundaries = {name: [] for name in dim_types}
    for row in sorted(cell_min_df.collect(), key=lambda row: row.cell):
        boundaries[row.name] += [row[dim_types[row.name]]] * (
            row.cell - len(boundaries[row.name])
        )
    return list(boundaries.values())


def _plan_file_splits(
    positions_df: DataFrame, total_size: int, shards: int, file_size: int
) -> list[_FileSplit]:
    """Divide the curve into equal-sized file splits, assigning each row by its midpoint offset."""
    files_per_shard = math.ceil(total_size / shards / file_size)
    sizes_df = positions_df.groupBy("position").agg(
        F.sum("size").alias("size"), F.count("*").alias("n")
    )
    cumulative_df = with_running_aggregates(
        checkpoint_to_parquet(sizes_df),
        [],
        ["position"],
        upto=running_sum(F.col("size")),
    )
    doubled_midpoint = (2 * F.col("upto") - F.col("size")).cast("decimal(20,0)")
    by_file = cumulative_df.groupBy(
        integer_divide(doubled_midpoint * (shards * files_per_shard), 2 * total_size)
    )
    file_stats = sorted(by_file.agg(F.min("position"), F.sum("n")).collect())
    return [
        _FileSplit(file_index // files_per_shard, start, rows)
        for file_index, start, rows in file_stats
    ] or [_FileSplit(0, 0, 0)]


def _first_slots(splits: Sequence[_FileSplit]) -> list[int]:
    row_offsets = list(accumulate((split.rows for split in splits), initial=0))
    shard_starts = {}
    return [
        n - shard_starts.setdefault(split.shard, n)
        for split, n in zip(splits, row_offsets)
    ]
