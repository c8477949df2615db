"""Column expressions and joins shared by the corpus operators. None of them uses a Python UDF."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import with_column_evaluated_once

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null returns an empty array."""
    # Splitting on a single literal character is twice as fast as regex-matching every word.
    normalized = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D]", " ")
    return F.array_remove(F.split(normalized, " "), "")


def word_count(text: Column | str) -> Column:
    """Return the number of words in a text as bigint, or 0 for null."""
    return F.size(words(text)).cast("long")


def array_literal(values: Sequence, element_type: str = "long") -> Column:
    """Build an array literal that is sent to the JVM in one call, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def count_at_most(
    sorted_values: Sequence, value: Column, element_type: str = "long"
) -> Column:
    """Count entries <= ``value`` in ascending ``sorted_values`` by binary search; 0 for null."""
    sorted_array = array_literal(sorted_values, element_type)
    steps = [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]

    def advance(state: Column, step: Column) -> Column:
        can_advance = F.get(sorted_array, state["passed"] + step - 1) <= state["value"]
        return state.withField(
            "passed", state["passed"] + F.when(can_advance, step).otherwise(0)
        )

    initial_state = F.struct(value.alias("value"), F.lit(0).alias("passed"))
    return F.aggregate(array_literal(steps, "int"), initial_state, advance)["passed"]


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which unlike ``/`` stays exact beyond 2**53."""
    return F.call_function("div", dividend, F.lit(divisor))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of ``struct_expr`` as a column, evaluating the struct once per row."""
    temp_column = unique_column_name(rows, "_record")
    rows = with_column_evaluated_once(rows, temp_column, struct_expr)
    fields = rows.schema[temp_column].dataType.names
    return rows.withColumns(
        {field: F.col(temp_column)[field] for field in fields}
    ).drop(temp_column)


def with_lookup(
    rows: DataFrame, name: str, lookup_df: DataFrame, **join_keys: Column
) -> DataFrame:
    """Left join ``lookup_df`` and add its non-key columns as the struct column ``name``.

    ``join_keys`` maps columns of ``lookup_df`` to expressions over ``rows``. The join is null-safe,
    and the struct is null for unmatched rows.
    """
    left_key = unique_column_name(rows, f"{name}_sought")
    right_key = unique_column_name(rows, f"{name}_held")
    value_columns = [column for column in lookup_df.columns if column not in join_keys]
    # Projecting the join key evaluates it once and can avoid shuffling the text it is derived from.
    left_df = rows.withColumn(
        left_key, F.struct(*(expr.alias(key) for key, expr in join_keys.items()))
    )
    right_df = lookup_df.select(
        F.struct(*join_keys).alias(right_key), F.struct(*value_columns).alias(name)
    )
    join_conditions = [
        F.col(left_key)[key].eqNullSafe(F.col(right_key)[key]) for key in join_keys
    ]
    return left_df.join(right_df, join_conditions, "left").drop(left_key, right_key)
