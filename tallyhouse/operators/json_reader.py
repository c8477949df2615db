"""Strict JSON parsing of a string or binary column.

Strict means valid UTF-8, a single value with no trailing content, no bare NaN, single quotes or
trailing commas, and no duplicate keys in an object.

Parsing uses Spark's built-in functions. Only a payload with a number they would round, or a long
payload they reject, is first rewritten by :mod:`tallyhouse.operators.extreme_json`.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallyhouse.frames import with_column_evaluated_once
from tallyhouse.operators.extreme_json import Shape, simplified
from tallyhouse.schemas import BINARY, STRING

PARSED = "_parsed"

# Matches a numeric field with an exponent or too many digits. False positives in strings are harmless.
_ROUNDED_NUMBER = r":\s*+-?(?:[\d.]{39}|[\d.]++[eE][-+\d])"
# Payloads shorter than this cannot exceed any limit of Spark's parser.
_SHORTEST_EXTREME = 1000
_LONGEST_TEXT = str(2**31 - 1)

ValueReader = Callable[[Column, DataType], Column]


class Field(NamedTuple):
    """Mapping from a JSON key (``member``) to the column that holds its typed value.

    For an array of objects, ``elements`` lists the fields of those objects.
    """

    member: str
    column: str
    data_type: DataType
    elements: Sequence["Field"] = ()


def with_parsed_json(
    rows: DataFrame, payload: str, fields: Sequence[Field]
) -> DataFrame:
    """Add ``PARSED`` for :func:`get_json_path` to read. It is null unless the payload is strict JSON.

    For members not listed in ``fields``, only the key and JSON type are reliable.
    """
    # Spark's parser stops after the first value and ignores trailing content. Parsing
    # "[payload, checksum]" and finding the checksum as the second element proves there is none.
    text = F.col(payload).cast(STRING)
    checksum = F.xxhash64(text)
    text_with_checksum = F.concat(
        F.lit("["),
        F.try_validate_utf8(text),
        F.lit(","),
        checksum.cast(STRING),
        F.lit("]"),
    )
    checksum_matches = F.try_variant_get(PARSED, "$[1]", "bigint") == checksum
    native_result = F.when(
        ~text.rlike(_ROUNDED_NUMBER), F.try_parse_json(text_with_checksum)
    )
    parsed = with_column_evaluated_once(rows, PARSED, native_result)
    parsed = with_column_evaluated_once(
        parsed, PARSED, F.when(checksum_matches, F.col(PARSED))
    )

    shape = _build_shape(fields)

    def simplify(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [raw and simplified(raw, shape) for raw in payloads.to_pylist()], "binary"
        )

    may_need_fallback = (F.octet_length(text) >= _SHORTEST_EXTREME) | text.rlike(
        _ROUNDED_NUMBER
    )
    fallback_input = F.when(F.isnull(PARSED) & may_need_fallback, text.cast(BINARY))
    parsed = parsed.withColumn(
        "_plain", F.arrow_udf(simplify, BINARY)(fallback_input).cast(STRING)
    )
    wrapped = F.concat(F.lit('{"all":['), "_plain", F.lit("]}"))
    reparsed = F.from_json(wrapped, "all variant", {"maxStringLen": _LONGEST_TEXT})[
        "all"
    ]
    too_large = F.when(F.isnotnull("_plain"), F.lit(True).cast("variant"))
    return with_column_evaluated_once(
        parsed, PARSED, F.coalesce(PARSED, reparsed, too_large)
    ).drop("_plain")


def is_too_large() -> Column:
    """Return whether the payload is strict JSON whose fields alone exceed Spark's 128 MiB value limit."""
    return F.try_variant_get(PARSED, "$", "boolean").isNotNull()


def get_json_path(path: str, data_type: str) -> Column:
    """Extract a path such as ``.Items`` from the parsed payload; null if missing or not castable."""
    return F.try_variant_get(PARSED, f"$[0]{path}", data_type)


def get_raw_object(fields: Sequence[Field]) -> Column:
    """Return the payload's ``fields`` as a struct of variants; null if it is not an object."""
    return get_json_path("", _variant_struct(fields))


def get_raw_elements(field: Field) -> Column:
    """Return a field's elements in the format of :func:`get_raw_object`; null if it is not an array."""
    return get_json_path(
        f".{field.member}", f"array<{_variant_struct(field.elements)}>"
    )


def with_typed_fields(
    rows: DataFrame, payload: str, fields: Sequence[Field], read_value: ValueReader
) -> DataFrame:
    """Add ``PARSED`` and one typed column per field, converted with ``read_value``.

    Array elements that are not objects become null. Columns unused downstream cost nothing.
    """

    def read_field(field: Field) -> Column:
        def read_element(element: Column) -> Column:
            values = (
                read_value(element[f.member], f.data_type).alias(f.column)
                for f in field.elements
            )
            return F.when(element.isNotNull(), F.struct(*values))

        if field.elements:
            return F.transform(get_raw_elements(field), read_element)
        return read_value(get_json_path(f".{field.member}", "variant"), field.data_type)

    return with_parsed_json(rows, payload, fields).withColumns(
        {f.column: read_field(f) for f in fields}
    )


def _build_shape(fields: Sequence[Field]) -> Shape:
    return {field.member: _build_shape(field.elements) for field in fields}


def _variant_struct(fields: Sequence[Field]) -> str:
    return "struct<" + ",".join(f"{field.member}:variant" for field in fields) + ">"
