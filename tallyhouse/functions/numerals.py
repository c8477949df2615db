"""Parse numbers from untrusted strings.

A numeric string is a decimal with an optional sign, fraction, exponent and surrounding spaces:
`` 3``, ``+4``, ``.5`` and ``1e2``, but not ``2,55`` or ``inf``. Values never pass through floating
point, so no precision is lost. Invalid strings and out-of-range values parse as null.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallyhouse.schemas import AMOUNT

_NUMBER_PATTERN = r"^ *([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d+))? *\z"

# Fast path: nearly all inputs match these formats and need no normalization.
_PLAIN_AMOUNT_PATTERN = r"^-?\d++\.?\d*+\z"
_PLAIN_INTEGER_PATTERN = r"^-?\d++\.?0*+\z"

# Exceeds Spark's maximum precision, so shifting the decimal point further cannot change the result.
_PADDING = "0" * 40


def to_amount(text: Column) -> Column:
    """Parse an amount, rounding half away from zero to four decimal places."""
    return _normalize_number(text, _PLAIN_AMOUNT_PATTERN, _expand_exponent).try_cast(
        AMOUNT
    )


def to_truncated_integer(text: Column, integer_type: DataType) -> Column:
    """Parse a number and truncate toward zero: ``30412.0`` gives 30412 and ``-1.5`` gives -1."""
    return _integer_part(
        _normalize_number(text, _PLAIN_INTEGER_PATTERN, _expand_exponent), integer_type
    )


def to_whole_integer(text: Column, integer_type: DataType) -> Column:
    """Parse an integer, rejecting fractional values: ``2.0`` gives 2 and ``1.5`` gives null."""

    def expand_if_integral(value: Column) -> Column:
        return F.regexp_substr(_expand_exponent(value), F.lit(r"^[^.]*\.0*\z"))

    return _integer_part(
        _normalize_number(text, _PLAIN_INTEGER_PATTERN, expand_if_integral),
        integer_type,
    )


def _integer_part(normalized: Column, integer_type: DataType) -> Column:
    return F.substring_index(normalized, ".", 1).try_cast(integer_type)


def _normalize_number(
    text: Column, pattern: str, fallback: Callable[[Column], Column]
) -> Column:
    """Return ``text`` unchanged if it matches ``pattern``, otherwise apply ``fallback``.

    The rarely used fallback runs inside a lambda, which Spark interprets. With codegen, it makes
    the per-row method too large for the JVM to JIT-compile, and every row several times slower.
    """
    return F.when(text.rlike(pattern), text).otherwise(
        F.transform(F.array(text), fallback)[0]
    )


def _expand_exponent(text: Column) -> Column:
    """Rewrite a numeric string in plain, zero-padded decimal form, or return null if invalid."""
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(text, _NUMBER_PATTERN, group) for group in (1, 2, 3, 4)
    )
    digits = F.concat(F.lit(_PADDING), integer_part, fraction, F.lit(_PADDING))
    shift = F.when(exponent == "", 0).otherwise(exponent.try_cast("double"))
    point_pos = F.length(integer_part) + shift + (len(_PADDING) + 1)
    point_pos = F.least(F.greatest(point_pos, F.lit(2)), F.length(digits)).cast("int")
    return F.when(
        text.rlike(_NUMBER_PATTERN),
        F.concat(sign, F.overlay(digits, F.lit("."), point_pos, 0)),
    )
