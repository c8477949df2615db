"""Exact arithmetic and formatting for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.schemas import WIDE_AMOUNT


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_amounts(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, returning 0 for empty or all-null input."""
    return coalesce_zero(F.sum(coalesce_zero(amount).cast(WIDE_AMOUNT)))


def line_total(quantity: Column, unit_price: Column) -> Column:
    """Multiply quantity by unit price exactly, as a decimal wide enough to avoid overflow."""
    return (quantity * unit_price).cast(WIDE_AMOUNT)


def round_to_cents(amount: Column | str) -> Column:
    """Round to two decimal places using half-even rounding."""
    return F.bround(amount, 2)


def format_dollars(amount: Column | str) -> Column:
    """Format as ``$1234.50`` or ``$-5.00``. An amount that rounds to zero has no sign."""
    return F.concat(F.lit("$"), round_to_cents(amount).cast("string"))


def format_dollars_with_commas(amount: Column | str) -> Column:
    """Like :func:`format_dollars`, but with thousands separators: ``$1,234.50``."""
    return F.concat(F.lit("$"), F.format_number(round_to_cents(amount), 2))


def format_count(count: Column | str) -> Column:
    """Format an integer with thousands separators: ``1,234``."""
    return F.format_number(count, 0)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if ``denominator`` is 0. Decimal division loses digits."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
