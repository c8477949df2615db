"""Extract typed values from JSON members stored as variants.

Variants preserve distinctions that ``from_json`` loses: a missing member versus a JSON null, or the
number 7 versus the string "7". The reader guarantees that no number is stored as a double.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallyhouse.functions.numerals import to_amount, to_whole_integer
from tallyhouse.schemas import AMOUNT, STRING


def exact_value(member: Column, data_type: DataType) -> Column:
    """Return the member as a string, amount or integer if its JSON type matches, else null."""
    if data_type == STRING:
        return F.when(F.schema_of_variant(member) == "STRING", member.try_cast(STRING))
    # Once serialized to JSON, only numbers cast to a numeric type. It is also faster than casting
    # the variant.
    number = F.to_json(member).try_cast(data_type)
    if data_type == AMOUNT:
        return number
    return F.when(F.schema_of_variant(member) == "BIGINT", number)


def coerced_value(member: Column, data_type: DataType) -> Column:
    """Like :func:`exact_value`, but also accept numeric strings and integers written as ``2.0``."""
    if data_type == STRING:
        return exact_value(member, STRING)
    text = member.try_cast(STRING)
    return to_amount(text) if data_type == AMOUNT else to_whole_integer(text, data_type)


def json_type(member: Column) -> Column:
    """Return the type: ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``."""
    return (
        F.when(F.is_variant_null(member), "null")
        .when(member.try_cast("array<variant>").isNotNull(), "array")
        .when(F.schema_of_variant(member) == "STRING", "string")
        .when(F.schema_of_variant(member) == "BOOLEAN", "boolean")
        .when(member.try_cast("map<string,variant>").isNotNull(), "object")
        .when(member.isNotNull(), "number")
    )
