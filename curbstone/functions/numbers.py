"""Column expressions for numeric parsing, type inference and percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Candidate types for a CSV column, narrowest first. Each type can be widened to any later one.
FIELD_TYPES = ("int", "bigint", "double", "string")

_INTEGER = r"^ *[+-]?[0-9]+ *\z"
_DECIMAL = r"^ *[+-]?[0-9]+(?:\.[0-9]+)?(?:[Ee][+-]?[0-9]+)? *\z"


def parse_integer(text: Column, integer_type: DataType | str) -> Column:
    """Parse an integer with an optional sign and space padding. Return null if it is invalid or overflows the type."""
    return F.when(text.rlike(_INTEGER), text.try_cast(integer_type))


def narrowest_type(text: Column) -> Column:
    """Return the index in ``FIELD_TYPES`` of the narrowest type that can represent ``text``."""
    integer = parse_integer(text, "bigint")
    return (
        F.when(integer.between(-(2**31), 2**31 - 1), FIELD_TYPES.index("int"))
        .when(integer.isNotNull(), FIELD_TYPES.index("bigint"))
        .when(text.rlike(_DECIMAL), FIELD_TYPES.index("double"))
        .otherwise(FIELD_TYPES.index("string"))
    )


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator``, or null if ``denominator`` is 0."""
    return F.try_divide(100.0 * numerator, denominator)
