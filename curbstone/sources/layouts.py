"""Map CSV fields to ticket columns using each file's header.

Files differ in which columns they have and in what order. A file's layout is the position of each
source column in it. Layouts are joined to the lines as data, so one query plan can read any mix of files.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstone.functions.csv_text import column_name_of
from curbstone.functions.numbers import parse_integer
from curbstone.schema import INTEGER_TYPES, SOURCE_COLUMNS


def resolve_layout(header: Column) -> Column:
    """Return the index of the first matching header field for each source column, or -1 if it is missing."""
    names = F.transform(header, column_name_of)
    return F.transform(
        F.lit(list(SOURCE_COLUMNS)),
        lambda name: F.array_position(names, name).cast("int") - 1,
    )


def with_source_text(df: DataFrame) -> DataFrame:
    """Add the source columns as strings from ``fields`` and ``layout``. Missing and empty fields become null."""
    # Use one transform: 24 separate expressions plus the casts generate too much code for the JIT to compile.
    source_values = F.transform(
        "layout", lambda index: F.nullif(F.get("fields", index), F.lit(""))
    )
    string_columns = {
        name: F.col("picked")[index] for index, name in enumerate(SOURCE_COLUMNS)
    }
    return df.withColumn("picked", source_values).withColumns(string_columns)


def cast_source_column(name: str) -> Column:
    """Cast a source column from string to its schema type. Invalid values become null."""
    text = F.col(name)
    return parse_integer(text, INTEGER_TYPES[name]) if name in INTEGER_TYPES else text


def to_tickets(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert rows with ``fields`` and ``layout`` to typed source columns, followed by ``extra_cols``."""
    return with_source_text(df).select(
        *[cast_source_column(name).alias(name) for name in SOURCE_COLUMNS], *extra_cols
    )
