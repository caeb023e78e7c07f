"""Column expressions for parsing the lines and headers of CSV extracts."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a quoted or unquoted field and its trailing comma. Possessive quantifiers keep matching linear-time.
_FIELD = r'("(?:[^"]++|"")*+"|[^,]*+),'


def is_blank(text: Column) -> Column:
    """Return true if ``text`` is empty or contains only spaces."""
    return F.trim(text) == ""


def strip_byte_order_mark(line: Column) -> Column:
    """Remove a leading byte order mark (BOM), as Spark's readers do for the first line of a file."""
    return F.regexp_replace(line, "^\ufeff", "")


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Unlike ``from_csv``, this does not need the field count in advance."""
    quoted_fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD), 1)
    return F.when(line.contains('"'), F.transform(quoted_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def column_name_of(header_field: Column) -> Column:
    """Normalize a header field to a snake_case column name: ``PLATE ID `` becomes ``plate_id``."""
    return F.translate(
        F.trim(header_field), ascii_uppercase + " ", ascii_lowercase + "_"
    )


def fiscal_year_in(file_name: Column) -> Column:
    """Parse the four-digit fiscal year that follows ``_fy`` in an extract's file name."""
    return F.regexp_extract(file_name, "_fy([0-9]{4})", 1).try_cast("int")


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)
