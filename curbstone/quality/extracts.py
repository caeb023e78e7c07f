"""Schema inference and line-level validation for the CSV extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstone.functions.csv_text import is_blank
from curbstone.functions.dates import parse_issue_date
from curbstone.functions.numbers import FIELD_TYPES, narrowest_type
from curbstone.schema import INTEGER_TYPES, SOURCE_COLUMNS, TICKETS
from curbstone.sources.archive import ExtractArchive
from curbstone.sources.layouts import cast_source_column, with_source_text
from curbstone.sources.store import StoredTable


def infer_schemas(archive: ExtractArchive) -> DataFrame:
    """Return the ``header``, ``inferred_type`` and non-blank field count (``filled``) per file and column.

    ``aligned`` is true if the first file, by name, has the same header at that ``ordinal``. If it is
    false, a positional union of the files would misalign columns.
    """
    field_stats = (
        archive.data_lines()
        .select("file_name", F.posexplode_outer("fields").alias("index", "field"))
        .where(~is_blank(F.col("field")))
        .groupBy("file_name", "index")
        .agg(
            F.max(narrowest_type(F.col("field"))).alias("widest"),
            F.count("*").alias("filled"),
        )
    )
    header_fields = archive.files.select(
        "file_name", F.posexplode("header").alias("index", "field")
    )
    first_header = archive.files.agg(F.min_by("header", "file_name")).scalar()
    expected_name = F.get(first_header, F.col("index"))
    return header_fields.join(field_stats, ["file_name", "index"], "left").select(
        "file_name",
        (F.col("index") + 1).alias("ordinal"),
        F.trim("field").alias("header"),
        F.coalesce(F.get(F.lit(list(FIELD_TYPES)), "widest"), F.lit("string")).alias(
            "inferred_type"
        ),
        F.coalesce("filled", F.lit(0)).alias("filled"),
        F.lower(F.trim("field"))
        .eqNullSafe(F.lower(F.trim(expected_name)))
        .alias("aligned"),
    )


def validate_lines(archive: ExtractArchive) -> DataFrame:
    """Return each data line with its typed ticket columns and first rejection ``reason`` (null if valid).

    The reasons are ``field_count`` (field count differs from the header), ``bad_integer`` (an integer field
    cannot be parsed), ``no_summons`` and ``bad_date``.
    """
    lines = with_source_text(
        archive.data_lines("fiscal_year", "layout", F.size("header").alias("width"))
    )

    # Invalid integers are cast to null, so detect them by comparing non-null counts before and after the cast.
    non_null_integer_count = sum(
        F.isnotnull(name).cast("int") for name in INTEGER_TYPES
    )
    lines_with_counts = lines.withColumn("written_integers", non_null_integer_count)
    typed_lines = lines_with_counts.withColumns(
        {name: cast_source_column(name) for name in INTEGER_TYPES}
    )
    reason = (
        F.when(F.size("fields") != F.col("width"), "field_count")
        .when(non_null_integer_count < F.col("written_integers"), "bad_integer")
        .when(F.isnull("summons_number"), "no_summons")
        .when(parse_issue_date(F.col("issue_date")).isNull(), "bad_date")
    )
    return typed_lines.select(
        "file_name",
        "line_no",
        reason.alias("reason"),
        "line_text",
        *SOURCE_COLUMNS,
        "fiscal_year",
    )


class ValidatedExtracts:
    """Accepted tickets and quarantined lines, stored as two partitions of one table.

    Using one table means each line is parsed once and both partitions are committed together.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(spark, path, partition_by="outcome")

    def validate(self, archive: ExtractArchive) -> None:
        """Validate and store all data lines, then reconcile the stored row count with the source line count."""
        is_rejected = F.col("reason").isNotNull()
        outcome_columns = {
            "outcome": F.when(is_rejected, "quarantined").otherwise("accepted"),
            "line_text": F.when(is_rejected, F.col("line_text")),
        }
        self._table.write(validate_lines(archive).withColumns(outcome_columns))

        expected_count = archive.files.agg(F.sum("n")).first()[0] or 0
        stored_count = self.accepted().count() + self.quarantined().count()
        if stored_count != expected_count:
            raise RuntimeError(
                f"The extracts have {expected_count} data lines, but {stored_count} were stored"
            )

    def accepted(self) -> DataFrame:
        """Return the valid lines as a typed ticket table."""
        return (
            self._table.read()
            .where(F.col("outcome") == "accepted")
            .select(*TICKETS.names)
        )

    def quarantined(self) -> DataFrame:
        """Return the raw text of each rejected line with its file name, line number and rejection reason."""
        lines = self._table.read().where(F.col("outcome") == "quarantined")
        return lines.select("file_name", "line_no", "reason", "line_text")
