"""Ticket extracts archived as a table with one row per line: ``file_name``, ``line_no``, ``line_text``."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstone.functions.csv_text import (
    fiscal_year_in,
    is_blank,
    split_fields,
    strip_byte_order_mark,
)
from curbstone.operators.lookup import lookup_join
from curbstone.sources.extracts import VISIBLE_CHARACTER
from curbstone.sources.layouts import resolve_layout, to_tickets
from curbstone.sources.scratch import materialize

LINES_PER_PART = 1_000_000


@dataclass(frozen=True)
class ExtractArchive:
    """Archived extract lines and their per-file metadata.

    Attributes:
        lines: All lines from all files.
        files: One row per ``file_name``, with ``fiscal_year``, the data line count ``n``, ``last_line_no``
            and header metadata: ``header_line_no``, ``header_text``, ``header`` (parsed fields) and ``layout``.
            The header is the first non-blank line; an entirely blank file has no header.
    """

    lines: DataFrame
    files: DataFrame

    @classmethod
    def open(cls, lines_df: DataFrame) -> "ExtractArchive":
        """Build an archive, stripping each file's byte-order mark and finding its header in a single pass."""
        text = F.col("line_text")
        text_without_bom = F.when(
            F.col("line_no") == 1, strip_byte_order_mark(text)
        ).otherwise(text)
        lines_df = lines_df.withColumn("line_text", text_without_bom)
        non_blank_line = F.when(
            ~is_blank(F.col("line_text")), F.struct("line_no", "line_text")
        )
        files_df = (
            lines_df.groupBy("file_name")
            .agg(
                F.min(non_blank_line).alias("first"),
                F.count(non_blank_line).alias("filled"),
                F.max("line_no").alias("last_line_no"),
            )
            .select(
                "file_name",
                fiscal_year_in(F.col("file_name")).alias("fiscal_year"),
                F.greatest(F.col("filled") - 1, F.lit(0)).alias("n"),
                "last_line_no",
                F.col("first.line_no").alias("header_line_no"),
                F.col("first.line_text").alias("header_text"),
                split_fields(strip_byte_order_mark(F.col("first.line_text"))).alias(
                    "header"
                ),
            )
            .withColumn("layout", resolve_layout(F.col("header")))
        )
        return cls(lines_df, materialize(files_df))

    def where(self, condition: Column) -> "ExtractArchive":
        """Filter the archive by a condition on ``file_name``."""
        return ExtractArchive(self.lines.where(condition), self.files.where(condition))

    def data_lines(self, *metadata_columns: str | Column) -> DataFrame:
        """Return non-blank, non-header lines with their parsed ``fields`` and their file's ``metadata_columns``."""
        non_blank_df = self.lines.where(~is_blank(F.col("line_text")))
        metadata_df = self.files.select(
            "file_name", "header_line_no", *metadata_columns
        )
        return (
            lookup_join(non_blank_df, metadata_df, ["file_name"], usage=self.files)
            .where(F.col("line_no") > F.col("header_line_no"))
            .withColumn("fields", split_fields(F.col("line_text")))
        )

    def tickets(self) -> DataFrame:
        """Parse each data line into a typed ticket row with its ``fiscal_year``."""
        return to_tickets(self.data_lines("layout", "fiscal_year"), "fiscal_year")

    def restore(self, folder: str, lines_per_part: int = LINES_PER_PART) -> None:
        """Append the archived lines to ``folder`` as CSV files readable by ``read_extracts``.

        Large extracts are split into parts that each repeat the header, so no single task writes a whole one.
        """
        last_part = F.floor(F.col("n") / lines_per_part)
        part_length = (
            F.floor((F.col("last_line_no") - F.col("header_line_no")) / (last_part + 1))
            + 1
        )
        data_part_index = F.floor(
            (F.col("line_no") - F.col("header_line_no")) / F.col("part_length")
        )
        header_part_index = F.explode(F.sequence(F.lit(0), last_part))
        data_df = self.data_lines(part_length.alias("part_length")).select(
            "file_name", data_part_index.alias("part"), "line_no", "line_text"
        )
        headers_df = self.files.dropna(subset="header_line_no").select(
            "file_name",
            header_part_index.alias("part"),
            "header_line_no",
            "header_text",
        )

        # Quote tab-only lines so that the CSV reader does not skip them as blank.
        text = F.col("line_text")
        output_text = F.when(text.rlike(VISIBLE_CHARACTER), text).otherwise(
            F.format_string('"%s"', text)
        )
        (
            data_df.union(headers_df)
            .repartition("file_name", "part")
            .sortWithinPartitions("file_name", "part", "line_no")
            .select("file_name", "part", output_text.alias("line_text"))
            .write.mode("append")
            .option(
                "maxRecordsPerFile", 0
            )  # If a part were split, its second file would have no header.
            .partitionBy("file_name", "part")
            .text(folder)
        )
