"""The stored table of raw tickets, partitioned by fiscal year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstone.schema import TICKETS
from curbstone.sources.extracts import read_extracts
from curbstone.sources.store import StoredTable


def ticket_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the raw tickets table at ``path``, which need not exist yet."""
    return StoredTable(spark, path, partition_by="fiscal_year")


def load(table: StoredTable, extracts_dir: str) -> None:
    """Overwrite the table with the CSV extracts in ``extracts_dir``, without deduplicating tickets."""
    table.write(read_extracts(table.spark, extracts_dir).select(*TICKETS.names))


def refresh(table: StoredTable, source_df: DataFrame, fiscal_year: int) -> None:
    """Overwrite one fiscal year's partition with that year's tickets in ``source_df``, leaving other years unchanged.

    If ``source_df`` has no tickets for that year, the existing partition is kept.
    """
    table.replace_partitions(
        source_df.where(F.col("fiscal_year") == fiscal_year).select(*TICKETS.names)
    )


def describe_years(tickets: DataFrame) -> DataFrame:
    """Return the row count ``n`` and the count and range of distinct summons numbers for each fiscal year."""
    return tickets.groupBy("fiscal_year").agg(
        F.count("*").alias("n"),
        F.count_distinct("summons_number").alias("summonses"),
        F.min("summons_number").alias("min_summons"),
        F.max("summons_number").alias("max_summons"),
    )
