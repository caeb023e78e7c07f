"""Readers for the input tables in a data directory. Each is a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from curbstone import schema


def read_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the union of the yearly extracts, typed but not cleaned."""
    return spark.read.schema(schema.TICKETS).parquet(f"{data_dir}/tickets.parquet")


def read_ticket_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deliveries of new and corrected tickets. A redelivery is an exact duplicate of the original."""
    return spark.read.schema(schema.TICKET_FEED).parquet(
        f"{data_dir}/ticket_feed.parquet"
    )


def read_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of downloaded CSV extracts, with one row per line of text."""
    return spark.read.schema(schema.EXTRACT_LINES).parquet(
        f"{data_dir}/extract_lines.parquet"
    )


def read_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained list of city holidays as unparsed strings."""
    return spark.read.schema(schema.HOLIDAYS).parquet(f"{data_dir}/holidays.parquet")


def read_spelling_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained value replacement rules."""
    return spark.read.schema(schema.SPELLING_RULES).parquet(
        f"{data_dir}/spelling_rules.parquet"
    )
