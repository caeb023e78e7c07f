"""Data quality checks over the tables in a data folder. Any output is written to a new scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from curbstone.quality import comparison, extracts, profiles, rules
from curbstone.sources.archive import ExtractArchive
from curbstone.sources.scratch import scratch_folder
from curbstone.sources.tables import (
    read_extract_lines,
    read_spelling_rules,
    read_ticket_feed,
    read_tickets,
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count and most frequent value of each column in each extract."""
    return profiles.profile_columns(read_tickets(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per extract, the tickets dropped by each cleaning rule and those retained for the models."""
    return profiles.compute_cleaning_funnel(read_tickets(spark, data_dir))


def late_ticket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each extract's tickets by fiscal year of issue to reveal late-arriving and misdated rows."""
    return profiles.issue_years_by_extract(read_tickets(spark, data_dir))


def extract_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the summonses shared by each pair of extracts, which a union would double-count."""
    return comparison.compute_overlap(read_tickets(spark, data_dir))


def extract_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in categorical columns between consecutive extracts."""
    return comparison.compute_drift(read_tickets(spark, data_dir))


def unparsed_value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets with unparseable dates or times by format pattern."""
    return profiles.count_unparsed_shapes(read_tickets(spark, data_dir))


def feed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the stored values that feed corrections fill, clear or change."""
    return comparison.count_corrections_by_column(
        read_tickets(spark, data_dir), read_ticket_feed(spark, data_dir)
    )


def spelling_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many tickets each spelling rule affects, or why it does not apply."""
    return rules.audit_spelling_rules(
        read_tickets(spark, data_dir), read_spelling_rules(spark, data_dir)
    )


def county_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each county spelling's cleaned value with the county inferred from its precincts."""
    return rules.audit_county_rules(read_tickets(spark, data_dir))


def infer_extract_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's schema and flag columns that a positional union would misalign."""
    return extracts.infer_schemas(
        ExtractArchive.open(read_extract_lines(spark, data_dir))
    )


def quarantine_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid CSV lines as tickets and return the quarantined lines with their rejection reasons."""
    validated = extracts.ValidatedExtracts(spark, scratch_folder(spark, "validated"))
    validated.validate(ExtractArchive.open(read_extract_lines(spark, data_dir)))
    return validated.quarantined()
