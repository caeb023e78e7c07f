"""Cleaning jobs for the tables in a data directory. Jobs that write output use a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstone.cleaning import counties, spelling, streets, versions
from curbstone.cleaning.prepare import preview, read_prepared, with_row_ids
from curbstone.sources.scratch import scratch_folder
from curbstone.sources.store import StoredTable
from curbstone.sources.tables import read_spelling_rules, read_tickets


def prepare_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the 2020-2022 tickets, write them partitioned by year and return the stored rows."""
    table = StoredTable(spark, scratch_folder(spark, "prepared"), partition_by="year")
    table.write(read_prepared(spark, data_dir))
    return table.read()


def preview_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 prepared tickets, for spot-checking the parsing."""
    return preview(read_prepared(spark, data_dir))


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a unique row ID to every raw ticket, since summons numbers can be duplicated or null."""
    return with_row_ids(read_tickets(spark, data_dir))


def normalize_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each county spelling is normalized, including spellings that no rule covers."""
    return counties.summarize_county_spellings(read_prepared(spark, data_dir))


def normalize_county_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the legacy substring replacements normalize each county spelling."""
    return counties.map_legacy_county_spellings(read_prepared(spark, data_dir))


def fill_missing_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a county for each ticket whose county is null or invalid."""
    return counties.impute_missing_counties(read_prepared(spark, data_dir))


def apply_spelling_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each ticket's categorical vehicle columns with the user-defined spelling rules."""
    tickets_df = read_tickets(spark, data_dir).select(
        "summons_number", "fiscal_year", *spelling.VEHICLE_CATEGORIES
    )
    return spelling.respell(tickets_df, read_spelling_rules(spark, data_dir))


def latest_ticket_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the latest row per summons, quarantining rows with a null summons number."""
    tickets_df = read_tickets(spark, data_dir)
    output_dir = scratch_folder(spark, "versions")
    current_table = StoredTable(spark, f"{output_dir}/current")
    current_table.write(versions.get_latest_versions(tickets_df))
    StoredTable(spark, f"{output_dir}/unnumbered").write(
        tickets_df.where(F.isnull("summons_number"))
    )
    return current_table.read()


def street_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group street names by shared street codes, so that spelling variants of a road are counted together."""
    return streets.group_street_names(read_tickets(spark, data_dir))
