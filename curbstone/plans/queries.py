"""Multi-step jobs over the tables in a data folder. Each writes its output to a new scratch folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstone.cleaning.prepare import CORRECTED, LEGACY, CleaningStrategy
from curbstone.functions.csv_text import fiscal_year_in
from curbstone.models.examples import SEED
from curbstone.operators.sampling import sample_exactly
from curbstone.plans import analysis, editions, loading, publishing
from curbstone.plans.history import TicketHistory
from curbstone.plans.upsert import MergedTickets
from curbstone.reports.rankings import LATEST_EXTRACT
from curbstone.session import run_concurrently
from curbstone.sources.archive import ExtractArchive
from curbstone.sources.extracts import write_extracts
from curbstone.sources.feed import split_by_receipt_time
from curbstone.sources.scratch import scratch_folder
from curbstone.sources.tables import read_extract_lines, read_ticket_feed, read_tickets

DEVELOPMENT_SAMPLE_ROWS = 20_000

# Years covered by the reports updated from the feed. New tickets in the feed start in 2023.
UPDATED_YEARS = (2021, 2022, 2023)


def load_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived CSV extracts, load them into one typed table and return its rows."""
    table = loading.ticket_table(spark, scratch_folder(spark, "tickets"))
    loading.load(table, _restore_extracts(spark, data_dir))
    return table.read()


def refresh_fiscal_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the tickets, overwrite fiscal year 2023 from its archived extracts and summarise each stored year."""
    table = loading.ticket_table(spark, scratch_folder(spark, "tickets"))
    table.write(read_tickets(spark, data_dir))
    latest_lines = read_extract_lines(spark, data_dir).where(
        fiscal_year_in(F.col("file_name")) == LATEST_EXTRACT
    )
    loading.refresh(table, ExtractArchive.open(latest_lines).tickets(), LATEST_EXTRACT)
    return loading.describe_years(table.read())


def upsert_ticket_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the tickets, upsert the feed in batches and return the merged table."""
    table = MergedTickets(spark, scratch_folder(spark, "merged"))
    table.start_from(read_tickets(spark, data_dir))
    for batch in split_by_receipt_time(read_ticket_feed(spark, data_dir)):
        table.merge(batch)
    return table.read().drop("fiscal_year", "received_at")


def ticket_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise the ticket history table, apply the feed in batches and return every version."""
    history = TicketHistory(spark, scratch_folder(spark, "history"))
    history.start_from(read_tickets(spark, data_dir))
    for batch in split_by_receipt_time(read_ticket_feed(spark, data_dir), 2):
        history.apply(batch)
    return history.read()


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 17 standard reports, each to its own folder, and return their row counts and totals."""
    return publishing.summarise(
        publishing.publish(
            read_tickets(spark, data_dir), scratch_folder(spark, "reports")
        )
    )


def update_reports_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the 2021-2023 reports, update them from the feed and return a change summary for each."""
    batches = split_by_receipt_time(read_ticket_feed(spark, data_dir), 2)
    folder = scratch_folder(spark, "editions")
    changes = editions.update_reports(
        read_tickets(spark, data_dir), batches, folder, UPDATED_YEARS
    )
    return changes.toDF(
        "report",
        "first_row_count",
        "first_total",
        "row_count",
        "total",
        "rows_added",
        "rows_removed",
    )


def reconcile_legacy_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis with the corrected and legacy cleaning strategies and count differing rows per output."""
    folder = scratch_folder(spark, "readings")

    def run_with_strategy(strategy: CleaningStrategy) -> dict[str, DataFrame]:
        return analysis.analyse_tickets(
            read_tickets(spark, data_dir), f"{folder}/{strategy.name}", reading=strategy
        )

    results = run_concurrently(spark, run_with_strategy, [CORRECTED, LEGACY])
    is_exact = F.col("output_name") != "compare_models"
    return (
        editions.diff_snapshots(results[CORRECTED], results[LEGACY])
        .select("output_name", "old_rows", "new_rows", F.when(is_exact, F.col("added")))
        .toDF("output_name", "corrected_rows", "legacy_rows", "differing")
    )


def full_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived CSV extracts, run the full analysis on them and count each output's rows."""
    return analysis.run_analysis(
        spark, _restore_extracts(spark, data_dir), scratch_folder(spark, "analysis")
    )


def development_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample 20,000 raw tickets, write them as CSV for development runs and return the sample."""
    sample = sample_exactly(
        read_tickets(spark, data_dir), DEVELOPMENT_SAMPLE_ROWS, SEED
    )
    write_extracts(sample, scratch_folder(spark, "sample"), "sample")
    return sample


def _restore_extracts(spark: SparkSession, data_dir: str) -> str:
    folder = scratch_folder(spark, "extracts")
    ExtractArchive.open(read_extract_lines(spark, data_dir)).restore(folder)
    return folder
