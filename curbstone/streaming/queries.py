"""Queries that run the streaming jobs to completion over a data directory's stored feed or archived extracts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstone.cleaning.prepare import read_prepared
from curbstone.models.classifiers import naive_bayes
from curbstone.models.examples import Examples, select_usable_tickets
from curbstone.sources.archive import ExtractArchive
from curbstone.sources.calendars import holiday_calendar
from curbstone.sources.scratch import scratch_folder
from curbstone.sources.tables import read_extract_lines, read_holidays, read_ticket_feed
from curbstone.streaming import counts, expiry, extracts, runs, tickets
from curbstone.streaming.jobs import replay


def resume_extract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived extracts in two batches, restarting the loader in between, and summarize each file."""
    archive = ExtractArchive.open(read_extract_lines(spark, data_dir))
    landing_dir = scratch_folder(spark, "landing")
    loader = extracts.extract_loader(
        spark, landing_dir, scratch_folder(spark, "loader")
    )
    in_first_batch = F.xxhash64("file_name") < 0
    for batch_filter in (in_first_batch, ~in_first_batch):
        archive.where(batch_filter).restore(landing_dir)
        loader.catch_up()
    return extracts.describe_files(loader.result())


def stream_prepare_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare each incoming delivery that has a valid issue date and store it exactly once."""
    return replay(read_ticket_feed(spark, data_dir), tickets.prepared_deliveries)


def stream_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count summonses by issue date and hour, including late arrivals."""
    return replay(read_ticket_feed(spark, data_dir), counts.hourly_counts)


def stream_top_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent violation codes per year, as of the final batch."""
    return replay(read_ticket_feed(spark, data_dir), counts.top_codes)


def stream_holiday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count summonses per date in the user's holiday calendar."""
    calendar = holiday_calendar(read_holidays(spark, data_dir))
    return replay(
        read_ticket_feed(spark, data_dir),
        partial(counts.holiday_counts, calendar=calendar),
    )


def stream_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival lag by receipt date, which indicates when daily counts become reliable."""
    return replay(read_ticket_feed(spark, data_dir), counts.arrival_lag)


def stream_expired_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly percentage of expired registrations, using only the latest version of each ticket."""
    return replay(read_ticket_feed(spark, data_dir), expiry.expired_percent)


def stream_vehicle_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's tickets into runs with a maximum gap of one week."""
    return replay(read_ticket_feed(spark, data_dir), runs.vehicle_runs)


def stream_county_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each incoming ticket's county with a naive Bayes model trained once on the stored tickets."""
    classifier = naive_bayes(
        Examples.of(
            select_usable_tickets(read_prepared(spark, data_dir))
        ).for_training()
    )
    return replay(
        read_ticket_feed(spark, data_dir),
        partial(tickets.county_predictions, classifier=classifier),
    )
