"""Streaming jobs that write ticket-level records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstone.cleaning.counties import with_county
from curbstone.cleaning.prepare import parse_tickets
from curbstone.functions.dates import parse_issue_date
from curbstone.models.classifiers import Classifier
from curbstone.models.features import PREDICTORS
from curbstone.models.scoring import extract_delivery_predictors, predict_counties
from curbstone.plans.upsert import MergedTickets
from curbstone.schema import SOURCE_COLUMNS
from curbstone.sources.feed import deduplicate_deliveries
from curbstone.streaming.jobs import StreamJob, append_rows, for_each_batch

_PREPARED_COLUMNS = (
    "summons_number",
    "plate_id",
    "violation_code",
    "issue_date",
    "day_of_week",
    "violation_hour",
    "expiry_date",
    "county",
)


def prepared_deliveries(deliveries: DataFrame, folder: str) -> StreamJob:
    """Parse each delivery, normalize its county and append it to ``folder/prepared/rows``.

    Deliveries with a missing or invalid issue date are written unparsed to ``folder/quarantine/rows``.
    """
    undated_df = deliveries.where(parse_issue_date(F.col("issue_date")).isNull())
    parsed_df = with_county(parse_tickets(deliveries)).withColumnRenamed(
        "vehicle_expiration_date", "expiry_date"
    )
    valid_df = deduplicate_deliveries(
        parsed_df.dropna(subset="issue_date"), *_PREPARED_COLUMNS
    )
    rejected_df = deduplicate_deliveries(undated_df, "received_at", *SOURCE_COLUMNS)
    prepared_job = append_rows(valid_df, f"{folder}/prepared")
    quarantine_job = append_rows(rejected_df, f"{folder}/quarantine")
    return StreamJob(
        deliveries.sparkSession,
        [*prepared_job.writers, *quarantine_job.writers],
        prepared_job.result,
    )


def county_predictions(
    deliveries: DataFrame, folder: str, classifier: Classifier
) -> StreamJob:
    """Append deliveries with no null predictors to ``folder/rows``, with their actual and predicted counties."""
    complete_df = extract_delivery_predictors(deliveries).dropna(subset=PREDICTORS)
    return append_rows(predict_counties(complete_df, classifier), folder)


def merged_tickets(
    deliveries: DataFrame, folder: str, starting_table: DataFrame
) -> StreamJob:
    """Upsert each batch into the ``MergedTickets`` in ``folder``, seeded from ``starting_table`` on the first run."""
    table = MergedTickets(deliveries.sparkSession, folder)
    table.start_from(starting_table)
    writer = for_each_batch(
        deliveries, folder, lambda batch_df, _: table.merge(batch_df)
    )
    return StreamJob(deliveries.sparkSession, [writer], table.read)
