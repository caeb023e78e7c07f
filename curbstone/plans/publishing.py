"""Build and publish the 17 standard reports in a single run."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstone.cleaning.prepare import CORRECTED, YEARS, CleaningStrategy, prepare
from curbstone.operators.counting import count_by_grouping_sets
from curbstone.operators.stacking import union_with_label
from curbstone.reports import expiry, holidays, rankings, series, streets
from curbstone.session import run_concurrently
from curbstone.sources.calendars import calendar_from_dates
from curbstone.sources.store import StoredTable

# One grouping set per family of related reports. Each has low cardinality relative to the ticket count.
REPORT_GROUPING_SETS = (
    ("street_name", "violation_code"),
    ("year", "month", "day_of_week", "issue_date", "violation_hour"),
    ("year", "violation_code", "vehicle_body_type", "registration_state"),
    ("year", "violation_code", "vehicle_make"),
    ("year", "plate_type", "issuing_agency", "vehicle_year"),
)


def standard_reports(
    raw: DataFrame, prepared: DataFrame, shared: bool = False
) -> dict[str, DataFrame]:
    """Return the standard reports by name: ``ticket_reports`` plus the latest extract's top descriptions."""
    return {
        **ticket_reports(prepared, shared),
        "top_descriptions": rankings.top_descriptions(raw),
    }


def ticket_reports(prepared: DataFrame, shared: bool = False) -> dict[str, DataFrame]:
    """Return the standard reports based on issue year. By default, each scans the tickets when evaluated.

    With ``shared``, the tickets are eagerly pre-aggregated in a single pass and the reports read only those counts.
    """
    marked = expiry.mark_expired(prepared)
    inputs = (
        count_by_grouping_sets(
            marked, REPORT_GROUPING_SETS, of=["summons_number", "expired"]
        )
        if shared
        else [marked] * len(REPORT_GROUPING_SETS)
    )
    street_input, time_input, body_type_input, make_input, category_input = inputs
    return {
        "expired_percent": expiry.expired_percent_from_marked(time_input),
        "top_plate_types": rankings.top_plate_types(category_input),
        "top_vehicle_makes": rankings.top_vehicle_makes(make_input),
        "top_violation_codes": rankings.top_violation_codes(make_input),
        "code_body_state_counts": rankings.code_body_state_counts(body_type_input),
        "make_code_counts": rankings.make_code_counts(make_input),
        "agency_counts": rankings.agency_counts(category_input),
        "street_code_counts": streets.street_code_counts(street_input),
        "top_streets": streets.top_streets(street_input),
        "vehicle_age_counts": rankings.vehicle_age_counts(category_input),
        "top_body_types": rankings.top_body_types(body_type_input),
        "state_shares": rankings.state_shares(body_type_input),
        "weekday_series": series.weekday_series(time_input),
        "monthly_series": series.monthly_series(time_input),
        "hourly_series": series.hourly_series(time_input),
        "holiday_counts": holidays.holiday_counts(
            time_input, calendar_from_dates(prepared.sparkSession)
        ),
    }


def publish(
    raw: DataFrame,
    folder: str,
    years: Sequence[int] = YEARS,
    strategy: CleaningStrategy = CORRECTED,
) -> dict[str, DataFrame]:
    """Prepare and aggregate the tickets for ``years`` once, then write the standard reports and read them back."""
    return write_reports(
        standard_reports(raw, prepare(raw, years, strategy), shared=True), folder
    )


def write_reports(
    reports: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Atomically overwrite ``folder/<name>`` with each report and return the stored reports."""
    spark = next(iter(reports.values())).sparkSession

    def write_report(name: str) -> DataFrame:
        table = StoredTable(spark, f"{folder}/{name}")
        table.write(reports[name])
        return table.read()

    return run_concurrently(spark, write_report, reports)


def ticket_count_column(output: DataFrame) -> Column:
    """Return the ticket count for each output row: ``n`` or ``total`` if the column exists, otherwise 1."""
    return next(
        (F.col(name) for name in ("n", "total") if name in output.columns), F.lit(1)
    )


def summarise(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` and ``total`` ticket count of each ``report``."""

    def compute_totals(report: DataFrame) -> DataFrame:
        ticket_count = F.sum(ticket_count_column(report))
        return report.agg(
            F.count("*").alias("row_count"),
            F.coalesce(ticket_count, F.lit(0)).alias("total"),
        )

    return union_with_label(
        {name: compute_totals(report) for name, report in reports.items()}, "report"
    )
