"""Report entry points that read the tables in a data directory and cover tickets issued in 2020-2022."""

from pyspark.sql import DataFrame, SparkSession

from curbstone.cleaning.prepare import read_prepared
from curbstone.reports import (
    estimates,
    expiry,
    holidays,
    rankings,
    series,
    streets,
    vehicles,
)
from curbstone.sources.calendars import calendar_from_dates, holiday_calendar
from curbstone.sources.scratch import scratch_folder
from curbstone.sources.store import StoredTable
from curbstone.sources.tables import read_holidays, read_tickets


def expired_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of tickets issued to vehicles with an expired registration, per year."""
    return expiry.expired_percent(read_prepared(spark, data_dir))


def expired_percent_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy expired percentage (every expiry month read as January) and the corrected count."""
    return expiry.legacy_expired_percent(read_tickets(spark, data_dir))


def expired_vehicle_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of distinct vehicles ticketed with an expired registration, per year."""
    return expiry.expired_vehicle_percent(read_prepared(spark, data_dir))


def expired_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets issued to vehicles with an expired registration, with the time since expiry."""
    return expiry.expired_tickets(read_prepared(spark, data_dir))


def ticket_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets, summonses and expired registrations by year, county and agency, with all subtotals."""
    return expiry.ticket_rollup(read_prepared(spark, data_dir))


def top_plate_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 7 plate types by ticket count for each year."""
    return rankings.top_plate_types(read_prepared(spark, data_dir))


def top_vehicle_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 vehicle makes by ticket count for each year."""
    return rankings.top_vehicle_makes(read_prepared(spark, data_dir))


def top_violation_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 violation codes by ticket count for each year."""
    return rankings.top_violation_codes(read_prepared(spark, data_dir))


def top_body_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 body types by ticket count for each year."""
    return rankings.top_body_types(read_prepared(spark, data_dir))


def state_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top 10 registration states by ticket count, with their shares of the top-10 total."""
    return rankings.state_shares(read_prepared(spark, data_dir))


def code_body_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent combinations of violation code, body type and registration state."""
    return rankings.code_body_state_counts(read_prepared(spark, data_dir))


def make_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent pairs of vehicle make and violation code."""
    return rankings.make_code_counts(read_prepared(spark, data_dir))


def agency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 issuing agencies by ticket count."""
    return rankings.agency_counts(read_prepared(spark, data_dir))


def vehicle_age_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 vehicle ages by ticket count."""
    return rankings.vehicle_age_counts(read_prepared(spark, data_dir))


def top_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent violation descriptions in the full 2023 extract."""
    return rankings.top_descriptions(read_tickets(spark, data_dir))


def make_code_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift (observed / expected tickets) for each pair of vehicle make and violation code."""
    return rankings.make_code_lift(read_prepared(spark, data_dir))


def code_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each violation code's ticket count and rank year over year."""
    return rankings.code_year_over_year(read_prepared(spark, data_dir))


def top_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 streets by ticket count."""
    return streets.top_streets(read_prepared(spark, data_dir))


def street_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets by street and violation code."""
    return streets.street_code_counts(read_prepared(spark, data_dir))


def street_top_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 violation codes for each street, with their shares of the street's tickets."""
    return streets.street_top_codes(read_prepared(spark, data_dir))


def weekday_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets by year and weekday, starting with Monday."""
    return series.weekday_series(read_prepared(spark, data_dir))


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count summonses by year and month."""
    return series.monthly_series(read_prepared(spark, data_dir))


def hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count summonses by year and hour of day."""
    return series.hourly_series(read_prepared(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's ticket distribution by weekday and hour."""
    return series.weekday_hour_profile(read_prepared(spark, data_dir))


def daily_county_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily counts per county, with a 7-day moving average and a year-to-date total."""
    return series.daily_county_series(read_prepared(spark, data_dir))


def holiday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count summonses on each holiday in the default list."""
    return holidays.holiday_counts(
        read_prepared(spark, data_dir), calendar_from_dates(spark)
    )


def tag_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all prepared tickets, flagging those issued on a date in the user's holiday calendar."""
    calendar_df = holiday_calendar(read_holidays(spark, data_dir))
    return holidays.tag_holidays(read_prepared(spark, data_dir), calendar_df)


def holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each holiday's summons count with a baseline of nearby non-holidays on the same weekday."""
    calendar_df = holiday_calendar(read_holidays(spark, data_dir))
    return holidays.holiday_effect(read_prepared(spark, data_dir), calendar_df)


def repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each vehicle with more than one summons."""
    return vehicles.repeat_offenders(read_prepared(spark, data_dir))


def prior_ticket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket with its vehicle's ticket count in the prior 365 days and days since its last ticket."""
    return vehicles.prior_tickets(read_prepared(spark, data_dir))


def approx_distinct_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch of each month's plates and estimate distinct plates per month, per year and overall."""
    sketch_table = StoredTable(spark, scratch_folder(spark, "plate-sketches"))
    sketch_table.write(estimates.monthly_plate_sketches(read_prepared(spark, data_dir)))
    return estimates.distinct_plates(sketch_table.read())


def approx_frequent_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each year's most ticketed plates (heavy hitters) without maintaining a count for every plate."""
    return estimates.frequent_plates(read_prepared(spark, data_dir))


def approx_overdue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the time since registration expiry, per year and plate type."""
    return estimates.overdue_quantiles(read_prepared(spark, data_dir))
