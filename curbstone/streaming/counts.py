"""Running counts of deliveries, including every version of a summons and tickets from any year.

The grouping keys are days, hours and codes, so the aggregates stay small as the feed grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstone.cleaning.prepare import parse_tickets
from curbstone.operators.counting import count_by, top_k
from curbstone.reports.holidays import join_holidays
from curbstone.sources.feed import deduplicate_deliveries
from curbstone.streaming.jobs import StreamJob, publish_totals

LATE_AFTER_DAYS = 7


def hourly_counts(deliveries: DataFrame, folder: str) -> StreamJob:
    """Count deliveries with a summons number by issue date and hour, where both are non-null."""
    keys = ["issue_date", "violation_hour"]
    deduped_df = deduplicate_deliveries(
        parse_tickets(deliveries).dropna(subset=keys), *keys, "summons_number"
    )
    return publish_totals(count_by(deduped_df, keys, of="summons_number"), folder)


def top_codes(deliveries: DataFrame, folder: str, k: int = 20) -> StreamJob:
    """Publish the top ``k`` violation codes per issue year. All codes are counted, since any may reach the top."""
    keys = ["year", "violation_code"]
    deduped_df = deduplicate_deliveries(
        parse_tickets(deliveries).dropna(subset="year"), *keys
    )
    return publish_totals(
        count_by(deduped_df, keys),
        folder,
        lambda counts_df: top_k(counts_df, ["violation_code"], k, per=["year"]),
    )


def holiday_counts(
    deliveries: DataFrame, folder: str, calendar: DataFrame
) -> StreamJob:
    """Count deliveries with a summons number per holiday in ``calendar``. No state is stored for other dates."""
    keys = ["year", "public_holiday"]
    holiday_tickets_df = join_holidays(parse_tickets(deliveries), calendar, "inner")
    deduped_df = deduplicate_deliveries(holiday_tickets_df, *keys, "summons_number")
    return publish_totals(count_by(deduped_df, keys, of="summons_number"), folder)


def arrival_lag(
    deliveries: DataFrame, folder: str, late_after_days: int = LATE_AFTER_DAYS
) -> StreamJob:
    """Count total, ``undated``, ``same_day`` and ``late`` deliveries and track the maximum lag per receipt date."""
    received_on = F.col("received_at").cast("date")
    lags_df = parse_tickets(deliveries).withColumns(
        {"received_on": received_on, "lag": F.datediff(received_on, "issue_date")}
    )
    totals_df = (
        deduplicate_deliveries(lags_df, "received_on", "lag")
        .groupBy("received_on")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if(F.isnull("lag")).alias("undated"),
            F.count_if(F.col("lag") == 0).alias("same_day"),
            F.count_if(F.col("lag") > late_after_days).alias("late"),
            F.max("lag").alias("max_lag_days"),
        )
    )
    return publish_totals(totals_df, folder)
