"""Time series reports of ticket counts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbstone.cleaning.counties import with_county
from curbstone.cleaning.prepare import YEARS
from curbstone.functions.dates import weekday_index
from curbstone.operators.counting import count_by, with_group_percentage
from curbstone.operators.series import fill_missing_days

FIRST_DAY = date(min(YEARS), 1, 1)
LAST_DAY = date(max(YEARS), 12, 31)


def weekday_series(prepared_df: DataFrame) -> DataFrame:
    """Count tickets by year and weekday, sorted by year and then Monday to Sunday."""
    day_index = weekday_index(F.col("issue_date")).alias("day_index")
    return count_by(prepared_df, ["year", "day_of_week", day_index]).orderBy(
        "year", "day_index"
    )


def monthly_series(prepared_df: DataFrame) -> DataFrame:
    """Count tickets with a non-null summons number, grouped and sorted by year and month."""
    return count_by(prepared_df, ["year", "month"], of="summons_number").orderBy(
        "year", "month"
    )


def hourly_series(prepared_df: DataFrame) -> DataFrame:
    """Count tickets with a non-null summons number and hour, grouped and sorted by year and hour."""
    counts_df = count_by(prepared_df, ["year", "violation_hour"], of="summons_number")
    return counts_df.dropna(subset="violation_hour").orderBy("year", "violation_hour")


def weekday_hour_profile(prepared_df: DataFrame) -> DataFrame:
    """Count tickets by county, weekday and hour, with percentages of the county's tickets that have an hour."""
    valid_df = with_county(prepared_df).dropna(subset=["county", "violation_hour"])
    day_index = weekday_index(F.col("issue_date")).alias("day_index")
    return with_group_percentage(
        count_by(valid_df, ["county", day_index, "violation_hour"]), per=["county"]
    )


def daily_county_series(
    prepared_df: DataFrame, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Count each county's tickets for every day in a range, with a trailing 7-day average and year-to-date total."""
    in_range_df = (
        with_county(prepared_df)
        .dropna(subset="county")
        .where(F.col("issue_date").between(start, end))
    )
    daily_df = fill_missing_days(
        count_by(in_range_df, ["county", "issue_date"]),
        ["county"],
        "issue_date",
        start,
        end,
    )
    week_window = (
        Window.partitionBy("county")
        .orderBy("issue_date")
        .rowsBetween(-6, Window.currentRow)
    )
    ytd_window = Window.partitionBy("county", F.year("issue_date")).orderBy(
        "issue_date"
    )
    return daily_df.withColumns(
        {
            "avg_7d": F.avg("n").over(week_window),
            "year_to_date": F.sum("n").over(ytd_window),
        }
    )
