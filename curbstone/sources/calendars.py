"""Calendar lookup tables. All are broadcast, as they have at most a few rows per day regardless of ticket volume."""

from collections.abc import Iterable, Iterator, Sequence
from datetime import date
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstone.functions.dates import parse_iso_date
from curbstone.operators.stacking import create_small_table
from curbstone.schema import HOLIDAYS

# Default dates for the holiday report.
REPORTED_HOLIDAYS = (
    "2021-01-01",
    "2021-07-04",
    "2021-09-02",
    "2021-11-28",
    "2021-12-25",
    "2022-01-01",
    "2022-07-04",
    "2022-09-05",
    "2022-11-24",
    "2022-12-25",
    "2023-01-01",
    "2023-07-04",
    "2023-09-04",
    "2023-11-23",
    "2023-12-25",
)


def calendar_days(spark: SparkSession, years: Iterable[int]) -> DataFrame:
    """Return one row per ``day`` in the given years."""
    return create_small_table(spark, [(day,) for day in _days(years)], "day date")


@lru_cache(maxsize=8)
def issue_day_calendar(spark: SparkSession, years: tuple[int, ...]) -> DataFrame:
    """Map padded and unpadded date strings (``spelling``) to each ``day`` in ``years``; under 900 rows per year."""
    lookup_rows = {
        (day, f"{day.month:0{month_digits}d}/{day.day:0{day_digits}d}/{day.year:04d}")
        for day in _days(years)
        for month_digits in (1, 2)
        for day_digits in (1, 2)
    }
    return create_small_table(spark, sorted(lookup_rows), "day date, spelling string")


def holiday_calendar(holidays_df: DataFrame) -> DataFrame:
    """Parse the manually maintained ``public_holiday`` column into distinct dates, dropping invalid entries.

    Years have four digits, so the result is bounded at 3.7 million rows.
    """
    dates_df = holidays_df.select(
        parse_iso_date(F.col("public_holiday")).alias("public_holiday")
    )
    return dates_df.dropna().distinct()


def calendar_from_dates(
    spark: SparkSession, dates: Sequence[str] = REPORTED_HOLIDAYS
) -> DataFrame:
    """Build a holiday calendar from a list of yyyy-mm-dd strings."""
    return holiday_calendar(
        create_small_table(spark, [(date_str,) for date_str in dates], HOLIDAYS)
    )


def _days(years: Iterable[int]) -> Iterator[date]:
    for year in sorted(set(years)):
        ordinals = range(
            date(year, 1, 1).toordinal(), date(year, 12, 31).toordinal() + 1
        )
        yield from map(date.fromordinal, ordinals)
