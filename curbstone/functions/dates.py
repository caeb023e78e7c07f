"""Date and time parsing for ticket fields. All results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

_MONTH_DAY_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}"
_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TWELVE_HOUR_TIME = r"^(?:0[1-9]|1[0-2])[0-5][0-9][AaPp][Mm]?\z"


def extract_date_prefix(text: Column) -> Column:
    """Extract the leading month/day/year date: ``7/4/2021 12:00 AM`` becomes ``7/4/2021``."""
    return F.substring(
        text, 1, F.length(F.substring_index(text, "/", 2)) + len("/yyyy")
    )


def parse_issue_date(text: Column) -> Column:
    """Parse the leading month/day/year date in ``text``, or return null if invalid. Month and day may be unpadded."""
    month_and_day = F.substring_index(text, "/", 2)
    year = F.substring(text, F.length(month_and_day) + 2, 4)
    month = F.substring_index(text, "/", 1)
    day = F.substring_index(month_and_day, "/", -1)
    return F.when(
        text.rlike(_MONTH_DAY_YEAR), F.concat_ws("-", year, month, day).try_cast("date")
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-mm-dd date, or return null if invalid."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_expiry_date(number: Column) -> Column:
    """Parse an eight-digit yyyymmdd number as a date, or return null if invalid.

    Sentinel values such as 88888888 are common, so dates are validated arithmetically: a date parser would
    raise and catch an exception for each of them.
    """
    year, month, day = _split_eight_digits(number)
    month_start = F.when(month.between(1, 12), F.make_date(year, month, F.lit(1)))
    return F.when(
        day.between(1, F.dayofmonth(F.last_day(month_start))),
        F.date_add(month_start, day - 1),
    )


def parse_legacy_expiry_date(number: Column) -> Column:
    """Parse an expiry date with the legacy logic, which reads the month as minutes and so always gives January."""
    year, minutes, day = _split_eight_digits(number)
    return F.when((minutes < 60) & day.between(1, 31), F.make_date(year, F.lit(1), day))


def parse_hour(text: Column) -> Column:
    """Parse the hour (0 to 23) from a 12-hour time such as ``0830P`` or ``1200am``."""
    is_pm = F.substring(text, 5, 1).isin("P", "p")
    hour = F.substring(text, 1, 2).try_cast("int") % 12 + F.when(is_pm, 12).otherwise(0)
    return F.when(text.rlike(_TWELVE_HOUR_TIME), hour)


def weekday_name(day: Column) -> Column:
    """Return ``Mon`` to ``Sun``. Equivalent to Spark's ``dayname``, but avoids building a date formatter per row."""
    return F.get(F.lit(list(WEEKDAYS)), F.weekday(day))


def weekday_index(day: Column) -> Column:
    """Return the ISO weekday number, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def fiscal_year_of(day: Column) -> Column:
    """Return a date's fiscal year, which runs from July to June and is named after the year in which it ends."""
    return F.year(F.add_months(day, 6))


def _split_eight_digits(number: Column) -> tuple[Column, Column, Column]:
    digits = F.when(number.between(10_000_000, 99_999_999), number).cast("int")
    return (digits / 10_000).cast("int"), (digits / 100).cast("int") % 100, digits % 100
