"""Reports on tickets issued on public holidays. ``calendar`` always comes from ``curbstone.sources.calendars``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbstone.cleaning.prepare import YEARS
from curbstone.operators.counting import count_by
from curbstone.sources.calendars import calendar_days

DAYS_PER_WEEK = 7


def join_holidays(df: DataFrame, calendar: DataFrame, how: str) -> DataFrame:
    """Join a batch or streaming DataFrame to the broadcast holiday calendar on ``issue_date``."""
    return df.join(
        F.broadcast(calendar), F.col("issue_date") == F.col("public_holiday"), how
    )


def tag_holidays(prepared: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return every ticket with its issue date parts and ``public_holiday``, which is null on non-holidays."""
    day = F.dayofmonth("issue_date").alias("day")
    return join_holidays(
        prepared.select("summons_number", "issue_date", "year", "month", day),
        calendar,
        "left",
    )


def holiday_counts(prepared: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count tickets with a summons number per holiday, in date order. Holidays without tickets are omitted."""
    holiday_tickets = join_holidays(prepared, calendar, "inner")
    return count_by(
        holiday_tickets, ["year", "public_holiday"], of="summons_number"
    ).orderBy("public_holiday")


def holiday_effect(
    prepared: DataFrame,
    calendar: DataFrame,
    years: Sequence[int] = YEARS,
    window_weeks: int = 4,
) -> DataFrame:
    """Return each holiday's summons count (``n``), the baseline for its weekday (``usual``) and their ``ratio``.

    The baseline is the mean over ``ordinary_days``: the same weekday up to ``window_weeks`` weeks before
    and after, excluding holidays and dates outside ``years``.
    """
    daily_counts = count_by(prepared, ["issue_date"], of="summons_number")
    date_spine = calendar_days(prepared.sparkSession, years).toDF("issue_date")
    days = join_holidays(
        date_spine.join(daily_counts, "issue_date", "left").fillna(0, "n"),
        calendar,
        "left",
    )

    window_days = window_weeks * DAYS_PER_WEEK
    window = (
        Window.partitionBy(F.weekday("issue_date"))
        .orderBy(F.unix_date("issue_date"))
        .rangeBetween(-window_days, window_days)
    )
    non_holiday_count = F.when(F.isnull("public_holiday"), F.col("n"))
    with_baseline = days.select(
        "public_holiday",
        "n",
        F.count(non_holiday_count).over(window).cast("int").alias("ordinary_days"),
        F.avg(non_holiday_count).over(window).alias("usual"),
    )
    return with_baseline.dropna(subset="public_holiday").withColumn(
        "ratio", F.try_divide("n", "usual")
    )
