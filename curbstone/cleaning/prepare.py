"""Ticket preparation, the first step for all reports and models.

Preparation converts ``issue_date`` and ``vehicle_expiration_date`` to dates and adds ``year``, ``month``,
``day_of_week`` and ``violation_hour``. All other columns, including the county, are unchanged.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbstone.functions.counties import clean_county, legacy_county
from curbstone.functions.dates import (
    extract_date_prefix,
    parse_expiry_date,
    parse_hour,
    parse_issue_date,
    parse_legacy_expiry_date,
    weekday_name,
)
from curbstone.sources.calendars import issue_day_calendar
from curbstone.sources.tables import read_tickets

# Default calendar years to analyse.
YEARS = (2020, 2021, 2022)

_PREVIEW_ORDER = (
    "issue_date",
    "summons_number",
    "plate_id",
    "violation_code",
    "violation_time",
)


@dataclass(frozen=True)
class CleaningStrategy:
    """The functions an analysis uses to parse the expiry date and normalize the county."""

    name: str
    expiry: Callable[[Column], Column]
    county: Callable[[Column], Column]


CORRECTED = CleaningStrategy("corrected", parse_expiry_date, clean_county)
LEGACY = CleaningStrategy("legacy", parse_legacy_expiry_date, legacy_county)


def parse_tickets(raw_df: DataFrame) -> DataFrame:
    """Prepare every row of a batch or streaming DataFrame. Unparseable values become null."""
    parsed_df = raw_df.withColumn("issue_date", _with_pushdown_barrier("issue_date"))
    return parsed_df.withColumns(_derived_columns(raw_df.sparkSession, CORRECTED))


def prepare(
    raw_df: DataFrame,
    years: Sequence[int] = YEARS,
    reading: CleaningStrategy = CORRECTED,
) -> DataFrame:
    """Prepare the tickets issued in ``years``, keeping duplicates.

    Issue dates are resolved by a broadcast join to a calendar table. This filters and converts in one step
    at a third of the cost of parsing, which matters because date conversion dominates a report's runtime.
    """
    calendar_df = issue_day_calendar(raw_df.sparkSession, tuple(years)).toDF(
        "_day", "_spelling"
    )
    joined_df = raw_df.join(
        F.broadcast(calendar_df),
        extract_date_prefix(F.col("issue_date")) == F.col("_spelling"),
    )
    dated_df = joined_df.withColumn("issue_date", F.col("_day")).drop(
        "_day", "_spelling"
    )
    return dated_df.withColumns(_derived_columns(raw_df.sparkSession, reading))


def read_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tickets in ``data_dir`` and prepare those issued in the default years."""
    return prepare(read_tickets(spark, data_dir))


def with_issue_month(raw_df: DataFrame) -> DataFrame:
    """Add the issue date's ``month`` and ``year`` to raw tickets, leaving other columns unchanged."""
    parsed_df = raw_df.withColumn("_day", _with_pushdown_barrier("issue_date"))
    return parsed_df.withColumns(
        {"month": F.month("_day"), "year": F.year("_day")}
    ).drop("_day")


def with_row_ids(df: DataFrame) -> DataFrame:
    """Prepend a ``row_id`` column that is unique even across duplicate rows, without a shuffle.

    IDs depend on the row's position in the scan. They are stable across task retries, but a later run may
    partition the files differently, so write the result to storage before using them as a join key.
    """
    return df.select(F.monotonically_increasing_id().alias("row_id"), "*")


def preview(prepared_df: DataFrame, num_rows: int = 20) -> DataFrame:
    """Return the earliest prepared tickets, numbered from 1, with both the raw time and the parsed hour."""
    sort_cols = [F.asc_nulls_last(name) for name in _PREVIEW_ORDER]
    earliest_df = (
        prepared_df.select(*_PREVIEW_ORDER, "violation_hour")
        .orderBy(*sort_cols)
        .limit(num_rows)
    )
    return earliest_df.select(
        F.row_number().over(Window.orderBy(*sort_cols)).alias("row_no"), "*"
    )


def raw_preview(raw_df: DataFrame, num_rows: int = 20) -> DataFrame:
    """Return all columns of the raw tickets with the lowest summons numbers, for inspecting the extracts.

    A scan of the first column finds an upper bound to filter on, which avoids reading and sorting the other rows.
    """
    key_col = F.col(raw_df.columns[0])
    lowest_keys = (
        raw_df.select(key_col)
        .where(key_col.isNotNull())
        .orderBy(key_col)
        .take(num_rows)
    )
    if lowest_keys and len(lowest_keys) == num_rows:
        raw_df = raw_df.where(key_col <= lowest_keys[-1][0])
    return raw_df.orderBy(*map(F.asc_nulls_last, raw_df.columns)).limit(num_rows)


def _with_pushdown_barrier(col_name: str) -> Column:
    """Parse the date inside a generator to block predicate pushdown, so that filters do not parse it again."""
    return F.explode(F.array(parse_issue_date(F.col(col_name))))


@lru_cache(maxsize=4)
def _derived_columns(
    _session: SparkSession, reading: CleaningStrategy
) -> dict[str, Column]:
    """Build the derived columns. Cached per session, as every job needs them and they cost hundreds of JVM calls."""
    return {
        "vehicle_expiration_date": reading.expiry(F.col("vehicle_expiration_date")),
        "year": F.year("issue_date"),
        "month": F.month("issue_date"),
        "day_of_week": weekday_name(F.col("issue_date")),
        "violation_hour": parse_hour(F.col("violation_time")),
    }
