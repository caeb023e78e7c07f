"""Profile the raw tickets in each extract and measure the impact of cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstone.cleaning.prepare import YEARS, parse_tickets
from curbstone.functions.counties import is_valid_county
from curbstone.functions.dates import (
    fiscal_year_of,
    parse_expiry_date,
    parse_hour,
    parse_issue_date,
)
from curbstone.models.features import has_all_predictors
from curbstone.operators.counting import (
    most_frequent_value,
    count_by,
    value_counts,
    with_group_percentage,
)
from curbstone.schema import INTEGER_TYPES, SOURCE_COLUMNS
from curbstone.session import default_settings
from curbstone.sources.scratch import materialize

TICKETS_PER_PARTITION = 250_000

# Keep partitions small: an in-memory count entry is about 20 times the size of its value in a file or shuffle.
_SMALL_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}

_PARSERS = {
    "issue_date": parse_issue_date,
    "violation_time": parse_hour,
    "vehicle_expiration_date": parse_expiry_date,
}


def profile_columns(tickets: DataFrame) -> DataFrame:
    """Return row, null and distinct counts and the most frequent value (as a string) per extract and column.

    Some columns are nearly unique per ticket, so the profile is materialized eagerly with a partition count
    that scales with the input, keeping task size bounded.
    """
    spark = tickets.sparkSession
    num_partitions = max(
        tickets.count() // TICKETS_PER_PARTITION,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    partition_settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(num_partitions)
    }
    with default_settings(spark, _SMALL_TASK_SETTINGS | partition_settings):
        return materialize(_compute_profiles(tickets))


def compute_cleaning_funnel(
    tickets: DataFrame, years: Sequence[int] = YEARS
) -> DataFrame:
    """Count, per extract, the tickets dropped by each cleaning rule and those retained for the models.

    A ticket is attributed to the first rule it fails, so the outcome columns sum to the total ``n``.
    """
    rules = {
        "no_date": F.isnull("issue_date"),
        "other_year": ~F.col("year").isin(list(years)),
        "bad_county": ~is_valid_county(F.col("violation_county")),
        "no_hour": F.isnull("violation_hour"),
        "incomplete": ~has_all_predictors(),
        "kept": F.lit(True),
    }
    outcome = F.coalesce(
        *[F.when(condition, name) for name, condition in rules.items()]
    )
    return (
        parse_tickets(tickets)
        .withColumn("fate", outcome)
        .groupBy("fiscal_year")
        .agg(
            F.count("*").alias("n"),
            *[F.count_if(F.col("fate") == name).alias(name) for name in rules],
        )
    )


def issue_years_by_extract(tickets: DataFrame) -> DataFrame:
    """Return each extract's row counts and percentages by the fiscal year of the issue date."""
    issue_fiscal_year = fiscal_year_of(parse_issue_date(F.col("issue_date"))).alias(
        "issue_fiscal_year"
    )
    return with_group_percentage(
        count_by(tickets, ["fiscal_year", issue_fiscal_year]), per=["fiscal_year"]
    )


def count_unparsed_shapes(tickets: DataFrame) -> DataFrame:
    """Count non-null dates and times that fail to parse, grouped by format pattern (``shape``).

    The pattern replaces each digit with 9 and each letter with ``a``, so ``2021-07-04`` becomes ``9999-99-99``.
    ``n`` is the ticket count and ``example`` is the most frequent value. Together they show which additional
    parsing rule would recover the most tickets.
    """
    parse_failures = tickets.withColumns(
        {
            name: F.when(parse(F.col(name)).isNull(), F.col(name))
            for name, parse in _PARSERS.items()
        }
    )
    pattern = F.regexp_replace(F.regexp_replace("value", "[A-Za-z]", "a"), "[0-9]", "9")
    return (
        value_counts(parse_failures, list(_PARSERS))
        .dropna(subset="value")
        .groupBy("column_name", pattern.alias("shape"))
        .agg(
            F.sum("n").alias("n"),
            F.count("*").alias("distinct_n"),
            most_frequent_value("value").alias("example"),
        )
    )


def _compute_profiles(tickets: DataFrame) -> DataFrame:
    string_columns = [name for name in SOURCE_COLUMNS if name not in INTEGER_TYPES]
    string_counts = value_counts(tickets, string_columns, per=["fiscal_year"])
    integer_counts = value_counts(
        tickets, list(INTEGER_TYPES), per=["fiscal_year"], value_type="bigint"
    )
    is_not_null = F.col("value").isNotNull()
    # Each group has at most one null count. collect_list makes Spark hash the groups instead of sorting all values.
    null_counts = F.collect_list(F.when(~is_not_null, F.col("n")))
    return (
        string_counts.union(
            integer_counts.withColumn("value", F.col("value").cast("string"))
        )
        .groupBy("fiscal_year", "column_name")
        .agg(
            F.sum("n").alias("n"),
            F.coalesce(F.get(null_counts, 0), F.lit(0)).alias("null_n"),
            F.count("value").alias("distinct_n"),
            most_frequent_value("value").alias("top_value"),
            F.max(F.when(is_not_null, F.col("n")).otherwise(0)).alias("top_n"),
        )
    )
