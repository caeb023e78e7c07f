"""Rankings by ticket count. Null counts as a value, and ties are broken by value, ascending with nulls last."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbstone.cleaning.prepare import YEARS
from curbstone.functions.numbers import percentage
from curbstone.functions.vehicles import vehicle_age
from curbstone.operators.counting import (
    frequency_order,
    count_by,
    most_frequent,
    with_group_percentage,
)
from curbstone.operators.lookup import lookup_join
from curbstone.sources.scratch import materialize

# Fiscal year of the latest extract.
LATEST_EXTRACT = 2023


def top_plate_types(prepared_df: DataFrame, k: int = 7) -> DataFrame:
    """Return the top ``k`` plate types by ticket count for each year."""
    return most_frequent(prepared_df, ["plate_type"], k, per=["year"])


def top_vehicle_makes(prepared_df: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` vehicle makes by ticket count for each year."""
    return most_frequent(prepared_df, ["vehicle_make"], k, per=["year"])


def top_violation_codes(prepared_df: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` violation codes by ticket count for each year."""
    return most_frequent(prepared_df, ["violation_code"], k, per=["year"])


def top_body_types(prepared_df: DataFrame, k: int = 30) -> DataFrame:
    """Return the top ``k`` body types by ticket count for each year."""
    return most_frequent(prepared_df, ["vehicle_body_type"], k, per=["year"])


def state_shares(prepared_df: DataFrame, k: int = 10) -> DataFrame:
    """Return each year's top ``k`` states by ticket count. ``pct`` is relative to those ``k`` states only."""
    return with_group_percentage(
        most_frequent(prepared_df, ["registration_state"], k, per=["year"]),
        per=["year"],
    )


def code_body_state_counts(prepared_df: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` most frequent combinations of violation code, body type and registration state."""
    return most_frequent(
        prepared_df, ["violation_code", "vehicle_body_type", "registration_state"], k
    )


def make_code_counts(prepared_df: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` most frequent pairs of vehicle make and violation code."""
    return most_frequent(prepared_df, ["vehicle_make", "violation_code"], k)


def agency_counts(prepared_df: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` issuing agencies by ticket count."""
    return most_frequent(prepared_df, ["issuing_agency"], k)


def vehicle_age_counts(
    prepared_df: DataFrame, k: int = 20, as_of_year: int = LATEST_EXTRACT
) -> DataFrame:
    """Return the top ``k`` vehicle ages by ticket count. Age is as of ``as_of_year``, not the issue date."""
    with_age_df = prepared_df.withColumn(
        "vehicle_age", vehicle_age(F.col("vehicle_year"), as_of_year)
    )
    return most_frequent(with_age_df, ["vehicle_age"], k)


def top_descriptions(
    raw_df: DataFrame, k: int = 10, fiscal_year: int = LATEST_EXTRACT
) -> DataFrame:
    """Return the top ``k`` violation descriptions by summons count in one fiscal year's full raw extract."""
    filtered_df = raw_df.where(F.col("fiscal_year") == fiscal_year).where(
        F.isnotnull("violation_description")
    )
    return most_frequent(filtered_df, ["violation_description"], k, of="summons_number")


def make_code_lift(prepared_df: DataFrame) -> DataFrame:
    """Compare each (make, code) pair's ticket count ``n`` with the count ``expected`` under independence.

    A ``lift`` above 1 means that the make is overrepresented among tickets for that violation.
    """
    keys = ["vehicle_make", "violation_code"]
    pair_counts_df = materialize(count_by(prepared_df.dropna(subset=keys), keys))
    code_counts_df = pair_counts_df.groupBy("violation_code").agg(
        F.sum("n").alias("code_n")
    )
    make_total = F.sum("n").over(Window.partitionBy("vehicle_make"))
    expected = make_total / pair_counts_df.agg(F.sum("n")).scalar() * F.col("code_n")
    return (
        lookup_join(pair_counts_df, code_counts_df, ["violation_code"])
        .select(*keys, "n", expected.alias("expected"))
        .withColumn("lift", F.col("n") / F.col("expected"))
    )


def code_year_over_year(
    prepared_df: DataFrame, years: Sequence[int] = YEARS
) -> DataFrame:
    """Compare each violation code's count and rank with the previous year's, where both years are in ``years``.

    A code with no tickets in a year has a count of 0 and a null rank for that year.
    """
    tickets_df = prepared_df.dropna(subset="violation_code").withColumnRenamed(
        "year", "counted_in"
    )
    counts_df = count_by(tickets_df, ["counted_in", "violation_code"])
    rank_window = Window.partitionBy("counted_in").orderBy(
        *frequency_order(["violation_code"])
    )
    is_current_year = F.col("year") == F.col("counted_in")
    return (
        counts_df.withColumn("place", F.row_number().over(rank_window))
        .withColumn("year", F.explode(F.array("counted_in", F.col("counted_in") + 1)))
        .where(F.col("year").isin([year for year in years if year - 1 in years]))
        .groupBy("year", "violation_code")
        .agg(
            F.sum(F.when(is_current_year, F.col("n")).otherwise(0)).alias("n"),
            F.sum(F.when(~is_current_year, F.col("n")).otherwise(0)).alias(
                "previous_n"
            ),
            F.max(F.when(is_current_year, F.col("place"))).alias("rank"),
            F.max(F.when(~is_current_year, F.col("place"))).alias("previous_rank"),
        )
        .withColumn(
            "pct_change",
            percentage(F.col("n") - F.col("previous_n"), F.col("previous_n")),
        )
        .select(
            "year",
            "violation_code",
            "n",
            "previous_n",
            "pct_change",
            "rank",
            "previous_rank",
        )
    )
