"""County normalization, spelling audits and imputation of missing counties."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstone.functions.counties import clean_county, legacy_county, is_valid_county
from curbstone.operators.counting import most_frequent_value, count_by
from curbstone.operators.lookup import lookup_join, measure_size_bytes
from curbstone.sources.scratch import materialize


def with_county(
    tickets_df: DataFrame, clean_fn: Callable[[Column], Column] = clean_county
) -> DataFrame:
    """Add a normalized ``county`` column, which is null where ``violation_county`` is null or invalid."""
    return tickets_df.withColumn("county", clean_fn(F.col("violation_county")))


def summarize_county_spellings(tickets_df: DataFrame) -> DataFrame:
    """Return each ``spelling`` with its normalized ``county``, cleaning ``outcome`` and ticket count ``n``.

    An ``unchanged`` spelling that is not a county code indicates a gap in the rules.
    """
    outcome = (
        F.when(F.col("county").isNull(), "dropped")
        .when(F.col("county") == F.col("violation_county"), "unchanged")
        .otherwise("rewritten")
    )
    counts_df = with_county(count_by(tickets_df, ["violation_county"]))
    return counts_df.select(
        F.col("violation_county").alias("spelling"),
        "county",
        outcome.alias("outcome"),
        "n",
    )


def map_legacy_county_spellings(tickets_df: DataFrame) -> DataFrame:
    """Return each valid ``spelling`` with its ``county`` under the legacy rules and its ticket count ``n``."""
    spelling = F.col("violation_county")
    counts_df = count_by(tickets_df.where(is_valid_county(spelling)), [spelling])
    return counts_df.select(
        spelling.alias("spelling"), legacy_county(spelling).alias("county"), "n"
    )


def impute_missing_counties(tickets_df: DataFrame) -> DataFrame:
    """Return the tickets without a valid county, imputing the most frequent county on each ticket's street.

    The ``basis`` is the street code if it is known and has tickets with a valid county, otherwise the street name.
    ``support`` is the number of tickets on that street with the imputed county, or 0 if there is no match.
    """
    has_county = is_valid_county(F.col("violation_county"))
    street_keys = {
        "street_code": F.when(
            F.col("street_code1") > 0, F.col("street_code1").cast("string")
        ),
        "street_name": F.col("street_name"),
    }
    valid_df = with_county(tickets_df.where(has_county)).withColumns(street_keys)
    unpivoted_df = valid_df.unpivot(
        "county", list(street_keys), "basis", "street"
    ).dropna(subset="street")
    modes_df = materialize(
        count_by(unpivoted_df, ["basis", "street", "county"])
        .groupBy("basis", "street")
        .agg(most_frequent_value("county").alias("county"), F.max("n").alias("support"))
    )
    size_bytes = measure_size_bytes(modes_df)

    passthrough_cols = [
        "summons_number",
        "street_code1",
        "street_name",
        "violation_county",
    ]
    imputed_df = missing_df = tickets_df.where(~has_county).select(*passthrough_cols)
    for basis, join_key in street_keys.items():
        candidate = F.struct("county", "basis", "support").alias(f"by_{basis}")
        lookup_df = modes_df.where(F.col("basis") == basis).select("street", candidate)
        counts_df = count_by(missing_df, [join_key.alias("street")])
        imputed_df = lookup_join(
            imputed_df.withColumn("street", join_key),
            lookup_df,
            ["street"],
            counts_df,
            size_bytes,
        )
    best_match = F.coalesce(*[f"by_{basis}" for basis in street_keys])
    return (
        imputed_df.withColumn("best", best_match)
        .select(*passthrough_cols, "best.*")
        .fillna(0, "support")
    )
