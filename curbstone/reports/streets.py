"""Ticket counts by street. Street names are matched exactly, without normalization."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbstone.functions.numbers import percentage
from curbstone.operators.counting import count_by, most_frequent, top_k


def top_streets(prepared_df: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` streets by ticket count."""
    return most_frequent(prepared_df, ["street_name"], k)


def street_code_counts(prepared_df: DataFrame) -> DataFrame:
    """Count tickets for each observed pair of street and violation code."""
    return count_by(prepared_df, ["street_name", "violation_code"])


def street_top_codes(prepared_df: DataFrame, k: int = 3) -> DataFrame:
    """Return each street's top ``k`` violation codes, with their percentage of ``street_n``.

    ``street_n`` counts the street's tickets with a non-null code. The windows run over aggregated counts,
    so even the busiest street's partition has at most one row for each of the city's few violation codes.
    """
    counts_df = street_code_counts(
        prepared_df.dropna(subset=["street_name", "violation_code"])
    )
    counts_df = counts_df.withColumn(
        "street_n", F.sum("n").over(Window.partitionBy("street_name"))
    )
    pct = percentage(F.col("n"), F.col("street_n")).alias("pct")
    top_codes_df = top_k(counts_df, ["violation_code"], k, per=["street_name"])
    return top_codes_df.select(
        "street_name", "rank", "violation_code", "n", "street_n", pct
    )
