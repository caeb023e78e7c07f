"""Per-vehicle ticket history reports.

A single fleet plate can account for a large share of all tickets. To limit skew, tickets are always
pre-aggregated by vehicle and day, or by vehicle and code, before being partitioned by vehicle alone.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbstone.operators.counting import most_frequent_value, count_by
from curbstone.operators.lookup import lookup_join
from curbstone.schema import VEHICLE_KEY
from curbstone.sources.scratch import materialize


def repeat_offenders(prepared_df: DataFrame, min_summonses: int = 2) -> DataFrame:
    """Summarize vehicles with at least ``min_summonses`` distinct summonses.

    Each row has the distinct counts of ``summonses`` and ticketed ``days``, the first and last issue
    dates, and ``top_code``, the violation code with the most distinct summonses.
    """
    tickets_df = prepared_df.dropna(subset=[*VEHICLE_KEY, "summons_number"])

    # Grouping sets yield distinct summonses, distinct summonses per code and distinct days in a single scan.
    grouping_sets = [
        ["summons_number"],
        ["summons_number", "violation_code"],
        ["issue_date"],
    ]
    distinct_df = tickets_df.groupingSets(
        [[*VEHICLE_KEY, *key] for key in grouping_sets],
        *VEHICLE_KEY,
        "summons_number",
        "violation_code",
        "issue_date",
    ).agg(F.grouping("violation_code").alias("all_codes"))

    per_code_df = distinct_df.groupBy(*VEHICLE_KEY, "all_codes", "violation_code").agg(
        F.count("summons_number").alias("n"),
        F.count("issue_date").alias("days"),
        F.min("issue_date").alias("first_day"),
        F.max("issue_date").alias("last_day"),
    )
    summary_df = per_code_df.groupBy(*VEHICLE_KEY).agg(
        F.max(F.when(F.col("all_codes") == 1, F.col("n"))).alias("summonses"),
        F.max("days").cast("int").alias("days"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        most_frequent_value("violation_code").alias("top_code"),
    )
    return summary_df.where(F.col("summonses") >= min_summonses)


def prior_tickets(prepared_df: DataFrame, lookback_days: int = 365) -> DataFrame:
    """Return each ticket with its vehicle's ticket count over the lookback period, as ``prior_<lookback_days>``.

    Same-day tickets are not counted. ``days_since_last`` is the number of days since the vehicle's
    previous issue date, even if that date is outside the lookback period.
    """
    keys = [*VEHICLE_KEY, "issue_date"]
    tickets_df = prepared_df.dropna(subset=VEHICLE_KEY).select("summons_number", *keys)
    window = Window.partitionBy(*VEHICLE_KEY).orderBy(F.unix_date("issue_date"))

    def cumulative_count(days_ago: int) -> Column:
        return F.coalesce(
            F.sum("n").over(window.rangeBetween(Window.unboundedPreceding, -days_ago)),
            F.lit(0),
        )

    # Subtracting two running totals takes one pass; a sliding window would re-sum its whole frame for each row.
    history_df = materialize(
        count_by(tickets_df, keys).withColumns(
            {
                f"prior_{lookback_days}": cumulative_count(1)
                - cumulative_count(lookback_days + 1),
                "days_since_last": F.datediff(
                    "issue_date", F.lag("issue_date").over(window)
                ),
            }
        )
    )
    return lookup_join(tickets_df, history_df.drop("n"), keys, usage=history_df)
