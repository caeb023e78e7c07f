"""Audit the cleaning rules against the ticket data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstone.cleaning.counties import with_county
from curbstone.cleaning.spelling import VEHICLE_CATEGORIES, get_effective_rules
from curbstone.operators.counting import most_frequent_value, count_by, value_counts
from curbstone.operators.lookup import broadcast_if_small, lookup_join
from curbstone.sources.scratch import materialize


def audit_spelling_rules(
    tickets: DataFrame, rules: DataFrame, columns: Sequence[str] = VEHICLE_CATEGORIES
) -> DataFrame:
    """Return each rule with the number of tickets it rewrites (``n``) and its first matching ``status``.

    - ``ignored``: the rule has no spelling or does not target one of ``columns``.
    - ``repeated``: an earlier rule has the same spelling and replacement.
    - ``overruled``: an earlier rule has the same spelling but a different replacement.
    - ``unused``: no ticket has the spelling.
    - ``chained``: another rule rewrites its replacement, so cleaning is not idempotent.
    - ``applied``: none of the above.
    """
    join_keys = ["column_name", "spelling"]
    effective_rules = get_effective_rules(rules)
    first_rules = effective_rules.toDF(*join_keys, "first_id", "first_replacement")
    chained_rules = effective_rules.toDF(
        "column_name", "replacement", "onward_id", "onward_replacement"
    )
    usage = (
        value_counts(tickets, columns)
        .toDF(*join_keys, "n")
        .join(broadcast_if_small(rules), join_keys, "left_semi")
    )

    is_effective = F.col("rule_id") == F.col("first_id")
    replacement = F.col("replacement")
    status = (
        F.when(
            F.isnull("first_id") | ~F.col("column_name").isin(list(columns)), "ignored"
        )
        .when(
            ~is_effective & replacement.eqNullSafe(F.col("first_replacement")),
            "repeated",
        )
        .when(~is_effective, "overruled")
        .when(F.isnull("n"), "unused")
        .when(
            F.isnotnull("onward_id")
            & ~replacement.eqNullSafe(F.col("onward_replacement")),
            "chained",
        )
        .otherwise("applied")
    )
    return (
        rules.join(first_rules, join_keys, "left")
        .join(chained_rules, ["column_name", "replacement"], "left")
        .join(usage, join_keys, "left")
        .select(
            *rules.columns,
            status.alias("status"),
            F.when(is_effective, F.col("n")).alias("n")
        )
        .fillna(0, "n")
    )


def audit_county_rules(tickets: DataFrame) -> DataFrame:
    """Return each county ``spelling`` with its cleaned ``county`` and the ``likely_county`` inferred from precincts.

    Each precinct belongs to one county, taken to be the most frequent on its tickets. ``n`` counts a spelling's
    tickets in these precincts, ``likely_county`` is their most frequent inferred county and ``support`` is its
    ticket count. A mismatch between the two counties indicates an incorrect or missing cleaning rule.
    """
    tickets_with_precinct = tickets.where(F.col("violation_precinct") > 0)
    counts = materialize(
        with_county(
            count_by(tickets_with_precinct, ["violation_precinct", "violation_county"])
        )
    )
    precinct_counties = (
        counts.dropna(subset="county")
        .groupBy("violation_precinct", "county")
        .agg(F.sum("n").alias("n"))
        .groupBy("violation_precinct")
        .agg(most_frequent_value("county").alias("likely_county"))
    )
    return (
        lookup_join(counts, precinct_counties, ["violation_precinct"])
        .dropna(subset="likely_county")
        .groupBy(F.col("violation_county").alias("spelling"), "county", "likely_county")
        .agg(F.sum("n").alias("n"))
        .groupBy("spelling", "county")
        .agg(
            most_frequent_value("likely_county").alias("likely_county"),
            F.sum("n").alias("n"),
            F.max("n").alias("support"),
        )
    )
