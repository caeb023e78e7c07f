"""Normalization of categorical columns with a user-defined table of replacement rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstone.operators.counting import count_by
from curbstone.operators.lookup import lookup_join, measure_size_bytes

VEHICLE_CATEGORIES = (
    "registration_state",
    "plate_type",
    "vehicle_body_type",
    "vehicle_make",
)


def get_effective_rules(rules_df: DataFrame) -> DataFrame:
    """Deduplicate rules by ``column_name`` and ``spelling``, keeping the one with the lowest ``rule_id``."""
    return rules_df.groupBy("column_name", "spelling").agg(
        F.min("rule_id").alias("rule_id"),
        F.min_by("replacement", "rule_id").alias("replacement"),
    )


def respell(
    tickets_df: DataFrame,
    rules_df: DataFrame,
    columns: Sequence[str] = VEHICLE_CATEGORIES,
) -> DataFrame:
    """Apply exact-match replacement rules to ``columns`` and add ``rewrites``, the number of matches per row.

    A null replacement sets the value to null. Each value is looked up once, so chained or cyclic rules
    stop after one step.
    """
    size_bytes = measure_size_bytes(rules_df)
    effective_rules_df = get_effective_rules(rules_df)
    result_df = tickets_df.withColumn("rewrites", F.lit(0))
    for name in columns:
        lookup_df = effective_rules_df.where(F.col("column_name") == name).select(
            F.col("spelling").alias(name), F.struct("replacement").alias("_rule")
        )
        has_match = F.col("_rule").isNotNull()
        updates = {
            name: F.when(has_match, F.col("_rule.replacement")).otherwise(F.col(name)),
            "rewrites": F.col("rewrites") + has_match.cast("int"),
        }
        joined_df = lookup_join(
            result_df,
            lookup_df,
            [name],
            usage=count_by(tickets_df, [name]),
            size=size_bytes,
        )
        result_df = joined_df.withColumns(updates).drop("_rule")
    return result_df
