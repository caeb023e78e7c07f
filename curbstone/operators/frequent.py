"""Frequent itemset mining over column values, using only grouped counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstone.operators.counting import count_by, value_counts
from curbstone.sources.scratch import materialize


def frequent_combinations(df: DataFrame, min_support: int) -> DataFrame:
    """Return the value combinations, over any subset of columns, whose row count ``n`` is at least ``min_support``.

    ``df`` should be materialized. Columns outside a combination are null, and nulls in ``df`` do not count as values.

    Columns are processed one at a time. Each count is carried forward with the column rolled up, and also with
    the column's value if that is frequent together with the values chosen so far. Counts are shuffled by all
    their columns, so a common value does not skew a single task.
    """
    columns, total = df.columns, F.sum("n").alias("n")
    is_frequent = F.col("n") >= min_support
    frequent_values = materialize(
        value_counts(df, columns).dropna(subset="value").where(is_frequent)
    )
    max_counts = dict(frequent_values.groupBy("column_name").agg(F.max("n")).collect())
    counts = materialize(count_by(_nullify_rare_values(df, frequent_values), columns))

    # Process the most varied columns first, since rolling them up merges the most counts.
    order = sorted(columns, key=lambda name: max_counts.get(name, 0))
    for depth, name in enumerate(order, 1):
        prefix = F.struct(*order[:depth])
        non_null = counts.where(F.isnotnull(name))
        frequent = (
            non_null.groupBy(*order[:depth])
            .agg(total)
            .where(is_frequent)
            .select(prefix.alias("_chosen"))
        )
        extended = non_null.join(
            F.broadcast(frequent), prefix == F.col("_chosen"), "semi"
        )
        rolled_up = counts.groupBy(*(other for other in columns if other != name)).agg(
            total
        )
        counts = materialize(extended.unionByName(rolled_up, allowMissingColumns=True))
    return counts


def _nullify_rare_values(df: DataFrame, frequent_values: DataFrame) -> DataFrame:
    """Replace infrequent values with null, since they cannot be part of any frequent combination."""
    for name in df.columns:
        lookup = frequent_values.where(F.col("column_name") == name).select(
            F.col("value").alias("_listed")
        )
        joined = df.join(
            F.broadcast(lookup), F.col(name).cast("string") == F.col("_listed"), "left"
        )
        df = joined.withColumn(name, F.when(F.isnotnull("_listed"), F.col(name))).drop(
            "_listed"
        )
    return df
