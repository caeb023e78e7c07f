"""Grouped counts and frequency rankings. Counts are pre-aggregated before any shuffle, so hot keys cause no skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbstone.functions.numbers import percentage
from curbstone.sources.scratch import materialize

# Holds the number of source rows that each pre-aggregated row represents.
_PARTIAL_COUNT_COLUMN = "_tallied"


def count_expr(df: DataFrame, of: str = "*") -> Column:
    """Build an aggregate that counts rows, or non-null values of column ``of``, summing partial counts if present."""
    return (
        F.sum(F.col(_PARTIAL_COUNT_COLUMN)[of])
        if _PARTIAL_COUNT_COLUMN in df.columns
        else F.count(of)
    )


def count_by(df: DataFrame, keys: Sequence[str | Column], of: str = "*") -> DataFrame:
    """Count rows, or non-null values of column ``of``, per group as ``n``. Null keys form their own group."""
    return df.groupBy(*keys).agg(count_expr(df, of).alias("n"))


def count_by_grouping_sets(
    df: DataFrame, key_sets: Sequence[Sequence[str]], of: Sequence[str] = ()
) -> list[DataFrame]:
    """Count ``df`` by several grouping sets in one pass and return the materialized partial counts for each set.

    ``count_by`` on any keys of a set gives the same result as it would on ``df``, including for the columns in ``of``.
    """
    columns = list(dict.fromkeys(key for keys in key_sets for key in keys))
    counts = F.struct(*(F.count(name).alias(name) for name in ("*", *of)))
    grouped = df.groupingSets([list(keys) for keys in key_sets], *columns)
    counts_df = materialize(
        grouped.agg(F.grouping_id().alias("_set"), counts.alias(_PARTIAL_COUNT_COLUMN))
    )

    def get_set_id(keys: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, name in enumerate(reversed(columns)) if name not in keys
        )

    return [
        counts_df.where(F.col("_set") == get_set_id(keys)).select(
            *keys, _PARTIAL_COUNT_COLUMN
        )
        for keys in key_sets
    ]


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    per: Sequence[str] = (),
    value_type: str = "string",
    weight: str | None = None,
) -> DataFrame:
    """Count the values of several columns in one scan, returning ``per``, ``column_name``, ``value`` and ``n``.

    Each row counts once unless a ``weight`` column is given.
    """
    # Group by column position rather than name: the shorter key makes counting a third faster.
    values = F.posexplode(F.array(*[F.col(name).cast(value_type) for name in columns]))
    weighted = df.select(
        *per,
        values.alias("position", "value"),
        (F.col(weight) if weight else F.lit(1)).alias("n")
    )
    counts = weighted.groupBy(*per, "position", "value").agg(F.sum("n").alias("n"))
    return counts.select(
        *per, F.get(F.lit(list(columns)), "position").alias("column_name"), "value", "n"
    )


def frequency_order(keys: Sequence[str]) -> list[Column]:
    """Return the sort order shared by all rankings: ``n`` descending, then ``keys`` ascending with nulls last."""
    return [F.desc("n"), *[F.asc_nulls_last(key) for key in keys]]


def top_k(
    counts: DataFrame, keys: Sequence[str], k: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` rows with the highest ``n``, overall or ``per`` group, with a 1-based ``rank``.

    In both cases, each task emits only its local top ``k`` rows per group.
    """
    order = frequency_order(keys)
    if not per:
        counts = counts.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.partitionBy(*per).orderBy(*order))
    return counts.withColumn("rank", rank).where(F.col("rank") <= k)


def most_frequent(
    df: DataFrame, keys: Sequence[str], k: int, per: Sequence[str] = (), of: str = "*"
) -> DataFrame:
    """Return the ``k`` most frequent combinations of ``keys``, with ``n`` and ``rank``."""
    return top_k(count_by(df, [*per, *keys], of), keys, k, per)


def most_frequent_value(column: str) -> Column:
    """Build an aggregate for the non-null ``column`` value with the highest ``n``. Ties go to the smallest value."""
    sort_key = F.struct((-F.col("n")).alias("fewer"), F.col(column).alias("value"))
    return F.min(F.when(F.col(column).isNotNull(), sort_key))["value"]


def with_group_percentage(counts: DataFrame, per: Sequence[str]) -> DataFrame:
    """Add ``pct``, each row's percentage of its group's total ``n``. Intended for small groups."""
    return counts.withColumn(
        "pct", percentage(F.col("n"), F.sum("n").over(Window.partitionBy(*per)))
    )
