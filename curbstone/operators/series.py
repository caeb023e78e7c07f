"""Time series operators over daily counts. Their windows see at most one row per day, even for hot keys."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_missing_days(
    counts: DataFrame, keys: Sequence[str], date_col: str, start: date, end: date
) -> DataFrame:
    """Return a row per key for each day from ``start`` to ``end``, with ``n`` set to 0 on missing days.

    ``counts`` must be unique per key and day and lie within that range. Each row is exploded over the gap after it.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    fill_start = F.when(F.lag(date_col).over(window).isNull(), F.lit(start)).otherwise(
        F.col(date_col)
    )
    fill_end = F.coalesce(F.date_sub(F.lead(date_col).over(window), 1), F.lit(end))
    filled = counts.withColumn("_days", F.sequence(fill_start, fill_end)).withColumn(
        "_day", F.explode("_days")
    )
    n = F.when(F.col("_day") == F.col(date_col), F.col("n")).otherwise(0)
    return filled.select(*keys, F.col("_day").alias(date_col), n.alias("n"))


def merge_spans(spans: DataFrame, keys: Sequence[str], max_gap_days: int) -> DataFrame:
    """Merge each key's date intervals (``first_day``, ``last_day``, ``n``) that are at most ``max_gap_days`` apart."""
    window = Window.partitionBy(*keys).orderBy("first_day", "last_day")
    max_previous_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_breaks", F.datediff("first_day", max_previous_end) > max_gap_days
        )
        .withColumn("_span", F.count_if("_breaks").over(window))
        .groupBy(*keys, "_span")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.sum("n").alias("n"),
        )
        .drop("_span")
    )
