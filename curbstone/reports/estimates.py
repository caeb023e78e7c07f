"""Estimates based on sketches: bounded-size summaries that are built per task and then merged."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbstone.functions.vehicles import days_overdue, is_expired
from curbstone.operators.counting import count_by

# 2^14 HyperLogLog buckets take 16 KB at most and give a standard error of 0.8%.
LOG_BUCKETS = 14

# Number of intermediate groups in the two-stage merge, so that no task receives a sketch from every other task.
MERGE_GROUPS = 256

OVERDUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def monthly_plate_sketches(prepared: DataFrame) -> DataFrame:
    """Count tickets with a plate (``n``) and build an HLL ``sketch`` of the plates per ``year`` and ``month``."""
    # Hash the plate first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("plate_id"), LOG_BUCKETS)
    return (
        prepared.dropna(subset="plate_id")
        .groupBy("year", "month", _merge_group_id())
        .agg(F.count("*").alias("n"), sketch.alias("sketch"))
        .groupBy("year", "month")
        .agg(F.sum("n").alias("n"), F.hll_union_agg("sketch").alias("sketch"))
    )


def distinct_plates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``plates`` per ``period`` (``2021-03``, ``2021``, ``all``) from monthly sketches."""
    period = (
        F.when(F.isnull("year"), "all")
        .when(F.isnull("month"), F.col("year").cast("string"))
        .otherwise(F.format_string("%d-%02d", "year", "month"))
    )
    merged = sketches.rollup("year", "month").agg(
        F.sum("n").alias("n"), F.hll_union_agg("sketch").alias("sketch")
    )
    return merged.select(
        period.alias("period"), "n", F.hll_sketch_estimate("sketch").alias("plates")
    )


def frequent_plates(prepared: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return each year's most ticketed plates with a ticket count ``estimate`` and the year's ``total``.

    Every plate with more than ``min_share`` of its year's tickets is reported, and none with less than half
    of that. A frequent-items sketch with m counters has an error below 4/m of the total. The sketch is sized
    to keep the error within a quarter of ``min_share``, and the threshold is midway between the two bounds.
    """
    num_candidates = math.ceil(2 / min_share)
    num_counters = math.ceil(16 / min_share)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("plate_id"), F.lit(num_counters)
    )
    merged = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(num_counters)
    )
    top_plates = F.call_function("approx_top_k_estimate", merged, F.lit(num_candidates))
    return (
        prepared.dropna(subset="plate_id")
        .groupBy("year", _merge_group_id())
        .agg(sketch.alias("sketch"), F.count("*").alias("n"))
        .groupBy("year")
        .agg(top_plates.alias("leaders"), F.sum("n").alias("total"))
        .select("year", F.inline("leaders").alias("plate_id", "estimate"), "total")
        .where(F.col("estimate") >= 0.75 * min_share * F.col("total"))
    )


def overdue_quantiles(prepared: DataFrame) -> DataFrame:
    """Return the expired registration count (``n``) and quantiles of days overdue per year and plate type.

    Uses a histogram with one bin per day overdue, so its size is bounded by the date range and quantiles are exact.
    """
    keys = ["year", "plate_type"]
    counts = count_by(
        prepared.where(is_expired()), [*keys, days_overdue().alias("days")]
    )
    window = Window.partitionBy(*keys)
    cdf = counts.withColumn(
        "share", F.sum("n").over(window.orderBy("days")) / F.sum("n").over(window)
    )
    quantiles = (
        F.min(F.when(F.col("share") >= q, F.col("days"))).alias(name)
        for name, q in OVERDUE_QUANTILES.items()
    )
    return cdf.groupBy(*keys).agg(F.sum("n").alias("n"), *quantiles)


def _merge_group_id() -> Column:
    return (F.spark_partition_id() % MERGE_GROUPS).alias("lot")
