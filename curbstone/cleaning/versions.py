"""Deduplication of ticket versions.

Rows are selected with aggregates rather than window functions, so that map-side partial aggregation
reduces even a heavily skewed summons number before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstone.operators.counting import count_by
from curbstone.operators.lookup import get_hot_keys, fits_in_memory, measure_size_bytes
from curbstone.schema import SOURCE_COLUMNS, TICKETS
from curbstone.sources.scratch import materialize

_DETAIL_COLUMNS = tuple(name for name in SOURCE_COLUMNS if name != "summons_number")


def get_latest_versions(tickets_df: DataFrame) -> DataFrame:
    """Return one row per summons number, taken from the latest extract that contains it.

    Ties within that extract are broken by comparing columns in ascending order, nulls last.
    ``copies`` is the summons number's row count across all extracts and ``versions`` is its distinct row count.
    """
    valid_df = tickets_df.where(F.isnotnull("summons_number")).select(*TICKETS.names)
    duplicate_keys_df = materialize(
        count_by(valid_df, ["summons_number"]).where(F.col("n") > 1)
    )

    def split_by_keys(keys_df: DataFrame) -> list[DataFrame]:
        broadcast_df = F.broadcast(keys_df.select("summons_number"))
        return [
            valid_df.join(broadcast_df, "summons_number", join_type)
            for join_type in ("semi", "anti")
        ]

    if fits_in_memory(tickets_df.sparkSession, measure_size_bytes(duplicate_keys_df)):
        # Nearly all summons numbers are unique, so their rows can skip the shuffle and deduplication.
        duplicates_df, unique_df = split_by_keys(duplicate_keys_df)
        one = F.lit(1).cast("bigint")
        return unique_df.withColumns({"copies": one, "versions": one}).unionByName(
            deduplicate_versions(duplicates_df)
        )

    # Repartition so that both aggregations share one shuffle. Only hot keys are pre-aggregated before shuffling.
    hot_df, remaining_df = split_by_keys(
        get_hot_keys(duplicate_keys_df, ["summons_number"])
    )
    return deduplicate_versions(remaining_df.repartition("summons_number")).unionByName(
        deduplicate_versions(hot_df)
    )


def deduplicate_versions(tickets_df: DataFrame) -> DataFrame:
    """Deduplicate like ``get_latest_versions`` without the unique-key fast path, for input with many duplicates."""
    versions_df = tickets_df.groupBy(*SOURCE_COLUMNS).agg(
        F.max("fiscal_year").alias("fiscal_year"), F.count("*").alias("copies")
    )
    nulls_last_cols = [
        col
        for name in _DETAIL_COLUMNS
        for col in (F.isnull(name).alias(f"no_{name}"), F.col(name))
    ]
    sort_key = F.struct(
        F.bitwise_not("fiscal_year").alias("latest_first"), *nulls_last_cols
    )
    latest_df = versions_df.groupBy("summons_number").agg(
        F.min(sort_key).alias("winner"),
        F.max("fiscal_year").alias("fiscal_year"),
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
    )
    detail_cols = [f"winner.{name}" for name in _DETAIL_COLUMNS]
    return latest_df.select(
        "summons_number", *detail_cols, "fiscal_year", "copies", "versions"
    )


def with_null_delivery_metadata(tickets_df: DataFrame) -> DataFrame:
    """Add null ``received_at`` and ``delivery_id`` columns, so that extract rows sort before all deliveries."""
    null = F.lit(None)
    return tickets_df.withColumns(
        {"received_at": null.cast("timestamp_ntz"), "delivery_id": null.cast("bigint")}
    )


def delivery_order() -> Column:
    """Return the sort key for deliveries: ``received_at``, then ``delivery_id``. The highest key is the latest."""
    return F.struct("received_at", "delivery_id")


def get_latest_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Return the full latest delivery for each summons number, dropping rows with a null summons number."""
    value_cols = [name for name in deliveries_df.columns if name != "summons_number"]
    return (
        deliveries_df.dropna(subset="summons_number")
        .groupBy("summons_number")
        .agg(F.max_by(F.struct(*value_cols), delivery_order()).alias("winner"))
        .select("summons_number", "winner.*")
    )
