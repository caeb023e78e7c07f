"""Ranking of a column's distinct values that scales to billions of values."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from curbstone.operators.counting import frequency_order, value_counts
from curbstone.operators.lookup import fits_in_memory, lookup_join, row_bytes
from curbstone.sources.scratch import materialize


@dataclass(frozen=True)
class Ranks:
    """The ranks of the non-null values of several columns.

    Attributes:
        table: ``column_name``, ``value``, ``n`` (rows with that value) and ``rank``.
        sizes: the size in bytes of each column's entries in ``table``.
        counts: the number of distinct values in each column.
    """

    table: DataFrame
    sizes: Mapping[str, int]
    counts: Mapping[str, int]

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace the values of the ranked columns with their ranks.

        Low-cardinality columns are encoded first, so rows are as narrow as possible when a shuffle is needed.
        """
        value_type = self.table.schema["value"].dataType
        for name in sorted(self.sizes, key=self.sizes.get):
            lookup = self.table.where(F.col("column_name") == name).withColumnsRenamed(
                {"value": "_value", "rank": "_rank"}
            )
            keyed = df.withColumn("_value", F.col(name).cast(value_type))
            ranked = lookup_join(
                keyed,
                lookup.select("_value", "_rank"),
                ["_value"],
                lookup,
                self.sizes[name],
            )
            df = ranked.withColumn(name, F.col("_rank")).drop("_value", "_rank")
        return df


def frequency_ranks(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> Ranks:
    """Rank each column's values, cast to string, from 0 by descending frequency. Ties are broken by string order."""
    counts = value_counts(df, columns, weight=weight).dropna(subset="value")
    return _rank_by_cumulative_weight(
        counts, columns, frequency_order(["value"]), weight=F.lit(1)
    )


def mean_ranks(df: DataFrame, columns: Sequence[str]) -> Ranks:
    """Rank the rows by each integer column, ascending from 1. Tied values share their mean rank."""
    counts = value_counts(df, columns, value_type="bigint").dropna(subset="value")
    offsets = _rank_by_cumulative_weight(
        counts, columns, [F.col("value")], weight=F.col("n")
    )
    return replace(
        offsets,
        table=offsets.table.withColumn("rank", F.col("rank") + (F.col("n") + 1) / 2),
    )


def with_prefix_sum(
    df: DataFrame, name: str, weight: Column, group_key: str, order: Sequence[Column]
) -> DataFrame:
    """Add column ``name`` with the exclusive prefix sum of ``weight`` within each group.

    A window would send a whole group to one task. Instead, rows are range-partitioned by the sort order, and
    each partition is summed locally and offset by the total of the preceding ones. Range boundaries come from
    sampling, so the partitions are materialized before anything depends on them. The number of groups must be
    small because the offsets, one per group and partition, are broadcast.
    """
    weighted = df.withColumn("_weight", weight.cast("bigint"))
    sorted_df = weighted.repartitionByRange(group_key, *order).sortWithinPartitions(
        group_key, *order
    )
    local_sums = materialize(
        _with_partition_prefix_sum(sorted_df).withColumn(
            "_range", F.spark_partition_id()
        )
    )

    preceding_total = _exclusive_running_sum(
        F.col("_weight"), Window.partitionBy(group_key).orderBy("_range")
    )
    offsets = (
        local_sums.groupBy(group_key, "_range")
        .agg(
            F.sum("_weight").alias("_weight"), F.min("_subtotal").alias("_other_groups")
        )
        .select(
            group_key,
            "_range",
            (preceding_total - F.col("_other_groups")).alias("_shift"),
        )
    )
    joined = local_sums.join(F.broadcast(offsets), [group_key, "_range"])
    return joined.select(
        *df.columns, (F.col("_subtotal") + F.col("_shift")).alias(name)
    )


def _with_partition_prefix_sum(df: DataFrame) -> DataFrame:
    """Add the exclusive prefix sum of ``_weight`` within each partition. A window would cause another shuffle."""

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            weights = batch["_weight"].to_numpy()
            yield batch.append_column(
                "_subtotal", pa.array(running_total + weights.cumsum() - weights)
            )
            running_total += weights.sum()

    return df.mapInArrow(
        accumulate, StructType([*df.schema, StructField("_subtotal", LongType())])
    )


def _rank_by_cumulative_weight(
    counts: DataFrame, columns: Sequence[str], order: Sequence[Column], weight: Column
) -> Ranks:
    counts = materialize(counts)
    entry_bytes = row_bytes(counts.select("value", "n"))
    sizes = dict.fromkeys(columns, 0)
    n_values = dict.fromkeys(columns, 0)
    for name, size, count in (
        counts.groupBy("column_name").agg(F.sum(entry_bytes), F.count("*")).collect()
    ):
        sizes[name], n_values[name] = size, count
    if fits_in_memory(counts.sparkSession, max(sizes.values())):
        rank = _exclusive_running_sum(
            weight, Window.partitionBy("column_name").orderBy(*order)
        )
        return Ranks(materialize(counts.withColumn("rank", rank)), sizes, n_values)
    return Ranks(
        with_prefix_sum(counts, "rank", weight, "column_name", order), sizes, n_values
    )


def _exclusive_running_sum(weight: Column, window: WindowSpec) -> Column:
    return (
        F.sum(weight).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - weight
    )
