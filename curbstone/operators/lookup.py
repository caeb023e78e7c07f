"""A many-to-one join that handles large lookup tables and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

BROADCAST_LIMIT_SETTING = "curbstone.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# With this many of the most frequent keys handled separately, no other key has more than 1/1000 of the rows.
HOT_KEYS = 1000

_SLOT_BYTES = 8


def row_bytes(table: DataFrame) -> Column:
    """Build an expression for the uncompressed size of each row of ``table``, using actual string lengths."""
    return (
        sum(_value_bytes(F.col(field.name), field.dataType) for field in table.schema)
        + _SLOT_BYTES
    )


def measure_size_bytes(table: DataFrame) -> int:
    """Return the uncompressed size of ``table`` in bytes, which is 0 only if it is empty. Triggers a Spark job."""
    return table.agg(F.sum(row_bytes(table))).first()[0] or 0


def fits_in_memory(spark: SparkSession, size: int) -> bool:
    """Return whether ``size`` bytes is small enough to broadcast or to process in a single task."""
    return size <= int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``table`` if its measured size is within the broadcast limit."""
    return (
        F.broadcast(table)
        if fits_in_memory(table.sparkSession, measure_size_bytes(table))
        else table
    )


def get_hot_keys(usage: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``HOT_KEYS`` rows of ``usage`` with the highest ``n``."""
    return usage.orderBy(F.desc("n"), *keys).limit(HOT_KEYS)


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    usage: DataFrame | None = None,
    size: int | None = None,
) -> DataFrame:
    """Left join ``df`` to a lookup ``table`` that has at most one row per join key.

    A small table is broadcast. Otherwise only the entries for hot keys are broadcast, and the rest use a
    shuffle join in which the hot-key rows are salted to spread them evenly. That join is a sort-merge join
    only if one shuffle partition of the table is too large to fit in memory.

    Args:
        table: read more than once, so it should be materialized or cheap to compute.
        usage: the join keys with ``n``, their frequency in ``df``. Counted if omitted.
        size: an upper bound on the table's size in bytes. Measured if omitted.
    """
    spark, join_keys = df.sparkSession, list(join_keys)
    value_columns = [name for name in table.columns if name not in join_keys]
    size = measure_size_bytes(table) if size is None else size
    if fits_in_memory(spark, size):
        return df.join(F.broadcast(table), join_keys, "left").select(
            *df.columns, *value_columns
        )

    if usage is None:
        usage = df.groupBy(*join_keys).agg(F.count("*").alias("n"))
    key_hash = F.xxhash64(*join_keys)
    hot_hashes = F.broadcast(
        get_hot_keys(usage, join_keys).select(key_hash.alias("_hot_hash")).distinct()
    )
    is_hot = key_hash == F.col("_hot_hash")
    entries = table.select(*join_keys, F.struct(*value_columns).alias("_entry"))
    hot_entries = entries.join(hot_hashes, is_hot, "left_semi").withColumnRenamed(
        "_entry", "_hot"
    )

    # Matching hot keys by hash also covers null keys and keys missing from the table. Their rows are
    # salted with the source partition ID, which is deterministic across task retries.
    salt = F.when(F.col("_hot_hash").isNull(), key_hash).otherwise(
        F.spark_partition_id()
    )
    partition_bytes = size // int(spark.conf.get("spark.sql.shuffle.partitions"))
    strategy = "shuffle_hash" if fits_in_memory(spark, partition_bytes) else "merge"
    return (
        df.join(F.broadcast(hot_entries), join_keys, "left")
        .join(hot_hashes, is_hot, "left")
        .withColumn("_salt", salt)
        .join(
            entries.withColumn("_salt", key_hash).hint(strategy),
            [*join_keys, "_salt"],
            "left",
        )
        .select(
            *df.columns,
            *[F.coalesce("_hot", "_entry")[name].alias(name) for name in value_columns]
        )
    )


def _value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)) + 2 * _SLOT_BYTES
    if isinstance(data_type, StructType):
        return (
            sum(_value_bytes(value[field.name], field.dataType) for field in data_type)
            + _SLOT_BYTES
        )
    if isinstance(data_type, ArrayType):
        array_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, item: acc + _value_bytes(item, data_type.elementType),
        )
        return F.coalesce(array_bytes, F.lit(0)) + _SLOT_BYTES
    return F.lit(_SLOT_BYTES)
