"""Read the feed of new and corrected tickets, as a file stream or in batches from its stored history."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstone.schema import TICKET_FEED
from curbstone.sources import files

# Micro-batch size limit when processing a backlog.
MAX_BATCH_BYTES = 16 * 1024**3

# By default, a file stream skips files more than a week older than the latest file it has seen.
UNLIMITED_FILE_AGE = "36500d"

REPLAY_BATCHES = 3


def stream_deliveries(
    spark: SparkSession, input_dir: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream deliveries from the Parquet files that arrive in ``input_dir``."""
    files.make_folder(spark, input_dir)
    reader = spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge=UNLIMITED_FILE_AGE
    )
    return reader.schema(TICKET_FEED).parquet(input_dir)


def deduplicate_deliveries(deliveries_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``delivery_id`` and ``columns`` from a table or stream, dropping duplicates however late they arrive."""

    def deduplicate_each_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["delivery_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    projected_df = deliveries_df.select("delivery_id", *columns)
    if not projected_df.isStreaming:
        return projected_df.distinct()
    # Streaming has no map-side deduplication, so a burst of redeliveries would otherwise all shuffle to one task.
    return projected_df.mapInArrow(
        deduplicate_each_batch, projected_df.schema
    ).dropDuplicates(["delivery_id"])


def split_by_receipt_time(
    feed_df: DataFrame, num_batches: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Split stored deliveries by ``received_at`` into batches of similar size. Each delivery is in exactly one."""
    quantiles = [index / num_batches for index in range(1, num_batches + 1)]
    cutoffs = (
        feed_df.agg(
            F.percentile_approx("received_at", quantiles, 100).cast("array<string>")
        ).first()[0]
        or []
    )
    batches, remaining_df = [], feed_df
    for cutoff in cutoffs[:-1]:
        received_by_cutoff = F.col("received_at") <= F.lit(cutoff).cast("timestamp_ntz")
        batches.append(remaining_df.where(received_by_cutoff))
        remaining_df = feed_df.where(~received_by_cutoff)
    return [*batches, remaining_df]
