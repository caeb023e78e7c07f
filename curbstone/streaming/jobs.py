"""Shared streaming utilities: job lifecycle, plus append and overwrite sinks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from curbstone.session import default_settings, is_local
from curbstone.sources.feed import split_by_receipt_time, stream_deliveries
from curbstone.sources.scratch import scratch_folder, temporary_scratch
from curbstone.sources.store import StoredTable

# Delivery IDs are never evicted from state, so use RocksDB to keep it on disk rather than on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A set of checkpointed stream writers and a function that reads their current output.

    A job recreated with the same folder resumes from its checkpoint.
    """

    spark: SparkSession
    writers: Sequence[DataStreamWriter]
    result: Callable[[], DataFrame]

    def start(self, **trigger: str | bool) -> list[StreamingQuery]:
        """Start the job with a trigger such as ``processingTime="1 minute"``."""
        settings = dict(_ROCKSDB_STATE_SETTINGS)
        if is_local(self.spark):
            # State partitions are never coalesced, and Spark's default of 200 is meant for a cluster.
            settings["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        with default_settings(self.spark, settings):
            return [writer.trigger(**trigger).start() for writer in self.writers]

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


def for_each_batch(
    df: DataFrame,
    folder: str,
    handler: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that calls ``handler`` with each micro-batch and its ID. A failed batch is retried on restart.

    Scratch tables are removed at the end of each batch.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(df.sparkSession):
            handler(batch_df, batch_id)

    return (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(run_batch)
    )


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add a ``batch_id`` column so that a retried batch can identify its earlier output."""
    return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))


def append_rows(df: DataFrame, folder: str) -> StreamJob:
    """Append a stream to the Parquet table ``folder/rows``, exactly once."""
    spark = df.sparkSession
    table_path = f"{folder}/rows"
    writer = df.writeStream.format("parquet").options(
        path=table_path, checkpointLocation=f"{folder}/checkpoint"
    )
    return StreamJob(
        spark, [writer], lambda: spark.read.schema(df.schema).parquet(table_path)
    )


def publish_totals(
    totals_df: DataFrame,
    folder: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamJob:
    """After each batch, apply ``transform`` to a small running aggregate and overwrite ``folder/current``."""
    spark = totals_df.sparkSession
    table = StoredTable(spark, f"{folder}/current")
    writer = for_each_batch(
        totals_df,
        folder,
        lambda batch_df, _: table.write(transform(batch_df)),
        mode="complete",
    )
    return StreamJob(
        spark, [writer], lambda: table.read(or_empty=transform(totals_df).schema)
    )


def replay(
    feed_df: DataFrame, build_job: Callable[[DataFrame, str], StreamJob]
) -> DataFrame:
    """Run a job over a stored feed, in a scratch folder, and return its final result.

    The feed is written to the source directory one receipt period at a time. The job restarts
    from its checkpoint for each period, as it would under a scheduler.
    """
    folder = scratch_folder(feed_df.sparkSession, "replay")
    job = build_job(
        stream_deliveries(feed_df.sparkSession, f"{folder}/inbox"), f"{folder}/job"
    )
    for period_df in split_by_receipt_time(feed_df):
        period_df.write.mode("append").parquet(f"{folder}/inbox")
        job.catch_up()
    return job.result()
