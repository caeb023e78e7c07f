"""A stored table bucketed by summons number, for jobs that repeatedly upsert a subset of summonses."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstone.operators.lookup import fits_in_memory
from curbstone.session import default_settings
from curbstone.sources import files
from curbstone.sources.scratch import materialize, temporary_scratch
from curbstone.sources.store import StoredTable

ROWS_PER_BUCKET = 10_000_000
MIN_BUCKETS = 4

# Compact only when files are both numerous and small. Compacting large files would just rewrite them.
MOST_FILES_PER_BUCKET = 16
FEWEST_ROWS_PER_FILE = 50_000

# Each task sorts the rows it copies by bucket, using ten times their on-disk size. Larger partitions would spill.
_SMALL_SCAN_SETTINGS = {"spark.sql.files.maxPartitionBytes": "32m"}

# Rows with a null summons number are never replaced, so they get a dedicated bucket.
_UNNUMBERED = -1
_BYTES_PER_NUMBER = 16

Revision = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class BucketedSummonsTable:
    """A table hash-partitioned by ``summons_number``. An update rewrites only the affected buckets."""

    spark: SparkSession
    path: str

    def start_from(self, df: DataFrame, n_rows: int) -> None:
        """Create the table from ``df``, with enough buckets for about ``n_rows`` rows. No-op if it already exists."""
        if self._stored.exists():
            return
        if not files.exists(self.spark, self._layout):
            files.publish_text(
                self.spark,
                self._layout,
                str(max(math.ceil(n_rows / ROWS_PER_BUCKET), MIN_BUCKETS)),
            )
        # Unlike repartitioning, rebalancing spreads a hot key's bucket over several tasks.
        self._stored.write(
            df.withColumn("bucket", self._bucket()).hint("rebalance", "bucket")
        )

    def read(self) -> DataFrame:
        """Read the current rows with a plain table scan."""
        return self._stored.read().drop("bucket")

    def update(self, batch: DataFrame, merge_fn: Revision) -> None:
        """Upsert a batch of rows with non-null summons numbers in a single commit.

        ``merge_fn`` receives the existing and incoming rows for a subset of the batch's summonses. Its result
        replaces all rows of the summonses that appear in that result.

        Buckets are processed in groups whose incoming keys are small enough to broadcast, so the stored rows
        are not shuffled for the join, regardless of table or batch size.
        """
        with temporary_scratch(self.spark), default_settings(
            self.spark, _SMALL_SCAN_SETTINGS
        ):
            batch = batch.withColumn("bucket", self._bucket())
            batch = materialize(
                batch.hint("rebalance", "bucket").sortWithinPartitions("bucket")
            )
            self._stored.replace_partitions(self._rewritten(batch, merge_fn))

    def _rewritten(self, batch: DataFrame, merge_fn: Revision) -> Iterator[DataFrame]:
        stored = self._stored.read()
        bucket = F.col("bucket")
        bucket_sizes = (
            batch.groupBy(bucket)
            .agg(F.count_distinct("summons_number") * _BYTES_PER_NUMBER)
            .collect()
        )
        for group, size in self._groups(sorted(bucket_sizes)):
            incoming = batch.where(bucket.isin(group))
            matched = stored.where(bucket.isin(group)).join(
                self._numbers(incoming, size), "summons_number", "semi"
            )
            merged = merge_fn(matched.drop("bucket"), incoming.drop("bucket"))
            merged = materialize(
                merged.withColumn("bucket", self._bucket()).hint("rebalance", "bucket")
            )
            if affected := merged.agg(F.collect_set(bucket)).first()[0]:
                unchanged = stored.where(bucket.isin(affected)).join(
                    self._numbers(merged, size), "summons_number", "anti"
                )
                output_df = unchanged.unionByName(merged).select(*stored.columns)
                yield (
                    output_df.hint("rebalance", "bucket")
                    if self._fragmented(stored)
                    else output_df
                )

    def _groups(
        self, bucket_sizes: list[tuple[int, int]]
    ) -> Iterator[tuple[list[int], int]]:
        group, group_size = [], 0
        for bucket, size in bucket_sizes:
            if group and not fits_in_memory(self.spark, group_size + size):
                yield group, group_size
                group, group_size = [], 0
            group.append(bucket)
            group_size += size
        if group:
            yield group, group_size

    def _numbers(self, df: DataFrame, size: int) -> DataFrame:
        summons_numbers = df.select("summons_number").distinct()
        return (
            F.broadcast(summons_numbers)
            if fits_in_memory(self.spark, size)
            else summons_numbers
        )

    def _fragmented(self, stored: DataFrame) -> bool:
        n_files = len(stored.inputFiles())
        return (
            n_files > MOST_FILES_PER_BUCKET * self._n_buckets()
            and stored.count() < n_files * FEWEST_ROWS_PER_FILE
        )

    def _bucket(self) -> Column:
        bucket_id = F.pmod(F.xxhash64("summons_number"), F.lit(self._n_buckets())).cast(
            "int"
        )
        return F.when(F.isnull("summons_number"), _UNNUMBERED).otherwise(bucket_id)

    def _n_buckets(self) -> int:
        return int(files.read_text(self.spark, self._layout))

    @property
    def _stored(self) -> StoredTable:
        return StoredTable(self.spark, self.path, partition_by="bucket")

    @property
    def _layout(self) -> str:
        return f"{self.path}/_buckets"
