"""Sessionization of tickets, to find vehicles ticketed repeatedly within a few days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstone.cleaning.prepare import parse_tickets
from curbstone.operators.counting import count_by
from curbstone.operators.series import merge_spans
from curbstone.schema import VEHICLE_KEY
from curbstone.sources import files
from curbstone.sources.feed import deduplicate_deliveries
from curbstone.streaming.jobs import StreamJob, for_each_batch


def vehicle_runs(
    deliveries: DataFrame, folder: str, max_gap_days: int = 7, min_deliveries: int = 2
) -> StreamJob:
    """Find each vehicle's runs of ``n`` deliveries with at most ``max_gap_days`` between consecutive issue dates.

    Spark's state store holds delivery counts per vehicle and day, which avoids skew from fleet plates, and each
    batch appends only its updated counts to ``folder/days``. Days are merged into runs at read time, so a
    late-arriving ticket can connect two runs. Spark's session windows would either need a watermark or have to
    rewrite every run after every batch.
    """
    spark = deliveries.sparkSession
    keys = [*VEHICLE_KEY, "issue_date"]
    day = F.col("issue_date")
    table_path = f"{folder}/days"
    files.make_folder(spark, table_path)
    counts_df = count_by(
        deduplicate_deliveries(parse_tickets(deliveries).dropna(subset=keys), *keys),
        keys,
    )

    def read_result() -> DataFrame:
        # Counts increase monotonically, so the maximum is the latest value even if a batch was written twice.
        stored_df = spark.read.schema(counts_df.schema).parquet(
            files.escape_glob(table_path)
        )
        latest_df = stored_df.groupBy(*keys).agg(F.max("n").alias("n"))
        spans_df = latest_df.select(
            *VEHICLE_KEY, day.alias("first_day"), day.alias("last_day"), "n"
        )
        return merge_spans(spans_df, VEHICLE_KEY, max_gap_days).where(
            F.col("n") >= min_deliveries
        )

    writer = for_each_batch(
        counts_df,
        folder,
        lambda df, _: df.write.parquet(table_path, mode="append"),
        mode="update",
    )
    return StreamJob(spark, [writer], read_result)
