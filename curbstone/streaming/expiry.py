"""Monthly percentage of expired registrations, with corrections superseding earlier versions of a ticket."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from curbstone.cleaning.prepare import parse_tickets
from curbstone.functions.vehicles import is_expired
from curbstone.reports.expiry import with_expired_percent
from curbstone.sources.scratch import materialize
from curbstone.sources.store import StoredTable
from curbstone.streaming.jobs import StreamJob, for_each_batch, with_batch_id

# Bucket consecutive summons numbers under one state key to amortize the cost of each Python call.
NUMBERS_PER_KEY = 2048

_TOTALS_SCHEMA = "year int, month int, total bigint, expired bigint, batch_id bigint"


def expired_percent(deliveries: DataFrame, folder: str) -> StreamJob:
    """Maintain ``total`` and ``expired`` counts per issue month, using the latest delivery of each summons.

    Spark's state store holds the current version of each summons. A newer version increments its own month and
    decrements the month of the version it replaces. Each batch reads only the state for its own summonses.
    """
    spark = deliveries.sparkSession
    table = StoredTable(spark, f"{folder}/totals")

    def apply_deltas(deltas_df: DataFrame, batch_id: int) -> None:
        stored_df = table.read(or_empty=_TOTALS_SCHEMA)
        by_month = (
            stored_df.drop("batch_id").unionByName(deltas_df).groupBy("year", "month")
        )
        # A retried batch must still be evaluated to update the state store, but its deltas are applied only once.
        totals_df = materialize(
            by_month.agg(
                F.sum("total").alias("total"), F.sum("expired").alias("expired")
            )
        )
        if stored_df.where(F.col("batch_id") >= batch_id).isEmpty():
            table.write(with_batch_id(totals_df, batch_id))

    def read_result() -> DataFrame:
        monthly_df = table.read(or_empty=_TOTALS_SCHEMA).where(
            (F.col("total") > 0) & (F.col("month") > 0)
        )
        return with_expired_percent(monthly_df.drop("batch_id"))

    return StreamJob(
        spark,
        [for_each_batch(_monthly_deltas(deliveries), folder, apply_deltas)],
        read_result,
    )


def _monthly_deltas(deliveries: DataFrame) -> DataFrame:
    """Compute each batch's monthly deltas to ``total`` and ``expired``. Undated versions are assigned month 0."""
    received_us = F.timestamp_diff(
        "MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("received_at")
    )
    values = F.array(
        "summons_number",
        received_us,
        "delivery_id",
        "year",
        "month",
        is_expired().cast("long"),
    )
    columns = ["number", "received", "delivery_id", "year", "month", "expired"]
    tickets_df = parse_tickets(deliveries).dropna(subset="summons_number")
    versions_df = tickets_df.select(
        *(F.coalesce(values[i], F.lit(0)).alias(name) for i, name in enumerate(columns))
    )

    def get_latest_versions(rows: np.ndarray) -> np.ndarray:
        newest_first = rows[np.lexsort(rows.T[::-1])[::-1]]
        return newest_first[np.unique(newest_first[:, 0], return_index=True)[1]]

    def deduplicate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Deduplicate before the shuffle to limit skew from a summons with many deliveries."""
        for batch in batches:
            yield pd.DataFrame(get_latest_versions(batch.to_numpy()), columns=columns)

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        old = new = np.frombuffer(
            state.get[0] if state.exists else b"", np.int64
        ).reshape(-1, len(columns))
        for batch in batches:
            new = get_latest_versions(np.vstack([new, batch[columns].to_numpy()]))
        state.update((new.tobytes(),))
        sign = np.repeat([1, -1], [len(new), len(old)])
        *_, year, month, expired = np.vstack([new, old]).T
        _, first_idx, group_idx = np.unique(
            year * 100 + month, return_index=True, return_inverse=True
        )
        total, expired = (
            np.bincount(group_idx, delta).astype(np.int64)
            for delta in (sign, sign * expired)
        )
        yield pd.DataFrame(
            {
                "year": year[first_idx],
                "month": month[first_idx],
                "total": total,
                "expired": expired,
            }
        )

    return (
        versions_df.mapInPandas(deduplicate_batches, versions_df.schema)
        .withColumn("key", F.expr(f"number div {NUMBERS_PER_KEY}"))
        .groupBy("key")
        .applyInPandasWithState(
            update_state,
            "year int, month int, total long, expired long",
            "versions binary",
            "append",
            "NoTimeout",
        )
    )
