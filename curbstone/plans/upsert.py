"""Upsert new and corrected tickets from the feed into a stored ticket table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstone.cleaning.versions import (
    delivery_order,
    get_latest_deliveries,
    with_null_delivery_metadata,
)
from curbstone.functions.dates import fiscal_year_of
from curbstone.plans.buckets import BucketedSummonsTable
from curbstone.schema import TICKET_FEED, TICKETS
from curbstone.sources.store import StoredTable


class MergedTickets:
    """A ticket table in which the latest delivery replaces all rows with the same summons number.

    Merges into the ticket table are atomic and idempotent, so batches can arrive out of order or more than
    once, and an interrupted merge is safe to retry.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._tickets = BucketedSummonsTable(spark, f"{folder}/tickets")
        self._unnumbered = StoredTable(spark, f"{folder}/unnumbered")

    def start_from(self, tickets: DataFrame) -> None:
        """Initialise the table from raw tickets. An already initialised table is left unchanged."""
        initial_rows = with_null_delivery_metadata(
            tickets.select(*TICKETS.names)
        ).withColumn("status", F.lit("kept"))
        self._tickets.start_from(initial_rows, tickets.count())

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert a feed batch into the table, quarantining deliveries with a null summons number."""
        null_key_rows = deliveries.where(F.isnull("summons_number"))
        if not null_key_rows.isEmpty():
            self._unnumbered.append(null_key_rows)
        self._tickets.update(
            get_latest_deliveries(deliveries), _filter_newer_deliveries
        )

    def read(self) -> DataFrame:
        """Return the raw tickets with the latest delivery's ``received_at`` and ``delivery_id``, and a ``status``.

        The status is ``kept`` for rows unchanged since the initial load, and ``updated`` or ``inserted`` for rows
        from the feed. Updated rows retain their latest fiscal year; inserted rows derive it from ``received_at``.
        """
        return self._tickets.read()

    def unnumbered(self) -> DataFrame:
        """Return the distinct deliveries quarantined for having a null summons number."""
        return self._unnumbered.read(or_empty=TICKET_FEED).distinct()


def _filter_newer_deliveries(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Return the ``latest`` deliveries that are newer than any stored row with the same summons number."""
    current_state = stored.groupBy("summons_number").agg(
        F.max(delivery_order()).alias("old_order"),
        F.bool_or(F.col("status") != "inserted").alias("from_extract"),
        F.max("fiscal_year").alias("old_year"),
    )
    is_newer = F.isnull("old_order.delivery_id") | (
        delivery_order() > F.col("old_order")
    )
    is_from_extract = F.col("from_extract")
    received_fiscal_year = fiscal_year_of(F.col("received_at").cast("date"))
    return (
        latest.join(current_state, "summons_number", "left")
        .where(is_newer)
        .select(
            *latest.columns,
            F.when(is_from_extract, F.col("old_year"))
            .otherwise(received_fiscal_year)
            .alias("fiscal_year"),
            F.when(is_from_extract, "updated").otherwise("inserted").alias("status"),
        )
    )
