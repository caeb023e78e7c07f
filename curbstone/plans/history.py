"""SCD Type 2 history: every version of each summons, with its validity interval."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbstone.cleaning.versions import get_latest_versions, with_null_delivery_metadata
from curbstone.operators.counting import count_by
from curbstone.operators.ordered import OrderedGroups
from curbstone.plans.buckets import BucketedSummonsTable
from curbstone.schema import SOURCE_COLUMNS
from curbstone.sources.scratch import materialize

# A summons with more records than this is treated as a hot key and split across several tasks.
MOST_RECORDS_TOGETHER = 1000

_ORDER = ("received_at", "delivery_id")


class TicketHistory:
    """A ticket history table updated from the feed. Batches may arrive out of order or be replayed.

    Deliveries that changed nothing are stored too, with a null ``version``: a late-arriving delivery can
    sort just before one of them, which then starts a new version.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._records = BucketedSummonsTable(spark, folder)

    def start_from(self, tickets: DataFrame) -> None:
        """Store each summons's latest row in the extracts as version 1. No-op if the history already exists."""
        initial = with_null_delivery_metadata(
            get_latest_versions(tickets).select(*SOURCE_COLUMNS)
        )
        version_columns = {
            "version": F.lit(1),
            "valid_to": F.lit(None).cast("timestamp_ntz"),
        }
        self._records.start_from(initial.withColumns(version_columns), tickets.count())

    def apply(self, deliveries: DataFrame) -> None:
        """Merge a feed batch into the history, dropping deliveries with a null summons number."""
        self._records.update(
            deliveries.dropna(subset="summons_number"), _reassign_versions
        )

    def read(self) -> DataFrame:
        """Return the source columns of each ``version``, the ``delivery_id`` that created it and its validity interval.

        ``valid_from`` is null for versions from the extracts, and ``valid_to`` is null for current versions.
        """
        versions = (
            self._records.read()
            .dropna(subset="version")
            .withColumnRenamed("received_at", "valid_from")
        )
        return versions.select(
            *SOURCE_COLUMNS, "version", "delivery_id", "valid_from", "valid_to"
        )

    def as_of(self, timestamp: str) -> DataFrame:
        """Return the versions that were valid at ``timestamp``, e.g. ``2023-10-01 12:00``."""
        as_of_ts = F.lit(timestamp).cast("timestamp_ntz")
        has_started = F.isnull("valid_from") | (F.col("valid_from") <= as_of_ts)
        return self.read().where(
            has_started & (F.isnull("valid_to") | (F.col("valid_to") > as_of_ts))
        )


def _reassign_versions(stored: DataFrame, deliveries: DataFrame) -> DataFrame:
    records = stored.select(*deliveries.columns).union(deliveries)
    record_counts = count_by(records, ["summons_number"])
    hot_keys = materialize(
        record_counts.where(F.col("n") > MOST_RECORDS_TOGETHER).drop("n")
    )
    if hot_keys.isEmpty():
        return _assign_versions(records)
    hot_df, regular_df = (
        records.join(F.broadcast(hot_keys), "summons_number", how)
        for how in ("semi", "anti")
    )
    return _assign_versions(regular_df).unionByName(_assign_versions_in_blocks(hot_df))


def _assign_versions(records: DataFrame) -> DataFrame:
    """Deduplicate the records and add ``version`` and ``valid_to``, using a single shuffle by summons number."""
    payload = F.struct(*SOURCE_COLUMNS)
    sort_key = F.struct(*_ORDER)
    is_new = F.col("opens")
    window = Window.partitionBy("summons_number").orderBy(*_ORDER)
    payload_changed, key_changed = (
        ~expr.eqNullSafe(F.lag(expr).over(window)) for expr in (payload, sort_key)
    )
    deduped = records.withColumns(
        {"opens": payload_changed, "moves_on": key_changed}
    ).where(is_new | F.col("moves_on"))

    version_window = Window.partitionBy("summons_number", is_new).orderBy(*_ORDER)
    version, valid_to = (
        F.when(is_new, expr.over(version_window))
        for expr in (F.row_number(), F.lead("received_at"))
    )
    return deduped.select(
        *records.columns, version.alias("version"), valid_to.alias("valid_to")
    )


def _assign_versions_in_blocks(records: DataFrame) -> DataFrame:
    """Assign versions like ``_assign_versions``, but scale to hot keys at the cost of several shuffles."""
    received_at = F.col("received_at")
    payload = F.struct(*SOURCE_COLUMNS)
    is_new = F.col("opens")
    minute_block = F.struct(
        received_at.cast("date"), F.hour(received_at), F.minute(received_at)
    )
    groups = OrderedGroups("summons_number", _ORDER, minute_block)

    payload_changed = ~payload.eqNullSafe(F.col("before"))
    flagged = groups.with_previous(records.distinct(), payload, "before").withColumn(
        "opens", payload_changed
    )
    numbered = groups.with_running_count(flagged.drop("before"), is_new, "version")
    numbered = numbered.withColumn(
        "version", F.when(is_new, F.col("version").cast("int"))
    )
    versions = groups.with_next(numbered.where(is_new), received_at, "valid_to")
    return versions.unionByName(numbered.where(~is_new), allowMissingColumns=True).drop(
        "opens"
    )
