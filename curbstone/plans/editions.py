"""Refresh published reports from the feed and diff two snapshots of the same outputs."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstone.cleaning.prepare import prepare
from curbstone.operators.stacking import union_with_label
from curbstone.plans.publishing import (
    ticket_count_column,
    ticket_reports,
    write_reports,
)
from curbstone.plans.upsert import MergedTickets
from curbstone.sources.scratch import temporary_scratch

ReportSnapshot = Mapping[str, DataFrame]


def update_reports(
    tickets: DataFrame, batches: Iterable[DataFrame], folder: str, years: Sequence[int]
) -> DataFrame:
    """Publish the reports for ``years``, refresh them after each feed batch, and return the ``diff_snapshots`` result.

    The initial snapshot is kept in ``folder/first`` and the latest in ``folder/current``, built from the
    ``MergedTickets`` in ``folder/merged``. A later run resumes from those merged tickets.
    """
    spark = tickets.sparkSession

    def publish_snapshot(raw: DataFrame, snapshot_name: str) -> ReportSnapshot:
        with temporary_scratch(spark):
            return write_reports(
                ticket_reports(prepare(raw, years), shared=True),
                f"{folder}/{snapshot_name}",
            )

    initial = current = publish_snapshot(tickets, "first")
    merged = MergedTickets(spark, f"{folder}/merged")
    merged.start_from(tickets)
    for batch in batches:
        merged.merge(batch)
        current = publish_snapshot(merged.read(), "current")
    return diff_snapshots(initial, current)


def diff_snapshots(old: ReportSnapshot, new: ReportSnapshot) -> DataFrame:
    """Return each snapshot's row and ticket counts, and the rows ``added`` and ``removed``, per ``output_name``.

    Duplicate rows are matched one to one. Percentages are derived from the other columns and are not compared.
    """

    def diff_report(name: str) -> DataFrame:
        columns = [
            column for column in old[name].columns if not column.startswith("pct")
        ]
        is_new = F.col("edition") == "new"
        count_col = ticket_count_column(old[name])
        # Group by a single struct so wide rows are copied whole between aggregation steps, not field by field.
        counts = (
            union_with_label({"old": old[name], "new": new[name]}, "edition")
            .groupBy(F.struct(*columns))
            .agg(
                F.count_if(~is_new).alias("in_old"),
                F.count_if(is_new).alias("in_new"),
                F.max(count_col).alias("tickets"),
            )
        )
        old_count = F.col("in_old")
        new_count = F.col("in_new")
        ticket_count = F.col("tickets")
        metrics = {
            "old_rows": old_count,
            "old_total": old_count * ticket_count,
            "new_rows": new_count,
            "new_total": new_count * ticket_count,
            "added": F.greatest(new_count - old_count, F.lit(0)),
            "removed": F.greatest(old_count - new_count, F.lit(0)),
        }
        return counts.agg(
            *(
                F.coalesce(F.sum(value), F.lit(0)).alias(metric)
                for metric, value in metrics.items()
            )
        )

    return union_with_label({name: diff_report(name) for name in old}, "output_name")
