"""Tests for the per-task workload when profiling high-cardinality columns."""

from curbstone.quality import profiles
from curbstone.sources.scratch import materialize
from tests.support import final_plan, make_df, ticket


def test_profiling_scales_partitions_with_row_count_and_avoids_sort(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        profiles,
        "materialize",
        lambda df: plans.append(final_plan(df)) or materialize(df),
    )
    monkeypatch.setattr(profiles, "TICKETS_PER_PARTITION", 10)
    tickets = make_df(
        spark,
        "tickets",
        [ticket(summons_number=number) for number in [None, None, *range(2, 130)]],
    )
    [row] = (
        profiles.profile_columns(tickets)
        .where("column_name = 'summons_number'")
        .collect()
    )
    assert tuple(row) == (2022, "summons_number", 130, 2, 128, "10", 1)
    [plan] = plans
    assert "Sort" not in plan and ", 13), ENSURE_REQUIREMENTS" in plan
    assert (
        spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        is None
    )
