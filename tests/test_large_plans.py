"""Tests for how physical plans shuffle and sort full ticket rows when no table is small enough to broadcast."""

import pytest

from curbstone.cleaning.versions import get_latest_versions
from curbstone.quality import comparison
from curbstone.reports.queries import approx_overdue_quantiles
from curbstone.sources.scratch import materialize
from curbstone.sources.tables import read_ticket_feed, read_tickets
from tests.support import final_plan, setting


@pytest.fixture(autouse=True)
def no_automatic_broadcasts(spark, nothing_fits):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


def count_shuffles_and_sorts(plan):
    return plan.count("Exchange hashpartitioning"), plan.count(" Sort [")


def test_latest_versions_shuffles_and_sorts_non_skewed_keys_once(spark, small_dir):
    plan = final_plan(get_latest_versions(read_tickets(spark, small_dir)))
    non_skewed_branch = plan.partition("LeftAnti")[0]
    assert (
        count_shuffles_and_sorts(non_skewed_branch) == (1, 1)
        and "SortMergeJoin" not in plan
    )


def test_corrections_filter_tickets_with_one_semi_join(spark, small_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(
        comparison,
        "materialize",
        lambda rows: plans.append(final_plan(rows)) or materialize(rows),
    )
    result = comparison.count_corrections_by_column(
        read_tickets(spark, small_dir), read_ticket_feed(spark, small_dir)
    )
    [plan] = [
        plan for plan in (*plans, final_plan(result)) if "tickets.parquet" in plan
    ]
    assert plan.count("tickets.parquet") == plan.count(
        "LeftSemi"
    ) == 1 and count_shuffles_and_sorts(plan) == (2, 2)


def test_quantiles_preaggregate_counts_per_day_before_shuffle(spark, small_dir):
    first_shuffle = final_plan(approx_overdue_quantiles(spark, small_dir)).rpartition(
        "Exchange hashpartitioning"
    )[2]
    shuffle_keys, _, child_plan = first_shuffle.partition("\n")
    assert shuffle_keys.count("#") == 3 and "partial_count" in child_plan
