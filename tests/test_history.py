"""Tests for how often incremental history updates shuffle full ticket rows."""

import pytest

from curbstone.plans import buckets, history, queries
from curbstone.sources.scratch import materialize
from curbstone.sources.store import StoredTable
from curbstone.statements import load_statement
from tests.support import (
    assert_same_rows,
    make_delivery,
    connect_duckdb,
    final_plan,
    make_df,
    ticket,
    tuples,
)


@pytest.fixture
def started(spark, tmp_path):
    table = history.TicketHistory(spark, str(tmp_path))
    table.start_from(
        make_df(
            spark, "tickets", [ticket(summons_number=number) for number in range(200)]
        )
    )
    return table


def test_non_skewed_keys_are_versioned_in_one_shuffle(spark, started, monkeypatch):
    plans = []
    monkeypatch.setattr(
        buckets,
        "materialize",
        lambda rows: plans.append(final_plan(rows)) or materialize(rows),
    )
    started.apply(
        make_df(
            spark,
            "ticket_feed",
            [make_delivery(1, plate_id="NEW")] * 2
            + [make_delivery(2), make_delivery(3)],
        )
    )
    versions_df = (
        started.read().where("summons_number = 1").select("version", "delivery_id")
    )
    assert_same_rows(tuples(versions_df), [(1, None), (2, 1), (3, 2)])
    assert (
        plans[-1].count("Union")
        == plans[-1].partition("Union")[0].count("ENSURE_REQUIREMENTS")
        == 1
    )


def test_skewed_key_versions_match_reference_sql(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(history, "MOST_RECORDS_TOGETHER", 2)
    expected = (
        connect_duckdb(awkward_dir)
        .sql(load_statement("plans", "ticket_history"))
        .fetchall()
    )
    assert_same_rows(tuples(queries.ticket_history(spark, awkward_dir)), expected)


@pytest.mark.parametrize(("fewest_rows", "compacted"), [(10, False), (1000, True)])
def test_excess_files_are_compacted_only_when_small(
    spark, started, monkeypatch, fewest_rows, compacted
):
    plans, draft = [], StoredTable._draft
    monkeypatch.setattr(
        StoredTable,
        "_draft",
        lambda self, rows: plans.append(final_plan(rows)) or draft(self, rows),
    )
    monkeypatch.setattr(buckets, "MOST_FILES_PER_BUCKET", 0)
    monkeypatch.setattr(buckets, "FEWEST_ROWS_PER_FILE", fewest_rows)
    started.apply(make_df(spark, "ticket_feed", [make_delivery(1, plate_id="NEW")]))
    assert ["REBALANCE" in plan for plan in plans] == [
        compacted
    ] and started.read().count() == 201
