"""Tests for the snapshot comparison steps that process full ticket rows."""

import pytest

from curbstone.cleaning.prepare import raw_preview
from curbstone.plans.editions import diff_snapshots
from curbstone.sources.tables import read_tickets
from tests.support import final_plan, make_df, ticket, tuples, write_tables


def test_preview_filters_scan_by_summons_number_upper_bound(spark, tmp_path):
    rows = [
        ticket(summons_number=number, plate_id=plate)
        for number in (None, 9, 7, 5)
        for plate in "BA"
    ]
    preview_df = raw_preview(
        read_tickets(spark, write_tables(tmp_path, tickets=rows)), 3
    )
    assert [row[:2] for row in tuples(preview_df)] == [(5, "A"), (5, "B"), (7, "A")]
    assert "<= 7)" in final_plan(preview_df)


@pytest.mark.parametrize("numbers", [[], [None], [4, None, None]])
def test_preview_includes_null_summons_numbers_last(spark, numbers):
    raw_df = make_df(
        spark,
        "tickets",
        [ticket(summons_number=number) for number in reversed(numbers)],
    )
    assert [row.summons_number for row in raw_preview(raw_df, 3).collect()] == numbers


def test_snapshot_diff_matches_rows_on_single_null_safe_key(spark):
    null_plate = ticket(plate_id=None)
    empty_plate = ticket(plate_id="")
    old, new = (
        {"tickets": make_df(spark, "tickets", rows)}
        for rows in ([null_plate] * 3, [null_plate, empty_plate])
    )
    diff_df = diff_snapshots(old, new)
    assert tuples(diff_df) == [("tickets", 3, 3, 2, 2, 1, 2)]
    assert (
        final_plan(diff_df)
        .partition("Exchange hashpartitioning")[2]
        .partition("\n")[0]
        .count("#")
        == 1
    )
