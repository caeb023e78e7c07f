"""Tests for streaming jobs with out-of-order data, duplicate deliveries and restarts. All deliveries are synthetic."""

from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from curbstone.sources.feed import stream_deliveries
from curbstone.sources.scratch import scratch_root
from curbstone.streaming import counts, expiry, runs, tickets
from curbstone.streaming.extracts import extract_loader
from tests.support import arrow_table, make_delivery, stopping, tuples


class FeedHarness:
    """Writes deliveries to a source directory and runs a job on them, rebuilding it each time to simulate a restart."""

    def __init__(self, spark, base_dir, job_factory):
        self.spark = spark
        self.folder = base_dir
        self.build = job_factory
        self.inbox = base_dir / "inbox"
        self.inbox.mkdir()

    def deliver(self, *deliveries):
        if deliveries:
            file_name = f"{len(list(self.inbox.iterdir()))}.parquet"
            pq.write_table(
                arrow_table("ticket_feed", deliveries), self.inbox / file_name
            )
        job = self.build(
            stream_deliveries(self.spark, str(self.inbox)), str(self.folder / "job")
        )
        job.catch_up()
        return sorted(tuples(job.result()), key=repr)


def delete_last_commit(base_dir):
    """Delete each checkpoint's latest commit to simulate a crash just after the last batch's output was written."""
    for commits_dir in base_dir.rglob("commits"):
        last_batch_id = max(
            int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()


def test_correction_retracts_ticket_from_original_month(spark, tmp_path):
    feed = FeedHarness(spark, tmp_path, expiry.expired_percent)
    assert feed.deliver(make_delivery(1, issue_date="7/4/2023")) == [
        (2023, 7, 1, 1, 100.0)
    ]
    assert feed.deliver(make_delivery(2, issue_date="6/4/2021")) == [
        (2021, 6, 1, 0, 0.0)
    ]
    assert feed.deliver(make_delivery(3, received_at="2023-07-31")) == [
        (2021, 6, 1, 0, 0.0)
    ]
    assert feed.deliver(make_delivery(4, issue_date="unknown")) == []


def test_correction_preserves_other_tickets_with_same_state_key(spark, tmp_path):
    numbers = [-1, 0, 1, expiry.NUMBERS_PER_KEY - 1, expiry.NUMBERS_PER_KEY]
    feed = FeedHarness(spark, tmp_path, expiry.expired_percent)
    feed.deliver(
        *(
            make_delivery(i, summons_number=number, issue_date="7/4/2023")
            for i, number in enumerate(numbers)
        )
    )
    corrected_rows = feed.deliver(
        make_delivery(9, summons_number=1, issue_date="6/4/2021")
    )
    assert sorted(corrected_rows) == [(2021, 6, 1, 0, 0.0), (2023, 7, 4, 4, 100.0)]


def test_late_ticket_merges_two_runs(spark, tmp_path):
    def make_event(day):
        return make_delivery(day, issue_date=f"7/{day}/2023")

    def make_run(first_day, last_day, n):
        return "ABC123", "XW", date(2023, 7, first_day), date(2023, 7, last_day), n

    feed = FeedHarness(spark, tmp_path, runs.vehicle_runs)
    assert feed.deliver(
        make_event(1), make_event(2), make_event(16), make_event(17), make_event(25)
    ) == [make_run(1, 2, 2), make_run(16, 17, 2)]
    assert feed.deliver(make_event(9)) == [make_run(1, 17, 5)]


def test_ranking_is_published_after_each_batch(spark, tmp_path):
    feed = FeedHarness(spark, tmp_path, partial(counts.top_codes, k=1))
    assert feed.deliver(
        make_delivery(1, violation_code=5), make_delivery(2, violation_code=9)
    ) == [(2021, 5, 1, 1)]
    assert feed.deliver(make_delivery(3, violation_code=9)) == [(2021, 9, 2, 1)]


def test_deliveries_with_invalid_dates_are_quarantined_once(spark, tmp_path):
    feed = FeedHarness(spark, tmp_path, tickets.prepared_deliveries)
    feed.deliver(make_delivery(1), make_delivery(2, issue_date="soon"))
    assert [row[0] for row in feed.deliver(make_delivery(2, issue_date="soon"))] == [1]
    quarantine_df = spark.read.parquet(str(tmp_path / "job" / "quarantine" / "rows"))
    assert tuples(quarantine_df.select("delivery_id", "issue_date")) == [(2, "soon")]


def test_job_preserves_session_config(spark, tmp_path):
    conf_before = spark.conf.getAll
    FeedHarness(spark, tmp_path, counts.hourly_counts).deliver(make_delivery(1))
    assert spark.conf.getAll == conf_before


def test_batch_cleans_up_scratch_directories(spark, tmp_path):
    paths_before = set(Path(scratch_root(spark)).glob("*"))
    assert FeedHarness(spark, tmp_path, expiry.expired_percent).deliver(
        make_delivery(1)
    )
    assert set(Path(scratch_root(spark)).glob("*")) == paths_before


def test_extracts_are_loaded_exactly_once_across_failures(spark, tmp_path):
    landing_dir = tmp_path / "landing"

    def run_loader():
        loader = extract_loader(
            spark, str(landing_dir), str(tmp_path / "job"), max_files_per_batch=1
        )
        loader.catch_up()
        return sorted(
            tuples(loader.result().select("file_name", "summons_number", "plate_id"))
        )

    assert run_loader() == []
    (landing_dir / "a.csv").write_text("Summons Number,Plate ID\n1,A\n1,A\n")
    (landing_dir / "b [1].csv").write_text("Plate ID,Summons Number\nB,2\n")
    with stopping(after=1):
        run_loader()
    expected = [("a.csv", 1, "A"), ("a.csv", 1, "A"), ("b [1].csv", 2, "B")]
    assert run_loader() == expected

    delete_last_commit(tmp_path)
    (landing_dir / "c.csv").write_text("Summons Number\n3\n")
    assert run_loader() == [*expected, ("c.csv", 3, None)]
