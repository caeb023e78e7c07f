"""Tests for multi-step pipelines, including idempotency and recovery from interrupted runs."""

import math
from collections import Counter

import pytest

from curbstone.catalog import PACKAGES
from curbstone.operators.lookup import BROADCAST_LIMIT_SETTING
from curbstone.plans import analysis, loading, publishing, queries
from curbstone.plans.history import TicketHistory
from curbstone.plans.upsert import MergedTickets
from curbstone.sources.archive import ExtractArchive
from curbstone.sources.store import StoredTable
from curbstone.sources.tables import read_extract_lines, read_ticket_feed, read_tickets
from curbstone.statements import has_statement, load_statement
from tests import awkward
from tests.support import (
    run_sql,
    assert_same_rows,
    make_delivery,
    connect_duckdb,
    final_plan,
    make_df,
    setting,
    stopping,
    ticket,
    tuples,
    write_tables,
)


def expected_rows(connection, name):
    [package] = [package for package in PACKAGES if has_statement(package, name)]
    return connection.sql(load_statement(package, name)).fetchall()


@pytest.fixture(scope="module")
def extracts_dir(spark, awkward_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("extracts"))
    ExtractArchive.open(read_extract_lines(spark, awkward_dir)).restore(output_dir)
    return output_dir


def test_load_is_idempotent(spark, awkward_dir, extracts_dir, tmp_path):
    table = loading.ticket_table(spark, str(tmp_path))
    loading.load(table, extracts_dir)
    loading.load(table, extracts_dir)
    assert_same_rows(
        tuples(table.read()),
        expected_rows(connect_duckdb(awkward_dir), "load_extracts"),
    )


def test_refresh_overwrites_only_target_year_and_skips_year_without_data(
    spark, tmp_path
):
    def make_tickets(summons_number, *years):
        return make_df(
            spark,
            "tickets",
            [ticket(summons_number=summons_number, fiscal_year=year) for year in years],
        )

    table = loading.ticket_table(spark, str(tmp_path))
    table.write(make_tickets(1, 2022, 2023, 2023))
    loading.refresh(table, make_tickets(2, 2022, 2023), 2023)
    loading.refresh(table, make_tickets(2, 2022, 2023), 2023)
    loading.refresh(table, make_tickets(3, 2022), 2023)
    assert_same_rows(
        tuples(table.read().select("fiscal_year", "summons_number")),
        [(2022, 1), (2023, 2)],
    )


def out_of_order_batches(spark):
    feed = awkward.generate_tables()["ticket_feed"]
    return [
        make_df(spark, "ticket_feed", batch)
        for batch in (feed[300:], feed[:100], [], feed[100:300], feed[300:])
    ]


class TestMergedTickets:
    @pytest.mark.parametrize(
        "limit", ["67108864", "700"], ids=["one group of buckets", "several groups"]
    )
    def test_result_is_independent_of_batching_order_and_replays(
        self, spark, awkward_dir, tmp_path, limit
    ):
        table = MergedTickets(spark, str(tmp_path))
        table.start_from(read_tickets(spark, awkward_dir))
        with setting(spark, BROADCAST_LIMIT_SETTING, limit):
            for batch in out_of_order_batches(spark):
                table.merge(batch)
        merged_df = table.read().drop("fiscal_year", "received_at")
        assert_same_rows(
            tuples(merged_df),
            expected_rows(connect_duckdb(awkward_dir), "upsert_ticket_feed"),
        )
        null_key_df = (
            read_ticket_feed(spark, awkward_dir)
            .where("summons_number IS NULL")
            .distinct()
        )
        assert_same_rows(tuples(table.unnumbered()), tuples(null_key_df))

    @pytest.mark.parametrize("finished_writes", range(2))
    def test_interrupted_merge_is_atomic(self, spark, tmp_path, finished_writes):
        def read_rows():
            return sorted(
                tuples(table.read().select("summons_number", "status", "fiscal_year"))
            )

        table = MergedTickets(spark, str(tmp_path))
        table.start_from(make_df(spark, "tickets", [ticket()] * 2))
        batch = make_df(
            spark,
            "ticket_feed",
            [
                make_delivery(i, summons_number=number)
                for i, number in enumerate([1, 2, None])
            ],
        )
        before = read_rows()
        after = [(1, "updated", 2022), (2, "inserted", 2024)]
        with stopping(after=finished_writes):
            table.merge(batch)
        assert read_rows() == before
        table.merge(batch)
        assert read_rows() == after

    def test_small_batch_rewrites_one_bucket_without_shuffling_it(
        self, spark, tmp_path, monkeypatch
    ):
        table = MergedTickets(spark, str(tmp_path))
        table.start_from(
            make_df(
                spark,
                "tickets",
                [ticket(summons_number=number) for number in range(200)],
            )
        )
        files_before = set(table.read().inputFiles())
        plans = []
        original_draft = StoredTable._draft
        monkeypatch.setattr(
            StoredTable,
            "_draft",
            lambda instance, df: plans.append(final_plan(df))
            or original_draft(instance, df),
        )
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            table.merge(make_df(spark, "ticket_feed", [make_delivery(1)]))
        [plan] = plans
        assert (
            "SortMergeJoin" not in plan
            and "Exchange" not in plan.partition("BroadcastQueryStage")[0]
        )
        assert (
            len(files_before - set(table.read().inputFiles())) == 1 < len(files_before)
        )
        assert (
            spark.read.parquet(str(tmp_path / "tickets"))
            .where("status = 'updated'")
            .count()
            == 1
        )
        assert "Join" not in final_plan(table.read())

    def test_all_reports_can_be_published_from_the_merged_table(self, spark, tmp_path):
        table = MergedTickets(spark, str(tmp_path))
        table.start_from(make_df(spark, "tickets", [ticket(fiscal_year=2023)]))
        table.merge(
            make_df(
                spark,
                "ticket_feed",
                [make_delivery(1, violation_description="Corrected")],
            )
        )
        reports = publishing.publish(table.read(), str(tmp_path / "reports"))
        assert tuples(reports["top_descriptions"]) == [("Corrected", 1, 1)]


class TestTicketHistory:
    def test_result_is_independent_of_batching_order_and_replays(
        self, spark, awkward_dir, tmp_path
    ):
        history = TicketHistory(spark, str(tmp_path))
        history.start_from(read_tickets(spark, awkward_dir))
        for batch in out_of_order_batches(spark):
            history.apply(batch)
        assert_same_rows(
            tuples(history.read()),
            expected_rows(connect_duckdb(awkward_dir), "ticket_history"),
        )

    def test_late_delivery_turns_noop_update_into_new_version(self, spark, tmp_path):
        history = TicketHistory(spark, str(tmp_path))
        history.start_from(make_df(spark, "tickets", [ticket()]))
        history.apply(make_df(spark, "ticket_feed", [make_delivery(1, "2023-09-01")]))
        assert history.read().count() == 1
        history.apply(
            make_df(
                spark, "ticket_feed", [make_delivery(2, "2023-08-01", plate_id="NEW")]
            )
        )
        snapshots = [
            tuples(history.as_of(f"2023-0{month}-01").select("version", "plate_id"))
            for month in (7, 8, 9)
        ]
        assert snapshots == [[(1, "ABC123")], [(2, "NEW")], [(3, "ABC123")]]


def test_correction_regroups_ticket_in_updated_reports(spark, tmp_path):
    tickets = [
        ticket(),
        ticket(),
        ticket(summons_number=2),
        ticket(summons_number=3, issue_date="1/1/2020"),
    ]
    feed = [
        make_delivery(1, issue_date="7/4/2023"),
        make_delivery(2, "2023-09-01", summons_number=4, issuing_agency=None),
    ]
    metrics = queries.update_reports_from_feed(
        spark, write_tables(tmp_path, tickets=tickets, ticket_feed=feed)
    )
    metrics = {row.report: row[1:] for row in metrics.collect()}
    assert len(metrics) == 16
    assert metrics["holiday_counts"] == metrics["expired_percent"] == (1, 3, 2, 3, 2, 1)
    assert metrics["agency_counts"] == (1, 3, 2, 3, 2, 1)
    assert metrics["top_streets"] == (1, 3, 1, 3, 0, 0)


def test_legacy_run_differs_only_in_outputs_affected_by_legacy_rules(spark, tmp_path):
    tickets = (
        [ticket()] * 3
        + [ticket(vehicle_expiration_date=20211130)] * 2
        + [ticket(violation_county="QNS")]
    )
    rows = queries.reconcile_legacy_run(
        spark, write_tables(tmp_path, tickets=tickets)
    ).collect()
    assert len(rows) == 20 and all(
        row.corrected_rows == row.legacy_rows for row in rows
    )
    assert {row.output_name: row[2:] for row in rows if row.differing != 0} == {
        "prepare_tickets": (6, 2),
        "model_input": (6, 1),
        "expired_percent": (1, 1),
        "compare_models": (4, None),
    }


def test_republishing_overwrites_previous_reports(spark, awkward_dir, tmp_path):
    publishing.publish(make_df(spark, "tickets", [ticket()]), str(tmp_path))
    reports = publishing.publish(read_tickets(spark, awkward_dir), str(tmp_path))
    metrics = {row.report: row for row in publishing.summarise(reports).collect()}
    assert len(metrics) == 17 and set(metrics) == {
        report_dir.name for report_dir in tmp_path.iterdir()
    }
    for name, report in reports.items():
        expected = expected_rows(connect_duckdb(awkward_dir), name)
        assert_same_rows(
            tuples(StoredTable(spark, str(tmp_path / name)).read()), expected
        )
        count_index = report.columns.index(
            "total" if name == "expired_percent" else "n"
        )
        assert metrics[name][1:] == (
            len(expected),
            sum(row[count_index] for row in expected),
        )


def test_empty_reports_have_zero_counts(spark, empty_dir):
    assert [row[1:] for row in queries.publish_reports(spark, empty_dir).collect()] == [
        (0, 0)
    ] * 17


def test_resumed_analysis_writes_only_missing_outputs(
    spark, awkward_dir, extracts_dir, tmp_path
):
    # The first write stores the run settings.
    with stopping(after=1 + 6):
        analysis.run_analysis(spark, extracts_dir, str(tmp_path))
    manifests_before = set(tmp_path.glob("*/_manifests/*.json"))
    row_counts = dict(
        analysis.run_analysis(spark, extracts_dir, str(tmp_path)).collect()
    )
    manifests = set(tmp_path.glob("*/_manifests/*.json"))
    assert (
        len(manifests_before) == 6
        and manifests_before < manifests
        and len(manifests) == len(row_counts) + 1 == 24
    )
    assert StoredTable(spark, str(tmp_path / "raw_preview")).read().count() == 20
    with pytest.raises(ValueError, match="other settings"):
        analysis.run_analysis(spark, extracts_dir, str(tmp_path), years=[2021])

    connection = connect_duckdb(awkward_dir)
    connection.register(
        "tickets",
        connection.sql(load_statement("plans", "load_extracts")).to_arrow_table(),
    )
    assert row_counts.pop("compare_models") == 4
    assert row_counts.pop("combined_predictions") == row_counts["model_input"]
    for name, row_count in row_counts.items():
        expected = expected_rows(connection, name)
        assert row_count == len(expected)
        assert_same_rows(
            tuples(StoredTable(spark, str(tmp_path / name)).read()), expected
        )


def test_analysis_handles_empty_input(spark, empty_dir):
    row_counts = dict(queries.full_analysis_run(spark, empty_dir).collect())
    assert len(row_counts) == 23
    assert {name: n for name, n in row_counts.items() if n} == {
        "correlation_matrix": 576,
        "compare_models": 4,
    }


def test_development_sample_is_unbiased_subset_of_tickets(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(queries, "DEVELOPMENT_SAMPLE_ROWS", 300)
    sample_counts = Counter(tuples(queries.development_sample(spark, awkward_dir)))
    population_counts = Counter(run_sql(awkward_dir, "FROM tickets"))
    assert sample_counts.total() == 300 and sample_counts <= population_counts
    [(most_common_row, frequency)] = population_counts.most_common(1)
    expected = 300 * frequency / population_counts.total()
    assert abs(sample_counts[most_common_row] - expected) <= 4 * math.sqrt(expected)


def test_development_sample_preserves_year_and_agency_distributions(
    spark, medium_dir, monkeypatch
):
    monkeypatch.setattr(queries, "DEVELOPMENT_SAMPLE_ROWS", 5000)
    sample = queries.development_sample(spark, medium_dir).collect()
    for column in ("fiscal_year", "issuing_agency"):
        sample_counts = Counter(row[column] for row in sample)
        population_counts = Counter(
            run_sql(medium_dir, f"SELECT {column} FROM tickets")
        )
        for (value,), n in population_counts.items():
            expected = 5000 * n / population_counts.total()
            assert abs(sample_counts[value] - expected) <= 5 * math.sqrt(expected) + 3
