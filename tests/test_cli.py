"""Tests for the command-line interface, using synthetic extracts."""

import pyarrow.parquet as pq
import pytest

from curbstone.catalog import get_all_queries
from curbstone.cli import main
from curbstone.plans.loading import ticket_table
from curbstone.sources.store import StoredTable
from tests.support import arrow_table, make_delivery, make_df, ticket, tuples

pytestmark = pytest.mark.usefixtures("spark")


def write_extract(extract_dir, file_name, *lines):
    extract_dir.mkdir(exist_ok=True)
    (extract_dir / file_name).write_text(
        "\n".join(["Summons Number,Issue Date,Issuing Agency", *lines])
    )
    return str(extract_dir)


def test_list_describes_every_query(capsys):
    main(["list"])
    entries = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert list(dict(entries)) == list(get_all_queries())


def test_load_refresh_and_publish(spark, tmp_path):
    table_dir = str(tmp_path / "table")
    reports_dir = str(tmp_path / "reports")
    write_extract(tmp_path / "old", "a_fy2021.csv", "1,1/1/2021,T")
    main(
        [
            "load",
            "--extracts",
            write_extract(tmp_path / "old", "a_fy2022.csv", "2,1/1/2022,P"),
            "--table",
            table_dir,
        ]
    )
    extract_dir = write_extract(
        tmp_path / "new", "b_fy2022.csv", "3,1/1/2022,V", "4,1/2/2022,V"
    )
    main(
        [
            "refresh",
            "--extracts",
            extract_dir,
            "--table",
            table_dir,
            "--fiscal-year",
            "2022",
        ]
    )
    main(["publish", "--table", table_dir, "--output", reports_dir])
    assert tuples(StoredTable(spark, f"{reports_dir}/agency_counts").read()) == [
        ("V", 2, 1),
        ("T", 1, 2),
    ]


def test_publish_selected_years_in_legacy_mode(spark, tmp_path):
    table = ticket_table(spark, str(tmp_path / "table"))
    reports_dir = str(tmp_path / "reports")
    table.write(
        make_df(
            spark,
            "tickets",
            [ticket(), ticket(issue_date="7/4/2019", vehicle_expiration_date=20191231)],
        )
    )
    main(
        [
            "publish",
            "--table",
            table.path,
            "--output",
            reports_dir,
            "--years",
            "2019",
            "--legacy",
        ]
    )
    assert tuples(StoredTable(spark, f"{reports_dir}/expired_percent").read()) == [
        (2019, 1, 1, 100.0)
    ]


def test_update_refreshes_reports_and_preserves_first_snapshot(spark, tmp_path):
    table = ticket_table(spark, str(tmp_path / "table"))
    inbox_dir = str(tmp_path / "inbox")
    table.write(make_df(spark, "tickets", [ticket()]))
    make_df(spark, "ticket_feed", [make_delivery(1, issuing_agency="V")]).write.parquet(
        inbox_dir
    )
    main(
        [
            "update",
            "--table",
            table.path,
            "--deliveries",
            inbox_dir,
            "--output",
            str(tmp_path),
        ]
    )
    snapshots = [
        StoredTable(spark, f"{tmp_path}/{name}/agency_counts").read()
        for name in ("first", "current")
    ]
    assert list(map(tuples, snapshots)) == [[("T", 1, 1)], [("V", 1, 1)]]


def test_ingest_is_idempotent(spark, tmp_path):
    landing_dir = write_extract(tmp_path / "landing", "a_fy2021.csv", "1,1/1/2021,T")
    for _ in range(2):
        main(["ingest", "--landing", landing_dir, "--output", str(tmp_path / "job")])
    assert StoredTable(spark, str(tmp_path / "job" / "tickets")).read().count() == 1


def stream(base_dir, job, *options):
    (base_dir / "inbox").mkdir(exist_ok=True)
    pq.write_table(
        arrow_table("ticket_feed", [make_delivery(1)]), base_dir / "inbox" / "1.parquet"
    )
    main(
        [
            "stream",
            job,
            "--inbox",
            str(base_dir / "inbox"),
            "--output",
            str(base_dir / job),
            *options,
        ]
    )


def test_stream_prints_result(tmp_path, capsys):
    stream(tmp_path, "hourly-counts")
    assert "2021-07-04" in capsys.readouterr().out


def test_predict_and_merge_streams_use_saved_model_and_table(spark, tmp_path, capsys):
    table = ticket_table(spark, str(tmp_path / "table"))
    table.write(make_df(spark, "tickets", [ticket(violation_county="Hill County")]))
    main(
        [
            "train",
            "naive_bayes",
            "--table",
            table.path,
            "--output",
            str(tmp_path / "model"),
        ]
    )
    stream(tmp_path, "predict", "--using", str(tmp_path / "model"))
    assert "Hill County" in capsys.readouterr().out
    stream(tmp_path, "merge", "--using", table.path)
    assert "updated" in capsys.readouterr().out


def test_predict_stream_requires_using_option(tmp_path):
    with pytest.raises(SystemExit):
        stream(tmp_path, "predict")


def test_query_output_survives_scratch_cleanup(spark, small_dir, tmp_path):
    main(
        [
            "query",
            "make_code_lift",
            "--data",
            small_dir,
            "--output",
            str(tmp_path / "lift"),
            "--format",
            "csv",
        ]
    )
    assert spark.read.csv(str(tmp_path / "lift"), header=True).count() > 100
