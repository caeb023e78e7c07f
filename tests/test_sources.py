"""Tests for stored tables, scratch storage and CSV extracts. The extracts and their defects are synthetic."""

import gzip
import json
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from curbstone.quality.extracts import infer_schemas, validate_lines
from curbstone.sources import files, scratch
from curbstone.sources.archive import ExtractArchive
from curbstone.sources.extracts import read_extracts, write_extracts
from curbstone.sources.feed import split_by_receipt_time
from curbstone.sources.store import StoredTable
from curbstone.sources.tables import read_extract_lines, read_ticket_feed, read_tickets
from tests.support import (
    assert_same_rows,
    make_df,
    make_archive_rows,
    setting,
    stopping,
    tuples,
)


def make_range_df(spark, start, end):
    return spark.range(start, end).select((F.col("id") % 2).alias("part"), "id")


def with_injected_failure(df):
    return df.withColumn(
        "id",
        F.when(F.col("id") > 10, F.raise_error(F.lit("stopped"))).otherwise(
            F.col("id")
        ),
    )


class TestStoredTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = StoredTable(spark, str(tmp_path / "table [1]"), partition_by="part")
        table.write(make_range_df(spark, 0, 4))
        return table

    def test_write_replaces_all_partitions(self, spark, table):
        table.write(make_range_df(spark, 7, 8))
        assert tuples(table.read()) == [(1, 7)]

    def test_append_preserves_existing_rows(self, spark, table):
        table.append(make_range_df(spark, 4, 6))
        assert_same_rows(tuples(table.read()), tuples(make_range_df(spark, 0, 6)))

    def test_replace_partitions_preserves_other_partition_files(self, spark, table):
        untouched_files = {
            path for path in table.read().inputFiles() if "part=0" in path
        }
        table.replace_partitions(make_range_df(spark, 7, 8))
        assert_same_rows(tuples(table.read()), [(0, 0), (0, 2), (1, 7)])
        assert untouched_files < set(table.read().inputFiles())

    def test_failed_write_preserves_previous_version(self, spark, table):
        with pytest.raises(Exception, match="stopped"):
            table.write(with_injected_failure(make_range_df(spark, 5, 15)))
        assert table.read().count() == 4
        table.append(make_range_df(spark, 4, 6))
        assert table.read().count() == 6

    def test_can_overwrite_table_being_read(self, table):
        table.write(table.read().where("id > 2"))
        assert tuples(table.read()) == [(1, 3)]

    def test_empty_table_preserves_schema(self, spark, table):
        table.write(make_range_df(spark, 0, 0))
        assert (
            table.exists()
            and table.read().columns == ["part", "id"]
            and table.read().isEmpty()
        )

    def test_direct_parquet_read_returns_only_current_rows(self, spark, table):
        def read_parquet_ids():
            return sorted(
                row.id
                for row in spark.read.parquet(files.escape_glob(table.path)).collect()
            )

        table.write(make_range_df(spark, 0, 4))
        assert read_parquet_ids() == [0, 1, 2, 3]
        table.replace_partitions(make_range_df(spark, 7, 8))
        with stopping(after=0):
            table.write(make_range_df(spark, 20, 30))
        assert read_parquet_ids() == [0, 2, 7]
        table.replace_partitions(make_range_df(spark, 8, 9))
        assert read_parquet_ids() == [7, 8]

    def test_read_recovers_write_interrupted_after_manifest_commit(self, spark, table):
        with mock.patch.object(
            files, "move", side_effect=OSError("stopped")
        ), pytest.raises(OSError):
            table.write(make_range_df(spark, 7, 8))
        assert tuples(table.read()) == [(1, 7)]

    def test_read_does_not_scan_full_manifest_history(self, table):
        manifest_dir = Path(table.path) / "_manifests"
        first_manifest = json.loads((manifest_dir / "1.json").read_text())
        for version in range(2, 3001):
            folders = first_manifest["folders"][: 1 if version == 3000 else 2]
            (manifest_dir / f"{version}.json").write_text(
                json.dumps({**first_manifest, "number": version, "folders": folders})
            )
        with mock.patch.object(files, "exists", wraps=files.exists) as mock_exists:
            assert table.read().count() == 2
        assert mock_exists.call_count < 30

    def test_missing_table(self, spark, tmp_path):
        table = StoredTable(spark, str(tmp_path / "missing"))
        assert not table.exists() and table.read(or_empty="id int").isEmpty()
        with pytest.raises(FileNotFoundError):
            table.read()


class TestScratch:
    def test_materialize_writes_to_shared_directory(self, spark, tmp_path, monkeypatch):
        # The real config value cannot be changed after Spark starts.
        monkeypatch.setattr(
            scratch, "SHARED_FOLDER_SETTING", "a.setting.that.can.change"
        )
        with setting(spark, scratch.SHARED_FOLDER_SETTING, str(tmp_path)):
            materialized_df = scratch.materialize(spark.range(3))
        assert materialized_df.count() == 3 and all(
            str(tmp_path) in path for path in materialized_df.inputFiles()
        )

    def test_raises_on_cluster_without_shared_directory(self, spark, monkeypatch):
        monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "a.setting.that.is.unset")
        monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
        monkeypatch.setattr(spark.sparkContext, "master", "yarn")
        with pytest.raises(RuntimeError, match="all executors can reach"):
            scratch.scratch_folder(spark, "step")

    def test_removes_only_directories_created_within_context(self, spark):
        existing_df = scratch.materialize(spark.range(3))
        with scratch.temporary_scratch(spark):
            scratch_dir = scratch.scratch_folder(spark, "step")
            spark.range(3).write.parquet(scratch_dir)
        assert not Path(scratch_dir).exists() and existing_df.count() == 3


class TestExtracts:
    def test_each_file_is_parsed_with_its_own_header(self, spark, tmp_path):
        (tmp_path / "a_fy2020.csv").write_text(
            'Summons Number,Plate ID\n1,"A,""1"""\n2\n3.0,NULL,surplus\n'
        )
        (tmp_path / "b +1_fy2021.csv").write_bytes(
            "\ufeff\r\nPLATE ID ,Paint,Summons Number\r\n B ,red,4\r\n".encode()
        )
        (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b'Plate ID\n""\nPlate ID\n'))
        (tmp_path / "empty_fy2022.csv").write_text("")
        loaded_df = read_extracts(spark, str(tmp_path)).select(
            "file_name", "fiscal_year", "summons_number", "plate_id"
        )
        expected = [
            ("a_fy2020.csv", 2020, 1, 'A,"1"'),
            ("a_fy2020.csv", 2020, 2, None),
            ("a_fy2020.csv", 2020, None, "NULL"),
            ("b +1_fy2021.csv", 2021, 4, " B "),
            ("c.csv.gz", None, None, None),
            ("c.csv.gz", None, None, "Plate ID"),
        ]
        assert_same_rows(tuples(loaded_df), expected)

    def test_large_file_is_split_across_partitions(self, spark, tmp_path):
        lines = "".join(f"P{number},{number}\n" for number in range(2000))
        (tmp_path / "large.csv").write_text(f"Plate ID,Summons Number\n{lines}")
        with setting(spark, "spark.sql.files.maxPartitionBytes", "2000"):
            loaded_rows = (
                read_extracts(spark, str(tmp_path))
                .select("summons_number", F.spark_partition_id())
                .collect()
            )
        assert sorted(number for number, _ in loaded_rows) == list(range(2000))
        assert len({partition_id for _, partition_id in loaded_rows}) > 5

    def test_multipart_restore_matches_archive(self, spark, awkward_dir, tmp_path):
        archive = ExtractArchive.open(read_extract_lines(spark, awkward_dir))
        archive.restore(str(tmp_path), lines_per_part=25)
        assert len(list(tmp_path.glob("file_name=A_fy2020.csv/part=*"))) > 4
        assert_same_rows(
            tuples(read_extracts(spark, str(tmp_path)).drop("file_name")),
            tuples(archive.tickets()),
        )

    def test_tickets_round_trip_through_csv(self, spark, small_dir, tmp_path):
        tickets = read_tickets(spark, small_dir)
        write_extracts(tickets, str(tmp_path / "csv"))
        loaded_df = read_extracts(spark, str(tmp_path / "csv"))
        assert_same_rows(
            tuples(loaded_df.drop("file_name")), tuples(tickets.replace("", None))
        )

    def test_file_and_archive_readers_handle_byte_order_mark_consistently(
        self, spark, tmp_path
    ):
        extracts = {
            "a_fy2023.csv": ["\ufeffSummons Number,Issue Date", "1,1/1/2023"],
            "b_fy2023.csv": ['\ufeff"Summons Number",Issue Date', '"2",1/2/2023'],
            "c_fy2023.csv": ["\ufeff", "Summons Number,Issue Date", "3,1/3/2023"],
        }
        for name, lines in extracts.items():
            (tmp_path / name).write_text("\n".join(lines), encoding="utf-8")
        archive = ExtractArchive.open(
            make_df(spark, "extract_lines", make_archive_rows(extracts))
        )
        loaded_rows = tuples(read_extracts(spark, str(tmp_path)).drop("file_name"))
        assert sorted(row[0] for row in loaded_rows) == [1, 2, 3]
        assert_same_rows(tuples(archive.tickets()), loaded_rows)
        assert [row.reason for row in validate_lines(archive).collect()] == [None] * 3
        assert {row.header for row in infer_schemas(archive).collect()} == {
            "Summons Number",
            "Issue Date",
        }

    def test_header_detection_reads_only_start_of_file(self, spark, tmp_path):
        # The file is deliberately truncated so that a full read would fail.
        (tmp_path / "long.csv.gz").write_bytes(
            gzip.compress(b"Plate ID\n" + b"ABC123\n" * 2_000_000, 1)[:-100]
        )
        assert "plate_id" in read_extracts(spark, str(tmp_path)).columns


def test_split_by_receipt_time_includes_each_delivery_exactly_once(spark, awkward_dir):
    feed = read_ticket_feed(spark, awkward_dir)
    batches = [tuples(batch) for batch in split_by_receipt_time(feed, 4)]
    assert sum(map(bool, batches)) > 1
    assert_same_rows([row for batch in batches for row in batch], tuples(feed))
