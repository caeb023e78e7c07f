"""Helpers for building small test inputs and comparing results. All tickets built here are synthetic."""

import math
import re
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from curbstone import schema
from curbstone.operators import lookup
from curbstone.sources import files
from curbstone.statements import with_definitions

TABLES = {
    "tickets": schema.TICKETS,
    "ticket_feed": schema.TICKET_FEED,
    "extract_lines": schema.EXTRACT_LINES,
    "holidays": schema.HOLIDAYS,
    "spelling_rules": schema.SPELLING_RULES,
}

DEFAULT_TICKET = {
    "summons_number": 1,
    "plate_id": "ABC123",
    "registration_state": "XW",
    "plate_type": "PRV",
    "issue_date": "07/04/2021",
    "violation_code": 21,
    "vehicle_body_type": "SDN",
    "vehicle_make": "ACME",
    "issuing_agency": "T",
    "street_code1": 100,
    "street_code2": 200,
    "street_code3": 300,
    "vehicle_expiration_date": 20220131,
    "violation_precinct": 5,
    "issuer_precinct": 5,
    "issuer_code": 1000,
    "violation_time": "0830A",
    "violation_county": "K",
    "street_name": "Main St",
    "law_section": 408,
    "sub_division": "d",
    "vehicle_year": 2015,
    "feet_from_curb": 0,
    "violation_description": "No parking",
    "fiscal_year": 2022,
}


def ticket(**overrides):
    return {**DEFAULT_TICKET, **overrides}


def make_delivery(delivery_id, received_at="2023-08-01", **overrides):
    return ticket(
        delivery_id=delivery_id,
        received_at=datetime.fromisoformat(received_at),
        **overrides,
    )


def make_archive_rows(lines_by_file):
    """Build archive rows from a mapping of file names to lines."""
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": line_text}
        for file_name, lines in lines_by_file.items()
        for line_no, line_text in enumerate(lines, 1)
    ]


def arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name]))


def make_df(spark, table_name, rows):
    return spark.createDataFrame(arrow_table(table_name, rows), TABLES[table_name])


def write_tables(data_dir, **rows):
    """Write each table as three Parquet part files and return the data directory. Omitted tables are written empty."""
    for table_name in TABLES:
        (data_dir / f"{table_name}.parquet").mkdir()
        for part in range(3):
            table = arrow_table(table_name, rows.get(table_name, [])[part::3])
            pq.write_table(
                table, data_dir / f"{table_name}.parquet" / f"part-{part}.parquet"
            )
    return str(data_dir)


def connect_duckdb(data_dir):
    """Return a DuckDB connection with each table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for table_name in TABLES:
        connection.register(
            table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
        )
    return connection


def run_sql(data_dir, sql):
    """Run a query in DuckDB and return its rows. The query may reference the shared SQL definitions."""
    return connect_duckdb(data_dir).sql(with_definitions(sql)).fetchall()


def tuples(rows):
    return [tuple(row) for row in rows.collect()]


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order and comparing floats within a tolerance."""

    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    def values_match(left, right):
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
            if both_floats
            else left == right
        )

    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def final_plan(rows):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    rows.collect()
    return re.split(
        "== Initial Plan ==", rows._jdf.queryExecution().executedPlan().toString()
    )[0]


@contextmanager
def setting(spark, key, value):
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@contextmanager
def as_if_huge(spark):
    """Force the large-table code paths by treating every table as too large to broadcast and limiting hot keys."""
    with mock.patch.object(lookup, "HOT_KEYS", 3), setting(
        spark, lookup.BROADCAST_LIMIT_SETTING, "-1"
    ):
        yield


@contextmanager
def stopping(after):
    """Let the first ``after`` writes to stored tables commit, then inject a failure and expect the block to raise."""
    publish_text = files.publish_text
    attempts = count()

    def publish_or_fail(*args):
        if next(attempts) >= after:
            raise RuntimeError("stopped by the test")
        publish_text(*args)

    with mock.patch.object(files, "publish_text", publish_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
