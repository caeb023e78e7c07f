"""Tests for the column functions. The malformed values are synthetic."""

import csv
import io
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from curbstone.functions import counties, csv_text, dates, numbers, vehicles
from curbstone.operators.stacking import create_small_table
from tests.support import setting


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    """Yield a helper asserting that a column function maps each key of ``expected`` to its value, and null to null."""

    def assert_mapping(column_fn, input_type, expected):
        expected = {**expected, None: None}
        input_df = create_small_table(
            spark, [(value,) for value in expected], f"value {input_type}"
        ).repartition(1)
        assert (
            dict(input_df.select("value", column_fn(F.col("value"))).collect())
            == expected
        )

    with setting(spark, "spark.sql.ansi.enabled", request.param):
        yield assert_mapping


def test_parse_issue_date(check):
    valid = ["07/04/2021", "7/4/2021", "07/04/2021 12:00:00 AM", "7/04/20219"]
    invalid = [
        "13/45/2021",
        "02/30/2021",
        "02/29/2100",
        " 07/04/2021",
        "7/4/21",
        "2021-07-04",
        "1/1/0000",
        "",
    ]
    expected = {**dict.fromkeys(valid, date(2021, 7, 4)), **dict.fromkeys(invalid)}
    check(
        dates.parse_issue_date, "string", {**expected, "2/29/2020": date(2020, 2, 29)}
    )


def test_parse_hour(check):
    valid = {"1200A": 0, "0830A": 8, "1200P": 12, "0830pm": 20, "1159P": 23}
    invalid = [
        "0030A",
        "1330P",
        "0860A",
        "0830",
        "830A",
        "0830A ",
        "0830A\n",
        "0830M",
        "",
    ]
    check(dates.parse_hour, "string", {**valid, **dict.fromkeys(invalid)})


def test_parse_expiry_date(check):
    invalid = [0, 88888888, 20210231, 20211301, 20210100, 211130, -20211130, 2**63 - 1]
    valid = {20211130: date(2021, 11, 30), 20200229: date(2020, 2, 29)}
    check(dates.parse_expiry_date, "bigint", {**valid, **dict.fromkeys(invalid)})


def test_legacy_expiry_date_parses_month_as_january(check):
    valid = {
        20211130: date(2021, 1, 30),
        20210231: date(2021, 1, 31),
        20215901: date(2021, 1, 1),
    }
    invalid = [0, 88888888, 20216001, 20210132]
    check(dates.parse_legacy_expiry_date, "bigint", {**valid, **dict.fromkeys(invalid)})


def test_parse_iso_date(check):
    invalid = ["2021-7-4", "2021-02-30", "2021-07-04 ", "2021-07-04T00:00", "Easter"]
    check(
        dates.parse_iso_date,
        "string",
        {"2021-07-04": date(2021, 7, 4), **dict.fromkeys(invalid)},
    )


def test_week_starts_on_monday(check):
    check(
        dates.weekday_name, "date", {date(2021, 7, 4): "Sun", date(2021, 7, 5): "Mon"}
    )
    check(dates.weekday_index, "date", {date(2021, 7, 4): 7, date(2021, 7, 5): 1})


def test_fiscal_year_starts_in_july(check):
    check(
        dates.fiscal_year_of, "date", {date(2021, 6, 30): 2021, date(2021, 7, 1): 2022}
    )


def test_clean_county_requires_exact_match(check):
    expected = {
        "Kings": "K",
        "QNS": "Q",
        "BK": "B",
        "MN": "NY",
        "K ": "K ",
        "Richmond": "Richmond",
        "RICHM": None,
    }
    check(counties.clean_county, "string", expected)


def test_clean_county_accepts_custom_rules(check):
    check(
        lambda value: counties.clean_county(value, {"K": ["BK"]}, ["?"]),
        "string",
        {"BK": "K", "?": None, "P": "P"},
    )


def test_legacy_county_produces_spurious_classes(check):
    check(
        counties.legacy_county,
        "string",
        {"Kings": "K", "QNS": "QS", "Richmond": "Rmond", "NULL": None},
    )


def test_vehicle_age(check):
    expected = {0: 0, 2015: 8, 2024: -1, -(2**31): 2023 + 2**31}
    check(lambda year: vehicles.vehicle_age(year, 2023), "int", expected)


def test_parse_integer(check):
    invalid = ["3.0", "N/A", "", "+", "\t1", "1 2", "2147483648"]
    expected = {" 7 ": 7, "+007": 7, "-2147483648": -(2**31), **dict.fromkeys(invalid)}
    check(lambda text: numbers.parse_integer(text, "int"), "string", expected)


def test_percentage_is_null_for_zero_denominator(check):
    check(
        lambda denominator: numbers.percentage(F.lit(1), denominator),
        "bigint",
        {8: 12.5, 0: None},
    )


def test_extracts_fiscal_year_from_file_name(check):
    check(
        csv_text.fiscal_year_in,
        "string",
        {"t_fy2021_0005.csv": 2021, "t_fy21.csv": None, "fy2021.csv": None},
    )


def test_csv_fields_round_trip(check):
    rng = random.Random(0)
    records = [
        ["".join(rng.choices('a ,"\\é', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(500)
    ]
    expected = {}
    for record in [*records, ['say "hi", ' * 20_000, "end"]]:
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        ).writerow(record)
        expected[buffer.getvalue()] = record
    check(csv_text.split_fields, "string", expected)
