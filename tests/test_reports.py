"""Report tests not covered by the SQL comparisons: row order, non-default parameters, estimates and query plans."""

import re
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from curbstone.cleaning.prepare import parse_tickets, prepare
from curbstone.cleaning.queries import assign_row_ids
from curbstone.plans.publishing import standard_reports, ticket_reports
from curbstone.reports import estimates, queries
from curbstone.session import run_concurrently
from curbstone.sources.tables import read_tickets
from tests.support import run_sql, assert_same_rows, final_plan, tuples


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "query, order",
    [
        (queries.weekday_series, ["year", "day_index"]),
        (queries.monthly_series, ["year", "month"]),
        (queries.hourly_series, ["year", "violation_hour"]),
        (queries.holiday_counts, ["public_holiday"]),
    ],
)
def test_series_are_sorted(spark, small_dir, query, order):
    keys = [[row[name] for name in order] for row in query(spark, small_dir).collect()]
    assert len(keys) > 1 and keys == sorted(keys)


def test_calendar_lookup_matches_date_parsing(spark, awkward_dir):
    raw_df = read_tickets(spark, awkward_dir)
    years = [1, 1582, 2019, 2021, 2021, 9999]
    assert_same_rows(
        tuples(prepare(raw_df, years)),
        tuples(parse_tickets(raw_df).where(F.col("year").isin(years))),
    )


def test_duplicate_rows_get_unique_ids(spark, awkward_dir):
    rows = tuples(assign_row_ids(spark, awkward_dir))
    assert len({row[0] for row in rows if row[0] >= 0}) == len(rows)
    assert_same_rows([row[1:] for row in rows], run_sql(awkward_dir, "FROM tickets"))


def test_standard_reports_scan_once_with_column_pruning(spark, small_dir):
    raw_df = read_tickets(spark, small_dir)
    for name, report in standard_reports(raw_df, prepare(raw_df)).items():
        plan = final_plan(report)
        [columns] = re.findall(r"FileScan parquet \[(.*?)\]", plan)
        assert len(columns.split(",")) <= 4, name
        assert not re.search("SortMergeJoin|Cartesian|NestedLoop|Python", plan), name


def test_reports_from_shared_aggregates_match_direct_reports(spark, data_dir):
    prepared_df = prepare(read_tickets(spark, data_dir))
    direct_reports = ticket_reports(prepared_df)
    shared_reports = ticket_reports(prepared_df, shared=True)

    def assert_reports_match(name):
        assert shared_reports[name].dtypes == direct_reports[name].dtypes, name
        assert not any(
            "tickets.parquet" in path for path in shared_reports[name].inputFiles()
        ), name
        assert_same_rows(tuples(shared_reports[name]), tuples(direct_reports[name]))

    run_concurrently(spark, assert_reports_match, direct_reports)


def test_rankings_apply_limit_before_final_shuffle(spark, small_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        final_plan(queries.top_vehicle_makes(spark, small_dir)),
    )
    assert "TakeOrderedAndProject" in final_plan(queries.top_streets(spark, small_dir))


def test_approx_distinct_plates_are_within_five_percent(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        """SELECT period, count(*), count(DISTINCT plate_id)
           FROM (SELECT plate_id, unnest(['all', year::VARCHAR, strftime(issue_day, '%Y-%m')]) AS period
                 FROM prepared WHERE plate_id IS NOT NULL)
           GROUP BY period ORDER BY period""",
    )
    approx_counts = sorted(tuples(queries.approx_distinct_plates(spark, data_dir)))
    assert approx_counts == [
        (period, n, pytest.approx(plates, rel=0.05))
        for period, n, plates in exact_counts
    ]


def check_frequent_plates(estimates_df, exact_counts):
    rows_by_key = {(row.year, row.plate_id): row for row in estimates_df.collect()}
    for year, plate, n, total in exact_counts:
        row = rows_by_key.pop((year, plate), None)
        if row is None:
            assert n <= 0.002 * total
        else:
            assert (
                n >= 0.001 * total
                and abs(row.estimate - n) <= 0.001 * total
                and row.total == total
            )
    assert not rows_by_key


def test_frequent_plates(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        """SELECT year, plate_id, count(*), sum(count(*)) OVER (PARTITION BY year)
           FROM prepared WHERE plate_id IS NOT NULL GROUP BY year, plate_id""",
    )
    check_frequent_plates(queries.approx_frequent_plates(spark, data_dir), exact_counts)


def test_frequent_plates_when_cardinality_exceeds_sketch_capacity(spark):
    plate = (
        F.when(F.col("id") < 100_000, -F.floor(F.sqrt("id")))
        .otherwise(F.col("id"))
        .cast("string")
    )
    tickets = spark.range(0, 200_000, numPartitions=3).select(
        F.lit(2021).alias("year"), plate.alias("plate_id")
    )
    exact_df = (
        tickets.groupBy("year", "plate_id").count().withColumn("total", F.lit(200_000))
    )
    check_frequent_plates(estimates.frequent_plates(tickets), exact_df.collect())


def test_overdue_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    groups = run_sql(
        data_dir,
        """SELECT year, plate_type, list_sort(list(issue_day - expiry))
           FROM prepared WHERE expiry < issue_day GROUP BY ALL""",
    )
    rows_by_key = {
        (row.year, row.plate_type): row
        for row in queries.approx_overdue_quantiles(spark, data_dir).collect()
    }
    assert len(rows_by_key) == len(groups)
    for year, plate_type, days in groups:
        row = rows_by_key[year, plate_type]
        assert row.n == len(days)
        for name, quantile in estimates.OVERDUE_QUANTILES.items():
            assert row[name] in days
            assert bisect_left(days, row[name]) <= (quantile + 0.01) * row.n
            assert bisect_right(days, row[name]) >= (quantile - 0.01) * row.n
