"""Compare every query that has a reference SQL statement against DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from curbstone.catalog import PACKAGES, get_package_queries
from curbstone.statements import has_statement, load_statement
from tests.support import as_if_huge, assert_same_rows, connect_duckdb, tuples

SQL_QUERY_PACKAGES = {
    name: package
    for package in PACKAGES
    for name in get_package_queries(package)
    if has_statement(package, name)
}

# Queries whose execution plan depends on table size.
SIZE_DEPENDENT = [
    "apply_spelling_rules",
    "assemble_features",
    "category_association",
    "correlation_matrix",
    "county_rule_audit",
    "encode_new_tickets",
    "extract_drift",
    "feed_corrections",
    "fill_missing_counties",
    "index_categories",
    "latest_ticket_versions",
    "load_extracts",
    "make_code_lift",
    "naive_bayes_weights",
    "prior_ticket_counts",
    "quarantine_extract_lines",
    "rank_correlation_matrix",
    "spelling_rule_audit",
    "stream_county_scoring",
    "stream_expired_percent",
    "stream_vehicle_runs",
    "street_name_groups",
    "ticket_history",
    "upsert_ticket_feed",
]

DUCKDB_TYPES = {
    "int": "INTEGER",
    "string": "VARCHAR",
    "timestamp_ntz": "TIMESTAMP",
    "array<double>": "DOUBLE[]",
}


def check(spark, name, data_dir):
    result = get_package_queries(SQL_QUERY_PACKAGES[name])[name](spark, data_dir)
    expected = connect_duckdb(data_dir).sql(
        load_statement(SQL_QUERY_PACKAGES[name], name)
    )
    assert result.columns == expected.columns
    assert [
        DUCKDB_TYPES.get(dtype, dtype.upper()) for _, dtype in result.dtypes
    ] == list(map(str, expected.types))
    assert_same_rows(tuples(result), expected.fetchall())


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir", "empty_dir"])
def comparisons(spark, request):
    """Run the selected comparisons on one dataset concurrently, since small jobs leave most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    names = [
        params["name"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(check, spark, name, data_dir) for name in names}


@pytest.mark.parametrize("name", SQL_QUERY_PACKAGES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.fixture(scope="module")
def large_table_comparisons(spark, awkward_dir, request):
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with as_if_huge(spark), ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, spark, name, awkward_dir) for name in names}


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_query_matches_reference_sql_with_large_table_plan(
    large_table_comparisons, name
):
    large_table_comparisons[name].result()
