"""Tests for the generic operators against brute-force reference results."""

import random
from collections import Counter
from datetime import date
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from curbstone.operators.association import cramers_v
from curbstone.operators.components import connected_components
from curbstone.operators.correlation import pearson_matrix
from curbstone.operators.counting import most_frequent
from curbstone.operators.lookup import (
    BROADCAST_LIMIT_SETTING,
    lookup_join,
    measure_size_bytes,
)
from curbstone.operators.ordered import OrderedGroups
from curbstone.operators.ranking import with_prefix_sum
from curbstone.operators.sampling import sample_exactly
from curbstone.operators.series import fill_missing_days, merge_spans
from curbstone.operators.stacking import create_small_table, union_with_label
from tests.support import assert_same_rows, final_plan, setting, tuples


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE partition coalescing so that small inputs keep multiple shuffle partitions."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield


def test_most_frequent_breaks_ties_by_ascending_key_with_nulls_last(spark):
    df = create_small_table(
        spark, [(key,) for key in ["b", None, "a", "c", "c"]], "key string"
    )
    assert tuples(most_frequent(df, ["key"], 3)) == [
        ("c", 2, 1),
        ("a", 1, 2),
        ("b", 1, 3),
    ]


def test_union_with_label_matches_columns_by_name(spark):
    tables = {
        2020: create_small_table(spark, [(1, 2)], "a int, b int"),
        2021: create_small_table(spark, [(3, 4)], "b int, a int"),
    }
    assert tuples(union_with_label(tables, "year")) == [(2020, 1, 2), (2021, 4, 3)]


class TestLookup:
    @pytest.fixture
    def rows(self, spark):
        """Skewed input split evenly among a matched key, an unmatched key, null keys and unique keys."""
        key = F.expr("CASE id % 4 WHEN 0 THEN 3 WHEN 1 THEN -1 WHEN 3 THEN id END")
        return spark.range(0, 4000, numPartitions=40).withColumn("key", key)

    @pytest.fixture
    def table(self, spark):
        return spark.range(2000).select(
            F.col("id").alias("key"), (F.col("id") * 10).alias("value")
        )

    def test_measure_size_uses_actual_string_length(self, spark):
        assert (
            measure_size_bytes(
                spark.range(10).select(
                    F.struct(F.repeat(F.lit("x"), 1000)).alias("text")
                )
            )
            > 10_000
        )

    def test_small_table_avoids_shuffle(self, rows, table):
        assert "hashpartitioning" not in final_plan(lookup_join(rows, table, ["key"]))

    def test_large_table_matches_left_join(self, rows, table, nothing_fits):
        expected = rows.join(table, "key", "left").select("id", "key", "value")
        assert_same_rows(tuples(lookup_join(rows, table, ["key"])), tuples(expected))

    @pytest.mark.parametrize("oversize, is_sorted", [(2, False), (100, True)])
    def test_uses_sort_merge_join_only_for_oversized_partitions(
        self, spark, rows, table, oversize, is_sorted
    ):
        with setting(
            spark, BROADCAST_LIMIT_SETTING, str(measure_size_bytes(table) // oversize)
        ):
            joined_df = lookup_join(rows, table, ["key"])
        assert ("SortMergeJoin" in final_plan(joined_df)) == is_sorted
        assert_same_rows(
            tuples(joined_df),
            tuples(rows.join(table, "key", "left").select("id", "key", "value")),
        )

    def test_hot_keys_are_spread_across_partitions(
        self, rows, table, nothing_fits, fixed_partitions
    ):
        joined_rows = (
            lookup_join(rows, table, ["key"])
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
        for key in (3, -1, None):
            assert (
                max(Counter(row.task for row in joined_rows if row.key == key).values())
                <= 500
            )


def test_prefix_sum_carries_across_range_partitions(spark, fixed_partitions):
    weights = [random.Random(seed).randrange(5) for seed in range(1000)]
    rows = [("big", key, weight) for key, weight in enumerate(weights)] + [
        ("small", 7, 3)
    ]
    df = create_small_table(spark, rows, "part string, key int, weight int")
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "16"):
        result_df = with_prefix_sum(
            df, "before", F.col("weight"), "part", [F.col("key")]
        )
    expected_sums = [*accumulate(weights[:-1], initial=0), 0]
    assert_same_rows(
        tuples(result_df), [(*row, total) for row, total in zip(rows, expected_sums)]
    )
    assert (
        len(
            {
                row.task
                for row in result_df.withColumn(
                    "task", F.spark_partition_id()
                ).collect()
            }
        )
        > 1
    )


class TestCorrelation:
    def test_matches_numpy_with_large_offset(self, spark):
        values = np.random.default_rng(0).integers(0, 5, size=(500, 3))
        values[:, 1] += values[:, 0]
        rows = [(80_000_000_000 + a, b, c, 88888888) for a, b, c in values.tolist()]
        df = create_small_table(
            spark, rows, "a bigint, b int, c int, constant int"
        ).repartition(7)
        with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "16"):
            matrix = {
                (a, b): corr
                for a, b, corr, _ in pearson_matrix(df, df.columns).collect()
            }
        np.testing.assert_allclose(
            [[matrix[a, b] for a in "abc"] for b in "abc"],
            np.corrcoef(values.T),
            atol=1e-12,
        )
        assert all(corr is None for pair, corr in matrix.items() if "constant" in pair)

    def test_single_row_returns_null_correlation(self, spark):
        matrix = pearson_matrix(
            create_small_table(spark, [(1, 2)], "a int, b int"), ["a", "b"]
        )
        assert tuples(matrix.select("corr", "n")) == [(None, 1)] * 4


def test_chi_square_includes_zero_count_cells(spark):
    observed = np.array([[5, 0, 1], [0, 7, 2]])
    rows = [
        (str(a), str(b))
        for (a, b), count in np.ndenumerate(observed)
        for _ in range(count)
    ]
    expected = np.outer(observed.sum(1), observed.sum(0)) / observed.sum()
    result = cramers_v(
        create_small_table(spark, [*rows, ("0", None)], "x string, y string"),
        ["x", "y"],
    ).first()
    assert (result.n, result.levels_a, result.levels_b) == (15, 2, 3)
    assert result.chi_square == pytest.approx(
        ((observed - expected) ** 2 / expected).sum()
    )


def test_connected_components_on_chain_star_and_ring_graphs(spark):
    chain = [(node, node + 1) for node in range(1500)]
    star = [(2000, node) for node in range(2001, 2800)]
    ring = [(-1, -2), (-2, -3), (-3, -1), (-1, -2), (-1, -1)]
    members = {}
    for node, component in connected_components(
        create_small_table(spark, chain + star + ring, "a int, b int")
    ).collect():
        members.setdefault(component, []).append(node)
    assert sorted(map(sorted, members.values())) == [
        [-3, -2, -1],
        list(range(1501)),
        list(range(2000, 2800)),
    ]
    assert all(component in nodes for component, nodes in members.items())


class TestSampling:
    def test_samples_exact_size_uniformly_without_replacement(self, spark):
        sampled_ids = [
            row.id
            for row in sample_exactly(spark.range(50_000), 2000, seed=1).collect()
        ]
        assert len(set(sampled_ids)) == len(sampled_ids) == 2000
        assert all(
            130 < count < 270
            for count in Counter(row_id // 5000 for row_id in sampled_ids).values()
        )

    def test_underestimated_threshold_returns_same_sample(self, spark):
        df = spark.range(5000)
        assert tuples(sample_exactly(df, 100, seed=1, margin=-8)) == tuples(
            sample_exactly(df, 100, seed=1)
        )

    def test_returns_all_rows_when_sample_size_exceeds_input(self, spark):
        assert sample_exactly(spark.range(5), 100, seed=1).count() == 5


def test_fill_missing_days_fills_leading_interior_and_trailing_gaps(spark):
    counts_df = create_small_table(
        spark,
        [("k", date(2021, 1, 2), 5), ("k", date(2021, 1, 4), 7)],
        "key string, day date, n int",
    )
    filled_df = fill_missing_days(
        counts_df, ["key"], "day", date(2021, 1, 1), date(2021, 1, 5)
    )
    assert [row.n for row in filled_df.orderBy("day").collect()] == [0, 5, 0, 7, 0]


def test_nested_span_does_not_truncate_enclosing_span(spark):
    def make_span(first_day, last_day, n):
        return "k", date(2021, 1, first_day), date(2021, 1, last_day), n

    spans = [
        make_span(1, 12, 5),
        make_span(2, 2, 1),
        make_span(2, 2, 1),
        make_span(19, 19, 1),
        make_span(27, 27, 1),
        make_span(27, 27, 2),
    ]
    merged_df = merge_spans(
        create_small_table(
            spark, spans, "key string, first_day date, last_day date, n int"
        ),
        ["key"],
        7,
    )
    assert_same_rows(tuples(merged_df), [make_span(1, 19, 8), make_span(27, 27, 3)])


def test_blockwise_windows_match_native_window_functions(spark):
    df = (
        spark.range(300)
        .selectExpr("id % 3 AS key", "id")
        .where("id % 7 > 0 AND (id < 200 OR id % 5 = 0)")
    )
    groups = OrderedGroups("key", ["id"], F.expr("id div 20"))
    window = Window.partitionBy("key").orderBy("id")
    value = F.when(F.col("id") % 4 > 0, F.col("id"))
    condition = F.col("id") % 5 < 2
    lag_lead_df = groups.with_next(
        groups.with_previous(df, value, "before"), value, "after"
    )
    expected = df.select(
        "*",
        *(f.over(window) for f in (F.lag(value), F.lead(value), F.count_if(condition))),
    )
    assert_same_rows(
        tuples(groups.with_running_count(lag_lead_df, condition, "count")),
        tuples(expected),
    )


def test_measure_size_uses_actual_binary_length(spark):
    assert (
        measure_size_bytes(create_small_table(spark, [(bytes(5000),)], "data binary"))
        > 5000
    )
