"""Tests for frequent itemset mining and the violation code patterns derived from it."""

import random
from collections import Counter
from fractions import Fraction
from itertools import product

import pytest

from curbstone.operators import frequent
from curbstone.operators.stacking import create_small_table
from curbstone.sources.scratch import materialize
from curbstone.stats.patterns import code_patterns
from tests.support import assert_same_rows, tuples


@pytest.mark.parametrize("least", [1, 12, 200])
def test_frequent_combinations_match_brute_force_counts(spark, least):
    rng = random.Random(3)
    choices = (
        ["a", "a", "A", "", None],
        [1, 1, 1, 2, None, 7],
        ["a", "a", "a", *"bcdefgh"],
    )
    rows = [tuple(map(rng.choice, choices)) for _ in range(200)]
    counts = Counter(
        itemset
        for row in rows
        for itemset in product(*({value, None} for value in row))
    )
    result_df = frequent.frequent_combinations(
        create_small_table(spark, rows, "x string, y int, z string"), least
    )
    assert_same_rows(
        tuples(result_df),
        [(*itemset, n) for itemset, n in counts.items() if n >= least],
    )


def test_tickets_are_preaggregated_by_frequent_values(spark, monkeypatch):
    row_counts = []
    monkeypatch.setattr(
        frequent,
        "materialize",
        lambda df: row_counts.append(df.count()) or materialize(df),
    )
    tickets = spark.range(20_000).selectExpr(
        "'XW' AS state", "string(id) AS street", "int(id % 2) AS violation_code"
    )
    patterns_df = code_patterns(tickets, ["state", "street"], Fraction(1, 2))
    assert_same_rows(
        tuples(patterns_df),
        [("XW", None, code, 1, 10_000, 20_000, 0.5, 1.0) for code in (0, 1)],
    )
    assert 0 < max(row_counts) <= 6
