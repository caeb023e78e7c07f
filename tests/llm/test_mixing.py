from collections import Counter

import pytest

from curbstone.llm.mixing import cyclic_weights, plan_mixture
from curbstone.operators.stacking import create_small_table
from tests.llm.support import (
    ascii_words,
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support import tuples

# 1,000 words in source "a", 100 in source "b" and 900 with a null source.
ROWS = [
    (i, random_text(i, 20), "a" if i < 50 else "b" if i < 55 else None)
    for i in range(100)
]


def make_weights(spark, *pairs):
    return create_small_table(spark, pairs, "source string, weight double")


def sampled_totals_by_source(allocations):
    totals = Counter()
    for row in allocations:
        totals[row.source] += row.taken
    return totals


def test_redistributes_excess_and_meets_budgets_exactly(spark, any_size):
    docs = with_conflicting_columns(documents(spark, ROWS))
    mixture = plan_mixture(
        docs, make_weights(spark, ("a", 1), ("b", 3), (None, 2)), total_share=1.35
    )
    allocations = mixture.amounts().collect()
    assert {row.source: row.target for row in allocations} == pytest.approx(
        {"a": 2500 / 3, "b": 200, None: 5000 / 3}
    )
    assert sampled_totals_by_source(allocations) == {"a": 833, "b": 200, None: 1667}
    assert sum(row.taken % 20 > 0 for row in allocations) == 2

    sampled_word_counts = Counter()
    for doc_id, text, _ in check_and_drop_conflicting_columns(mixture.draw(docs)):
        assert ROWS[doc_id][1].startswith(text)
        sampled_word_counts[doc_id] += len(ascii_words(text))
    assert sampled_word_counts == {
        row.doc_id: row.taken for row in allocations if row.taken
    }


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    def sample_doc_ids(partitions, seed):
        mixture = plan_mixture(
            documents(spark, ROWS, partitions),
            make_weights(spark, ("a", 1)),
            0.25,
            seed=seed,
        )
        return {row.doc_id for row in mixture.amounts().collect() if row.taken}

    baseline_ids = sample_doc_ids(1, seed=1)
    assert baseline_ids == sample_doc_ids(7, seed=1) != sample_doc_ids(1, seed=2)
    assert len(baseline_ids) == 25 and max(baseline_ids) < 50


def test_caps_upsampling_at_max_epochs(spark):
    docs = documents(spark, ROWS)
    allocations = (
        plan_mixture(docs, cyclic_weights(docs, [1]), total_share=9, max_epochs=2.5)
        .amounts()
        .collect()
    )
    assert sampled_totals_by_source(allocations) == {"a": 2500, "b": 250, None: 2250}


def test_handles_edge_case_rows(spark):
    rows = edge_case_rows() + [(1, "", "silent")]
    docs = documents(spark, rows)
    weights = cyclic_weights(docs, [3, 1, 2])
    assert dict(tuples(weights)) == {"odd": 3, "silent": 1, "ödd": 2, None: 3}
    mixture = plan_mixture(docs, weights, total_share=1.5)
    allocations = mixture.amounts().collect()
    assert Counter(row[:2] for row in allocations) == Counter(
        (doc_id, len(ascii_words(text))) for doc_id, text, _ in rows
    )
    totals = sampled_totals_by_source(allocations)
    assert all(
        row.taken <= 2 * row.size and abs(totals[row.source] - row.target) <= 1
        for row in allocations
    )
    assert sum(
        len(ascii_words(row.text)) for row in mixture.draw(docs).collect()
    ) == sum(totals.values())


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    mixture = plan_mixture(docs, cyclic_weights(docs, [1]))
    assert mixture.amounts().count() == mixture.draw(docs).count() == 0
