import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from curbstone.llm.cgk import find_best_match
from curbstone.llm.decontamination import (
    DecontaminationConfig,
    drop_contaminated,
    find_leaks,
)
from curbstone.operators.stacking import create_small_table
from tests.llm.support import (
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)


def benchmark(spark, items):
    return create_small_table(spark, list(items), "item_id long, text string")


def reference_edit_distance(pattern, text):
    """Return the minimum edit distance to any substring of text and its end offset, using dynamic programming."""
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (symbol != pattern_symbol),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row), row.index(min(row))


def apply_random_edits(text, n_edits, rng):
    """Return a copy of text with random word substitutions, deletions and insertions."""
    words = text.split()
    for _ in range(n_edits):
        position, (n_removed, n_added) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        words[position : position + n_removed] = [
            random_text(rng.random(), 1)
        ] * n_added
    return " ".join(words)


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("abc", min_size=1, max_size=70), st.text("abc", max_size=90))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_best_match(pattern, text) == reference_edit_distance(pattern, text)


def test_high_recall_at_edit_limit_without_false_positives(spark):
    rng = random.Random(4)
    items = [
        random_text(f"item {i}", size)
        for i, size in enumerate([*range(5, 65), 100, 150])
    ]
    rows, expected = [], {}
    for doc_id in range(10 * len(items)):
        item = items[doc_id % len(items)]
        max_edits = len(item.split()) // 5
        edited_item = apply_random_edits(
            item, max_edits if doc_id < 8 * len(items) else 2 * max_edits + 2, rng
        )
        prefix, suffix = (
            random_text(f"{side} {doc_id}", rng.randrange(30))
            for side in ("before", "after")
        )
        rows.append((doc_id, f"{prefix} {edited_item} {suffix}", "s"))
        if (
            distance := reference_edit_distance(item.split(), rows[-1][1].split())[0]
        ) <= max_edits:
            expected[doc_id, doc_id % len(items)] = distance
    leaks = find_leaks(
        documents(spark, rows), benchmark(spark, enumerate(items))
    ).collect()
    actual = {
        (row.doc_id, match.item_id): match.edits
        for row in leaks
        for match in row.matches
    }
    assert actual.items() <= expected.items()
    assert len(actual) >= 0.99 * len(expected)


def test_locates_exact_matches_ignoring_case_and_across_blocks(spark):
    items = [
        (1, "What is the capital of Ruritania, and why?"),
        (2, "solo"),
        (None, "春眠不觉晓处处闻啼鸟"),
        (3, None),
        (4, "?!"),
    ]
    passages = {
        1: "WHAT is the\ncapital of “Ruritania” and why",
        2: "Solo",
        None: "春眠不觉晓，处处闻啼鸟",
    }
    text = f"😀 {passages[1]}… {random_text(0, 40_000)} 诗曰{passages[None]}也 {passages[2]}"
    config = DecontaminationConfig(block_characters=100)
    (row,) = find_leaks(
        documents(spark, [(7, text, "s")]), benchmark(spark, items + items[:1]), config
    ).collect()
    assert len(row.matches) == 3
    assert {
        match.item_id: text[match.start : match.end] for match in row.matches
    } == passages


def test_reports_every_id_of_duplicated_benchmark_item(spark):
    item = random_text("item", 30)
    docs = documents(
        spark, [(1, f"{random_text(1, 50)} {item}", "s"), (2, random_text(2, 50), "s")]
    )
    leaks = find_leaks(
        docs, benchmark(spark, [(item_id, item) for item_id in range(5000)])
    ).collect()
    assert {row.doc_id: [match.item_id for match in row.matches] for row in leaks} == {
        1: list(range(5000)),
        2: [],
    }


def test_keeps_edge_case_rows_unless_contaminated(spark, any_size):
    item = random_text("item", 20)
    partial_match_rows = [
        (1, item[: len(item) // 2], "s"),
        (2, item[len(item) // 2 :], "s"),
    ]
    contaminated_rows = [(None, item, None), (905, item, "s"), (905, item, "s")]
    docs = with_conflicting_columns(
        documents(spark, partial_match_rows + edge_case_rows() + contaminated_rows, 1)
    )
    assert Counter(
        check_and_drop_conflicting_columns(
            drop_contaminated(docs, benchmark(spark, [(1, item)]))
        )
    ) == Counter(partial_match_rows + edge_case_rows())


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_leaks(documents(spark, []), benchmark(spark, [(1, "a b c")])).count() == 0
    )
    for items in ([], [(1, "…")], [(1, "a b c")]):
        leaks = find_leaks(
            documents(spark, edge_case_rows(10), 11), benchmark(spark, items)
        ).collect()
        assert [row.matches for row in leaks] == [[]] * len(edge_case_rows(10))
