import random
from collections import Counter

from curbstone.llm.quality import QualityRules, assess_quality, filter_by_quality
from tests.llm.support import (
    ascii_words,
    documents,
    edge_case_rows,
    random_text,
    uses_python_udf,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support import tuples


def measures(text):
    words = ascii_words(text)
    lines = [line for line in (text or "").split("\n") if ascii_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated_words = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)}
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeated_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_quality_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a ", "b\n", "\n", "#é|", "\t"]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(80))), "s")
        for i in range(150)
    ] + edge_case_rows()
    rows += [
        (200, "go " * 20_000, "s"),
        (201, "a b c d e", "s"),
        (202, "a a a a a a", "s"),
    ]
    quality_df = assess_quality(with_conflicting_columns(documents(spark, rows)))
    assert not uses_python_udf(quality_df)
    actual = tuples(quality_df)
    assert Counter(row[:7] for row in actual) == Counter(
        (doc_id, *measures(text)) for doc_id, text, _ in rows
    )
    assert not any(
        failed and retained for failed, retained in (row[6:8] for row in actual)
    )


def test_removes_boilerplate_per_host_and_drops_documents_left_too_short(
    spark, any_size
):
    footer = (
        "Page {} of the newsletter: subscribe now to hear from us every single week"
    )
    bodies = {i: random_text(i, 30) for i in range(16)}
    rows = [
        (i, f"{bodies[i]}\n\n{footer.format(i)}", "news" if i < 8 else None)
        for i in bodies
    ]
    rows += [
        (20, f"two words\n  {footer.format(0).upper()}\r", "news"),
        (21, footer.format(1), "elsewhere"),
    ]
    filtered_rows = check_and_drop_conflicting_columns(
        filter_by_quality(with_conflicting_columns(documents(spark, rows)))
    )
    assert {doc_id: text for doc_id, text, _ in filtered_rows} == {
        i: f"{bodies[i]}\n" for i in bodies
    } | {21: footer.format(1)}


def test_exact_duplicates_are_not_dropped_as_boilerplate(spark):
    rows = [(i % 30, random_text("copy", 40), "s") for i in range(60)]
    assert filter_by_quality(documents(spark, rows)).count() == 60


def test_cross_host_duplicates_are_cleaned_like_first_occurrence(spark, any_size):
    rows = [(i, random_text(i, 20) + "\nHome | About", "site") for i in range(8)]
    rows += [(None, rows[0][1], "mirror"), (-1, rows[1][1], None)]
    cleaned = {
        row.doc_id: row.text
        for row in filter_by_quality(documents(spark, rows)).collect()
    }
    assert cleaned[None] == cleaned[0] == random_text(0, 20)
    assert cleaned[-1] == cleaned[1] == rows[1][1]


def test_boilerplate_must_exceed_count_and_share_thresholds(spark):
    rows = [
        (i, random_text(i, 20) + "\nin six" * (i < 6) + "\nin five" * (i < 5), "s")
        for i in range(20)
    ]
    for share, expected_removed in ((0.25, 6), (0.3, 0)):
        actual = assess_quality(
            documents(spark, rows), QualityRules(max_line_share=share)
        ).collect()
        assert sum(row.n_boilerplate_lines for row in actual) == expected_removed


def test_boilerplate_threshold_does_not_scale_with_host_size(spark, any_size):
    bodies = {i: random_text(i, 20) + "\nin five" * (i < 5) for i in range(700)}
    rows = [
        (i, "in six\n" * (i < 6) + body + "\nin all\nin all", "s")
        for i, body in bodies.items()
    ]
    assert {
        row.doc_id: row.text
        for row in filter_by_quality(documents(spark, rows)).collect()
    } == bodies


def test_keeps_first_valid_document_among_near_duplicates(spark, any_size):
    body = "\n".join(random_text(f"verse {i}", 8) for i in range(10))
    footer = random_text("footer", 12)
    unique_texts = {i: random_text(i, 30) for i in range(100, 160)}
    near_duplicates = {i: f"{body}\n{random_text(i, 2)}" for i in range(2, 42)}
    invalid_texts = {0: "two words", 1: f"{body}\n{body}"}
    rows = [
        (i, f"{text}\n{footer}", "s")
        for i, text in (invalid_texts | near_duplicates | unique_texts).items()
    ]
    assert {
        row.doc_id: row.text
        for row in filter_by_quality(documents(spark, rows)).collect()
    } == unique_texts | {2: near_duplicates[2]}


def test_handles_empty_input(spark):
    assert assess_quality(documents(spark, [])).count() == 0
