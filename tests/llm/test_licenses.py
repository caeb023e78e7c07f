import random
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from curbstone.llm.license_texts import PHRASES, TEMPLATES
from curbstone.llm.licenses import scan_licenses
from curbstone.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)

TOKENS = st.lists(st.integers(0, 3), max_size=15).map(bytes)


def reference_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_phrases(text):
    words = reference_words(text)
    phrases = [(label, phrase.split()) for label, phrase in PHRASES]
    return frozenset(
        (label, i)
        for label, tokens in phrases
        for i in range(len(words))
        if words[i : i + len(tokens)] == tokens
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(TOKENS, max_size=4), TOKENS)
def test_suffix_automaton_matches_brute_force_search(sequences, text):
    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(zip(*automaton.matching_statistics(text)), 1):
        assert length == max(
            (
                n
                for n in range(end + 1)
                if any(text[end - n : end] in s for s in sequences)
            ),
            default=0,
        )
        full_matches = {
            (sequence_id, len(s))
            for sequence_id, s in enumerate(sequences)
            if s and text[:end].endswith(s)
        }
        assert set(automaton.whole_sequences(state, length)) == full_matches
        match = text[end - length : end]
        end_positions = {
            (i, n)
            for i, s in enumerate(sequences)
            for n in range(1, len(s) + 1)
            if s[:n].endswith(match)
        }
        assert set(automaton.ends(state)) == end_positions


def test_phrases_match_brute_force_search(spark):
    rng = random.Random(7)
    fragments = [
        "CC",
        "by",
        "cc-BY",
        "GNU General",
        "public license",
        "All rights",
        "reserved",
        "é",
        "\n",
        " ",
        " ",
        "_",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(40))), "s")
        for i in range(300)
    ] + edge_case_rows(200_000)
    rows += [(400 + i, text, "s") for i, (_, text) in enumerate(TEMPLATES)]
    actual = scan_licenses(with_conflicting_columns(documents(spark, rows))).collect()
    expected = Counter(
        (doc_id, len(reference_words(text)), reference_phrases(text))
        for doc_id, text, _ in rows
    )
    assert (
        Counter(
            (row.doc_id, row.n_words, frozenset(map(tuple, row.phrases)))
            for row in actual
        )
        == expected
    )
    assert all(
        0 <= row.score <= 1 and (row.score > 0) == bool(row.phrases or row.spans)
        for row in actual
    )


def test_distinguishes_similar_license_templates(spark):
    rows = [
        (i, f"{random_text(i, 20)} {text} {random_text(-i, 20)}", "s")
        for i, (_, text) in enumerate(TEMPLATES)
    ]
    for row in scan_licenses(documents(spark, rows)).collect():
        label, text = TEMPLATES[row.doc_id]
        n_words = len(reference_words(text))
        assert list(map(tuple, row.spans)) == [
            (label, 20, 20 + n_words, 0, n_words, 1.0)
        ]


def test_chains_matches_across_edits_only_in_template_order(spark):
    words = reference_words(TEMPLATES[0][1])
    # Deliberately altered copies of the MIT license.
    edited_text = " ".join(
        "acme" if i % 20 == 10 else word for i, word in enumerate(words)
    )
    reordered_text = " ".join(
        " ".join(words[i : i + 10]) for i in range(len(words) - 10, 0, -10)
    )
    rows = [
        (1, f"{edited_text} {random_text(1, 5)} {edited_text}", "s"),
        (2, reordered_text, "s"),
        (3, " ".join(words[:30]), "s"),
    ]
    matched_row, *unmatched_rows = (
        scan_licenses(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert [(span.label, span.end - span.start) for span in matched_row.spans] == [
        ("mit", len(words))
    ] * 2
    assert matched_row.score == (len(words) - 8) / len(words)
    assert [row.spans for row in unmatched_rows] == [[], []]


def test_reports_coverage_for_long_partial_matches(spark):
    cases = [
        ("bsd-2-clause", 70),
        ("bsd-3-clause", 101),
        ("mit", 67),
        ("mit", 40),
        ("mit", 39),
    ]
    template_words = {
        label: reference_words(text) for label, text in reversed(TEMPLATES)
    }
    rows = [
        (i, " ".join([random_text(i, 20), *template_words[label][:n_words]]), "s")
        for i, (label, n_words) in enumerate(cases)
    ]
    *matched_rows, too_short = (
        scan_licenses(documents(spark, rows)).orderBy("doc_id").collect()
    )
    for row, (label, n_words) in zip(matched_rows, cases[:-1], strict=True):
        coverage = n_words / len(template_words[label])
        assert list(map(tuple, row.spans)) == [
            (label, 20, 20 + n_words, 0, n_words, coverage)
        ]
        assert row.score == coverage < 0.5
    assert (too_short.spans, too_short.score) == ([], 0)


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
