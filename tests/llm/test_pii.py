"""All addresses and numbers in this module are synthetic test data."""

import random
import re
from collections import Counter

from curbstone.llm.pii import detect_pii
from tests.llm.support import (
    documents,
    edge_case_rows,
    random_text,
    uses_python_udf,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (i % 2 + 1), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 9 <= len(digits) <= 15),
}


def reference_spans(text):
    return tuple(
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    )


def test_rule_based_spans_match_reference_regexes(spark):
    rng = random.Random(5)
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        " ",
        "-",
        "+1",
        "10.0.",
        "256",
        "007",
        "4111 1111 1111 1111",
        "(555) 0100",
        "😀",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(40))), "s")
        for i in range(400)
    ] + edge_case_rows()
    rows += [
        (500, "1 " * 20_000, "s"),
        (501, "a@b" + ".c" * 20_000, "s"),
        (502, "é x@y.z " * 3000, "s"),
    ]
    spans = detect_pii(with_conflicting_columns(documents(spark, rows))).spans()
    assert not uses_python_udf(spans)
    actual = Counter(
        (row.doc_id, tuple(span[:3] for span in row.spans if span.step == 0))
        for row in spans.collect()
    )
    assert actual == Counter(
        (doc_id, reference_spans(text)) for doc_id, text, _ in rows
    )
    assert {span[0] for _, spans in actual for span in spans} == set(REFERENCE_RULES)


def test_bootstraps_new_identifiers_from_context_patterns(spark, any_size):
    local_numbers = [f"555-010{i}" for i in range(6)]
    lines = [f"ring me on +1 202 555 01{i:02d}" for i in range(30)] + [
        f"Ring me on: {number}." for number in local_numbers
    ]
    lines += [f"pager {number}" for number in [*local_numbers, "(202) 555-0199"]]
    # "the" is a low-precision context: it precedes seed matches, but far more often precedes ordinary words.
    lines += (
        [f"the x{i}@example.org" for i in range(8)]
        + ["the SKU-12345", "the cat " * 50]
        + ["lot 777777"] * 20
    )
    rows = [
        (i, f"{random_text(i, 5)} {line} {random_text(-i - 0.5, 5)}", "s")
        for i, line in enumerate(lines)
    ]
    result = detect_pii(documents(spark, rows))
    discovered = {
        (rows[row.doc_id][1][span.start : span.end], span.kind, span.step)
        for row in result.spans().collect()
        for span in row.spans
        if span.step
    }
    assert discovered == {(number, "phone", 1) for number in local_numbers} | {
        ("(202) 555-0199", "phone", 2)
    }
    assert {row.pattern: row.step for row in result.patterns.collect()} == {
        "on _": 1,
        "me on _": 1,
        "pager _": 2,
    }


def test_bootstrapping_runs_until_convergence(spark):
    context_words = ["ring", "dial", "pager", "fax", "mobile", "desk"]
    # Each context after the first is one seed short of the minimum, so it needs the number found by the previous one.
    lines = ["ring +1 202 555 0199"]
    for i, word in enumerate(context_words):
        lines += [f"{word} +1 202 555 01{i}{k}" for k in range(2)] + [
            f"{word} 555-010{k}" for k in (i - 1, i) if k >= 0
        ]
    actual = (
        detect_pii(documents(spark, [(i, line, "s") for i, line in enumerate(lines)]))
        .spans()
        .collect()
    )
    steps = {
        lines[row.doc_id][span.start : span.end]: span.step
        for row in actual
        for span in row.spans
        if span.step
    }
    assert steps == {f"555-010{i}": i + 1 for i in range(len(context_words))}


def test_redaction_preserves_non_pii_content(spark):
    text = "😀 Write to é.ann@example.org or root@10.0.0.1, call +1 (202) 555-0100!"
    docs = with_conflicting_columns(
        documents(
            spark,
            [(1, text, "s"), (1, text, "s"), (None, "10.0.0.1", "s")]
            + edge_case_rows(10),
        )
    )
    expected = (
        [(1, "😀 Write to é[EMAIL] or [EMAIL], call [PHONE]!", "s")] * 2
        + [(None, "[IP]", "s")]
        + edge_case_rows(10)
    )
    assert Counter(
        check_and_drop_conflicting_columns(detect_pii(docs).redact(docs))
    ) == Counter(expected)


def test_handles_empty_input(spark):
    assert detect_pii(documents(spark, [])).spans().count() == 0
