import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbstone.llm import packed_shuffle, repeats
from curbstone.llm.repeats import remove_duplicate_substrings
from curbstone.llm.suffix_buckets import bucket_pointers
from tests.llm.support import (
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def reference_remove_repeats(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text, _ in rows]
    first = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for start in range(len(data) - length + 1):
            first.setdefault(data[start : start + length], doc_id)
    for doc_id, data in texts:
        gone = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if doc_id is not None and first[data[start : start + length]] < doc_id:
                gone[start : start + length] = b"\1" * length
        kept = bytes(byte for byte, is_gone in zip(data, gone) if not is_gone)
        yield doc_id, len(data), kept, tuple(
            run.span() for run in re.finditer(b"\1+", gone)
        )


def assert_matches_reference(spark, rows, length):
    result = remove_duplicate_substrings(
        with_conflicting_columns(documents(spark, rows)), length
    ).collect()
    found = Counter(
        (row.doc_id, row.n_bytes, bytes(row.kept), tuple(map(tuple, row.spans)))
        for row in result
    )
    assert found == Counter(reference_remove_repeats(rows, length))


def make_overlapping_texts():
    """Texts pieced together from one source, in stretches on either side of the length that counts."""
    rng = random.Random(3)
    source = random_text("source", 400).replace("e", "é")

    def stretch():
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(30, 110)]

    rows = [
        (
            rng.randrange(-50, 400),
            "".join(stretch() for _ in range(rng.randrange(8))),
            "s",
        )
        for _ in range(150)
    ]
    rows += [
        (500 + i, "".join(rng.choices("ab", [30, 1], k=300)), "s") for i in range(20)
    ]
    return rows + [
        (600, "x" * 49, "s"),
        (601, "x" * 50, "s"),
        (602, "x" * 9000, "s"),
        (None, "x" * 60, "s"),
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"a" * 9, b"ab", b"\0", b"\xff"]), max_size=60),
    st.integers(8, 40),
)
def test_pointers_order_suffixes_as_their_first_bytes_do(parts, depth):
    data = b"".join(parts)
    pointers = bucket_pointers(np.frombuffer(data, np.uint8), depth)
    pairs = sorted(
        {(data[i : i + depth], pointers[i]) for i in range(len(data) - depth + 1)}
    )
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(pairs, pairs[1:]))


@pytest.mark.parametrize("length", [8, 50, 81])
def test_removal_equals_a_search_of_all_windows(spark, length):
    rows = make_overlapping_texts() + edge_case_rows()
    rows += [
        (950, "…" + random_text("long", 30_000)[60_000:150_000], "s"),
        (1, random_text("one", 40), "s"),
    ]
    assert_matches_reference(spark, rows, length)


def test_windows_under_hot_anchors_are_dealt_out_singly(spark, monkeypatch):
    tiny = dict(
        HOT_ANCHOR_COUNT=8,
        HOT_ANCHORS=60,
        SLICE_BYTES=2000,
        FRAGMENTS_AT_ONCE=100,
        SORTED_AT_ONCE=20,
    )
    for name, value in tiny.items():
        monkeypatch.setattr(repeats, name, value)
    assert_matches_reference(spark, make_overlapping_texts(), 50)


@pytest.mark.parametrize(
    "text_bytes, shuffles",
    [(1, 1), (10**9, 1), (6 * 10**10, 1), (3 * 10**13, 2), (10**14, 3)],
)
def test_shards_of_bounded_size_are_reached_in_few_shuffles(text_bytes, shuffles):
    n_shards = max(1, text_bytes // repeats.SHARD_BYTES)
    steps, parts, held = packed_shuffle.PackedShuffle(
        np.dtype([]), n_shards, None
    ).route()
    assert steps == shuffles and parts**steps * held >= n_shards
    assert (
        parts <= packed_shuffle.MOST_PARTS and held <= packed_shuffle.MOST_SHARDS_HELD
    )


@pytest.mark.parametrize("held", [1, 6, 32])
def test_many_shards_are_reached_in_several_steps(spark, monkeypatch, held):
    monkeypatch.setattr(packed_shuffle, "MOST_PARTS", 4)
    monkeypatch.setattr(packed_shuffle, "MOST_SHARDS_HELD", held)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 1000)
    monkeypatch.setattr(repeats, "SLICE_BYTES", 1000)
    monkeypatch.setattr(repeats, "FRAGMENTS_AT_ONCE", 100)
    assert_matches_reference(spark, make_overlapping_texts(), 50)


def test_a_passage_repeated_within_a_text_goes_everywhere_or_nowhere(spark):
    refrain = random_text("refrain", 20)
    song = "".join(f"{refrain} {i} " for i in range(3000))
    assert_matches_reference(
        spark,
        [
            (1, refrain[10:75], "s"),
            (2, song, "s"),
            (2, song, "s"),
            (3, "=" * 300_000, "s"),
        ],
        50,
    )


def test_passages_do_not_cross_documents(spark):
    text = random_text("halves", 30)[:80]
    assert_matches_reference(
        spark,
        [
            (1, text[:40], "s"),
            (2, text[40:], "s"),
            (3, text, "s"),
            (4, text + text, "s"),
        ],
        50,
    )


def test_no_documents(spark):
    assert_matches_reference(spark, [], 50)
