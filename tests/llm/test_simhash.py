import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from curbstone.llm.simhash import (
    SimHashConfig,
    find_near_duplicate_edges,
    drop_near_duplicates,
    group_near_duplicates,
)
from curbstone.operators.stacking import create_small_table
from tests.llm.support import (
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support import tuples

ALL_BITS = (1 << 64) - 1


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def near_duplicate_pairs(fingerprints):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & ALL_BITS).bit_count() <= 3
    ]


def test_groups_match_all_pairs_reference(spark):
    base_words = random_text("base", 300).split()
    rows = [
        (i, " ".join(base_words[: 300 - 2 * i]).upper(), "s") for i in range(40)
    ] + edge_case_rows(40_000)
    rows += [
        (50, "one", "s"),
        (51, "Two words", "s"),
        (52, "two\nWORDS", "s"),
        (53, "É", "s"),
        (54, "é", "s"),
    ]
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text, _ in rows
    ]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    groups = reference_components(
        distinct_fingerprints, near_duplicate_pairs(distinct_fingerprints)
    )
    assert max(map(len, groups.values())) > 3

    def make_expected_row(doc_id, fingerprint):
        member_ids = [
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_fingerprint in groups[fingerprint]
        ]
        return (
            doc_id,
            fingerprint,
            min(
                (other_id for other_id in member_ids if other_id is not None),
                default=None,
            ),
            len(member_ids),
        )

    actual = tuples(
        group_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    )
    assert Counter((row[0], row[1] & ALL_BITS, *row[2:]) for row in actual) == Counter(
        make_expected_row(*pair) for pair in doc_fingerprints
    )


def test_splitting_oversized_buckets_preserves_components_without_false_edges(spark):
    rng = random.Random(2)
    centers = [rng.randrange(-(1 << 63), 1 << 63) for _ in range(3)]
    bit_masks = [1 << bit for bit in range(63)] + [-(1 << 63)]
    fingerprints = {
        rng.choice(centers) ^ sum(rng.sample(bit_masks, rng.randint(1, 5)))
        for _ in range(500)
    }
    fingerprints_df = create_small_table(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    edges = tuples(
        find_near_duplicate_edges(
            fingerprints_df, SimHashConfig(joined_bucket=3, largest_bucket=16)
        )
    )
    assert all(near_duplicate_pairs(edge) for edge in edges)
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, near_duplicate_pairs(fingerprints)
    )


def test_deduplication_keeps_one_row_per_group(spark, nothing_fits):
    rows = [
        (i, random_text("copy", 50), "s") for i in (5, None, 3, 9)
    ] + edge_case_rows(100)
    deduplicated_rows = check_and_drop_conflicting_columns(
        drop_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    )
    assert Counter(doc_id for doc_id, _, _ in deduplicated_rows) == Counter(
        [3, 900, 903, 904, 905, 905, None, -7]
    )
    assert set(deduplicated_rows) <= set(rows)


def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0


def test_config_rejects_too_few_blocks():
    with pytest.raises(ValueError):
        SimHashConfig(max_distance=4, blocks=4)
