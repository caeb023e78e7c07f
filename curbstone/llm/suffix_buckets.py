"""Suffix sorting to a fixed depth by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

import numpy as np

from curbstone.llm.batches import is_run_start

INITIAL_DEPTH = 8


def eight_byte_words(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a strided view of the 64-bit integers starting at each byte offset except the last seven."""
    return np.ndarray(
        (len(data) - 7,), f"{byte_order}u8", np.ascontiguousarray(data), strides=(1,)
    )


def bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start index of each suffix's bucket in the suffix array of ``data``, sorted to ``depth`` bytes.

    Two suffixes of at least ``depth`` bytes get the same pointer if and only if their first ``depth`` bytes match.
    Suffixes are initially bucketed by their leading 8-gram. Those in a bucket share a prefix up to some offset, so
    sorting them by the pointers of the suffixes at that offset splits the bucket. Pointers are updated in place and
    used as the next iteration's sort keys, doubling the sorted depth. Singleton buckets are final and are skipped.
    """
    ngrams = eight_byte_words(np.append(data, np.zeros(7, np.uint8)), ">").astype(
        np.uint64
    )
    pointers = np.zeros(len(data) + depth, np.int64)
    suffixes = np.argsort(ngrams)
    keys = ngrams[suffixes]
    positions = np.arange(1, len(data) + 1)
    sorted_depth = INITIAL_DEPTH
    while True:
        is_bucket_start = is_run_start(keys)
        buckets = np.maximum.accumulate(positions * is_bucket_start)
        pointers[suffixes] = buckets
        unresolved_idx = np.flatnonzero(
            ~(is_bucket_start & np.roll(is_bucket_start, -1))
        )
        if sorted_depth >= depth or not unresolved_idx.size:
            return pointers[: len(data)] - 1
        suffixes = suffixes[unresolved_idx]
        positions = positions[unresolved_idx]
        offset = min(sorted_depth, depth - sorted_depth)
        keys = buckets[unresolved_idx] << 32 | pointers[suffixes + offset]
        order = np.argsort(keys)
        suffixes = suffixes[order]
        keys = keys[order]
        sorted_depth = sorted_depth + offset
