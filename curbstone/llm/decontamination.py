"""Detect exact and near-duplicate copies of benchmark items in training documents.

Benchmark items and item-sized windows of every document are embedded with CGK random walks and hashed on sampled
coordinates. A window that shares a hash key with an item is then verified by exact edit distance. Each task holds
the item index, so the corpus is never shuffled.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstone.llm.batches import split_runs, concat_ranges, slices, is_run_start
from curbstone.llm.cgk import WalkFamily, find_best_match, build_walk_families
from curbstone.llm.columns import pack_and_join, document_key, or_empty, unpack
from curbstone.llm.folded_words import FoldedWords, case_folding_table
from curbstone.sources.scratch import materialize

NGRAM_SIZES = (2, 3)
MAX_WINDOW_SIZE = 48
ITEM_OVERHEAD = 32

_MATCH = pa.struct(
    [(name, pa.int64()) for name in ("start", "end", "item_id", "edits")]
)
_MATCH_TYPE = "struct<start: long, end: long, item_id: long, edits: long>"


@dataclass(frozen=True)
class DecontaminationConfig:
    """Match threshold and search parameters for benchmark leak detection.

    Attributes:
        max_edit_percent: the word insertions, deletions and substitutions allowed per 100 words of an item.
        recall: the target recall for the most heavily edited copies. Exact copies are always found.
        samples: the number of embedding coordinates sampled for each hash key.
        block_characters: the limit on benchmark text held by a task at once. Each extra block costs one more scan.
    """

    max_edit_percent: int = 20
    recall: float = 0.99
    samples: int = 4
    block_characters: int = 2 << 20
    seed: int = 42

    def __post_init__(self) -> None:
        if not (0 <= self.max_edit_percent < 50 and 0 < self.recall < 1):
            raise ValueError(
                "max_edit_percent must be below 50, and recall between 0 and 1"
            )

    def max_edits(self, n_words: np.ndarray | int) -> np.ndarray | int:
        """Return the maximum edit distance allowed for items of ``n_words`` words."""
        return n_words * self.max_edit_percent // 100


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Find the passages in each document that match a benchmark item (``item_id``, ``text``).

    Returns ``doc_id`` and ``matches`` for every row. A match has ``start`` and ``end`` code point offsets, ``item_id``
    and ``edits``. Words are case-insensitive runs of letters and digits. Every match is verified, so there are no
    false positives. An item of only one or two words matches wherever it occurs.

    Null and empty texts on either side match nothing, and long texts are not truncated. Ids may be null or
    duplicated; duplicate documents get the same matches, and a duplicate item is listed once. Other columns are
    ignored. Empty ``docs`` produces no rows, and an empty ``benchmark`` produces no matches.
    """
    joined = pack_and_join(
        docs.select(document_key().alias("key")),
        F.col("key"),
        _match_benchmark(docs, benchmark, config),
    )
    return joined.select(
        "key.doc_id", F.coalesce("matches", F.array()).alias("matches")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop the documents in which ``find_leaks`` finds a match, preserving all columns."""
    contaminated = _match_benchmark(docs, benchmark, config).select(
        "key", "n", F.lit(True).alias("leaks")
    )
    return unpack(
        pack_and_join(docs, document_key(), contaminated).where(F.col("leaks").isNull())
    )


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    """Return ``key``, ``matches`` and ``n`` (the match count before deduplication) for each contaminated document."""
    texts = docs.select(
        document_key().alias("key"), F.make_valid_utf8(or_empty("text")).alias("text")
    )
    match_rows = texts.limit(0).select(
        "key", F.lit(None).cast(_MATCH_TYPE).alias("match")
    )
    for block in _iter_benchmark_blocks(benchmark, config.block_characters):
        scan = partial(_scan, index=_ItemIndex(block, config))
        match_rows = match_rows.union(
            materialize(texts.mapInArrow(scan, match_rows.schema))
        )
    matches = F.sort_array(F.collect_set("match"))
    return materialize(
        match_rows.groupBy("key").agg(matches.alias("matches"), F.count("*").alias("n"))
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, max_chars: int
) -> Iterator[dict[str, list[int | None]]]:
    """Yield blocks that map distinct texts to their item ids. A block exceeds ``max_chars`` by at most one item.

    Texts are sorted by length so that each block needs only a few window sizes.
    """
    items = benchmark.select(
        F.col("item_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    sorted_items = (
        items.where(F.col("text") != "")
        .distinct()
        .orderBy(F.length("text"), "text", "item_id")
    )
    block, size = {}, 0
    for item_id, text in sorted_items.toLocalIterator():
        size += ITEM_OVERHEAD + (0 if text in block else len(text))
        block.setdefault(text, []).append(item_id)
        if size >= max_chars:
            yield block
            block, size = {}, 0
    if block:
        yield block


def _scan(
    batches: Iterator[pa.RecordBatch], index: "_ItemIndex"
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, limit=2 << 20):
        if results := list(index.matches(batch["text"].to_pylist())):
            rows, matches = zip(*results)
            yield pa.record_batch(
                {
                    "key": batch["key"].take(list(rows)),
                    "match": pa.array(matches, _MATCH),
                }
            )


class _HashSet:
    """A single-hash Bloom filter over 64-bit hashes, with no false negatives and about 1 in 30 false positives."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.shift = 64 - min(len(hashes).bit_length() + 5, 32)
        self.table = np.zeros(1 << 61 - self.shift, np.uint8)
        np.bitwise_or.at(self.table, *self._places(hashes))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        byte_indices, bit_masks = self._places(hashes)
        return self.table.take(byte_indices) & bit_masks > 0

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slots = (hashes >> self.shift).view(np.int64)
        return slots >> 3, 1 << (slots.astype(np.uint8) & 7)


@dataclass(frozen=True)
class _LengthBand:
    """Search parameters for items of similar length that share a window size.

    Attributes:
        reach: how many words a copy of an item can extend beyond either end of one of its windows.
        least_grams: for each of ``NGRAM_SIZES``, the minimum number of an item's word n-grams preserved in any copy.
    """

    window: int
    reach: int
    least_grams: tuple[int, ...]
    families: Sequence[WalkFamily]


class _ItemIndex:
    """A sorted index over one block of benchmark items, mapping each hash key to its item and window offset.

    Identical texts are indexed as one item, so each is searched for and verified once, however many ids it has.
    """

    def __init__(
        self, block: Mapping[str, Sequence[int | None]], config: DecontaminationConfig
    ) -> None:
        self.item_ids = list(block.values())
        self.search = config
        self.folding = case_folding_table()
        self.words = FoldedWords.of(list(block), self.folding)
        self.lengths = np.diff(self.words.bounds)
        self.grams = _HashSet(np.concatenate(list(_ngram_hashes(self.words.symbols))))
        self.bands: list[_LengthBand] = []
        key_prefixes = [np.empty(0, np.uint64)]
        entries = [(np.empty(0, np.uint64), *np.empty((2, 0), np.int32))]

        def record_prefixes(prefixes: np.ndarray) -> np.ndarray:
            key_prefixes.append(prefixes)
            return np.ones(len(prefixes), bool)

        band_sizes = _round_to_band(self.lengths)
        for size in np.unique(band_sizes[band_sizes > 0]).tolist():
            members = np.flatnonzero(band_sizes == size)
            self.bands.append(
                band := self._band(min(size, MAX_WINDOW_SIZE), self.lengths[members])
            )
            member_indices, offsets, _ = split_runs(self.lengths[members], band.window)
            items = members[member_indices].astype(np.int32)
            offsets = np.minimum(offsets, self.lengths[items] - band.window).astype(
                np.int32
            )
            starts = self.words.bounds[items] + offsets
            for family in band.families:
                keys, windows = family.keys(
                    self.words.symbols, starts, starts + band.window, record_prefixes
                )
                entries.append((keys, items[windows], offsets[windows]))

        self.key_beginnings = _HashSet(np.concatenate(key_prefixes))
        keys, items, offsets = map(np.concatenate, zip(*entries))
        order = np.argsort(keys)
        self.keys = keys[order]
        self.items = items[order]
        self.offsets = offsets[order]

    def matches(
        self, texts: Sequence[str]
    ) -> Iterator[tuple[int, tuple[int | None, ...]]]:
        """Yield (text index, match) for the best match in each candidate region, if it is within the edit limit."""
        words = FoldedWords.of(texts, self.folding)
        for row, item, start, end in self._stretches(words):
            pattern = self.words.spelled(*self.words.bounds[item : item + 2])
            region = words.spelled(start, end)
            edits, match_end = find_best_match(pattern, region)
            if edits <= self.search.max_edits(len(pattern)):
                _, match_length = find_best_match(
                    pattern[::-1], region[:match_end][::-1]
                )
                span = (
                    words.starts[start + match_end - match_length],
                    words.ends[start + match_end - 1],
                )
                offsets = [int(position - words.origins[row]) for position in span]
                yield from (
                    (row, (*offsets, item_id, edits)) for item_id in self.item_ids[item]
                )

    def _band(self, window_size: int, lengths: np.ndarray) -> _LengthBand:
        config = self.search
        max_edits = self.search.max_edits(lengths)
        edits_in_window = min(
            int(max_edits.max()), math.ceil(window_size * config.max_edit_percent / 100)
        )
        return _LengthBand(
            window_size,
            int((lengths + max_edits).max()) - window_size,
            tuple(
                int((lengths - size + 1 - size * max_edits).min())
                for size in NGRAM_SIZES
            ),
            build_walk_families(
                window_size, edits_in_window, config.recall, config.samples, config.seed
            ),
        )

    def _collisions(self, words: FoldedWords) -> Iterator[np.ndarray]:
        """Yield arrays of (text index, item index, implied start word) for windows that share a key with an item."""
        cumulative_hits = [
            np.cumsum(self.grams.may_hold(hashes), dtype=np.int32)
            for hashes in _ngram_hashes(words.symbols)
        ]
        for band in self.bands:
            rows, starts = _find_candidate_windows(words, cumulative_hits, band)
            for offset in range(0, len(starts), 1 << 13):
                chunk_rows = rows[offset : offset + (1 << 13)]
                chunk_starts = starts[offset : offset + (1 << 13)]
                chunk_ends = np.minimum(
                    chunk_starts + band.window, words.bounds[chunk_rows + 1]
                )
                for family in band.families:
                    keys, windows = family.keys(
                        words.symbols,
                        chunk_starts,
                        chunk_ends,
                        self.key_beginnings.may_hold,
                    )
                    lower_bounds = np.searchsorted(self.keys, keys)
                    counts = np.searchsorted(self.keys, keys, "right") - lower_bounds
                    entries = concat_ranges(lower_bounds, counts)
                    windows = np.repeat(windows, counts)
                    yield _distinct_columns(
                        chunk_rows[windows],
                        self.items[entries],
                        chunk_starts[windows] - self.offsets[entries],
                    )

    def _stretches(self, words: FoldedWords) -> Iterator[tuple[int, int, int, int]]:
        """Return the candidate regions around hash collisions as (text index, item index, start word, end word).

        Overlapping or adjacent regions for the same text and item are merged.
        """
        rows, items, starts = _distinct_columns(
            *np.hstack([np.empty((3, 0), np.int64), *self._collisions(words)])
        )
        margins = 2 * self.search.max_edits(self.lengths[items])
        region_starts = np.maximum(starts - margins, words.bounds[rows])
        region_ends = np.minimum(
            starts + self.lengths[items] + margins, words.bounds[rows + 1]
        )
        is_new_region = is_run_start(rows, items) | (
            region_starts > np.roll(region_ends, 1)
        )
        columns = (
            rows[is_new_region],
            items[is_new_region],
            region_starts[is_new_region],
            region_ends[np.roll(is_new_region, -1)],
        )
        return zip(*(values.tolist() for values in columns))


def _find_candidate_windows(
    words: FoldedWords, cumulative_hits: Sequence[np.ndarray], band: _LengthBand
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and start word of each window that passes the n-gram count filter.

    One edit changes at most n of an item's n-grams. A window with too few benchmark n-grams nearby, according to
    ``cumulative_hits``, therefore cannot be part of a match and can be skipped without losing recall.
    """
    n_words = len(words.symbols)
    width = band.window + 2 * band.reach
    is_candidate = np.ones(n_words, bool)
    for totals, min_hits in zip(cumulative_hits, band.least_grams):
        padded = np.pad(
            np.append(np.zeros(band.reach + 1, np.int32), totals),
            (0, width),
            mode="edge",
        )
        is_candidate &= padded[width : width + n_words] - padded[:n_words] >= min_hits
    starts = np.flatnonzero(is_candidate)

    # Recount within text boundaries so that a text's result does not depend on its neighbours in the batch.
    rows = np.searchsorted(words.bounds, starts, "right") - 1
    first_indices = np.maximum(starts - band.reach, words.bounds[rows])
    last_indices = (
        np.minimum(starts + band.window + band.reach, words.bounds[rows + 1]) - 1
    )
    is_candidate = np.ones(len(starts), bool)
    for size, totals, min_hits in zip(NGRAM_SIZES, cumulative_hits, band.least_grams):
        is_candidate &= (
            totals[last_indices]
            - totals[np.minimum(first_indices + size - 2, last_indices)]
            >= min_hits
        )
    return rows[is_candidate], starts[is_candidate]


def _ngram_hashes(word_hashes: np.ndarray) -> Iterator[np.ndarray]:
    """For each of ``NGRAM_SIZES``, yield the hashes of the n-grams ending at each word."""
    hashes = np.zeros(len(word_hashes), np.uint64)
    for size in range(1, max(NGRAM_SIZES) + 1):
        hashes = (np.roll(hashes, 1) + word_hashes) * np.uint64(0x9E3779B97F4A7C15)
        if size in NGRAM_SIZES:
            yield hashes


def _round_to_band(lengths: np.ndarray) -> np.ndarray:
    """Round lengths down to 0, 1, 2, 3, 4, 6, 8, 12, 16, 24, ... by keeping only their two most significant bits."""
    shift = np.maximum(np.frexp(lengths)[1] - 2, 0)
    return lengths >> shift << shift


def _distinct_columns(*rows: np.ndarray) -> np.ndarray:
    sorted_columns = np.stack(rows)[:, np.lexsort(rows[::-1])]
    return sorted_columns[:, is_run_start(*sorted_columns)]
