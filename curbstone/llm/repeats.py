"""Exact substring deduplication across documents, using sharded suffix arrays.

A *window* is a substring of ``min_bytes`` bytes, and its *anchor* (minimizer) is its q-gram with the smallest hash.
Equal windows have equal anchors, so the corpus suffix array can be partitioned by anchor into independent arrays.
Adjacent windows usually share an anchor and are shuffled together as one text *fragment*.

1. Count the anchors. Windows whose anchor occurs only once are unique and are skipped.
2. Partition the remaining fragments by anchor, and refine each shard's suffix buckets to the full window length.
3. Mark a window as a duplicate if its bucket contains a smaller ``doc_id``, and remove it from its document.

Hashes only route candidate windows to shards. Equality is checked on the bytes, so collisions do not affect results.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstone.llm.batches import (
    lengths_to_offsets,
    flatten_bytes,
    split_runs,
    concat_ranges,
    mix64,
    slices,
    split_bytes,
    is_run_start,
)
from curbstone.llm.columns import or_empty
from curbstone.llm.packed_shuffle import PackedShuffle
from curbstone.llm.suffix_buckets import (
    INITIAL_DEPTH,
    bucket_pointers,
    eight_byte_words,
)
from curbstone.sources.scratch import materialize

SHARD_BYTES = 4 << 20
SLICE_BYTES = 4 << 20
HASH_BATCH_SIZE = 1 << 16
FRAGMENTS_AT_ONCE = 1 << 18
SORTED_AT_ONCE = 2048

# To limit skew, windows with hot anchors are partitioned individually. No other anchor accounts for more than a
# millionth of the corpus.
HOT_ANCHOR_COUNT = 2000
HOT_ANCHORS = 1_000_000

# A fragment's location (the ``place`` field) packs, from the lowest bit: its window count, its start offset, and a
# document checksum that distinguishes different texts with the same id.
COUNT_BITS, START_BITS, CHECKSUM_BITS = 8, 31, 24

_NO_ORIGIN = -1
_OCCURRENCE_DTYPE = np.dtype([("doc_id", "i8"), ("anchor", "u4"), ("n", "u4")])
_RESULT_SCHEMA = "doc_id long, n_bytes long, kept binary, spans array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class _WindowParams:
    """Size parameters derived from the window length."""

    window: int

    @property
    def gram(self) -> int:
        return max(8, self.window // 16 * 8)

    @property
    def most_windows(self) -> int:
        return min(self.window - self.gram + 1, (1 << COUNT_BITS) - 1)

    @property
    def width(self) -> int:
        return self.window + self.most_windows - 1

    @property
    def fragment(self) -> np.dtype:
        """The fragment record dtype. ``content`` is the window count followed by the text, zeroed once resolved.

        A resolved fragment without an ``origin`` is a full duplicate. One with an ``origin`` is a back-reference: it
        inherits the duplicate windows of the identical fragment at that byte offset in the same document.
        """
        header_fields = [
            ("doc_id", "i8"),
            ("place", "i8"),
            ("origin", "i4"),
            ("lot", "u1"),
        ]
        return np.dtype([*header_fields, ("content", "u1", 1 + self.width)])


def remove_duplicate_substrings(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row, with ``doc_id``, ``n_bytes`` (the UTF-8 length of the text), ``kept`` (the remaining
    bytes, which may split a multibyte character) and ``spans`` (the maximal removed ranges). Matches are computed on
    the original input and never cross document boundaries. Substrings repeated only within one document are kept.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, and rows with a null
    id are excluded from matching. Long texts are processed in chunks without truncation. Other columns are ignored,
    and empty input produces empty output.
    """
    if min_bytes < INITIAL_DEPTH:
        raise ValueError(f"min_bytes must be at least {INITIAL_DEPTH}")
    shape = _WindowParams(min_bytes)
    texts = docs.select(
        F.col("doc_id").cast("long"), or_empty("text").cast("binary").alias("text")
    )
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    n_shards = max(
        total_bytes // SHARD_BYTES,
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    # A task's shuffle output depends on row order, so sort within partitions to keep task retries deterministic.
    anchor_stats = materialize(
        PackedShuffle(_OCCURRENCE_DTYPE, n_shards, _combine_anchor_counts).regroup(
            texts.sortWithinPartitions("doc_id"),
            partial(_emit_anchor_occurrences, shape=shape),
            _find_shared_anchors,
            "doc_id long, tag short, hot long, n long",
        )
    )
    top_anchors = (
        anchor_stats.where(F.col("n").isNotNull())
        .orderBy(F.desc("n"), "hot")
        .limit(HOT_ANCHORS)
    )
    hot_anchors = np.sort(
        top_anchors.select("hot").toArrow()["hot"].to_numpy().astype(np.uint32)
    )
    shared_tags = (
        anchor_stats.where(F.col("n").isNull())
        .groupBy("doc_id")
        .agg(F.collect_list("tag").alias("tags"))
    )

    duplicates = PackedShuffle(
        shape.fragment,
        n_shards,
        lambda records, _: _resolve_duplicate_fragments(records),
    ).regroup(
        texts.join(shared_tags, "doc_id", "left").sortWithinPartitions("doc_id"),
        partial(_emit_shared_fragments, shape=shape, hot=hot_anchors),
        partial(_find_duplicate_locations, shape=shape),
        "doc_id long, place long, origin int",
    )
    is_backref = F.col("origin") != _NO_ORIGIN
    locations = duplicates.groupBy("doc_id").agg(
        F.collect_list(F.when(~is_backref, F.col("place"))).alias("places"),
        F.collect_list(F.when(is_backref, F.struct("place", "origin"))).alias("echoes"),
    )
    return texts.join(locations, "doc_id", "left").mapInArrow(
        partial(_remove_duplicate_spans, shape=shape), _RESULT_SCHEMA
    )


def _split_by_anchor(
    data: np.ndarray, bounds: np.ndarray, shape: _WindowParams
) -> tuple[np.ndarray, ...]:
    """Split the texts delimited by ``bounds`` and return each fragment's row, start offset, window count and anchor."""
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for chunk_start in range(0, len(data) - shape.window + 1, HASH_BATCH_SIZE):
        min_hashes = _min_ngram_hashes(
            data[chunk_start : chunk_start + HASH_BATCH_SIZE + shape.window - 1], shape
        )
        is_start = is_run_start(min_hashes)
        is_start[
            bounds[
                slice(
                    *np.searchsorted(bounds, [chunk_start, chunk_start + len(is_start)])
                )
            ]
            - chunk_start
        ] = True
        local_starts = np.flatnonzero(is_start)
        starts.append(local_starts + chunk_start)
        anchors.append(min_hashes[local_starts])
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    rows = np.searchsorted(bounds, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(data)), bounds[rows + 1] - shape.window + 1
    )
    runs, offsets, counts = split_runs(np.maximum(ends - starts, 0), shape.most_windows)
    return rows[runs], starts[runs] + offsets, counts, mix64(anchors[runs])


def _min_ngram_hashes(data: np.ndarray, shape: _WindowParams) -> np.ndarray:
    word_hashes = hashes = mix64(eight_byte_words(data))
    for offset in range(8, shape.gram, 8):
        hashes = hashes[:-8] * np.uint64(1_000_003) + word_hashes[offset:]
    ngrams_per_window = shape.window - shape.gram + 1
    covered = 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _emit_anchor_occurrences(
    batches: Iterator[pa.RecordBatch], shape: _WindowParams
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in slices(batches, limit=SLICE_BYTES):
        batch = batch.drop_null()
        rows, _, _, anchors = _split_by_anchor(*flatten_bytes(batch["text"]), shape)
        occurrences = np.ones(len(rows), _OCCURRENCE_DTYPE)
        occurrences["doc_id"], occurrences["anchor"] = batch["doc_id"].to_numpy()[
            rows
        ], anchors.astype(np.uint32)
        yield occurrences, anchors


def _combine_anchor_counts(
    sightings: np.ndarray, shards: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum each anchor's counts into its first occurrence. The others get count 0, which marks them as shared."""
    anchors, group_ids = np.unique(
        shards << 32 | sightings["anchor"], return_inverse=True
    )
    totals = np.minimum(np.bincount(group_ids, sightings["n"]), np.iinfo(np.uint32).max)
    nonzero_idx = np.flatnonzero(sightings["n"])
    first_idx = _argmin_by_group(
        group_ids[nonzero_idx], len(anchors), sightings["doc_id"][nonzero_idx]
    )
    sightings["n"] = 0
    sightings["n"][nonzero_idx[first_idx[totals > 0]]] = totals[totals > 0]
    return sightings["n"] == 0, mix64(sightings["doc_id"])


def _find_shared_anchors(sightings: np.ndarray) -> pa.Table:
    """Return ``doc_id`` and ``tag`` (the anchor's low bits) for shared anchors, plus one row per ``hot`` anchor."""
    anchors, group_ids = np.unique(sightings["anchor"], return_inverse=True)
    totals = np.bincount(group_ids, sightings["n"]).astype(np.int64)
    shared = sightings[(sightings["n"] == 0) | (totals[group_ids] > 1)]
    is_hot = totals > HOT_ANCHOR_COUNT
    hot_anchors = pa.table(
        {"hot": anchors[is_hot].astype(np.int64), "n": totals[is_hot]}
    )
    tags = _distinct_rows(
        doc_id=shared["doc_id"], tag=shared["anchor"].astype(np.int16)
    )
    return pa.concat_tables([tags, hot_anchors], promote_options="default")


def _emit_shared_fragments(
    batches: Iterator[pa.RecordBatch], shape: _WindowParams, hot: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the fragments with shared anchors, along with the hashes used to assign them to shards."""
    for batch in slices(batches, limit=SLICE_BYTES):
        batch = batch.drop_null()
        data, bounds = flatten_bytes(batch["text"])
        rows, starts, counts, anchors = _split_by_anchor(data, bounds, shape)
        tags = batch["tags"]
        tag_keys = (
            tags.value_parent_indices().to_numpy() << 16
            | tags.flatten().to_numpy().view(np.uint16)
        )
        shared_idx = np.flatnonzero(
            _isin_sorted(rows << 16 | anchors.astype(np.uint16), np.sort(tag_keys))
        )
        is_hot = _isin_sorted(anchors[shared_idx].astype(np.uint32), hot)
        doc_ids = batch["doc_id"].to_numpy()[rows]
        locations = (
            _checksums(batch["text"])[rows] << START_BITS | starts - bounds[rows]
        ) << COUNT_BITS | counts
        text_at = sliding_window_view(
            np.append(data, np.zeros(shape.width, np.uint8)), shape.width
        )

        for chunk in _iter_chunks(shared_idx[~is_hot], FRAGMENTS_AT_ONCE):
            records = _records(
                doc_ids[chunk], locations[chunk], text_at[starts[chunk]], shape
            )
            yield _with_shard_hashes(records, anchors[chunk])

        for chunk in _iter_chunks(shared_idx[is_hot], FRAGMENTS_AT_ONCE):
            records = _records(
                doc_ids[chunk], locations[chunk], text_at[starts[chunk]], shape
            )
            is_resolved, shard_hashes = _resolve_duplicate_fragments(records)
            yield records[is_resolved], shard_hashes[is_resolved]
            for unresolved_idx in _iter_chunks(
                chunk[~is_resolved], FRAGMENTS_AT_ONCE // shape.most_windows
            ):
                runs, offsets, _ = split_runs(counts[unresolved_idx], 1)
                parent_idx = unresolved_idx[runs]
                window_locations = _narrow_locations(locations[parent_idx], offsets, 1)
                records = _records(
                    doc_ids[parent_idx],
                    window_locations,
                    text_at[starts[parent_idx] + offsets],
                    shape,
                )
                yield _with_shard_hashes(records, _row_hashes(records["content"]))


def _records(
    doc_ids: np.ndarray, locations: np.ndarray, texts: np.ndarray, shape: _WindowParams
) -> np.ndarray:
    counts = _unpack_counts(locations)
    records = np.zeros(len(locations), shape.fragment)
    records["doc_id"], records["place"], records["origin"] = (
        doc_ids,
        locations,
        _NO_ORIGIN,
    )
    records["content"][:, 0] = counts
    records["content"][:, 1:] = texts * (
        np.arange(shape.width) < (counts + shape.window - 1)[:, None]
    )
    return records


def _with_shard_hashes(
    records: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    records["lot"] = hashes.astype(np.uint8)
    return records, hashes


def _resolve_duplicate_fragments(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Resolve identical fragments in place so only the first is sorted. Return the resolved mask and shard hashes."""
    unresolved_idx = np.flatnonzero(records["content"][:, 0])
    doc_ids = records["doc_id"][unresolved_idx]
    locations = records["place"][unresolved_idx]
    group_ids, n_distinct = _factorize_rows(records["content"][unresolved_idx])
    first_idx = _argmin_by_group(group_ids, n_distinct, doc_ids, locations)[group_ids]
    is_later_doc = doc_ids > doc_ids[first_idx]
    is_backref = (
        ~is_later_doc
        & (_unpack_checksums(locations) == _unpack_checksums(locations[first_idx]))
        & (first_idx != np.arange(len(first_idx)))
    )
    records["origin"][unresolved_idx[is_backref]] = _unpack_starts(
        locations[first_idx[is_backref]]
    )
    records["content"][unresolved_idx[is_later_doc | is_backref]] = 0
    return records["content"][:, 0] == 0, mix64(
        records["doc_id"] ^ records["place"] >> COUNT_BITS + 16
    )


def _find_duplicate_locations(records: np.ndarray, shape: _WindowParams) -> pa.Table:
    """Return a shard's resolved fragments, plus each run of windows in the rest that occurs in an earlier document."""
    has_text = records["content"][:, 0] > 0
    doc_ids, locations, origins = (
        [records[name][~has_text]] for name in ("doc_id", "place", "origin")
    )
    n_batches = min(has_text.sum() // SORTED_AT_ONCE + 1, 256)
    batch_ids = np.where(has_text, records["lot"].astype(int) % n_batches, -1)
    for batch_id in range(n_batches):
        batch = records[batch_ids == batch_id]
        edges = np.diff(
            _flag_duplicate_windows(batch, shape), prepend=False, append=False
        )
        rows, offsets = np.nonzero(edges)
        doc_ids.append(batch["doc_id"][rows[::2]])
        locations.append(
            _narrow_locations(
                batch["place"][rows[::2]], offsets[::2], offsets[1::2] - offsets[::2]
            )
        )
        origins.append(batch["origin"][rows[::2]])
    return _distinct_rows(
        doc_id=np.concatenate(doc_ids),
        place=np.concatenate(locations),
        origin=np.concatenate(origins),
    )


def _flag_duplicate_windows(records: np.ndarray, shape: _WindowParams) -> np.ndarray:
    """Return a (fragment, window) mask of the windows whose suffix bucket contains a smaller ``doc_id``."""
    group_ids, n_distinct = _factorize_rows(records["content"])
    first_idx = _argmin_by_group(group_ids, n_distinct, records["doc_id"])
    contents = records["content"][first_idx]
    first_doc_ids = records["doc_id"][first_idx]
    counts = contents[:, 0].astype(np.int64)
    lengths = counts + shape.window - 1
    text = contents[:, 1:][np.arange(shape.width) < lengths[:, None]]
    buckets = bucket_pointers(text, shape.window)[
        concat_ranges(lengths_to_offsets(lengths)[:-1], counts)
    ]
    min_id_by_window = np.full(
        (len(contents), shape.most_windows), np.iinfo(np.int64).max
    )
    min_id_by_bucket = _min_by_group(
        buckets, np.repeat(first_doc_ids, counts), len(text)
    )
    min_id_by_window[np.arange(shape.most_windows) < counts[:, None]] = (
        min_id_by_bucket[buckets]
    )
    return min_id_by_window[group_ids] < records["doc_id"][:, None]


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch], shape: _WindowParams
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, bounds = flatten_bytes(batch["text"])
        edges = np.flatnonzero(
            np.diff(_duplicate_start_mask(batch, bounds), prepend=False, append=False)
        )
        starts = edges[::2]
        ends = edges[1::2] + shape.window - 1
        rows = np.searchsorted(bounds, starts, "right") - 1
        is_span_start = is_run_start(rows) | (starts > np.roll(ends, 1))
        rows = rows[is_span_start]
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]

        span_offsets = np.searchsorted(rows, np.arange(len(bounds)))
        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        kept_bytes = data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        spans = pa.StructArray.from_arrays(
            [starts - bounds[rows], ends - bounds[rows]], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(bounds),
                "kept": split_bytes(
                    kept_bytes, bounds - lengths_to_offsets(ends - starts)[span_offsets]
                ),
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
            }
        )


def _duplicate_start_mask(batch: pa.RecordBatch, bounds: np.ndarray) -> np.ndarray:
    """Return a mask over the batch's text bytes that is true where a duplicate window starts."""
    checksums = _checksums(batch["text"])

    def window_offsets(
        column: str, locations: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        rows = batch[column].value_parent_indices().to_numpy()
        return concat_ranges(
            bounds[rows] + starts,
            _unpack_counts(locations)
            * (_unpack_checksums(locations) == checksums[rows]),
        )

    locations, origins = (
        field.to_numpy() for field in batch["echoes"].flatten().flatten()
    )
    backrefs = window_offsets("echoes", locations, _unpack_starts(locations))
    sources = window_offsets("echoes", locations, origins)
    locations = batch["places"].flatten().to_numpy()
    is_duplicate = np.zeros(bounds[-1], bool)
    frontier = window_offsets("places", locations, _unpack_starts(locations))
    while frontier.size:
        is_duplicate[frontier] = True
        frontier = backrefs[is_duplicate[sources] & ~is_duplicate[backrefs]]
    return is_duplicate


def _factorize_rows(contents: np.ndarray) -> tuple[np.ndarray, int]:
    """Dictionary-encode the rows of a byte matrix, returning each row's code and the number of distinct rows."""
    row_type = pa.binary(contents.shape[1])
    encoded = pa.Array.from_buffers(
        row_type, len(contents), [None, pa.py_buffer(contents.tobytes())]
    ).dictionary_encode()
    return encoded.indices.to_numpy(), len(encoded.dictionary)


def _argmin_by_group(
    groups: np.ndarray, n_groups: int, *sort_keys: np.ndarray
) -> np.ndarray:
    """Return the index of the first row in each group when ordered by ``sort_keys``."""
    indices = np.arange(len(groups))
    for values in sort_keys:
        indices = indices[
            values[indices]
            == _min_by_group(groups[indices], values[indices], n_groups)[
                groups[indices]
            ]
        ]
    return _min_by_group(groups[indices], indices, n_groups)


def _min_by_group(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    min_values = np.full(n_groups, np.iinfo(np.int64).max)
    np.minimum.at(min_values, groups, np.ascontiguousarray(values))
    return min_values


def _distinct_rows(**columns: np.ndarray) -> pa.Table:
    order = np.lexsort(list(columns.values())[::-1])
    order = order[is_run_start(*(values[order] for values in columns.values()))]
    return pa.table({name: values[order] for name, values in columns.items()})


def _unpack_checksums(locations: np.ndarray) -> np.ndarray:
    return locations >> COUNT_BITS + START_BITS


def _unpack_starts(locations: np.ndarray) -> np.ndarray:
    return (locations >> COUNT_BITS) % (1 << START_BITS)


def _unpack_counts(locations: np.ndarray) -> np.ndarray:
    return locations % (1 << COUNT_BITS)


def _narrow_locations(
    locations: np.ndarray, offsets: np.ndarray, counts: np.ndarray | int
) -> np.ndarray:
    return ((locations >> COUNT_BITS) + offsets) << COUNT_BITS | counts


def _checksums(texts: pa.Array) -> np.ndarray:
    return np.array(
        [zlib.crc32(text.as_buffer()) % (1 << CHECKSUM_BITS) for text in texts],
        np.int64,
    )


def _row_hashes(contents: np.ndarray) -> np.ndarray:
    words = np.pad(contents, [(0, 0), (0, -contents.shape[1] % 8)]).view(np.uint64)
    return mix64(mix64(words + np.arange(words.shape[1], dtype=np.uint64)).sum(axis=1))


def _hash_to_shard(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    return ((hashes >> 32) % n_shards).astype(np.min_scalar_type(n_shards))


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def _iter_chunks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))
