"""Near-duplicate detection using SimHash with pigeonhole blocking (Manku, Jain and Das Sarma, 2007)."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstone.llm.columns import pack_and_join, document_key, or_empty, unpack
from curbstone.operators.components import connected_components
from curbstone.operators.counting import count_by
from curbstone.operators.lookup import lookup_join
from curbstone.sources.scratch import materialize

BITS = 64
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 1 << 15

_BUCKET_KEYS = ["mask", "bits"]


@dataclass(frozen=True)
class SimHashConfig:
    """Similarity and blocking parameters. Only ``shingle_words`` and ``max_distance`` affect the result.

    Attributes:
        shingle_words: Number of words per shingle.
        max_distance: Maximum Hamming distance between matching fingerprints.
        blocks: Number of blocks per fingerprint. Matching fingerprints share at least ``blocks - max_distance``
            blocks, and every combination of that many is a join key: six blocks give 20 keys of about 32 bits.
        joined_bucket: Maximum number of fingerprints in a bucket that is compared with a self-join.
        largest_bucket: Maximum size of a bucket that is reduced to a spanning forest. Larger buckets are split.
    """

    shingle_words: int = 3
    max_distance: int = 3
    blocks: int = 6
    joined_bucket: int = 16
    largest_bucket: int = 2048

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < self.blocks <= BITS:
            raise ValueError(
                "Shingles need a word, and there must be more blocks than differing bits"
            )
        if self.largest_bucket < max(2**self.max_distance, self.joined_bucket):
            raise ValueError(
                "largest_bucket must be at least joined_bucket and 2 ** max_distance"
            )


def group_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` (in rows) for each input row.

    Each group is a connected component of the near-duplicate graph, identified by its smallest ``doc_id``.
    Null, empty and blank texts have fingerprint zero, which is matched like any other. Duplicate rows are
    preserved. ``component_id`` is null only if every id in the component is null. Texts are never truncated,
    other columns are ignored, and empty input produces empty output.
    """
    return _assign_components(docs, config).select(
        "key.doc_id",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep one row per ``group_near_duplicates`` component, preserving all columns.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by row content.
    """
    duplicates = _assign_components(docs, config).where(F.col("component_size") > 1)
    key_counts = count_by(
        duplicates, ["key", (F.col("key") == F.col("first")).alias("stays")]
    )
    duplicate_keys = materialize(key_counts.where(~F.col("stays") | (F.col("n") > 1)))
    joined = pack_and_join(docs, document_key(), duplicate_keys)
    deduplicated = joined.where(F.col("stays").isNull()).select("row")
    if not duplicate_keys.where("stays").isEmpty():
        canonical_rows = (
            joined.where("stays")
            .groupBy("key")
            .agg(F.min_by("row", F.to_json("row")).alias("row"))
        )
        deduplicated = deduplicated.union(canonical_rows.select("row"))
    return unpack(deduplicated)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text's word shingles as a signed integer. Only ASCII letters are lowercased."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(value.as_py(), shingle_words) for value in texts], pa.int64()
        )

    return simhash(or_empty(text).cast("binary"))


def find_near_duplicate_edges(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct fingerprints, with the same connectivity as all matching pairs.

    A bucket contains the fingerprints with the same ``bits`` under one ``mask``. Near duplicates skew bucket
    sizes, so oversized buckets are split by repeating the pigeonhole step on the bits that vary within them.
    """
    masks = F.array(*(F.lit(mask).cast("long") for mask in _block_masks(config)))
    members = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    bucket_size, edges = F.col("n"), []
    while True:
        members = members.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        buckets = members.groupBy(*_BUCKET_KEYS).agg(
            F.count("*").alias("n"), varying_bits.alias("varying")
        )
        candidates = materialize(
            members.join(buckets.where(bucket_size > 1), _BUCKET_KEYS)
        )
        medium_buckets = candidates.where(
            (bucket_size > config.joined_bucket)
            & (bucket_size <= config.largest_bucket)
        )
        edges.append(
            _self_join_edges(
                candidates.where(bucket_size <= config.joined_bucket),
                config.max_distance,
            )
        )
        edges.append(_spanning_forest_edges(medium_buckets, config.max_distance))
        oversized_buckets = candidates.where(bucket_size > config.largest_bucket)
        if oversized_buckets.isEmpty():
            return reduce(DataFrame.union, edges)
        members = oversized_buckets.select(
            "fingerprint", F.explode(_refine_masks(config)).alias("mask")
        ).distinct()


def _assign_components(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each row's ``key``, ``fingerprint``, ``first`` (its component's smallest key) and ``component_size``."""
    simhash = fingerprint(F.col("text"), config.shingle_words)
    hashed_docs = materialize(
        docs.select(document_key().alias("key"), simhash.alias("fingerprint"))
    )
    fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(
            F.min("key").alias("first"), F.count("*").alias("n")
        )
    )

    components = connected_components(
        find_near_duplicate_edges(fingerprints, config)
    ).withColumnRenamed("node", "fingerprint")
    duplicates = materialize(
        fingerprints.join(components, "fingerprint", "left")
        .where(F.col("component").isNotNull() | (F.col("n") > 1))
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    component_stats = duplicates.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("n").alias("component_size")
    )
    component_lookup = materialize(
        lookup_join(
            duplicates.select("fingerprint", "component"),
            component_stats,
            ["component"],
        ).drop("component")
    )
    singleton_defaults = {
        "first": F.coalesce("first", "key"),
        "component_size": F.coalesce("component_size", F.lit(1)),
    }
    return lookup_join(
        hashed_docs, component_lookup, ["fingerprint"], usage=duplicates
    ).withColumns(singleton_defaults)


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    digests = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    while batch := b"".join(islice(digests, SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(batch, np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1).tobytes(),
        "big",
        signed=True,
    )


def _block_masks(config: SimHashConfig) -> list[int]:
    blocks = [
        sum(1 << bit for bit in range(first_bit, BITS, config.blocks))
        for first_bit in range(config.blocks)
    ]
    masks = map(sum, combinations(blocks, config.blocks - config.max_distance))
    return np.fromiter(masks, np.uint64).view(np.int64).tolist()


def _refine_masks(config: SimHashConfig) -> Column:
    """Return ``max_distance + 1`` masks, each extending the bucket's mask with one block of its varying bits."""
    n_blocks = config.max_distance + 1
    single_bits = F.array(
        *(F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(BITS))
    )
    varying_bits = F.filter(
        single_bits, lambda bit: bit.bitwiseAND(F.col("varying")) != 0
    )

    def extend_mask(block: Column) -> Column:
        block_bits = F.filter(varying_bits, lambda _, i: i % n_blocks == block)
        return F.aggregate(
            block_bits, F.col("mask"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(n_blocks - 1)), extend_mask)


def _self_join_edges(members: DataFrame, max_distance: int) -> DataFrame:
    left, right = (
        members.select(*_BUCKET_KEYS, F.col("fingerprint").alias(endpoint))
        for endpoint in "ab"
    )
    a, b = F.col("a"), F.col("b")
    return (
        left.join(right, _BUCKET_KEYS)
        .where((a < b) & (F.bit_count(a.bitwiseXOR(b)) <= max_distance))
        .select(a, b)
    )


def _spanning_forest_edges(members: DataFrame, max_distance: int) -> DataFrame:
    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket in batch["prints"]:
                fingerprints = np.sort(bucket.values.to_numpy())
                parents = fingerprints[
                    _bfs_parents(fingerprints.view(np.uint64), max_distance)
                ]
                yield pa.record_batch({"a": parents, "b": fingerprints}).filter(
                    parents != fingerprints
                )

    buckets = members.groupBy(*_BUCKET_KEYS).agg(
        F.collect_list("fingerprint").alias("prints")
    )
    return buckets.select("prints").mapInArrow(emit_edges, "a long, b long")


def _bfs_parents(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Return each fingerprint's parent index in a BFS forest of the matching pairs. A root is its own parent."""
    parents = np.arange(len(fingerprints))
    unvisited = parents.copy()
    while unvisited.size:
        frontier, unvisited = unvisited[:1], unvisited[1:]
        while frontier.size:
            adjacency = (
                np.bitwise_count(fingerprints[frontier, None] ^ fingerprints[unvisited])
                <= max_distance
            )
            is_neighbor = adjacency.any(axis=0)
            parents[unvisited[is_neighbor]] = frontier[
                adjacency.argmax(axis=0)[is_neighbor]
            ]
            frontier = unvisited[is_neighbor]
            unvisited = unvisited[~is_neighbor]
    return parents
