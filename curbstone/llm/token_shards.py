"""Write token ids to binary shards in training order, so a trainer can read sequentially and resume at any slot.

Tokenized documents, each followed by an end-of-text id, are concatenated into one stream and split into fixed-length
sequences. A seeded permutation assigns each sequence a slot (its position in training order). The output contains:

- ``shard-NNNNNN.bin``: the sequences for consecutive slots, as raw little-endian token ids;
- ``index/``: one Parquet row per sequence;
- ``manifest.json``: the shard layout. It is written last, so a directory without it is incomplete.
"""

import hashlib
import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstone.llm.batches import flatten_bytes, concat_ranges, slices, is_run_start
from curbstone.llm.columns import (
    pack_and_join,
    document_key,
    or_empty,
    with_exclusive_prefix_sum,
)
from curbstone.llm.feistel import FeistelPermutation
from curbstone.llm.shared_files import create_folder, open_input_file, published
from curbstone.llm.tokenizer import Vocabulary
from curbstone.operators.lookup import broadcast_if_small, lookup_join
from curbstone.session import default_settings
from curbstone.sources import files
from curbstone.sources.scratch import materialize

# Tokenization uses roughly 20x the size of the input text in memory.
SLICE_BYTES = 2 << 20

# By default Spark sends 10,000 texts per Arrow batch, and holds two copies off-heap and a third in Python.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)}

# Maximum bytes of token ids that one task sorts and writes, unless a single shard is larger.
RANGE_BYTES = 128 << 20

# Maximum number of copies of a duplicate document generated from one row.
COPIES_PER_ROW = 64

_CHUNK_SCHEMA = "slot long, position int, doc_id long, ids binary"
_INDEX_SCHEMA = "slot long, sequence long, shard long, byte_offset long, n_tokens long, doc_ids array<long>, sha256 string"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to locate any slot. The last sequence in the stream is padded with ``end_of_text``."""

    n_tokens: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_of_text: int
    seed: int

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """Size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def order(self) -> FeistelPermutation:
        """Permutation that maps a sequence's index in the stream to its slot."""
        return FeistelPermutation(self.n_sequences, self.seed)

    def n_ranges(self, parallelism: int) -> int:
        """Return the number of write tasks: ``parallelism`` capped at the shard count, or more for a large corpus."""
        shards_per_range = max(1, RANGE_BYTES // (self.stride * self.shard_sequences))
        return max(
            1, min(self.n_shards, parallelism), -(-self.n_shards // shards_per_range)
        )

    @classmethod
    def read(cls, uri: str) -> "ShardLayout":
        """Read the layout from a completed output directory, given as a URI or absolute path."""
        with open_input_file(f"{uri}/manifest.json") as manifest:
            return cls(**json.loads(manifest.read()))


def write_token_shards(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    seed: int = 42,
) -> DataFrame:
    """Tokenize ``docs``, write the shards to a new directory and return the index.

    The index has ``slot``, ``sequence`` (index in the stream), ``shard``, ``byte_offset``, ``n_tokens`` (excluding
    padding), ``doc_ids`` (in order) and ``sha256`` (of the sequence bytes). The output depends on ``seed``, ids and
    texts, but not on partitioning. Texts are tokenized twice, once to count and once to write, which is cheaper than
    materializing another copy of the corpus; ``docs`` must return the same rows on both passes.

    A null or empty text yields a single end-of-text id, and a long text spans as many sequences as needed.
    Special token strings are encoded as ordinary text. Duplicate rows are written once per occurrence, at
    independent positions. Ids may be null, other columns are ignored, and empty input produces no shard files.
    """
    if sequence_length < 1 or shard_sequences < 1:
        raise ValueError("Sequences and shards must not be empty")
    spark = docs.sparkSession
    uri = create_folder(spark, path)
    with default_settings(spark, _SMALL_BATCH_CONF):
        offsets_df, n_tokens = _compute_stream_offsets(docs, vocabulary, seed)
    end_of_text = vocabulary.end_of_text()
    token_dtype = f"<u{end_of_text.itemsize}"
    layout = ShardLayout(
        n_tokens, sequence_length, shard_sequences, token_dtype, int(end_of_text), seed
    )

    chunks_df = _join_stream_offsets(docs, offsets_df).mapInArrow(
        partial(_tokenize_to_chunks, vocabulary=vocabulary, layout=layout),
        _CHUNK_SCHEMA,
    )

    # Slots are dense, so range partitions of whole shards are balanced without sampling.
    n_ranges = layout.n_ranges(int(spark.conf.get("spark.sql.shuffle.partitions")))
    partition_id = F.expr(
        f"int(slot div {shard_sequences} * {n_ranges} div {max(layout.n_shards, 1)})"
    )
    sorted_df = chunks_df.repartitionById(n_ranges, partition_id).sortWithinPartitions(
        "slot", "position"
    )
    with default_settings(spark, _SMALL_BATCH_CONF):
        sorted_df.mapInArrow(
            partial(_write_shards, uri=uri, layout=layout), _INDEX_SCHEMA
        ).write.parquet(f"{path}/index")
    files.publish_text(spark, f"{path}/manifest.json", json.dumps(asdict(layout)))
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the sequence index of a shard directory."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(files.escape_glob(f"{path}/index"))


def read_sequences(uri: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at ``first_slot``. Seeks once and does not require Spark."""
    layout = ShardLayout.read(uri)
    first_shard, n_skipped = divmod(
        min(first_slot, layout.n_sequences), layout.shard_sequences
    )
    for shard in range(first_shard, layout.n_shards):
        with open_input_file(_shard_uri(uri, shard)) as stream:
            if shard == first_shard:
                stream.seek(n_skipped * layout.stride)
            while sequence := stream.read(layout.stride):
                yield np.frombuffer(sequence, layout.dtype)


def _compute_stream_offsets(
    docs: DataFrame, vocabulary: Vocabulary, seed: int
) -> tuple[DataFrame, int]:
    """Return stream offsets (``starts``) per document ``key`` and bucket of copies (``lot``), and the token count."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary.encoder()
        for batch in slices(batches, limit=SLICE_BYTES):
            _, offsets = encode(batch["text"])
            yield pa.record_batch(
                {"key": batch["key"], "n_tokens": np.diff(offsets) + 1}
            )

    texts_df = docs.select(document_key().alias("key"), _utf8("text"))
    token_counts_df = texts_df.mapInArrow(
        count_tokens,
        texts_df.select("key", F.lit(0).cast("long").alias("n_tokens")).schema,
    )
    distinct_df = materialize(token_counts_df.groupBy("key", "n_tokens").count())
    buckets_df = distinct_df.withColumn(
        "lot",
        F.explode(F.sequence(F.lit(0), F.col("count") - 1, F.lit(COPIES_PER_ROW))),
    )
    last_copy = F.least(F.col("lot") + COPIES_PER_ROW, "count") - 1
    copies_df = buckets_df.repartition("key", "lot").withColumn(
        "copy", F.explode(F.sequence("lot", last_copy))
    )
    sort_keys = [F.xxhash64(F.lit(seed), "key", "copy"), F.col("key"), F.col("copy")]
    stream_df = with_exclusive_prefix_sum(
        copies_df, "start", F.col("n_tokens"), sort_keys
    )
    offsets_df = materialize(
        stream_df.groupBy("key", "lot").agg(F.collect_list("start").alias("starts"))
    )
    return offsets_df, stream_df.agg(F.sum("n_tokens")).first()[0] or 0


def _join_stream_offsets(docs: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``starts``. Input rows join their first bucket; other buckets get one row each."""
    first_buckets_df, overflow_buckets_df = (
        offsets_df.where(condition).drop("lot") for condition in ("lot = 0", "lot > 0")
    )
    joined_df = pack_and_join(
        docs.select("doc_id", "text"),
        document_key(),
        first_buckets_df.withColumn("n", F.size("starts")),
    )
    if not overflow_buckets_df.isEmpty():
        hot_keys_df = broadcast_if_small(overflow_buckets_df.select("key").distinct())
        deduplicated_df = (
            joined_df.drop("starts")
            .join(hot_keys_df, "key", "semi")
            .dropDuplicates(["key"])
        )
        joined_df = joined_df.unionByName(
            lookup_join(overflow_buckets_df, materialize(deduplicated_df), ["key"])
        )
    return joined_df.select(
        F.col("row.doc_id").cast("long").alias("doc_id"), _utf8("row.text"), "starts"
    )


def _tokenize_to_chunks(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and split them at sequence boundaries. Any duplicate row can generate all the copies."""
    encode = vocabulary.encoder()
    seq_len = layout.sequence_length
    for batch in slices(map(_deduplicate_batch, batches), limit=SLICE_BYTES):
        ids, offsets = encode(batch["text"])
        ids = np.insert(ids, offsets[1:], layout.end_of_text).astype(
            layout.dtype, copy=False
        )
        offsets = offsets + np.arange(len(offsets))

        row_indices, starts = (
            batch["starts"].value_parent_indices().to_numpy(),
            batch["starts"].flatten().to_numpy(),
        )
        ends = starts + np.diff(offsets)[row_indices]
        chunk_counts = (ends - 1) // seq_len - starts // seq_len + 1
        sequences = concat_ranges(starts // seq_len, chunk_counts)
        row_indices, starts, ends = (
            np.repeat(values, chunk_counts) for values in (row_indices, starts, ends)
        )
        chunk_starts = np.maximum(starts, sequences * seq_len)
        chunk_ends = np.minimum(ends, (sequences + 1) * seq_len)
        source_ranges = (
            np.column_stack([chunk_starts, chunk_ends])
            + (offsets[row_indices] - starts)[:, None]
        )

        batch_size = max(1, SLICE_BYTES // layout.stride)
        for batch_slice in (
            slice(start, start + batch_size)
            for start in range(0, len(row_indices), batch_size)
        ):
            yield pa.record_batch(
                {
                    "slot": layout.order.forward(sequences[batch_slice]),
                    "position": (chunk_starts[batch_slice] % seq_len).astype(np.int32),
                    "doc_id": batch["doc_id"].take(row_indices[batch_slice]),
                    "ids": [
                        ids[start:end].tobytes()
                        for start, end in source_ranges[batch_slice].tolist()
                    ],
                }
            )


def _deduplicate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    _, unique_indices = np.unique(
        pc.list_element(batch["starts"], 0).to_numpy(), return_index=True
    )
    return batch if len(unique_indices) == len(batch) else batch.take(unique_indices)


def _write_shards(
    batches: Iterator[pa.RecordBatch], uri: str, layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    def split_by_shard() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            shards = batch["slot"].to_numpy() // layout.shard_sequences
            for shard, start, count in zip(
                *np.unique(shards, return_index=True, return_counts=True)
            ):
                yield int(shard), batch.slice(start, count)

    for shard, group in groupby(split_by_shard(), key=lambda item: item[0]):
        yield _write_shard(
            pa.concat_batches([batch for _, batch in group]), shard, uri, layout
        )


def _write_shard(
    chunks: pa.RecordBatch, shard: int, uri: str, layout: ShardLayout
) -> pa.RecordBatch:
    chunks = chunks.filter(
        is_run_start(chunks["slot"].to_numpy(), chunks["position"].to_numpy())
    )
    slots = np.arange(
        shard * layout.shard_sequences,
        min((shard + 1) * layout.shard_sequences, layout.n_sequences),
    )
    sequences = layout.order.inverse(slots)
    chunk_offsets = np.append(
        np.searchsorted(chunks["slot"].to_numpy(), slots), len(chunks)
    )
    data, byte_offsets = flatten_bytes(chunks["ids"])
    n_tokens = np.diff(byte_offsets[chunk_offsets]) // np.dtype(layout.dtype).itemsize
    if (
        n_tokens
        != np.minimum(
            layout.sequence_length, layout.n_tokens - sequences * layout.sequence_length
        )
    ).any():
        raise ValueError(
            f"Shard {shard} has gaps: the documents changed between counting and writing"
        )

    matrix = np.full(
        (len(slots), layout.sequence_length), layout.end_of_text, layout.dtype
    )
    matrix[np.arange(layout.sequence_length) < n_tokens[:, None]] = data.view(
        layout.dtype
    )
    with published(_shard_uri(uri, shard)) as stream:
        stream.write(matrix.data)
    return pa.record_batch(
        {
            "slot": slots,
            "sequence": sequences,
            "shard": np.full(len(slots), shard),
            "byte_offset": np.arange(len(slots)) * layout.stride,
            "n_tokens": n_tokens,
            "doc_ids": pa.ListArray.from_arrays(chunk_offsets, chunks["doc_id"]),
            "sha256": [hashlib.sha256(row).hexdigest() for row in matrix],
        }
    )


def _utf8(text: str) -> Column:
    return F.make_valid_utf8(or_empty(text)).cast("binary").alias("text")


def _shard_uri(uri: str, shard: int) -> str:
    return f"{uri}/shard-{shard:06d}.bin"
