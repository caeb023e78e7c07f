"""A batched ``groupBy`` for many tiny records, where one Spark row per record would exceed the corpus size."""

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from curbstone.llm.batches import is_run_start

# Maximum fan-out: a record array is split into at most this many rows, so each is large enough to compress well.
MOST_PARTS = 512

# Maximum number of shards a task holds in memory. Only the shard being processed is decompressed.
MOST_SHARDS_HELD = 32

_PACKED_SCHEMA = "target long, lot long, fields array<binary>"

Pair = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class PackedShuffle:
    """Hash-partitions records, packing many of them into each compressed row.

    With more than ``MOST_PARTS`` shards, records are partitioned in several stages, as in a radix sort: each stage
    gathers a bounded batch and splits it into narrower shard ranges. The final split needs no shuffle, since
    several shards fit in one task.

    Attributes:
        record: structured dtype of the records.
        n_shards: minimum number of shards.
        combine: combiner called before each stage with the records, which it may mutate, and their shards. It
            returns a mask of resolved records, which need no further grouping, and a hash used to redistribute
            them. This reduces skew from hot keys at every stage.
    """

    record: np.dtype
    n_shards: int
    combine: Callable[[np.ndarray, np.ndarray], Pair]

    def route(self) -> tuple[int, int, int]:
        """Return the minimum number of shuffles, the fan-out of each, and the number of shards per final group."""
        n_shuffles = next(
            n for n in count(1) if MOST_PARTS**n * MOST_SHARDS_HELD >= self.n_shards
        )
        fanout = min(math.ceil(self.n_shards ** (1 / n_shuffles)), MOST_PARTS)
        return n_shuffles, fanout, -(-self.n_shards // fanout**n_shuffles)

    def regroup(
        self,
        df: DataFrame,
        produce: Callable[[Iterator[pa.RecordBatch]], Iterator[Pair]],
        consume: Callable[[np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Map ``df`` to arrays of records and hashes with ``produce``, then apply ``consume`` to each shard."""
        n_shuffles, fanout, group_size = self.route()
        n_shards = fanout**n_shuffles * group_size

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for records, hashes in produce(batches):
                if len(records):
                    shards = _hash_to_bucket(hashes, n_shards)
                    batch_id = zlib.crc32(records[:16].tobytes())
                    yield from self._packed(
                        records, shards, batch_id, n_shards, fanout
                    ).to_batches()

        def make_splitter(range_size: int) -> Callable[[pa.Table], pa.Table]:
            return lambda group: self._packed(
                *self._unpacked(group), group["lot"][0].as_py(), range_size, fanout
            )

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in (
                self._divided(batches, group_size)
                if group_size > 1
                else [pa.Table.from_batches(batches)]
            ):
                yield from consume(self._unpacked(shard)[0]).to_batches()

        packed = df.mapInArrow(pack, _PACKED_SCHEMA)
        for level in range(n_shuffles - 1, 0, -1):
            packed = packed.groupBy("target", "lot").applyInArrow(
                make_splitter(fanout**level * group_size), _PACKED_SCHEMA
            )
        return packed.groupBy("target").applyInArrow(unpack, schema)

    def _divided(
        self, batches: Iterator[pa.RecordBatch], n_shards: int
    ) -> Iterator[pa.Table]:
        """Split a shard range into one table per shard, in chunks of ``MOST_PARTS`` rows (about one shard's size)."""
        chunks = (
            batch.slice(start, MOST_PARTS)
            for batch in batches
            for start in range(0, len(batch), MOST_PARTS)
        )
        repacked = pa.concat_tables(
            self._packed(*self._unpacked(chunk), 0, n_shards, n_shards)
            for chunk in chunks
        )
        return (
            repacked.filter(pc.equal(repacked["target"], shard))
            for shard in repacked["target"].unique()
        )

    def _packed(
        self,
        records: np.ndarray,
        shards: np.ndarray,
        lot: int,
        n_shards: int,
        fanout: int,
    ) -> pa.Table:
        """Partition records from one range of ``n_shards`` shards into ``fanout`` subranges and compress each."""
        is_resolved, rebalance_hashes = self.combine(records, shards)
        shards = np.where(
            is_resolved,
            shards - shards % n_shards + _hash_to_bucket(rebalance_hashes, n_shards),
            shards,
        )
        targets = shards // (n_shards // fanout)
        order = np.argsort((targets % fanout).astype(np.uint16), kind="stable")
        run_starts = np.flatnonzero(is_run_start(targets[order]))
        compress = zstandard.ZstdCompressor(level=1).compress
        columns = (shards, *(records[name] for name in self.record.names))
        fields = zip(
            *(
                map(compress, np.split(column[order], run_starts[1:]))
                for column in columns
            )
        )
        batch_ids = np.full(len(run_starts), lot % (n_shards // fanout))
        return pa.table(
            {
                "target": targets[order[run_starts]],
                "lot": batch_ids,
                "fields": list(map(list, fields)),
            }
        )

    def _unpacked(self, rows: pa.Table | pa.RecordBatch) -> Pair:
        decompress = zstandard.ZstdDecompressor().decompress
        columns = (
            b"".join(map(decompress, chunks))
            for chunks in zip(*rows["fields"].to_pylist())
        )
        shards = np.frombuffer(next(columns), np.int64)
        records = np.empty(len(shards), self.record)
        for name, data in zip(self.record.names, columns):
            records[name] = np.frombuffer(data, self.record[name])
        return records, shards


def _hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((hashes >> 32) % n_buckets).astype(np.int64)
