"""Byte-level BPE tokenization of Arrow batches using a pretrained vocabulary."""

import base64
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from curbstone.llm.batches import lengths_to_offsets, flatten_bytes, split_bytes

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# GPT-2-style pre-tokenization pattern, applied before the BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Equivalent to SPLIT_PATTERN. The regex engine saves a backtracking state per repetition and fails beyond a million,
# so long whitespace runs are matched in fixed-size blocks.
_STRIDED_PATTERN = SPLIT_PATTERN.replace(r"\s+(?!\S)", r"(?:\s{4096})*\s+(?!\S)")

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Vocabulary:
    """Contents of a tiktoken rank file. They are serialized with each task, so executors do not need the file."""

    rank_lines: bytes

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a rank file. Defaults to the multilingual vocabulary in ``TOKENIZER_DIR``."""
        return cls(
            Path(
                path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            ).read_bytes()
        )

    def ranks(self) -> dict[bytes, int]:
        """Return the mapping from token bytes to token id."""
        lines = map(bytes.split, self.rank_lines.splitlines())
        return {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }

    def end_of_text(self) -> np.unsignedinteger:
        """Return the end-of-text id (highest token id + 1), as uint16 if all ids fit and uint32 otherwise."""
        next_id = max(self.ranks().values()) + 1
        return np.uint16(next_id) if next_id < 1 << 16 else np.uint32(next_id)

    def encoder(self) -> Encoder:
        """Return a function that encodes texts into a flat array of token ids and per-text offsets.

        No token spans the boundary between a visible ASCII character and a following space. Texts are split there,
        and each distinct segment in a batch is encoded once, which is several times faster and gives the same ids.
        """
        ranks = self.ranks()
        token_dtype = self.end_of_text().dtype
        bpe = tiktoken.Encoding(
            "corpus", pat_str=_STRIDED_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        token_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        token_lengths[list(ranks.values())] = list(map(len, ranks))

        def encode_segments(unique_segments: pa.Array) -> pa.Array:
            data, offsets = flatten_bytes(unique_segments)
            forced_splits = offsets[1:-1][
                ~_is_split_boundary(data[offsets[1:-1] - 1], data[offsets[1:-1]])
            ]
            runs = (run.tobytes().decode() for run in np.split(data, forced_splits))
            ids = np.concatenate(
                [bpe.encode_to_numpy(run, disallowed_special=()) for run in runs]
            ).astype(token_dtype)
            return pa.LargeListArray.from_arrays(
                np.searchsorted(lengths_to_offsets(token_lengths[ids]), offsets), ids
            )

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            data, offsets = flatten_bytes(texts)
            is_boundary = np.zeros(len(data) + 1, bool)
            is_boundary[1:-1] = _is_split_boundary(data[:-1], data[1:])
            is_boundary[offsets] = True
            split_offsets = np.flatnonzero(is_boundary)
            segments = split_bytes(data, split_offsets).dictionary_encode()
            ids = encode_segments(segments.dictionary).take(segments.indices)
            return (
                ids.flatten().to_numpy(),
                ids.offsets.to_numpy()[np.searchsorted(split_offsets, offsets)],
            )

        return encode


def _is_split_boundary(prev_bytes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
    return (next_bytes == ord(" ")) & (prev_bytes > ord(" ")) & (prev_bytes <= ord("~"))
