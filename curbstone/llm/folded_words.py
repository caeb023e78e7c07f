"""Tokenize a batch of texts into arrays of case-folded words, ignoring punctuation."""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from curbstone.llm.batches import lengths_to_offsets, mix64

_SINGLE_CHAR_WORD_FLAG = 1 << 16


def case_folding_table() -> np.ndarray:
    """Build a table mapping each code point up to U+FFFF to its case-folded form, or to 0 if it is not alphanumeric.

    Chinese and Japanese are written without spaces, so their characters are flagged as single-character words.
    """

    def fold_case(character: str) -> int:
        if not character.isalnum():
            return 0
        is_single_char_word = unicodedata.name(character, "").startswith(
            ("CJK", "HIRAGANA", "KATAKANA")
        )
        return (
            ord(character.casefold()[0]) | _SINGLE_CHAR_WORD_FLAG * is_single_char_word
        )

    return np.array(
        [fold_case(chr(code_point)) for code_point in range(1 << 16)], np.uint32
    )


@dataclass(frozen=True)
class FoldedWords:
    """The case-folded words of a batch of texts, concatenated into flat arrays.

    Attributes:
        characters: the case-folded characters, with a separator before each text.
        starts, ends: the start and end offsets of each word in ``characters``.
        symbols: a 32-bit hash of each word.
        bounds: the index of each text's first word, followed by the total word count.
        origins: the offset of each text's first character.
    """

    characters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    symbols: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], folding_table: np.ndarray) -> "FoldedWords":
        """Tokenize ``texts`` using a table built by ``case_folding_table``."""
        code_points = np.frombuffer(
            " ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        characters = folding_table.take(code_points, mode="clip")
        in_word = characters > 0
        is_joinable = in_word & (characters < _SINGLE_CHAR_WORD_FLAG)
        is_boundary = ~(is_joinable[:-1] & is_joinable[1:])
        starts = np.flatnonzero(is_boundary & in_word[1:]) + 1
        ends = np.flatnonzero(is_boundary & in_word[:-1]) + 1

        # Hash each word by summing its character bigram hashes; separators contribute zero.
        bigram_hashes = (
            (characters[:-1] * ~is_boundary) << 16 ^ characters[1:]
        ) * np.uint32(0x9E3779B1)
        bigram_hashes ^= bigram_hashes >> 15
        word_hashes = mix64(
            np.add.reduceat(bigram_hashes, starts - 1, dtype=np.uint32)
        ).astype(np.uint32)
        text_offsets = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        return cls(
            characters,
            starts,
            ends,
            word_hashes,
            np.searchsorted(starts, text_offsets),
            text_offsets,
        )

    def spelled(self, start_word: int, end_word: int) -> list[bytes]:
        """Return the case-folded bytes of each word in ``[start_word, end_word)``, for exact comparison."""
        spans = zip(
            self.starts[start_word:end_word].tolist(),
            self.ends[start_word:end_word].tolist(),
        )
        return [self.characters[start:stop].tobytes() for start, stop in spans]
