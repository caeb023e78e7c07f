"""Locality-sensitive hashing for edit distance (Chakraborty, Goldenberg and Koucký, 2016), with exact verification."""

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass

import numpy as np

WALKS_PER_FAMILY = 16
MAX_FAMILIES = 256
TRIALS = 2000

_KEY_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WalkFamily:
    """A family of independent CGK embeddings, all sampled at the same coordinates.

    Each random walk emits the current symbol, then advances or stays based on a random bit of the symbol and step.
    Walks over two similar strings lose alignment at an edit but soon realign, so a small edit distance gives a small
    Hamming distance between the embeddings. An LSH key is the hash of a few sampled coordinates.

    Attributes:
        salts: a random salt for each walk.
        multipliers: a random odd multiplier for each step.
        sampled: the steps whose symbols are hashed into the key.
    """

    salts: np.ndarray
    multipliers: np.ndarray
    sampled: frozenset[int]

    @classmethod
    def draw(
        cls, window_size: int, num_samples: int, rng: np.random.Generator
    ) -> "WalkFamily":
        """Draw a random family for windows of ``window_size`` symbols. A walk takes about two steps per symbol."""
        strata = np.array_split(
            np.arange(2 * window_size - 1), min(num_samples, window_size)
        )
        sampled_steps = frozenset(int(rng.choice(stratum)) for stratum in strata)
        salts = rng.integers(1 << 32, size=WALKS_PER_FAMILY, dtype=np.uint32)
        multipliers = rng.integers(
            1 << 32, size=max(sampled_steps) + 1, dtype=np.uint32
        )
        return cls(salts, multipliers | 1, sampled_steps)

    def keys(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        prefix_filter: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the LSH keys of the windows ``symbols[start:end]`` for every walk, and each key's window index.

        ``prefix_filter`` maps the partial keys after each sample to a keep mask, to prune walks that cannot match.
        """
        window_ids = np.tile(np.arange(len(starts)), len(self.salts))
        positions = starts[window_ids]
        salts = np.repeat(self.salts, len(starts))
        keys = salts.astype(np.uint64) << 32
        for step, multiplier in enumerate(self.multipliers):
            current_symbols = symbols.take(positions, mode="clip")
            if step in self.sampled:
                keys = (
                    keys + current_symbols * (positions < ends[window_ids])
                ) * _KEY_MULTIPLIER
                if prefix_filter is not None:
                    active = np.flatnonzero(prefix_filter(keys))
                    walk_state = window_ids, positions, salts, keys, current_symbols
                    window_ids, positions, salts, keys, current_symbols = (
                        values[active] for values in walk_state
                    )
                    if not active.size:
                        break
            positions += ((current_symbols ^ salts) * multiplier) >> 31
        return keys, window_ids


def build_walk_families(
    window_size: int, num_edits: int, recall: float, num_samples: int, seed: int
) -> list[WalkFamily]:
    """Draw families until key collisions reach the target ``recall`` on simulated copies with ``num_edits`` edits."""
    rng = np.random.default_rng([seed, window_size, num_edits])
    originals = rng.integers(
        1, 1 << 32, (TRIALS, window_size + num_edits), dtype=np.uint32
    )
    edited = _apply_random_edits(originals, window_size, num_edits, rng)
    missed_trials, families = np.arange(TRIALS), []
    while len(missed_trials) > (1 - recall) * TRIALS:
        if len(families) == MAX_FAMILIES:
            raise ValueError(
                f"A recall of {recall} is out of reach with {num_edits} edits in {window_size} words"
            )
        families.append(WalkFamily.draw(window_size, num_samples, rng))
        starts = missed_trials * (window_size + num_edits)
        original_keys, window_ids = families[-1].keys(
            originals.ravel(), starts, starts + window_size
        )
        edited_keys, _ = families[-1].keys(edited.ravel(), starts, starts + window_size)
        missed_trials = np.delete(
            missed_trials, window_ids[original_keys == edited_keys]
        )
    return families


def find_best_match(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the first substring of ``text`` that best matches ``pattern``.

    Uses Myers's bit-parallel algorithm (1999), which encodes the +1/-1 deltas of each DP column as bit vectors.
    """
    match_masks: dict[Hashable, int] = {}
    for row, symbol in enumerate(pattern):
        match_masks[symbol] = match_masks.get(symbol, 0) | 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best_match = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = match_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = diag_zero & v_pos
        distance += (h_pos >> last_row & 1) - (h_neg >> last_row & 1)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = diag_zero & h_pos << 1 & full_mask
        if distance < best_match[0]:
            best_match = (distance, end)
    return best_match


def _apply_random_edits(
    rows: np.ndarray, window_size: int, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply random substitutions, insertions and deletions within the first ``window_size`` symbols of each row."""
    columns = np.arange(rows.shape[1])
    for _ in range(num_edits):
        edit_pos = rng.integers(window_size, size=(len(rows), 1))
        shift = rng.integers(-1, 2, (len(rows), 1))
        source_idx = np.clip(
            columns + shift * (columns >= edit_pos), 0, len(columns) - 1
        )
        new_symbols = rng.integers(1, 1 << 32, (len(rows), 1), dtype=np.uint32)
        rows = np.where(
            (columns == edit_pos) & (shift <= 0),
            new_symbols,
            np.take_along_axis(rows, source_idx, axis=1),
        )
    return rows
