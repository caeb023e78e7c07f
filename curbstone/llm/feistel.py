"""A keyed permutation of ``range(size)`` that any task can evaluate at any index without a lookup table."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from curbstone.llm.batches import mix64

NUM_ROUNDS = 6


@dataclass(frozen=True)
class FeistelPermutation:
    """A balanced Feistel network on the smallest even number of bits that can represent ``size`` values.

    The network is reapplied to out-of-range results until they are in range
    (cycle-walking; Black and Rogaway, 2002). This takes fewer than four iterations on average.
    """

    size: int
    key: int

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Map each index to its permuted position."""
        return self._walk(indices, self._encrypt)

    def inverse(self, indices: np.ndarray) -> np.ndarray:
        """Map each permuted position back to its original index."""
        return self._walk(indices, self._decrypt)

    def _walk(
        self, indices: np.ndarray, network: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.array(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only the numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        while pending.size:
            values[pending] = network(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _encrypt(self, values: np.ndarray) -> np.ndarray:
        left, right = np.divmod(values, self._half)
        for round_key in self._keys():
            left, right = right, left ^ mix64(right ^ round_key) % self._half
        return left * self._half + right

    def _decrypt(self, values: np.ndarray) -> np.ndarray:
        left, right = np.divmod(values, self._half)
        for round_key in self._keys()[::-1]:
            left, right = right ^ mix64(left ^ round_key) % self._half, left
        return left * self._half + right

    def _keys(self) -> np.ndarray:
        return mix64(
            mix64(np.array([self.key])) + np.arange(1, NUM_ROUNDS + 1, dtype=np.uint64)
        )

    @property
    def _half(self) -> int:
        return 1 << (max(self.size - 1, 1).bit_length() + 1) // 2
