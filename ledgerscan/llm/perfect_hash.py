"""A minimal perfect hash function that uses about three bits per key.

The method is from Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets" (2017).
Each level is a bit array with a bit set at every position that exactly one key hashed to; colliding keys move on
to the next level. A key's slot is the rank of its bit, i.e. the number of set bits before it.
"""

from dataclasses import dataclass

import numpy as np

from ledgerscan.llm.batches import splitmix64

_SLOTS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash, stored as the bit arrays of all levels in 64-bit words and each level's size in bits."""

    words: np.ndarray
    level_sizes: np.ndarray

    @classmethod
    def over(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a hash function that maps the distinct unsigned 64-bit ``keys`` onto 0, 1, 2, ..."""
        levels: list[np.ndarray] = []
        pending_keys = np.unique(keys)
        while len(pending_keys):
            size = 64 * (len(pending_keys) * _SLOTS_PER_KEY // 64 + 1)
            positions = _hash_to_slots(pending_keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            pending_keys = pending_keys[~levels[-1][positions]]
        bits = np.packbits(
            np.concatenate([np.zeros(0, bool), *levels]), bitorder="little"
        )
        return cls(
            bits.view("<u8"), np.array([len(level) for level in levels], np.int64)
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. A key outside the original set gets another key's slot, or -1."""
        popcounts = np.bitwise_count(self.words).astype(np.int64)
        word_ranks = np.cumsum(popcounts) - popcounts
        slots = np.full(len(keys), -1, np.int64)
        pending = np.arange(len(keys))
        level_start = 0
        for level, size in enumerate(self.level_sizes.tolist()):
            word_indices, bit_indices = np.divmod(
                level_start + _hash_to_slots(keys[pending], level, size), 64
            )
            words = self.words[word_indices]
            masks = np.uint64(1) << bit_indices.astype(np.uint64)
            is_set = words & masks != 0
            slots[pending[is_set]] = (
                word_ranks[word_indices] + np.bitwise_count(words & (masks - 1))
            )[is_set]
            pending = pending[~is_set]
            level_start += size
        return slots


def _hash_to_slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (splitmix64(keys, level) % size).astype(np.int64)
