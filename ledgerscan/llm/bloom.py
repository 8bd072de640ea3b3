"""A log-frequency Bloom filter (Talbot and Osborne, "Smoothed Bloom filter language models", 2007).

A key with count c is quantized to level 1 + floor(log2 c) and inserted once per level up to that one. A lookup
probes levels 1, 2, ... until the first miss. It never underestimates, and each level of overestimation requires
another false positive. All bits of an insertion share one 64-bit word, so a probe is a single memory read.
"""

import numpy as np

from ledgerscan.llm.batches import splitmix64

# These settings give a false positive rate of about 1% per probe.
_BITS_PER_INSERTION = 12
_NUM_HASHES = 5


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a filter sized for the distinct ``keys`` and their positive ``counts``, and return its 64-bit words."""
    levels = np.frexp(counts)[1]
    words = np.zeros(levels.sum() * _BITS_PER_INSERTION // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        reaches_level = levels >= level
        keys = keys[reaches_level]
        levels = levels[reaches_level]
        np.bitwise_or.at(words, *_hash_to_bit_masks(keys, level, len(words)))
    return words


def probe_levels(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the level of each key, or 0 if it is absent."""
    levels = np.zeros(len(keys), np.int64)
    active, last_level = np.arange(len(keys)), 0
    while len(active):
        # Few keys reach the high levels, so probe those levels in batches.
        level_batch = np.arange(last_level + 1, max(1, 2 * last_level) + 1)
        word_indices, masks = _hash_to_bit_masks(
            keys[active], level_batch[:, None], len(words)
        )
        consecutive_hits = np.logical_and.accumulate(
            words[word_indices] & masks == masks
        )
        levels[active] += consecutive_hits.sum(axis=0)
        active = active[consecutive_hits[-1]]
        last_level = level_batch[-1]
    return levels


def expected_counts(levels: np.ndarray) -> np.ndarray:
    """Return the mean of each level's count range: 0, 1, 2.5, 5.5 and so on."""
    return np.where(levels > 0, np.ldexp(0.75, levels) - 0.5, 0.0)


def _hash_to_bit_masks(
    keys: np.ndarray, level: int | np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = splitmix64(keys, level)
    masks = np.zeros_like(hashes)
    for hash_index in range(_NUM_HASHES):
        masks |= np.uint64(1) << (hashes >> 6 * hash_index & 63)
    return ((hashes >> 32) * num_words >> 32).astype(np.int64), masks
