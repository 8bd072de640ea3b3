"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash signatures that estimate it.

ProbMinHash is from Ertl, "ProbMinHash: a class of locality-sensitive hash algorithms for the (probability)
Jaccard similarity" (2020). Each shingle seeds a Poisson process with its weight as the rate. Every arrival is
assigned to a random register, and each register stores the shingle with the earliest arrival. A shingle stops
once its arrival time exceeds those in all of its text's registers, so in a long text most shingles need only one
draw. Two signatures match in a register with probability equal to the similarity of their texts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerscan.llm.batches import Tokens, find_run_starts, splitmix64

# Signatures are computed for this many texts at a time, so that their registers stay in the CPU cache.
_TEXT_BATCH_SIZE = 128


@dataclass(frozen=True)
class Shingles:
    """Distinct shingle hashes and their weights for a batch of texts, sorted by hash within each text."""

    keys: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, words: int) -> "Shingles":
        """Build shingles of ``words`` consecutive lower-cased words. A shorter or empty text yields one shingle.

        A shingle that occurs n times has weight 1 + ln n, so that a repeated phrase can't dominate a text.
        Weights are normalised to sum to 1 per text.
        """
        tokens = Tokens.of(pc.utf8_lower(texts))
        *_, keys = tokens.ngram_keys(words)
        text_ids = tokens.owners()
        is_shingle = np.arange(len(keys)) - tokens.starts[text_ids] >= words - 1
        is_shingle[tokens.offsets[1:] - 1] = tokens.lengths <= words
        keys = keys[is_shingle]
        text_ids = text_ids[is_shingle]
        for text_keys in np.split(keys, find_run_starts(text_ids)[1:]):
            text_keys.sort()
        run_starts = find_run_starts(text_ids, keys)
        weights = 1 + np.log(np.diff(run_starts, append=len(keys)))
        text_ids = text_ids[run_starts]
        offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        return cls(
            keys[run_starts],
            weights / np.bincount(text_ids, weights)[text_ids],
            offsets,
        )

    def signatures(self, n_registers: int) -> np.ndarray:
        """Compute ProbMinHash signatures: one row per text, with the selected shingle hash for each register."""
        starts = range(0, len(self.offsets) - 1, _TEXT_BATCH_SIZE)
        return np.vstack(
            [
                self._race(
                    self.offsets[start : start + _TEXT_BATCH_SIZE + 1], n_registers
                )
                for start in starts
            ]
        )

    def similarity(self, left: int, right: int) -> float:
        """Compute the exact probability Jaccard similarity of two texts, which is plain Jaccard for equal weights.

        It is the sum over shared shingles i of 1 / sum over all j of max(x_j / x_i, y_j / y_i). With shingles
        sorted by x / y, the inner sum uses the y terms up to i and the x terms after it.
        """
        left_slice, right_slice = (
            slice(self.offsets[text_id], self.offsets[text_id + 1])
            for text_id in (left, right)
        )
        _, left_idx, right_idx = np.intersect1d(
            self.keys[left_slice],
            self.keys[right_slice],
            assume_unique=True,
            return_indices=True,
        )
        x = self.weights[left_slice][left_idx]
        y = self.weights[right_slice][right_idx]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        return float(
            np.sum(1 / ((1 - np.cumsum(x)) / x + (1 - y.sum() + np.cumsum(y)) / y))
        )

    def _race(self, offsets: np.ndarray, n_registers: int) -> np.ndarray:
        keys = self.keys[offsets[0] : offsets[-1]]
        rates = self.weights[offsets[0] : offsets[-1]]
        n_texts = len(offsets) - 1
        text_ids = np.repeat(np.arange(n_texts), np.diff(offsets))
        min_times = np.full(n_texts * n_registers, np.inf)
        signatures = np.zeros(n_texts * n_registers, np.uint64)
        last_times, n_drawn = np.zeros(len(keys)), 0
        while len(keys):
            # Short texts have few shingles that each need many arrivals, so draw more arrivals as iterations go on.
            arrival_ids = np.arange(n_drawn, n_drawn + 1 + n_drawn // 2)
            random_bits = splitmix64(keys, arrival_ids[:, None])
            times = (
                last_times
                - np.cumsum(np.log(((random_bits >> 32) + 0.5) / 2**32), axis=0) / rates
            )
            register_ids = text_ids * n_registers + (
                (random_bits & 0xFFFFFFFF) * n_registers >> 32
            ).astype(np.int64)
            np.minimum.at(min_times, register_ids.ravel(), times.ravel())
            min_indices = np.flatnonzero(times == min_times[register_ids])
            signatures[register_ids.ravel()[min_indices]] = keys[
                min_indices % len(keys)
            ]
            active = np.flatnonzero(
                times[-1]
                < min_times.reshape(n_texts, n_registers).max(axis=1)[text_ids]
            )
            keys = keys[active]
            rates = rates[active]
            text_ids = text_ids[active]
            last_times = times[-1][active]
            n_drawn += len(arrival_ids)
        return signatures.reshape(n_texts, n_registers)


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each band of each signature to a signed 64-bit key. Different bands don't share keys."""
    register_hashes = splitmix64(signatures, np.arange(signatures.shape[1]))
    return (
        register_hashes.reshape(len(signatures), n_bands, -1).sum(axis=2).view(np.int64)
    )
