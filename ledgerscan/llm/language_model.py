"""An n-gram language model that stores quantised counts in a log-frequency Bloom filter.

Training counts every n-gram of every text. Tasks pre-aggregate each slice and shuffle packed arrays to shards
by hash, so a frequent n-gram costs one entry per slice. The shard count scales with the corpus while shard size
stays bounded. Each shard aggregates its entries incrementally and builds its own part of the filter.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. A null or blank text
yields only the end token. Duplicate rows are each counted and scored; ids are ignored. A model trained on
empty input assigns every token probability 1. N-grams are identified by 64-bit hashes.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscan.llm import bloom
from ledgerscan.llm.batches import (
    COUNTED_SLICE_BYTES,
    Tokens,
    map_slices,
    pack_runs,
    find_run_starts,
    unpack_runs,
)
from ledgerscan.llm.columns import byte_count
from ledgerscan.llm.sharded_index import ShardedIndex, shard_runs
from ledgerscan.sources.scratch import materialize

# Bytes of training text per shard, counting the text once for each n-gram order.
SHARD_TEXT_BYTES = 16 << 20

# A shard buffers this many entries, or as many as it has distinct keys if that is more, before merging them.
WAITING_ENTRIES = 1 << 19

# Additive smoothing for every word count, and for one extra entry representing all out-of-vocabulary words.
_PSEUDO_COUNT = 0.5

_BASELINE_FIELDS = {"n_tokens": "long", "n_known": "long", "base_score": "double"}


@dataclass(frozen=True)
class BloomLanguageModel:
    """The Bloom filter and the baseline's exact word counts, materialized with one row per shard."""

    table: DataFrame
    shards: int
    order: int
    train_tokens: int
    distinct_tokens: int

    @classmethod
    def train(cls, docs: DataFrame, order: int = 2) -> "BloomLanguageModel":
        """Train a model by counting all n-grams of 1 to ``order`` tokens."""
        if order < 1:
            raise ValueError("The order must be at least 1")
        text_bytes = docs.agg(F.sum(byte_count("text"))).first()[0] or 1
        shards = math.ceil(text_bytes * order / SHARD_TEXT_BYTES)
        count_ngrams = partial(_count_ngrams, order=order, shards=shards)
        counts_schema = "shard long, n long, keys binary, counts binary"
        partial_counts = map_slices(
            docs.select("text"), count_ngrams, counts_schema, COUNTED_SLICE_BYTES
        )
        shards_df = partial_counts.groupBy("shard").applyInArrow(
            _build_shard,
            "shard long, bits binary, words binary, word_counts binary, tokens long, types long",
        )
        table = materialize(shards_df, "language-model")
        train_tokens, distinct_tokens = table.agg(
            F.sum("tokens"), F.sum("types")
        ).first()
        return cls(table, shards, order, train_tokens or 0, distinct_tokens or 0)

    def score(
        self,
        docs: DataFrame,
        history_weight: float = 0.5,
        history_prior: float = 50.0,
        baseline: bool = False,
    ) -> DataFrame:
        """Add ``score``, the log10 probability of the whole text.

        Each order is interpolated with the next lower order (Jelinek-Mercer smoothing). A history seen c
        times has weight ``history_weight * c / (c + history_prior)``. If ``baseline`` is set, the same pass adds
        ``n_tokens``, ``n_known`` and ``base_score``, the log10 probability under the exact unigram counts.
        """
        if not (0 <= history_weight < 1 and history_prior > 0):
            raise ValueError(
                "history_weight must be at least 0 and below 1, and history_prior above 0"
            )
        fields = {"score": "double"}
        if baseline:
            fields |= _BASELINE_FIELDS
            arrays = self.table.select("shard", "bits", "words", "word_counts")
            index = ShardedIndex(
                arrays, self.shards, _probe_filter_and_counts, width=2, structures=2
            )
        else:
            index = ShardedIndex(
                self.table.select("shard", "bits"), self.shards, _probe_filter
            )
        reader = partial(
            _read_ngrams,
            order=self.order,
            mass=self._mass,
            weight=history_weight,
            prior=history_prior,
        )
        return index.annotate(
            docs, ["text"], partial(reader, baseline=baseline), fields
        )

    @property
    def _mass(self) -> float:
        return self.train_tokens + _PSEUDO_COUNT * (self.distinct_tokens + 1)


def _tokenize(texts: pa.Array) -> Tokens:
    return Tokens.of(pc.ascii_lower(texts))


def _count_ngrams(
    rows: pa.RecordBatch, order: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for n, ngrams in enumerate(_tokenize(rows["text"]).ngram_keys(order), start=1):
        keys, counts = np.unique(ngrams, return_counts=True)
        shard_ids, offsets = shard_runs(keys, shards)
        packed = {
            "keys": pack_runs(keys, offsets),
            "counts": pack_runs(counts.astype(np.uint32), offsets),
        }
        yield pa.record_batch(
            {"shard": shard_ids, "n": np.full(len(shard_ids), n), **packed}
        )


class _KeyCounter:
    """Aggregates counts by key, using memory proportional to the number of distinct keys rather than the input."""

    def __init__(self) -> None:
        self._keys = [np.zeros(0, np.uint64)]
        self._counts = [np.zeros(0, np.int64)]
        self._waiting = 0

    def add(self, parts: pa.RecordBatch) -> None:
        """Buffer a batch of packed ``keys`` and ``counts``, merging when the buffer is full."""
        self._keys.append(unpack_runs(parts["keys"], np.uint64)[0])
        self._counts.append(unpack_runs(parts["counts"], np.uint32)[0])
        self._waiting += len(self._keys[-1])
        if self._waiting > max(WAITING_ENTRIES, len(self._keys[0])):
            self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        """Merge the buffered entries and return the sorted distinct keys with their counts."""
        keys = np.concatenate(self._keys)
        counts = np.concatenate(self._counts)
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        starts = find_run_starts(keys)
        self._keys, self._counts, self._waiting = (
            [keys[starts]],
            [np.add.reduceat(counts[sort_order], starts)],
            0,
        )
        return self._keys[0], self._counts[0]


def _build_shard(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    unigrams, ngrams = _KeyCounter(), _KeyCounter()
    for batch in batches:
        unigrams.add(batch.filter(pc.equal(batch["n"], 1)))
        ngrams.add(batch)
    word_keys, word_counts = unigrams.merge()
    shard = {
        "shard": key[0].as_py(),
        "bits": bloom.build_filter(*ngrams.merge()).tobytes(),
        "words": word_keys.tobytes(),
        "word_counts": word_counts.astype(
            np.min_scalar_type(word_counts.max(initial=0))
        ).tobytes(),
        "tokens": int(word_counts.sum()),
        "types": len(word_keys),
    }
    yield pa.RecordBatch.from_pylist([shard])


def _probe_filter(arrays: Mapping[str, bytes], keys: np.ndarray) -> np.ndarray:
    return bloom.probe_levels(np.frombuffer(arrays["bits"], np.uint64), keys)[:, None]


def _find_word_counts(arrays: Mapping[str, bytes], keys: np.ndarray) -> np.ndarray:
    word_keys = np.frombuffer(arrays["words"], np.uint64)
    if not len(word_keys):
        return np.zeros((len(keys), 1), np.int64)
    # Each shard stores its counts in the smallest unsigned dtype that fits, so infer it from the buffer size.
    counts = np.frombuffer(
        arrays["word_counts"], f"u{len(arrays['word_counts']) // len(word_keys)}"
    )
    indices = np.minimum(np.searchsorted(word_keys, keys), len(word_keys) - 1)
    return np.where(word_keys[indices] == keys, counts[indices], 0)[:, None]


def _probe_filter_and_counts(
    arrays: Mapping[str, bytes], keys: np.ndarray
) -> np.ndarray:
    return np.hstack(
        [_probe_filter(arrays, keys), _find_word_counts(arrays, keys).astype(np.int64)]
    )


def _read_ngrams(
    texts: pa.Array,
    order: int,
    mass: float,
    weight: float,
    prior: float,
    baseline: bool,
) -> tuple[np.ndarray, Callable]:
    tokens = _tokenize(texts)

    def compute_scores(probe_results: np.ndarray) -> pa.StructArray:
        by_order = probe_results.reshape(order, len(tokens.codes), -1)
        results = {
            "score": _smoothed_scores(tokens, by_order[:, :, 0], mass, weight, prior)
        }
        if baseline:
            counts = by_order[0, :, 1]
            base_scores = tokens.total(np.log10((counts + _PSEUDO_COUNT) / mass))
            results.update(
                zip(
                    _BASELINE_FIELDS,
                    [tokens.lengths, tokens.total(counts > 0), base_scores],
                )
            )
        return pa.StructArray.from_arrays(list(results.values()), list(results))

    return np.concatenate(list(tokens.ngram_keys(order))), compute_scores


def _smoothed_scores(
    tokens: Tokens, levels: np.ndarray, mass: float, weight: float, prior: float
) -> np.ndarray:
    """Compute each text's log10 probability from the Bloom filter ``levels``, indexed by order and token."""
    counts, *higher_order_counts = bloom.expected_counts(levels)
    # The last token is always an end token, whose training count equals the number of text starts.
    start_count = counts[-1]
    probabilities = np.minimum((counts + _PSEUDO_COUNT) / mass, 1.0)
    for ngram_counts in higher_order_counts:
        history_counts = tokens.preceding(counts, start_count)
        # An n-gram cannot be more frequent than its prefix or suffix, so capping it corrects many false positives.
        counts = np.minimum(ngram_counts, np.minimum(history_counts, counts))
        scale = weight / (history_counts + prior)
        probabilities = scale * counts + (1 - scale * history_counts) * probabilities
    return tokens.total(np.log10(probabilities))
