"""Executor-side helpers for slicing, tokenizing and hashing Arrow batches of text."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Approximate bytes of text a task processes at once, regardless of Spark's batch size. Longer texts are not split.
SLICE_BYTES = 1 << 20

# Counting uses larger slices: more words repeat within a slice, so pre-aggregation leaves less to shuffle.
COUNTED_SLICE_BYTES = 4 << 20

_ROW_OVERHEAD_BYTES = 512

# A batch is copied several times in transfer to Python, and Spark's default limit allows large text batches.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def splitmix64(seeds: np.ndarray, stream: int | np.ndarray = 0) -> np.ndarray:
    """Return the SplitMix64 output at index ``stream`` for each of the unsigned 64-bit ``seeds``."""
    bits = seeds + np.atleast_1d(stream).astype(np.uint64) * GOLDEN_GAMMA
    bits ^= bits >> 30
    bits *= _MULTIPLIERS[0]
    bits ^= bits >> 27
    bits *= _MULTIPLIERS[1]
    bits ^= bits >> 31
    return bits


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def pack_runs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the rows of ``values`` between each pair of consecutive ``offsets`` into one binary value."""
    row_bytes = values.itemsize * math.prod(values.shape[1:])
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * row_bytes),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_runs(packed: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat, zero-copy ``dtype`` view of the binary values, along with their offsets into it."""
    if not len(packed):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    packed = packed.cast(pa.large_binary())
    _, offsets, data = packed.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        packed.offset : packed.offset + len(packed) + 1
    ]
    values = np.frombuffer(data[bounds[0] : bounds[-1]], dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split the rows into consecutive slices of about ``slice_bytes``, keeping each text whole."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )
    starts = find_run_starts((np.cumsum(sizes) - sizes) // slice_bytes)
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each slice. The UDF's first argument must be the text column."""

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        # Python workers are reused, so release the memory that Arrow's pool retains from earlier tasks.
        pa.default_memory_pool().release_unused()
        row_slices = iter_slices(columns[0], slice_bytes)
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in row_slices
            ]
        )

    _limit_arrow_batch_bytes(SparkSession.active())
    return F.arrow_udf(apply_to_slices, return_type)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of ``df`` using ``mapInArrow``. ``df`` must have a ``text`` column."""

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], slice_bytes):
                yield from func(batch[row_slice])

    _limit_arrow_batch_bytes(df.sparkSession)
    return df.mapInArrow(apply_to_slices, schema)


def _limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes, unless the session already configures a limit."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))


@dataclass(frozen=True)
class Tokens:
    """Flattened, dictionary-encoded words for a batch of texts. An empty-string end token terminates each text."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize on ASCII whitespace, treating null texts as empty."""
        padded = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        words = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
        encoded = words.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            words.offsets.to_numpy().astype(np.int64),
        )

    @property
    def starts(self) -> np.ndarray:
        """The index of each text's first token."""
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        """The token count of each text, including the end token."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.starts)), self.lengths)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token ``values`` for each text."""
        return np.add.reduceat(values, self.starts)

    def ngram_keys(self, order: int) -> Iterator[np.ndarray]:
        """Yield 64-bit hashes of the n-gram ending at each token, for n = 1 to ``order``.

        Near the start of a text, the hash covers the available tokens and the text boundary.
        """
        words = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        keys = hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )[self.codes]
        yield keys
        for n in range(2, order + 1):
            keys = splitmix64(self.preceding(keys, 0) * GOLDEN_GAMMA + hashes, n)
            yield keys

    def preceding(self, values: np.ndarray, fill_value: float) -> np.ndarray:
        """Lag ``values`` by one token within each text, using ``fill_value`` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted
