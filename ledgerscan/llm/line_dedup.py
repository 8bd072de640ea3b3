"""Line-level deduplication of boilerplate shared by many documents, such as menus, footers and licence notices.

Only line hashes are counted. Each shard of distinct hashes becomes a minimal perfect hash function that indexes
three arrays: fingerprint, document count and owner id. Documents probe those arrays and are rewritten within
their partitions, which avoids joining lines back or reassembling texts after a shuffle.

Lines are split on \\n and keyed by their content after trimming ASCII whitespace and ASCII lowercasing.
A null or empty text is one empty line. Rows with the same ``doc_id`` count as one document, and each is rewritten.
A null id sorts before all other ids.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscan.llm.batches import map_slices
from ledgerscan.llm.columns import MIN_LONG
from ledgerscan.llm.perfect_hash import PerfectHash
from ledgerscan.llm.sharded_index import ShardedIndex, shard_of
from ledgerscan.sources.scratch import IterationState

LINES_PER_SHARD = 1 << 18

_MAX_COUNT = 2**32 - 1


@dataclass(frozen=True)
class LineIndex:
    """The document count and largest ``doc_id`` for each shared line key of at least ``min_length`` code points.

    Keys that occur in only one document are not stored. If one hashes to another key's slot, the fingerprint
    check rejects it.
    """

    index: ShardedIndex
    min_length: int

    @classmethod
    def build(cls, docs: DataFrame, min_length: int = 20) -> "LineIndex":
        """Count the documents containing each line and index the lines found in more than one."""
        hash_lines = partial(_hash_lines, min_length=min_length)
        line_hashes = map_slices(
            docs.select("text", "doc_id"),
            hash_lines,
            "key long, fingerprint long, doc_id long",
        )
        doc_counts = line_hashes.groupBy("key", "fingerprint").agg(
            F.count_distinct("doc_id").alias("documents"),
            F.max("doc_id").alias("owner"),
        )
        state = IterationState("line-index")
        shared_lines = state.save(doc_counts.filter(F.col("documents") > 1))
        shards = max(1, math.ceil(shared_lines.count() / LINES_PER_SHARD))
        arrays = (
            shared_lines.withColumn("shard", shard_of(F.col("key"), shards))
            .groupBy("shard")
            .applyInArrow(
                _build_shard,
                "shard long, words binary, level_sizes binary, fingerprints binary, counts binary, owners binary",
            )
        )
        return cls(
            ShardedIndex(state.save(arrays), shards, _probe_shard, width=3), min_length
        )

    def drop_shared_lines(self, docs: DataFrame, min_documents: int = 3) -> DataFrame:
        """Remove shared lines from ``text`` and add ``n_lines`` (the original line count) and ``n_dropped``.

        A line whose key occurs in at least ``min_documents`` documents is kept only in the one with the largest
        ``doc_id``. The remaining lines are unchanged and joined with \\n. A null text becomes an empty string.
        """
        if min_documents < 2:
            raise ValueError("A line is shared only if at least 2 documents hold it")
        reader = partial(
            _read_lines, min_length=self.min_length, min_documents=min_documents
        )
        fields = {"text": "string", "n_lines": "long", "n_dropped": "long"}
        return self.index.annotate(docs, ["text", "doc_id"], reader, fields)


@dataclass(frozen=True)
class _Lines:
    """The lines of a batch of texts.

    For lines that meet the minimum length, also holds the flattened index, both halves of a 128-bit hash and
    the document id.
    """

    by_text: pa.ListArray
    places: np.ndarray
    keys: np.ndarray
    fingerprints: np.ndarray
    doc_ids: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, doc_ids: pa.Array, min_length: int) -> "_Lines":
        by_text = pc.split_pattern(texts.cast(pa.string()).fill_null(""), "\n")
        normalized = pc.ascii_lower(pc.ascii_trim_whitespace(by_text.flatten()))
        line_indices = np.flatnonzero(
            pc.utf8_length(normalized).to_numpy() >= min_length
        )
        encoded = (
            normalized.take(line_indices)
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )
        hash_halves = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, encoded)), np.int64
        ).reshape(-1, 2)
        rows = pc.list_parent_indices(by_text).to_numpy()[line_indices]
        ids = doc_ids.cast(pa.int64()).fill_null(MIN_LONG).to_numpy()
        return cls(
            by_text, line_indices, hash_halves[:, 0], hash_halves[:, 1], ids[rows]
        )


def _hash_lines(rows: pa.RecordBatch, min_length: int) -> Iterator[pa.RecordBatch]:
    lines = _Lines.of(rows["text"], rows["doc_id"], min_length)
    yield pa.record_batch(
        {"key": lines.keys, "fingerprint": lines.fingerprints, "doc_id": lines.doc_ids}
    )


def _build_shard(lines: pa.Table) -> pa.Table:
    # On a 64-bit key collision, the line that occurs in fewer documents is not deduplicated.
    lines = lines.sort_by([("documents", "descending"), ("fingerprint", "ascending")])
    keys, rows = np.unique(lines["key"].to_numpy().view(np.uint64), return_index=True)
    perfect_hash = PerfectHash.over(keys)
    by_slot = lines.take(rows[np.argsort(perfect_hash.slots(keys))])
    shard = {
        "shard": lines["shard"][0].as_py(),
        "words": perfect_hash.words.tobytes(),
        "level_sizes": perfect_hash.level_sizes.tobytes(),
        "fingerprints": by_slot["fingerprint"].to_numpy().tobytes(),
        "counts": np.minimum(by_slot["documents"].to_numpy(), _MAX_COUNT)
        .astype(np.uint32)
        .tobytes(),
        "owners": by_slot["owner"].to_numpy().tobytes(),
    }
    return pa.Table.from_pylist([shard])


def _probe_shard(arrays: Mapping[str, bytes], keys: np.ndarray) -> np.ndarray:
    perfect_hash = PerfectHash(
        np.frombuffer(arrays["words"], "<u8"),
        np.frombuffer(arrays["level_sizes"], np.int64),
    )
    slots = perfect_hash.slots(keys)
    return np.column_stack(
        [
            np.frombuffer(arrays["fingerprints"], np.int64)[slots],
            np.frombuffer(arrays["counts"], np.uint32)[slots] * (slots >= 0),
            np.frombuffer(arrays["owners"], np.int64)[slots],
        ]
    )


def _read_lines(
    texts: pa.Array, doc_ids: pa.Array, min_length: int, min_documents: int
) -> tuple[np.ndarray, Callable]:
    lines = _Lines.of(texts, doc_ids, min_length)

    def drop_duplicate_lines(probe_results: np.ndarray) -> pa.StructArray:
        fingerprints, counts, owner_ids = probe_results.T
        is_duplicate = (
            (fingerprints == lines.fingerprints)
            & (counts >= min_documents)
            & (owner_ids != lines.doc_ids)
        )
        offsets = lines.by_text.offsets.to_numpy().astype(np.int64)
        retained_indices = np.delete(np.arange(offsets[-1]), lines.places[is_duplicate])
        retained_offsets = np.searchsorted(retained_indices, offsets)
        retained_lines = pa.LargeListArray.from_arrays(
            retained_offsets, lines.by_text.flatten().take(retained_indices)
        )
        return pa.StructArray.from_arrays(
            [
                pc.binary_join(retained_lines, "\n"),
                np.diff(offsets),
                np.diff(offsets - retained_offsets),
            ],
            ["text", "n_lines", "n_dropped"],
        )

    return lines.keys.view(np.uint64), drop_duplicate_lines
