"""Cluster exact and near duplicates using ProbMinHash, LSH banding, exact verification and connected components.

Two distinct texts are linked by an edge if they share an LSH bucket and their exact similarity meets the threshold.
Each connected component is a duplicate class. Buckets are never capped and candidate pairs are never materialized:

1. Exact duplicates are collapsed into one node before banding.
2. Each bucket uses its most central node as the pivot, and buckets with the same pivot merge into one candidate
   group. A text is shuffled once per group (usually just once) rather than once per band or candidate pair.
3. Each group is split into chunks of bounded size. A task compares the nodes of one chunk plus the pivot, skipping
   pairs that are already connected, and returns a spanning forest.
4. Only unmatched nodes, those not connected to the pivot, are compared with the group's other chunks, tile by tile.
5. With many unmatched nodes, as when different texts share boilerplate, the number of tiles would be quadratic.
   These groups are rebuilt from their rarest shingles (``prefix_filter``), which loses no edges, and go through
   steps 3 and 4 again.

The cost is therefore linear for a cluster of close duplicates of any size, and for a passage shared by many texts.
It is quadratic only for texts that are not duplicates but whose rarest shingles are still widely shared, and that
work is distributed across tiles.

Null text is treated as empty, and all texts without words form one class. Every input row gets a result, including
duplicate rows and rows with a null or duplicate id. The class id is the smallest document id in the class, and is
null only if all of its ids are null. Empty input produces empty output.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscan.llm.batches import concat_ranges, make_text_udf
from ledgerscan.llm.columns import (
    byte_count,
    with_surrogate_key,
    pack_row,
    text_digest,
    unpack_row,
)
from ledgerscan.llm.prefix_filter import select_prefix_shingles
from ledgerscan.llm.prob_minhash import Shingles, band_keys
from ledgerscan.plans.components import connected_components
from ledgerscan.plans.skew import broadcast_if_small
from ledgerscan.sources.scratch import materialize, materialize_result

# Target chunk size. Each node counts as its text size plus a fixed overhead, which also bounds the rows per chunk.
CHUNK_BYTES = 4 << 20
_NODE_BYTES = 8 << 10

# Tiling replicates a candidate group once per chunk of unmatched nodes. Above this many, regrouping is cheaper.
TILED_STRAY_CHUNKS = 8

# Floating-point tolerance: a similarity exactly at the threshold may be computed this much too low.
_ROUNDING = 1e-9


@dataclass(frozen=True)
class SimilaritySettings:
    """Near-duplicate settings. The default bands miss 1 in 17,000 pairs at similarity 0.8 and almost none at 0.9."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 6

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_registers) < 1
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and the other settings at least 1"
            )


class NearDuplicates:
    """Duplicate classes of ``docs``, computed eagerly on construction."""

    def __init__(
        self, docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
    ):
        self._docs, self._similarity = docs, similarity
        bands = make_text_udf(
            partial(_compute_lsh_buckets, similarity=similarity), "array<long>"
        )("text")
        sketches = docs.select(
            "doc_id",
            text_digest().alias("digest"),
            byte_count("text").alias("bytes"),
            bands.alias("bands"),
        )
        self._sketches = materialize(sketches, "sketches")
        self._shared = broadcast_if_small(
            materialize_result(docs.sparkSession, self._find_classes, "copy-classes")
        )

    def classes(self) -> DataFrame:
        """Return ``doc_id, class_id, class_size`` for every input row."""
        return self._sketches.join(self._shared, "digest", "left").select(
            "doc_id",
            F.coalesce("class_id", "doc_id").alias("class_id"),
            F.coalesce("class_size", F.lit(1)).alias("class_size"),
        )

    def representatives(self) -> DataFrame:
        """Return one unchanged row per class: the one with the smallest id, with ties broken by smallest text digest."""
        packed = self._docs.select(pack_row(), "doc_id", text_digest().alias("digest"))
        singletons = packed.join(self._shared, "digest", "left_anti")
        canonical = packed.join(self._shared, "digest").filter(
            F.col("leads") & F.equal_null("doc_id", "class_id")
        )
        return unpack_row(
            singletons.select("row").unionByName(
                _deduplicate_by_key(canonical, "digest").select("row")
            )
        )

    def _find_classes(self) -> DataFrame:
        """Return ``digest, class_id, class_size, leads`` for each distinct text in a class with more than one row."""
        distinct_texts = self._sketches.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("rows"),
            F.max("bytes").alias("bytes"),
        )
        nodes = materialize(
            with_surrogate_key(distinct_texts, "digest", "node"), "nodes"
        )
        edges = materialize_result(
            nodes.sparkSession, lambda: self._find_links(nodes), "links"
        )
        members = (
            nodes.join(connected_components(edges, "node", "root"), "node", "left")
            .filter(F.col("component").isNotNull() | (F.col("rows") > 1))
            .withColumn("component", F.coalesce("component", "node"))
        )
        members = materialize(members, "class-members")
        classes = members.groupBy("component").agg(
            F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest")).alias(
                "leader"
            ),
            F.sum("rows").alias("class_size"),
        )
        return members.join(
            _materialize_join_side(classes, "classes"), "component"
        ).select(
            "digest",
            F.col("leader.doc_id").alias("class_id"),
            "class_size",
            (F.col("digest") == F.col("leader.digest")).alias("leads"),
        )

    def _find_links(self, nodes: DataFrame) -> DataFrame:
        """Return ``node, root`` edges with the same connected components as the full similarity graph."""
        banded = _deduplicate_by_key(
            self._sketches.select("digest", "bands"), "digest"
        ).join(nodes, "digest")
        banded = materialize(
            banded.select("node", "digest", "bytes", "bands"), "banded-nodes"
        )
        load = (F.col("bytes") + _NODE_BYTES).alias("load")
        entries = banded.select("node", load, F.explode("bands").alias("bucket"))
        members = materialize_result(
            nodes.sparkSession,
            lambda: _build_candidate_groups(entries),
            "neighbourhoods",
        )
        candidates = _materialize_join_side(
            banded.select("node", "digest").join(members, "node", "left_semi"),
            "wanted-texts",
        )
        texts = (
            self._docs.select(text_digest().alias("digest"), "text")
            .join(candidates, "digest")
            .drop("digest")
        )
        texts = materialize(
            _deduplicate_by_key(texts, "node").join(
                banded.select("node", "bands"), "node"
            ),
            "candidate-texts",
        )
        return _verify_candidates(members, texts, self._similarity, may_regroup=True)


def _materialize_join_side(df: DataFrame, label: str) -> DataFrame:
    """Materialize the narrow side of a join, so Spark can split skewed keys if it is too large to broadcast."""
    return broadcast_if_small(materialize(df, label))


def _deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per key. Spark drops duplicates within each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return (
        df.withColumn("number", row_number).filter(F.col("number") == 1).drop("number")
    )


def _compute_lsh_buckets(texts: pa.Array, similarity: SimilaritySettings) -> pa.Array:
    signatures = Shingles.of(texts, similarity.shingle_words).signatures(
        similarity.bands * similarity.band_registers
    )
    keys = band_keys(signatures, similarity.bands)
    return pa.ListArray.from_arrays(
        np.arange(0, keys.size + 1, similarity.bands, dtype=np.int32), keys.ravel()
    )


def _build_candidate_groups(entries: DataFrame) -> DataFrame:
    """Merge ``node, load, bucket`` entries into candidate groups, returning ``pivot, node, load``.

    Any two nodes that share a bucket also share a pivot. Each pivot is a member of its own group.
    """
    shared_buckets = (
        entries.groupBy("bucket")
        .agg((F.count("*") - 1).alias("mates"))
        .filter(F.col("mates") > 0)
    )
    entries = materialize(
        entries.join(_materialize_join_side(shared_buckets, "buckets"), "bucket"),
        "bucket-entries",
    )
    # A node has one entry per band or shingle, so each window partition is bounded by the size of one text.
    with_centrality = entries.withColumn(
        "centrality", F.sum("mates").over(Window.partitionBy("node"))
    )
    pivots = with_centrality.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node"))["node"].alias("pivot")
    )
    return (
        entries.join(_materialize_join_side(pivots, "pivots"), "bucket")
        .select("pivot", "node", "load")
        .distinct()
    )


def _refine_candidate_groups(
    members: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Regroup ``members`` by prefix shingle so every similar pair shares a group. Nodes that can't match are dropped."""
    nodes = _materialize_join_side(
        members.select("node", "load").distinct(), "regrouped-nodes"
    )
    member_texts = texts.join(nodes, "node", "left_semi")
    shingles = select_prefix_shingles(
        member_texts, similarity.shingle_words, similarity.threshold - _ROUNDING
    )
    return _build_candidate_groups(
        shingles.withColumnRenamed("shingle", "bucket").join(nodes, "node")
    )


def _chunk_count(load: Column) -> Column:
    return F.ceil(F.sum(load) / CHUNK_BYTES)


def _assigned_chunk_id(chunks: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(chunks))


def _all_chunk_ids(chunks: str) -> Column:
    return F.sequence(F.lit(0), F.col(chunks) - 1)


def _verify_candidates(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilaritySettings,
    may_regroup: bool,
) -> DataFrame:
    """Verify the candidates within each group and return ``node, root`` edges that span the resulting components."""

    def build_forest(tiles: DataFrame) -> DataFrame:
        return (
            tiles.select("pivot", "tile", "node", "load", "root", "asks", "answers")
            .join(texts, "node")
            .groupBy("pivot", "tile")
            .applyInArrow(
                lambda tile: _merge_tile_components(tile, similarity),
                "pivot long, node long, load long, root long",
            )
        )

    def to_edges(forest: DataFrame) -> DataFrame:
        return forest.filter(F.col("node") != F.col("root")).select("node", "root")

    group_sizes = members.groupBy("pivot").agg(
        _chunk_count(F.col("load")).alias("chunks")
    )
    large_groups = _materialize_join_side(
        group_sizes.filter(F.col("chunks") > 1), "large-neighbourhoods"
    )
    forest = materialize(
        build_forest(_build_chunk_tiles(members.join(large_groups, "pivot", "left"))),
        "chunk-forests",
    )
    edges = to_edges(forest)

    unmatched = (
        forest.filter(_is_unmatched())
        .join(large_groups, "pivot")
        .groupBy("pivot", "chunks")
    )
    unresolved = materialize(
        unmatched.agg(_chunk_count(F.col("load")).alias("stray_chunks")),
        "unsettled-neighbourhoods",
    )
    should_regroup = F.lit(may_regroup) & (F.col("stray_chunks") > TILED_STRAY_CHUNKS)
    to_tile = unresolved.filter(~should_regroup)
    to_regroup = unresolved.filter(should_regroup)
    if not to_tile.isEmpty():
        edges = edges.union(
            to_edges(
                build_forest(
                    _build_unmatched_tiles(
                        forest.join(broadcast_if_small(to_tile), "pivot")
                    )
                )
            )
        )
    if not to_regroup.isEmpty():
        regroup = partial(
            _refine_candidate_groups,
            members.join(broadcast_if_small(to_regroup), "pivot"),
            texts,
            similarity,
        )
        regrouped = materialize_result(
            members.sparkSession, regroup, "regrouped-neighbourhoods"
        )
        edges = edges.union(
            _verify_candidates(regrouped, texts, similarity, may_regroup=False)
        )
    return edges


def _is_unmatched() -> Column:
    return F.col("root") != F.col("pivot")


def _build_chunk_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per chunk, replicating the pivot to every tile."""
    tile_ids = F.when(
        F.col("node") == F.col("pivot"), _all_chunk_ids("chunks")
    ).otherwise(F.array(_assigned_chunk_id("chunks")))
    return (
        members.fillna({"chunks": 1})
        .withColumn("tile", F.explode(tile_ids))
        .withColumns(
            {"root": F.col("node"), "asks": F.lit(True), "answers": F.lit(True)}
        )
    )


def _build_unmatched_tiles(forest: DataFrame) -> DataFrame:
    """Build one tile per pair of an unmatched chunk (probes, ``asks``) and a member chunk (candidates, ``answers``)."""
    non_pivots = forest.filter(F.col("node") != F.col("pivot"))
    true_lit = F.lit(True)
    false_lit = F.lit(False)
    probes = non_pivots.filter(_is_unmatched()).withColumns(
        {
            "across": _assigned_chunk_id("stray_chunks"),
            "asks": true_lit,
            "answers": false_lit,
        }
    )
    probes = probes.withColumn(
        "down",
        F.explode(
            F.array_remove(_all_chunk_ids("chunks"), _assigned_chunk_id("chunks"))
        ),
    )
    candidates = non_pivots.withColumns(
        {"down": _assigned_chunk_id("chunks"), "asks": false_lit, "answers": true_lit}
    )
    candidates = candidates.withColumn(
        "across", F.explode(_all_chunk_ids("stray_chunks"))
    )
    return probes.unionByName(candidates).withColumn(
        "tile", F.col("across") * F.col("chunks") + F.col("down")
    )


def _merge_tile_components(tile: pa.Table, similarity: SimilaritySettings) -> pa.Table:
    """Merge each probe node's component with those of its matching candidates. The pivot always remains a root."""
    shingles = Shingles.of(tile["text"].combine_chunks(), similarity.shingle_words)
    bands = pc.list_flatten(tile["bands"]).to_numpy().reshape(len(tile), -1)
    roots = tile["root"].to_numpy().copy()
    is_candidate = tile["answers"].to_numpy().copy()
    pivot = tile["pivot"][0].as_py()
    min_similarity = similarity.threshold - _ROUNDING
    upper_bound = _SimilarityBound(shingles)
    for probe in np.flatnonzero(tile["asks"].to_numpy()):
        is_candidate[probe] = False
        candidates = np.flatnonzero(is_candidate & (roots != roots[probe]))
        candidates = candidates[(bands[candidates] == bands[probe]).any(axis=1)]
        for candidate in candidates[upper_bound(probe, candidates) >= min_similarity]:
            if (
                roots[candidate] != roots[probe]
                and shingles.similarity(probe, candidate) >= min_similarity
            ):
                new_root, old_root = sorted(
                    (roots[probe], roots[candidate]),
                    key=lambda root: (root != pivot, root),
                )
                roots[roots == old_root] = new_root
    return pa.table(
        {
            "pivot": tile["pivot"],
            "node": tile["node"],
            "load": tile["load"],
            "root": roots,
        }
    )


class _SimilarityBound:
    """Upper bound on the similarity between one text and many candidates. It is exact when weights are equal.

    If the shared shingles account for fractions a and b of the two texts' weights, the bound is ab / (a + b - ab).
    """

    def __init__(self, shingles: Shingles):
        self._shingles = shingles
        unique_keys, self._codes = np.unique(shingles.keys, return_inverse=True)
        self._weight_of = np.zeros(len(unique_keys))

    def __call__(self, text: int, candidates: np.ndarray) -> np.ndarray:
        offsets = self._shingles.offsets
        weights = self._shingles.weights
        text_slice = slice(offsets[text], offsets[text + 1])
        lengths = offsets[candidates + 1] - offsets[candidates]
        candidate_positions = concat_ranges(offsets[candidates], lengths)
        starts = np.cumsum(lengths) - lengths
        self._weight_of[self._codes[text_slice]] = weights[text_slice]
        shared_weights = self._weight_of[self._codes[candidate_positions]]
        self._weight_of[self._codes[text_slice]] = 0
        a = np.add.reduceat(shared_weights, starts)
        b = np.add.reduceat(weights[candidate_positions] * (shared_weights > 0), starts)
        return np.divide(
            a * b, a + b - a * b, out=np.zeros(len(candidates)), where=a > 0
        )
