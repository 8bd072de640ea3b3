"""An exact filter that prunes candidate pairs whose texts share only frequent passages.

Implements prefix and positional filtering (Xiao et al., "Efficient similarity joins for near duplicate detection",
2008) for weighted shingles. Shingles are ordered by document frequency. A shingle's cumulative weight in a text
(``reach``) is its own weight plus that of all more frequent shingles. The overlap of two texts weighs no more than
the cumulative weights a and b of their rarest shared shingle, so their similarity is at most 1 / (1/a + 1/b - 1).
Boilerplate is the most frequent and has a low cumulative weight, so it only pairs texts that contain little else.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscan.llm.batches import map_slices
from ledgerscan.llm.prob_minhash import Shingles
from ledgerscan.plans.skew import skew_aware_lookup
from ledgerscan.sources.scratch import materialize


def select_prefix_shingles(
    texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return each text's prefix shingles as ``node, shingle``, given rows with a unique ``node`` and its ``text``.

    Any two texts whose similarity meets the threshold share at least one of the returned shingles.
    """
    extract = partial(_extract_shingles, words=shingle_words)
    extracted = map_slices(
        texts.select("node", "text"), extract, "node long, shingle long, weight double"
    )
    shingles = materialize(extracted, "shingles")
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(F.count("*").alias("texts"))
        .filter(F.col("texts") > 1)
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("texts"), "shingle")
    prefixes = (
        skew_aware_lookup(
            shingles, materialize(shared_shingles, "shared-shingles"), ["shingle"]
        )
        .select(
            "node", "shingle", F.sum("weight").over(frequency_window).alias("reach")
        )
        .filter(F.col("reach") >= threshold)
    )
    prefixes = materialize(prefixes, "reaching-shingles")
    max_cum_weights = materialize(
        prefixes.groupBy("shingle").agg(F.max("reach").alias("furthest")),
        "furthest-reaches",
    )
    upper_bound = 1 / (1 / F.col("reach") + 1 / F.col("furthest") - 1)
    return (
        skew_aware_lookup(prefixes, max_cum_weights, ["shingle"])
        .filter(upper_bound >= threshold)
        .select("node", "shingle")
    )


def _extract_shingles(rows: pa.RecordBatch, words: int) -> Iterator[pa.RecordBatch]:
    shingles = Shingles.of(rows["text"], words)
    nodes = np.repeat(rows["node"].to_numpy(), np.diff(shingles.offsets))
    yield pa.record_batch(
        {
            "node": nodes,
            "shingle": shingles.keys.view(np.int64),
            "weight": shingles.weights,
        }
    )
