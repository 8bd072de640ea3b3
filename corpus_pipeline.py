"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is the
data directory, which also contains ``labels`` and ``benchmark``. Stages preserve their input columns, regardless
of name, and the last adds ``shard`` and ``slot``. Text is never modified or truncated. Null text is treated as
empty, a null id or source is treated as a regular value, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerscan.llm import queries
from ledgerscan.llm.decontamination import Contamination
from ledgerscan.llm.near_duplicates import NearDuplicates
from ledgerscan.llm.quality import fit_quality_model
from ledgerscan.llm.sharding import assign_shards
from ledgerscan.sources.scratch import IterationState


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If no document is labeled, all are kept."""
    model = fit_quality_model(
        docs, queries.load_training_labels(spark, sf_dir, "quality")
    )
    return model.keep_good(docs, queries.QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated rows, exact copies and near duplicates, keeping the lowest-id row of each group."""
    return NearDuplicates(docs).representatives()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return Contamination(
        docs, queries.table(spark, sf_dir, "benchmark")
    ).clean_documents()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0, 1 or 2 times according to the standard mix. Rows with no words are always dropped."""
    return queries.build_standard_mix(docs).documents()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row, including duplicates, a slot in one of 24 byte-balanced shards. Equal texts are colocated."""
    return assign_shards(docs, queries.SHARDS)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result is checkpointed to Parquet, releasing all earlier tables."""
    docs = queries.table(spark, sf_dir, "documents")
    state = IterationState("corpus")
    for _, stage in STAGES:
        docs = state.save_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
