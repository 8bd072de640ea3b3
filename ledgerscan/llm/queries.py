"""Predefined corpus queries over a data directory, with equivalent DuckDB SQL for those that SQL can express.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscan.llm import chat
from ledgerscan.llm.columns import document_key, null_to_empty, text_digest
from ledgerscan.llm.decontamination import Contamination
from ledgerscan.llm.language_model import BloomLanguageModel
from ledgerscan.llm.line_dedup import LineIndex
from ledgerscan.llm.mixing import Mix, MixSettings, cyclic_weights
from ledgerscan.llm.near_duplicates import NearDuplicates
from ledgerscan.llm.quality import fit_quality_model
from ledgerscan.llm.sharding import assign_shards, record_bytes
from ledgerscan.llm.toxicity import fit_toxicity_model
from ledgerscan.llm.vector_search import VectorIndex, quantise
from ledgerscan.sources.scratch import materialize

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SETTINGS = MixSettings(budget=1.5, max_repeats=2)
SHARDS = 24
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Load one column of ``labels`` as ``doc_id, label``, excluding the 25% holdout set."""
    return (
        table(spark, data_dir, "labels")
        .filter(~_is_holdout())
        .select("doc_id", F.col(label_col).alias("label"))
    )


def build_standard_mix(docs: DataFrame) -> Mix:
    """Build a mix with source weights cycling through 5, 2, 1, a budget of 1.5x the corpus and at most 2x upsampling."""
    return Mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SETTINGS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the standard mix uses from each document, along with its source's size and target."""
    usage = build_standard_mix(table(spark, data_dir, "documents")).usage()
    return usage.withColumn(
        "shards", F.array_join(F.col("shards").cast("array<string>"), ",")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 24 shards of near-equal byte size, co-locating identical texts."""
    records = table(spark, data_dir, "documents").select(
        "doc_id",
        record_bytes().alias("size"),
        F.crc32(null_to_empty("text")).alias("text_crc32"),
        text_digest().alias("digest"),
        document_key().alias("key"),
    )
    assigned = assign_shards(
        materialize(records, "records"),
        SHARDS,
        F.col("size"),
        F.col("digest"),
        F.col("key"),
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log probability under a bigram model trained on 80% of the corpus and its unigram baseline."""
    docs = table(spark, data_dir, "documents").select(
        "doc_id", "text", _in_fold(1, of=5).alias("held_out")
    )
    model = BloomLanguageModel.train(docs.filter(~F.col("held_out")))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    scored = model.score(docs, baseline=True)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations (``conv_id, turn, role, text``), parse them back and hash their turns and loss text.

    Comparing the digests with the source verifies that formatting is lossless. Hashing needs the full text, so
    the parts of long conversations, and only those, are shuffled again and concatenated.
    """
    is_split = F.col("parts") > 1

    def compute_digest(text_col: str) -> Column:
        sorted_parts = F.array_sort(
            F.collect_list(F.when(is_split, F.struct("part", text_col)))
        )[text_col]
        return F.coalesce(
            F.max(F.when(~is_split, F.sha2(text_col, 256))),
            F.sha2(F.array_join(sorted_parts, ""), 256),
        )

    lines = F.transform(
        "messages",
        lambda message: F.concat_ws("\n", message["role"], message["text"], F.lit("")),
    )
    return (
        chat.render(chat.reconstruct(chat.events_from_turns(turns)))
        .withColumn("messages", chat.read_messages(F.col("text")))
        .withColumns(
            {
                "said": F.array_join(lines, ""),
                "loss": chat.loss_text(F.col("text"), F.col("loss_spans")),
            }
        )
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("messages")).alias("n_turns"),
            compute_digest("said").alias("turns_sha256"),
            F.sum(F.length("loss")).alias("loss_chars"),
            compute_digest("loss").alias("loss_sha256"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good quality, and whether it meets the threshold to be kept."""
    docs = table(spark, data_dir, "documents")
    model = fit_quality_model(docs, load_training_labels(spark, data_dir, "quality"))
    return _predict(docs, model.score(), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, and whether it meets the threshold to be flagged."""
    docs = table(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, load_training_labels(spark, data_dir, "toxic"))
    return _predict(docs, model.score(), TOXICITY_THRESHOLD)


SHARED_LINE_REMOVAL_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
shared AS (
    SELECT key, max(doc_id) AS owner FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
judged AS (SELECT *, coalesce(doc_id <> owner, false) AS dropped FROM keyed LEFT JOIN shared USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing lines shared by three or more documents from all but the last of them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = LineIndex.build(docs, min_length=20).drop_shared_lines(
        docs, min_documents=3
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 other embeddings by inner product for every 50th embedding, quantised to steps of 1/256."""
    vectors = table(spark, data_dir, "embeddings").select(
        "vec_id", quantise("embedding", 256).alias("vector")
    )
    queries = vectors.filter(F.col("vec_id") % 50 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return VectorIndex.build(vectors).top_k(queries, k=5)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class of exact and near duplicates, identified by the smallest id in the class."""
    return NearDuplicates(table(spark, data_dir, "documents")).classes()


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width, unnest(list_transform(
        range(1, greatest(len(words) - 9, 1) + 1), lambda i: array_to_string(words[i:i + 9], ' '))) AS phrase
    FROM texts WHERE is_item AND len(words) > 0),
passages AS (
    SELECT id, width, unnest(range(1, len(words) - width + 2)) AS start, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' '))) AS phrase
    FROM texts, (SELECT DISTINCT width FROM windows) WHERE NOT is_item),
hits AS (
    SELECT id, item_id, unnest(range(start, start + width)) AS place FROM passages JOIN windows USING (width, phrase)),
found AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM hits GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (id) WHERE NOT is_item
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of words covered by a benchmark 10-gram, and a digest of the matched item ids."""
    report = Contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    ).report()
    item_ids_csv = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _is_holdout() -> Column:
    return _in_fold(2, of=4)


def _predict(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", _is_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
