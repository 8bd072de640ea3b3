"""Read raw CSV extracts as numbered lines: ``line_id``, ``file_name`` and ``line_text``.

Extracts have no primary key, so the line id becomes the payment's ``txn_id``. Lines are numbered by file path
and then position, so ids are deterministic regardless of how Spark splits the files.
"""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerscan.plans.skew import skew_aware_lookup
from ledgerscan.schemas import LINE_SCHEMA
from ledgerscan.session import default_setting
from ledgerscan.sources.scratch import materialize
from ledgerscan.sources.tables import read_table, require_input

# Extracts arrive either as CSV files or as a Parquet table with one row per line.
EXTRACT_FORMATS = ("csv", "lines")

_BLOCK_KEYS = ["file_name", "block_start"]


def check_format(source_format: str) -> None:
    """Raise ``ValueError`` unless ``source_format`` is one of ``EXTRACT_FORMATS``."""
    if source_format not in EXTRACT_FORMATS:
        raise ValueError(
            f"Unknown extract format {source_format!r}; use one of {EXTRACT_FORMATS}"
        )


def scan_extracts(
    spark: SparkSession, path: str, source_format: str = "csv"
) -> DataFrame:
    """Scan a file, folder or glob, returning numbered lines for a table or ``with_file_metadata`` rows for CSV."""
    check_format(source_format)
    if source_format == "lines":
        return read_table(spark, path, LINE_SCHEMA, "table of extract lines")
    return with_file_metadata(
        spark.read.text(require_input(spark, path, "CSV extracts").uri)
    )


def read_extract_lines(
    spark: SparkSession, path: str, source_format: str = "csv"
) -> DataFrame:
    """Read the extracts at ``path`` as numbered lines. CSV lines are materialized before ids are assigned."""
    lines = scan_extracts(spark, path, source_format)
    if has_line_ids(lines):
        return lines
    return assign_line_ids(materialize(with_provisional_ids(lines), "lines")).select(
        "line_id", "file_name", "line_text"
    )


def has_line_ids(lines: DataFrame) -> bool:
    """Return whether ``lines`` already has a ``line_id`` column."""
    return "line_id" in lines.columns


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Tag each row of a batch or streaming text source with its file path and block offset."""
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line_text"),
    )


def with_provisional_ids(lines: DataFrame) -> DataFrame:
    """Add a provisional ``line_id`` that orders the rows from ``with_file_metadata`` within each file.

    The id depends on how blocks are packed into tasks, so materialize the result before ``assign_line_ids``.
    Ids are only reproducible across reads under ``pin_file_splits``.
    """
    provisional_id = F.struct(
        "block_start", F.monotonically_increasing_id().alias("read_order")
    )
    return lines.select(provisional_id.alias("line_id"), "file_name", "line_text")


def is_non_empty_line() -> Column:
    """Return a predicate for non-empty lines. It also matches parsed lines whose text was set to null."""
    return ~F.col("line_text").eqNullSafe("")


def pin_file_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Keep file splits and input partitions stable across reads, even if executors are added or removed."""
    parallelism = (
        spark.conf.get("spark.sql.leafNodeDefaultParallelism", None)
        or spark.sparkContext.defaultParallelism
    )
    return default_setting(spark, "spark.sql.files.minPartitionNum", parallelism)


def index_blocks(
    lines: DataFrame, first_id: int = 1, keep_text: Column | bool = False
) -> DataFrame:
    """Materialize one row per block with its provisional-to-final id offset (``shift``) and first non-empty line.

    A large file is read by many tasks. A running total of per-block line counts gives each block's
    starting id, which avoids sorting the lines. The first line's text is null unless it matches
    ``keep_text``, which should match only a few lines.
    """
    read_order = F.col("read_order")
    # Use the text as a grouping key, because aggregating it would make Spark sort all the lines.
    text = F.when(F.lit(keep_text), F.col("line_text")).alias("text")
    partial_stats = (
        lines.select("*", "line_id.*")
        .groupBy(*_BLOCK_KEYS, text)
        .agg(
            F.min(read_order).alias("first_read"),
            F.min(F.when(is_non_empty_line(), read_order)).alias("first_filled"),
            F.count("*").alias("lines"),
        )
    )
    blocks = partial_stats.groupBy(_BLOCK_KEYS).agg(
        F.min("first_read").alias("first_read"),
        F.min("first_filled").alias("first_filled"),
        F.min_by("text", "first_filled").alias("first_text"),
        F.sum("lines").alias("lines"),
    )
    # An unpartitioned window is safe here: it has at most one row per file block in Spark's scan plan.
    lines_before = F.sum("lines").over(Window.orderBy(*_BLOCK_KEYS)) - F.col("lines")
    return materialize(
        blocks.withColumn("shift", lines_before + first_id - F.col("first_read")),
        "blocks",
    )


def get_block_first_lines(blocks: DataFrame) -> DataFrame:
    """Return the first non-empty line of each block from ``index_blocks``, with its provisional id."""
    provisional_id = F.struct("block_start", F.col("first_filled").alias("read_order"))
    non_empty_df = blocks.dropna(subset=["first_filled"])
    return non_empty_df.select(
        provisional_id.alias("line_id"),
        "file_name",
        F.col("first_text").alias("line_text"),
    )


def assign_line_ids(
    materialized_lines: DataFrame, blocks: DataFrame | None = None
) -> DataFrame:
    """Replace provisional ids with final ids. For a subset of lines, pass the ``index_blocks`` of the full input."""
    blocks = index_blocks(materialized_lines) if blocks is None else blocks
    offsets = blocks.select(*_BLOCK_KEYS, "first_read", "lines", "shift")
    in_block_range = (F.col("read_order") - F.col("first_read")).between(
        0, F.col("lines") - 1
    )
    line_id = F.when(in_block_range, F.col("read_order") + F.col("shift")).otherwise(
        F.raise_error(
            "The extracts, or the way they are split over tasks, changed while they were read"
        )
    )
    lines = skew_aware_lookup(
        materialized_lines.select("*", "line_id.*"), offsets, _BLOCK_KEYS, "left"
    )
    return lines.withColumn("line_id", line_id).select(materialized_lines.columns)
