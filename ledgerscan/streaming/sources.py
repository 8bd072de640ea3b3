"""File sources for the streaming jobs. Any other streaming DataFrame with the same columns also works."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from ledgerscan.schemas import LINE_SCHEMA
from ledgerscan.sources.extracts import check_format, with_file_metadata
from ledgerscan.sources.tables import require_input


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from existing and new Parquet files at ``path``, which may be a directory or a single file."""
    return _load_stream(
        spark, spark.readStream.format("parquet").schema(schema), path, files_per_batch
    )


def stream_extracts(
    spark: SparkSession,
    path: str,
    source_format: str = "csv",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream lines from CSV extracts as they arrive at ``path``. Each extract must be written atomically."""
    check_format(source_format)
    if source_format == "lines":
        return stream_table(spark, path, LINE_SCHEMA, files_per_batch)
    return with_file_metadata(
        _load_stream(spark, spark.readStream.format("text"), path, files_per_batch)
    )


def _load_stream(
    spark: SparkSession,
    reader: DataStreamReader,
    path: str,
    files_per_batch: int | None,
) -> DataFrame:
    location = require_input(spark, path, "input for the stream")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark skips files more than a week older than the newest. Raise the limit to accept all late files.
    reader = reader.option("maxFileAge", "36500d")
    if not location.is_file():
        return reader.load(location.uri)
    # The file source requires a directory or a glob, so use a glob that matches only this file.
    parent_dir, _, file_name = location.uri.rpartition("/")
    return reader.load(f"{parent_dir}/{{{file_name}}}")
