"""Parquet table I/O: schema-validated reads and safe overwrites of previous job output."""

from collections.abc import Iterable
from itertools import combinations, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerscan.schemas import PAYMENT_SCHEMA, conform_to_schema
from ledgerscan.sources.locations import Location
from ledgerscan.sources.versioned import MANIFEST_FOLDER, VersionedTable


def require_input(
    spark: SparkSession, path: str, description: str, hint: str = ""
) -> Location:
    """Return the ``Location`` for ``path``, raising ``FileNotFoundError`` if it doesn't exist."""
    location = Location(spark, path)
    if not location.exists():
        raise FileNotFoundError(f"Found no {description} at {path}. {hint}".strip())
    return location


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    description: str = "table",
    hint: str = "",
) -> DataFrame:
    """Read a Parquet file, a Parquet folder or a ``VersionedTable`` and conform it to ``schema``."""
    location = require_input(spark, path, description, hint)
    if not location.is_file() and (location / MANIFEST_FOLDER).exists():
        df = VersionedTable(spark, path).read()
    else:
        df = spark.read.parquet(location.uri)
    return conform_to_schema(df, schema, f"the {description} at {path}")


def read_payments(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored payment table."""
    return read_table(
        spark, path, PAYMENT_SCHEMA, "payment table", "Run the ingest job first."
    )


def check_outputs(
    spark: SparkSession, outputs: Iterable[str], inputs: Iterable[str]
) -> None:
    """Raise ``ValueError`` if an output path overlaps another output or an input. Call before writing anything."""
    output_locations = [Location(spark, path) for path in outputs]
    input_locations = [Location(spark, path) for path in inputs]
    for output, other in [
        *combinations(output_locations, 2),
        *product(output_locations, input_locations),
    ]:
        if output.overlaps(other):
            raise ValueError(
                f"The output {output.uri} overlaps {other.uri}; give it a folder of its own"
            )


def require_replaceable_path(spark: SparkSession, path: str) -> str:
    """Return the URI of ``path`` if it is new, empty or previous Spark output. Otherwise raise to prevent data loss."""
    location = Location(spark, path)
    if not location.is_file():
        if (location / "_SUCCESS").is_file():
            return location.uri
        if all(
            name.startswith(("part-", "_temporary", ".spark-staging"))
            for name in location.names()
        ):
            return location.uri
    raise FileExistsError(
        f"{path} holds files that are not the output of an earlier run"
    )


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any previous output, and return a scan of the written table."""
    spark = df.sparkSession
    uri = require_replaceable_path(spark, path)
    df.write.mode("overwrite").parquet(uri)
    return spark.read.schema(df.schema).parquet(uri)
