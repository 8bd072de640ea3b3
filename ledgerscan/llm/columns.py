"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscan.session import get_shuffle_partitions

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MIN_LONG = -(2**63)
MAX_LONG = 2**63 - 1


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def word_count(text: Column | str) -> Column:
    """Return the number of words separated by ASCII whitespace, or 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("long")


def byte_count(text: Column | str) -> Column:
    """Return the length in UTF-8 bytes, or 0 for null."""
    return F.octet_length(null_to_empty(text)).cast("long")


def text_digest(text: Column | str = "text") -> Column:
    """Return a 16-byte digest to shuffle in place of the full text. Null is treated as empty."""
    return F.unhex(F.substring(F.sha2(null_to_empty(text), 256), 1, 32))


def document_key() -> Column:
    """Return a non-null hash of ``doc_id`` and ``text`` that distinguishes different texts with the same id."""
    return F.xxhash64("doc_id", "text")


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def hash_range_bucket(spark: SparkSession, hash_col: Column) -> Column:
    """Map a hash to an order-preserving range bucket, with roughly one bucket per shuffle partition."""
    return F.shiftright(hash_col, 64 - get_shuffle_partitions(spark).bit_length())


def with_surrogate_key(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add an integer surrogate key for the unique column ``key``. Sorting keeps the ids stable across task retries."""
    return df.sortWithinPartitions(key).withColumn(
        output_col, F.monotonically_increasing_id()
    )


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's temporary columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, which replace any fields of the same name."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )
