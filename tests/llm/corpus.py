"""Small synthetic corpora and shared test helpers."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df, get_physical_plan

# Extra columns whose names collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "row",
    "key",
    "size",
    "group",
    "digest",
    "block",
    "label",
    "result",
    "document",
    "term",
    "a.b",
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed: int, words: int, vocabulary: int = 5000) -> str:
    """Generate seeded random text with the given number of words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


EDGE_CASE_ROWS = [
    (9001, None, "odd"),
    (9002, "", None),
    (9003, " \t\r\n\x0b\x0c", "odd"),
    (None, "a text without an id", None),
    (None, None, None),
    (9004, "a row that is repeated", "odd"),
    (9004, "a row that is repeated", "odd"),
    (9004, "another text under the same id", "odd"),
    (-9005, "ÉCOLE école İ \U0001f600 no break \x00 NUL", "odd"),
    (9006, random_text(9006, 60_000), "odd"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, adding ``CLASHING_COLUMNS`` and a map column."""
    base_df = make_df(
        spark,
        [(*row, "web")[:3] for row in rows],
        "doc_id long, text string, source string",
    )
    extra_columns = [F.lit(name).alias(name) for name in CLASHING_COLUMNS]
    return base_df.select(
        "*", *extra_columns, F.create_map(F.lit("id"), "doc_id").alias("notes")
    )


def assert_extra_columns_preserved(result: DataFrame) -> None:
    """Assert that ``CLASHING_COLUMNS`` are still present with their original values."""
    assert (
        tuple(result.select(*(f"`{name}`" for name in CLASHING_COLUMNS)).first())
        == CLASHING_COLUMNS
    )


def assert_native_plan(result: DataFrame) -> None:
    """Assert that the physical plan contains no Python UDFs, Cartesian products or nested loop joins."""
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(result)
    )


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(_ASCII_LOWER)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
