"""Shared pytest fixtures for the SparkSession and test datasets."""

from collections.abc import Iterator

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from ledgerscan.sources import scratch
from tests import awkward_data
from tests.support import large_input_plans

# Every Hypothesis example runs Spark jobs, so use a small, deterministic set of examples.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

# Generated code processes only a few rows before it is discarded, so favour fast JIT compilation over optimisation.
_JAVA_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    " -XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Return a local SparkSession tuned for many small queries."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", _JAVA_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables with many nulls, ties, duplicates and boundary values."""
    return awkward_data.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of empty tables."""
    return awkward_data.write_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Run the test under ``large_input_plans``."""
    with large_input_plans(spark):
        yield


@pytest.fixture
def scratch_rows(monkeypatch: pytest.MonkeyPatch) -> list[tuple[str, int]]:
    """Record the label and row count of each intermediate table that the test writes."""
    original_write = scratch._write_and_scan
    row_counts = []

    def write_and_count(df, path):
        materialized = original_write(df, path)
        row_counts.append((path.name.rpartition("-")[0], materialized.count()))
        return materialized

    monkeypatch.setattr(scratch, "_write_and_scan", write_and_count)
    return row_counts
