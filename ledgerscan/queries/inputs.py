"""Readers for the tables in a data directory, each a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from ledgerscan.jobs.review import read_export
from ledgerscan.operators.catalog import RuleCatalog
from ledgerscan.rules import Screening
from ledgerscan.schemas import ACCOUNT_SCHEMA, CATALOG_SCHEMA, UPDATE_SCHEMA
from ledgerscan.sources.extracts import read_extract_lines
from ledgerscan.sources.tables import read_payments, read_table

TABLES = (
    "payments",
    "payment_lines",
    "payment_updates",
    "accounts",
    "past_alerts",
    "rule_catalog",
)


def path(data_dir: str, table_name: str) -> str:
    """Return the path of ``table_name`` in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed ledger, including all payment types."""
    return read_payments(spark, path(data_dir, "payments"))


def screening(spark: SparkSession, data_dir: str) -> Screening:
    """Screen the ledger with the four rules at their default thresholds."""
    return Screening(payments(spark, data_dir))


def payment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw CSV extracts, one row per line."""
    return read_extract_lines(spark, path(data_dir, "payment_lines"), "lines")


def payment_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the update feed of late postings, corrections and cancellations."""
    return read_table(
        spark, path(data_dir, "payment_updates"), UPDATE_SCHEMA, "update feed"
    )


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer accounts table."""
    return read_table(
        spark, path(data_dir, "accounts"), ACCOUNT_SCHEMA, "customer register"
    )


def past_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the alerts exported in earlier periods."""
    return read_export(spark, path(data_dir, "past_alerts"), "parquet")


def rule_catalog(spark: SparkSession, data_dir: str) -> RuleCatalog:
    """Load the catalog of rule labels and ordering."""
    catalog_df = read_table(
        spark, path(data_dir, "rule_catalog"), CATALOG_SCHEMA, "rule catalog"
    )
    return RuleCatalog.from_table(catalog_df)
