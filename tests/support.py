"""Helpers for building small test inputs and comparing Spark results with DuckDB reference queries."""

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerscan.plans import skew
from ledgerscan.schemas import PAYMENT_SCHEMA

_SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int", "BIGINT[]": "array<bigint>"}


def get_shared_data_dir(scale_factor: str) -> str:
    """Return the shared test data directory for a scale factor such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily set Spark configs. They are unset on exit, so only use keys the session leaves at their defaults."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


@contextmanager
def large_input_plans(spark: SparkSession) -> Iterator[None]:
    """Force large-input code paths on small data by disabling broadcast joins and lowering the skew thresholds."""
    with (
        patch.multiple(
            skew, PROBE_RATE=1.0, ROWS_PER_SPLIT=2, CROWDED_PAIRS=30, BROADCAST_ROWS=0
        ),
        session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
    ):
        yield


def money(value: float | str | None) -> Decimal | None:
    """Convert ``value`` to a Decimal with two decimal places, preserving None."""
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


class Payment(NamedTuple):
    """A test payment record with defaults for the optional fields."""

    step: int | None
    amount: float | str | None
    sender: str | None
    receiver: str | None = "SHOP"
    type: str | None = "TRANSFER"
    fraud: int | None = 0
    balance: float | None = 0


def make_payment_rows(payments: Iterable[tuple], first_id: int = 1) -> list[tuple]:
    """Build rows in the payment schema from ``Payment`` values, assigning sequential transaction IDs."""
    return [
        (
            txn_id,
            p.step,
            p.type,
            money(p.amount),
            p.sender,
            p.receiver,
            money(p.balance),
            p.fraud,
        )
        for txn_id, p in enumerate(
            (Payment(*values) for values in payments), start=first_id
        )
    ]


def make_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    """Build an Arrow table from rows and a Spark schema."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame from rows and a StructType or DDL schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def ledger(spark: SparkSession, *payments: tuple) -> DataFrame:
    """Build a payments DataFrame from ``Payment`` values."""
    return make_df(spark, make_payment_rows(payments), PAYMENT_SCHEMA)


def write_parquet(path: Path, rows: Iterable[tuple], schema: StructType) -> str:
    """Write the rows as one Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only ``columns``."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(found: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance of 1e-9."""
    found = _sort_rows(found)
    expected = _sort_rows(expected)
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"
    for row, expected_row in zip(found, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"


def run_sql(sql: str, data_dir: str) -> list[tuple]:
    """Run SQL in DuckDB over the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.execute(sql).fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB result of ``sql``."""
    columns = run_sql(f"DESCRIBE {sql}", data_dir)
    assert df.dtypes == [
        (name, _SPARK_TYPE_NAMES.get(sql_type, sql_type.lower()))
        for name, sql_type, *_ in columns
    ]
    assert_same_rows(df.collect(), run_sql(sql, data_dir))


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [
            (type(value).__name__, value) if value is not None else ("", 0)
            for value in floats_last
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected
