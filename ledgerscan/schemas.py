"""Schemas for the library's input and output tables.

Monetary amounts are always decimals. A distributed floating-point sum depends on evaluation order, so an
account close to a threshold could be flagged in one run and not in the next.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
MONEY_GRAND_TOTAL = DecimalType(38, 2)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# ``txn_id`` is unique and increases in arrival order; ``step`` counts whole hours since the period began.
PAYMENT_SCHEMA = _schema(
    txn_id=LongType(),
    step=LongType(),
    type=StringType(),
    amount=MONEY,
    nameorig=StringType(),
    namedest=StringType(),
    oldbalanceorg=MONEY,
    isfraud=IntegerType(),
)
PAYMENT_VALUE_COLUMNS = tuple(PAYMENT_SCHEMA.names[1:])

UPDATE_SCHEMA = _schema(
    update_id=LongType(),
    txn_id=LongType(),
    change_kind=StringType(),
    **{name: PAYMENT_SCHEMA[name].dataType for name in PAYMENT_VALUE_COLUMNS},
)

LINE_SCHEMA = _schema(
    line_id=LongType(), file_name=StringType(), line_text=StringType()
)

ACCOUNT_SCHEMA = _schema(
    account_id=StringType(),
    segment=StringType(),
    risk_rating=StringType(),
    opened_step=LongType(),
)

ALERT_SCHEMA = _schema(
    account_id=StringType(),
    rule=StringType(),
    alert_amount=MONEY_TOTAL,
    alert_details=StringType(),
    transaction_count=LongType(),
)

CATALOG_SCHEMA = _schema(
    rule=StringType(), rule_label=StringType(), rule_rank=IntegerType()
)


class SchemaError(ValueError):
    """Raised when a table doesn't have the columns that an operation requires."""


def require_columns(
    df: DataFrame, column_names: Iterable[str], description: str
) -> None:
    """Raise ``SchemaError`` listing any columns missing from ``df``. Matching is case-insensitive, as in Spark."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in column_names if name.lower() not in present]
    if missing:
        raise SchemaError(
            f"Required columns are missing from {description}: {', '.join(missing)}"
        )


def conform_to_schema(df: DataFrame, schema: StructType, description: str) -> DataFrame:
    """Validate that ``df`` has the columns in ``schema`` and apply the declared names and types.

    Extra columns pass through unchanged.
    """
    require_columns(df, schema.names, description)
    actual_types = {field.name: field.dataType for field in df.schema}
    casts = {
        field.name: F.col(field.name).cast(field.dataType)
        for field in schema
        if actual_types.get(field.name) != field.dataType
    }
    return df.withColumns(casts) if casts else df
