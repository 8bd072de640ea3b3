"""Strict parsing of the fields and numbers in a CSV line.

Spark's CSV reader applies one column order to all files and silently repairs malformed quoting. Extracts
have different headers, and malformed lines must be reported rather than repaired, so ingest splits
lines with these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on long lines.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_CSV_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"

_INTEGER = r"\A[+-]?[0-9]++\z"
_PLAIN_DECIMAL = r"\A[+-]?[0-9]++(?:\.[0-9]++)?\z"
_SCIENTIFIC_DECIMAL = r"\A[+-]?[0-9]++(?:\.[0-9]++)?[eE][+-]?[0-9]++\z"


def split_fields(line: Column) -> Column:
    """Split a line into an array of unquoted, untrimmed fields. Return null if the quoting is malformed."""
    raw_fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_CSV_LINE), F.transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_number(text: Column, number_type: DataType) -> Column:
    """Parse ``text`` as a number, returning null if it is malformed or overflows ``number_type``.

    Integers are ASCII digits with an optional sign. Decimals may also have a fraction and an exponent and are
    rounded to their scale, with ties rounded away from zero.
    """
    if not isinstance(number_type, DecimalType):
        return F.when(text.rlike(_INTEGER), text.try_cast(number_type))
    # Check the magnitude as a double first to avoid expanding extreme exponents such as 1E-999999999.
    magnitude = F.abs(text.try_cast("double"))
    scientific_value = F.when(
        magnitude < 10.0 ** -(number_type.scale + 1), F.lit(0).cast(number_type)
    ).when(magnitude < 10.0**number_type.precision, text.try_cast(number_type))
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast(number_type)).when(
        text.rlike(_SCIENTIFIC_DECIMAL), scientific_value
    )
