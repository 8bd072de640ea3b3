"""Read and write the CSV alert export used by analysts and downstream tools."""

import json
import uuid
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerscan.schemas import ALERT_SCHEMA, conform_to_schema
from ledgerscan.sources.locations import Location
from ledgerscan.sources.tables import require_replaceable_path, require_input

# Alert text can contain newlines, so the files aren't splittable. Capping rows per file keeps reads parallel.
ALERTS_PER_FILE = 1_000_000

# Quotes are escaped by doubling (RFC 4180) and no other character is special. With default options, the reader
# would treat backslashes and NULs as escapes and rewrite carriage returns inside text.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}

# Readers skip this sidecar file because of its leading underscore. Overwriting the export deletes it.
_THRESHOLD_FILE = "_velocity_threshold.json"


def write_alerts_csv(
    alerts: DataFrame, path: str, schema: StructType = ALERT_SCHEMA
) -> None:
    """Write the alert columns in ``schema`` to a folder of CSV files with headers, overwriting any previous export."""
    (
        conform_to_schema(alerts, schema, "the alerts")
        .select(schema.names)
        .write.mode("overwrite")
        .options(
            **_CSV_OPTIONS,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        .option("maxRecordsPerFile", ALERTS_PER_FILE)
        .csv(require_replaceable_path(alerts.sparkSession, path))
    )


def read_alerts_csv(
    spark: SparkSession,
    path: str,
    keep_empty_text: bool = False,
    schema: StructType = ALERT_SCHEMA,
) -> DataFrame:
    """Read an alert export, failing on a header mismatch or a malformed row.

    Empty strings are read as null, as in a spreadsheet, unless ``keep_empty_text`` is set.
    """
    location = require_input(spark, path, "alert export", "Run the alert job first.")
    # An unquoted empty field is always null. A null marker that never matches preserves a quoted "".
    null_marker = uuid.uuid4().hex if keep_empty_text else ""
    return (
        spark.read.schema(schema)
        .options(
            **_CSV_OPTIONS,
            multiLine=True,
            enforceSchema=False,
            mode="FAILFAST",
            nullValue=null_marker,
        )
        .csv(location.uri)
    )


def write_threshold(
    spark: SparkSession, export_path: str, threshold: Decimal | None
) -> None:
    """Record the velocity threshold used for a newly written export in a JSON sidecar file."""
    content = {"velocity_threshold": None if threshold is None else f"{threshold:f}"}
    (Location(spark, export_path) / _THRESHOLD_FILE).publish_text(json.dumps(content))


def read_threshold(spark: SparkSession, export_path: str) -> Decimal | None:
    """Return an export's velocity threshold, or ``None`` if the run had no senders or the sidecar file is missing."""
    sidecar = Location(spark, export_path) / _THRESHOLD_FILE
    text = (
        json.loads(sidecar.read_text())["velocity_threshold"]
        if sidecar.is_file()
        else None
    )
    return None if text is None else Decimal(text)
