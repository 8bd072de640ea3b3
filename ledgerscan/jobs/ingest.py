"""The ingest job: loads raw CSV extracts into the table of monitored payments."""

import logging
from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from ledgerscan.operators.filters import filter_monitored
from ledgerscan.operators.parsing import (
    OPTIONAL_HEADERS,
    get_loaded_payments,
    rejected_lines,
    stage_lines,
)
from ledgerscan.session import run_concurrently
from ledgerscan.sources.extracts import scan_extracts
from ledgerscan.sources.scratch import scratch_scope
from ledgerscan.sources.tables import check_outputs, replace_table

logger = logging.getLogger(__name__)


class IngestReport(NamedTuple):
    """Metrics for an ingest run. ``stored_rows`` is read back from the output table."""

    rejected_lines: int
    loaded_rows: int
    stored_rows: int
    kept_pct: Decimal | None


def run_ingest(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    quarantine_path: str,
    source_format: str = "csv",
    optional_headers: Sequence[str] | None = OPTIONAL_HEADERS,
) -> IngestReport:
    """Load the extracts at ``source_path`` and overwrite the payment and quarantine tables.

    Lines are parsed once, before either output is written, so unreadable input leaves the existing
    tables intact. The ``optional_headers``, or with ``ALL_HEADERS`` all extra columns, are stored as string
    columns under their own names, and any others in the map ``other_fields``.
    """
    check_outputs(spark, [table_path, quarantine_path], inputs=[source_path])
    with scratch_scope():
        parse_metrics = Observation()
        quarantine_metrics = Observation()
        parsed = stage_lines(
            scan_extracts(spark, source_path, source_format),
            optional_headers,
            parse_metrics,
        )
        rejected = rejected_lines(parsed).observe(
            quarantine_metrics, F.count("*").alias("lines")
        )
        stored_count, _ = run_concurrently(
            spark,
            lambda: replace_table(
                filter_monitored(get_loaded_payments(parsed)), table_path
            ).count(),
            lambda: replace_table(rejected, quarantine_path),
        )
    counts = parse_metrics.get
    if stored_count != counts["kept_rows"]:
        raise RuntimeError(
            f"{table_path} holds {stored_count} rows after {counts['kept_rows']} were written"
        )
    report = IngestReport(
        quarantine_metrics.get["lines"],
        counts["loaded_rows"],
        stored_count,
        counts["kept_pct"],
    )
    logger.info("Ingested %s into %s: %s", source_path, table_path, report)
    return report
