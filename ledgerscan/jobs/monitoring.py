"""The end-to-end monitoring pipeline: raw extracts, payment table, alert export, dashboard metrics."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscan.jobs.alerting import run_alerts
from ledgerscan.jobs.ingest import run_ingest
from ledgerscan.operators.kpis import compute_rule_totals
from ledgerscan.operators.parsing import OPTIONAL_HEADERS
from ledgerscan.rules.screening import RuleSet
from ledgerscan.sources.alert_csv import read_alerts_csv
from ledgerscan.sources.locations import Location
from ledgerscan.sources.tables import check_outputs, replace_table, require_input

logger = logging.getLogger(__name__)

_RECEIPT = "_BUILT_FROM"


class MonitoringRun:
    """A three-stage pipeline that passes data through subfolders of ``folder``. Each stage can also run alone.

    A completed stage writes a marker file to its output with its input fingerprint and settings. A stage
    whose marker still matches is skipped, so an interrupted run resumes after the last completed stage, and
    new extracts or thresholds rerun only the stages that they affect.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        source_format: str = "csv",
        rules: RuleSet = RuleSet(),
        optional_headers: Sequence[str] | None = OPTIONAL_HEADERS,
    ):
        self._spark = spark
        self._source = source
        self._reading = (
            source_format,
            None if optional_headers is None else tuple(optional_headers),
        )
        self._rules = rules
        self.table = f"{folder}/payments"
        self.quarantine = f"{folder}/quarantine"
        self.export = f"{folder}/alerts"
        self.figures = f"{folder}/figures"
        check_outputs(
            spark,
            [self.table, self.quarantine, self.export, self.figures],
            inputs=[source],
        )

    def run(self) -> DataFrame:
        """Bring all stages up to date and return the metrics: alerts, accounts and total amount per rule."""
        self.ingest()
        self.raise_alerts()
        self.summarize()
        return self._spark.read.parquet(self.figures)

    def ingest(self) -> bool:
        """Rebuild the payment and quarantine tables if stale. Return whether the stage ran."""
        return self._stage(
            self._source,
            self.table,
            repr(self._reading),
            lambda: run_ingest(
                self._spark, self._source, self.table, self.quarantine, *self._reading
            ),
        )

    def raise_alerts(self) -> bool:
        """Rebuild the alert export from the payment table if stale. Return whether the stage ran."""
        return self._stage(
            self.table,
            self.export,
            repr(self._rules),
            lambda: run_alerts(self._spark, self.table, self.export, self._rules),
        )

    def summarize(self) -> bool:
        """Rebuild the metrics from the export if stale, without running the rules. Return whether the stage ran."""
        return self._stage(
            self.export,
            self.figures,
            "",
            lambda: replace_table(
                compute_rule_totals(read_alerts_csv(self._spark, self.export)),
                self.figures,
            ),
        )

    def _stage(
        self, source: str, output: str, settings: str, build: Callable[[], object]
    ) -> bool:
        expected_content = f"{_fingerprint(self._spark, source)}\n{settings}\n"
        marker = Location(self._spark, output) / _RECEIPT
        if marker.is_file() and marker.read_text() == expected_content:
            logger.info("%s is up to date", output)
            return False
        build()
        marker.publish_text(expected_content)
        return True


def _fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of the files at ``path``, without reading their content."""
    location = require_input(spark, path, "input for this stage")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location.uri)
    )
    file_count, digest = files.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{location.uri}: {file_count} files, digest {digest}"
