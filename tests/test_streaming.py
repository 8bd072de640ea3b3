"""Tests that streaming results match batch results regardless of micro-batching, arrival order or restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerscan.queries import inputs, streams
from ledgerscan.schemas import ALERT_SCHEMA, PAYMENT_SCHEMA, UPDATE_SCHEMA
from ledgerscan.sources import versioned
from ledgerscan.sources.versioned import VersionedTable
from ledgerscan.streaming.figures import AlertKpiStream, HourlyVolumeStream
from ledgerscan.streaming.ledger import IngestStream, LedgerUpdateStream
from ledgerscan.streaming.rules import (
    DormancyStream,
    RapidMovementStream,
    StructuringStream,
    VelocityStream,
)
from ledgerscan.streaming.sources import stream_extracts, stream_table
from tests.awkward_data import HEADER
from tests.support import (
    assert_matches_sql,
    make_payment_rows,
    collect_rows,
    write_parquet,
)

STREAM_TEST_CASES = {
    StructuringStream: ("payments", PAYMENT_SCHEMA, streams.STREAM_STRUCTURING_SQL),
    VelocityStream: ("payments", PAYMENT_SCHEMA, streams.STREAM_VELOCITY_SPIKE_SQL),
    DormancyStream: ("payments", PAYMENT_SCHEMA, streams.STREAM_DORMANT_ACTIVITY_SQL),
    RapidMovementStream: (
        "payments",
        PAYMENT_SCHEMA,
        streams.STREAM_RAPID_MOVEMENT_SQL,
    ),
    HourlyVolumeStream: ("payments", PAYMENT_SCHEMA, streams.STREAM_HOURLY_VOLUME_SQL),
    AlertKpiStream: ("past_alerts", ALERT_SCHEMA, streams.STREAM_ALERT_KPIS_SQL),
    LedgerUpdateStream: (
        "payment_updates",
        UPDATE_SCHEMA,
        streams.STREAM_LEDGER_UPDATES_SQL,
    ),
}


@pytest.fixture
def crash_in_second_batch(monkeypatch: pytest.MonkeyPatch) -> None:
    """Fail once, after the first write of batch 1 is published but before Spark commits the batch."""
    original_publish = VersionedTable._publish
    crashed = []

    def publish_then_crash(table, previous, content, progress):
        original_publish(table, previous, content, progress)
        if progress == 1 and not crashed:
            crashed.append(table)
            raise ConnectionError("lost the cluster")

    monkeypatch.setattr(VersionedTable, "_publish", publish_then_crash)


@pytest.mark.usefixtures("crash_in_second_batch")
@pytest.mark.parametrize("job_class", STREAM_TEST_CASES)
def test_stream_matches_reference_sql_after_out_of_order_batches_and_crash(
    spark, awkward_dir, tmp_path, job_class
):
    table_name, schema, sql = STREAM_TEST_CASES[job_class]
    landing = tmp_path / "landing"
    landing.mkdir()
    rows = pq.read_table(inputs.path(awkward_dir, table_name))
    for part in range(3):
        pq.write_table(rows[part::3], landing / f"{part}.parquet")

    def run_stream():
        return job_class(
            stream_table(spark, str(landing), schema, files_per_batch=1),
            str(tmp_path / "job"),
        ).drain()

    with pytest.raises(StreamingQueryException, match="lost the cluster"):
        run_stream()
    assert_matches_sql(run_stream(), sql, awkward_dir)


@pytest.mark.parametrize(
    ("job_class", "suspicious", "clearing"),
    [
        (DormancyStream, [(10, 60_000, "A"), (50, 5, "A")], (9, 5, "A")),
        (
            StructuringStream,
            [(1, 6_000, "A", "B"), (2, 6_000, "A", "C")],
            (3, -6_000, "A", "C"),
        ),
    ],
)
def test_late_payment_retracts_stored_alert(
    spark, tmp_path, job_class, suspicious, clearing
):
    def ingest_file(filename: str, rows: list[tuple]) -> list[tuple]:
        landing = Path(
            write_parquet(tmp_path / "landing" / filename, rows, PAYMENT_SCHEMA)
        ).parent
        job = job_class(
            stream_table(spark, str(landing), PAYMENT_SCHEMA), str(tmp_path / "job")
        )
        return collect_rows(job.drain(), "account_id")

    assert ingest_file("first.parquet", make_payment_rows(suspicious)) == [("A",)]
    assert ingest_file("late.parquet", make_payment_rows([clearing], first_id=3)) == []


def test_stream_fails_when_table_is_ahead_of_checkpoint(spark, awkward_dir, tmp_path):
    job = HourlyVolumeStream(
        stream_table(spark, inputs.path(awkward_dir, "payments"), PAYMENT_SCHEMA),
        str(tmp_path),
    )
    job.table.replace(spark.range(1), progress=5)
    with pytest.raises(StreamingQueryException, match="holds batch 5"):
        job.drain()


@pytest.mark.usefixtures("crash_in_second_batch")
def test_new_csv_files_are_ingested_exactly_once(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()

    def run_stream() -> IngestStream:
        job = IngestStream(stream_extracts(spark, str(landing)), str(tmp_path / "job"))
        job.drain()
        return job

    # Two identical synthetic extracts, each with one valid and one malformed line.
    content = f"{HEADER}\n1,TRANSFER,5,A,0,B,0\ncut off\n"
    (landing / "monday.csv").write_text(content)
    run_stream()
    (landing / "tuesday.csv").write_text(content)
    with pytest.raises(StreamingQueryException, match="lost the cluster"):
        run_stream()
    job = run_stream()
    assert collect_rows(job.table.read(), "txn_id", "nameorig") == [
        (2, "A"),
        (10**12 + 2, "A"),
    ]
    assert collect_rows(job.quarantine.read(), "line_text") == [("cut off",)] * 2


@pytest.mark.parametrize(
    ("job_class", "state", "last_batch_rows"),
    [
        (RapidMovementStream, "history", {"arrived": 1, "related-history": 0}),
        (VelocityStream, "total_changes", {"new-totals": 1, "old-totals": 0}),
    ],
)
def test_state_is_compacted_after_late_batches_and_updated_incrementally(
    spark,
    awkward_dir,
    tmp_path,
    monkeypatch,
    scratch_rows,
    job_class,
    state,
    last_batch_rows,
):
    monkeypatch.setattr(versioned, "MERGE_WIDTH", 2)
    landing = tmp_path / "landing"
    landing.mkdir()

    def run_stream():
        job = job_class(
            stream_table(spark, str(landing), PAYMENT_SCHEMA, files_per_batch=1),
            str(tmp_path / "job"),
        )
        return job.drain(), {
            Path(file).parent for file in getattr(job, state).read().inputFiles()
        }

    rows = pq.read_table(inputs.path(awkward_dir, "payments"))
    for parts in (range(3), range(3, 6)):
        for part in parts:
            pq.write_table(rows[part::6], landing / f"{part}.parquet")
        alerts, state_dirs = run_stream()
    assert_matches_sql(alerts, STREAM_TEST_CASES[job_class][2], awkward_dir)
    assert len(state_dirs) == 2

    write_parquet(
        landing / "small.parquet",
        make_payment_rows([(30, 1, "NEW", "OTHER")], first_id=10**15),
        PAYMENT_SCHEMA,
    )
    assert state_dirs < run_stream()[1]
    assert last_batch_rows.items() <= dict(scratch_rows).items()
