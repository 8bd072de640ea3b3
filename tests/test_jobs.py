"""Tests for batch job outputs, idempotency and failure recovery."""

import csv
from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from ledgerscan.jobs import corrections, monitoring
from ledgerscan.jobs.alert_register import update_register
from ledgerscan.jobs.alerting import run_alerts
from ledgerscan.jobs.corrections import StoredLedger
from ledgerscan.jobs.ledger_profile import run_ledger_profile
from ledgerscan.jobs.monitoring import MonitoringRun
from ledgerscan.jobs.publishing import publish_dashboard
from ledgerscan.jobs.rule_check import RuleCheckError, run_rule_check
from ledgerscan.jobs.sender_profiles import SenderProfiles
from ledgerscan.operators.explorer import Selection
from ledgerscan.operators.filters import is_monitored, filter_monitored
from ledgerscan.operators.senders import build_sender_history
from ledgerscan.queries import exploration, inputs
from ledgerscan.queries.detection import DAILY_MONITORING_JOB_SQL
from ledgerscan.queries.ingestion import LEDGER_UPSERT_SQL
from ledgerscan.rules import RapidMovementRule, RuleSet, Screening
from ledgerscan.schemas import PAYMENT_SCHEMA, UPDATE_SCHEMA, SchemaError
from ledgerscan.sources.tables import read_payments
from ledgerscan.sources.versioned import VersionedTable
from tests.awkward_data import HEADER
from tests.support import (
    assert_matches_sql,
    make_df,
    ledger,
    money,
    make_payment_rows,
    collect_rows,
    write_parquet,
)

CHAIN_PAYMENTS = [(1, 100, "A", "B"), (3, 95, "B", "C")]


def make_correction(update_id: int, txn_id: int, payment: tuple) -> tuple:
    return (update_id, txn_id, "CORRECT", *make_payment_rows([payment])[0][1:])


def test_alert_job_creates_then_overwrites_export(spark, tmp_path):
    table = write_parquet(
        tmp_path / "payments.parquet",
        make_payment_rows(CHAIN_PAYMENTS * 2),
        PAYMENT_SCHEMA,
    )
    assert [
        run_alerts(spark, table, str(tmp_path / "new" / "alerts")) for _ in range(2)
    ] == [5, 5]


def test_alert_job_raises_descriptive_errors_for_invalid_input(spark, tmp_path):
    table = str(tmp_path / "payments")
    export = str(tmp_path / "alerts")
    with pytest.raises(FileNotFoundError, match="Run the ingest job first"):
        run_alerts(spark, table, export)
    ledger(spark, *CHAIN_PAYMENTS).drop("amount").write.parquet(table)
    with pytest.raises(SchemaError, match="amount"):
        run_alerts(spark, table, export)


def test_monitoring_resumes_after_failure_and_detects_new_input(
    spark, tmp_path, monkeypatch
):
    source = tmp_path / "extracts"
    run_dir = str(tmp_path / "run")
    source.mkdir()
    (source / "1.csv").write_text(
        f"{HEADER}\n1,TRANSFER,100,A,0,B,0\n3,CASH_OUT,95,B,0,C,0\n"
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(monitoring, "run_alerts", Mock(side_effect=ConnectionError))
        MonitoringRun(spark, str(source), run_dir).run()

    run = MonitoringRun(spark, str(source), run_dir)
    assert (run.ingest(), run.raise_alerts(), run.summarize()) == (False, True, True)
    assert ("ALL", 1, 1, money(100)) in collect_rows(run.run())

    stricter_run = MonitoringRun(
        spark, str(source), run_dir, rules=RuleSet(rapid_movement=RapidMovementRule(1))
    )
    assert (
        stricter_run.ingest(),
        stricter_run.raise_alerts(),
        stricter_run.summarize(),
    ) == (False, True, True)
    (source / "2.csv").write_text(f"{HEADER}\n2,CASH_OUT,95,B,0,D,0\n")
    assert stricter_run.ingest()


def test_profile_job_writes_every_report_and_the_monitored_table(
    spark, awkward_dir, tmp_path
):
    run_ledger_profile(
        spark,
        inputs.path(awkward_dir, "payments"),
        str(tmp_path / "reports"),
        str(tmp_path / "table"),
    )
    reports = {
        "columns": exploration.PROFILE_COLUMNS_SQL,
        "payment_types": exploration.TYPE_FRAUD_COUNTS_SQL,
        "amount_histogram": exploration.AMOUNT_HISTOGRAM_SQL,
        "below_limit_histogram": exploration.BELOW_THRESHOLD_HISTOGRAM_SQL,
        "hourly_volume": exploration.HOURLY_VOLUME_SQL,
        "sender_hour_distribution": exploration.SENDER_HOUR_DISTRIBUTION_SQL,
        "velocity_summary": exploration.SENDER_VELOCITY_SUMMARY_SQL,
        "velocity_histograms": exploration.VELOCITY_HISTOGRAMS_SQL,
        "dormancy_histograms": exploration.DORMANCY_HISTOGRAMS_SQL,
        "findings": exploration.LEDGER_PROFILE_JOB_SQL,
    }
    assert {
        marker.parent.name for marker in tmp_path.glob("reports/*/_SUCCESS")
    } == set(reports)
    for name, sql in reports.items():
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / "reports" / name)), sql, awkward_dir
        )
    stored = spark.read.parquet(str(tmp_path / "table"))
    assert collect_rows(stored) == collect_rows(
        filter_monitored(inputs.payments(spark, awkward_dir))
    )


def test_rule_check_fails_when_rule_deduplicates_alerts(spark):
    class DeduplicatingRule(RapidMovementRule):
        def explain(self, chains):
            return super().explain(chains).distinct()

    with pytest.raises(
        RuleCheckError, match="RAPID_MOVEMENT raised 1 alerts from 4 evidence rows"
    ):
        run_rule_check(
            ledger(spark, *CHAIN_PAYMENTS * 2),
            RuleSet(rapid_movement=DeduplicatingRule()),
        )


def test_merge_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    updates = inputs.payment_updates(spark, awkward_dir)
    StoredLedger(spark, str(tmp_path)).load(inputs.payments(spark, awkward_dir))
    for batch_filter in ("update_id >= 120", "update_id < 120", "update_id < 150"):
        StoredLedger(spark, str(tmp_path)).merge(updates.filter(batch_filter))
    assert_matches_sql(
        StoredLedger(spark, str(tmp_path)).payments.read(),
        LEDGER_UPSERT_SQL,
        awkward_dir,
    )


def test_failed_merge_leaves_ledger_readable_and_retry_preserves_extra_columns(
    spark, tmp_path, monkeypatch
):
    stored_ledger = StoredLedger(spark, str(tmp_path))
    stored_ledger.load(ledger(spark, *CHAIN_PAYMENTS).selectExpr("*", "'rent' AS memo"))
    updates = make_df(spark, [make_correction(1, 2, (3, 77, "B", "C"))], UPDATE_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(VersionedTable, "_publish", Mock(side_effect=ConnectionError))
        stored_ledger.merge(updates)
    assert collect_rows(stored_ledger.payments.read(), "amount") == [
        (money(95),),
        (money(100),),
    ]
    stored_ledger.merge(updates)
    assert collect_rows(stored_ledger.payments.read(), "amount", "memo") == [
        (money(77), "rent"),
        (money(100), "rent"),
    ]


def test_correcting_second_hop_withdraws_first_sender_alert(spark, tmp_path):
    stored_ledger = StoredLedger(spark, str(tmp_path))
    stored_ledger.load(ledger(spark, *CHAIN_PAYMENTS, (40, 5, "X", "B")))
    changes = stored_ledger.refresh_alerts(
        make_df(spark, [make_correction(1, 2, (41, 95, "B", "C"))], UPDATE_SCHEMA)
    )
    assert collect_rows(changes, "account_id", "status") == [
        ("A", "withdrawn"),
        ("X", "raised"),
    ]
    assert collect_rows(stored_ledger.alerts.read()) == collect_rows(
        Screening(stored_ledger.payments.read()).alerts()
    )


def test_screening_reads_only_monitored_payment_files(spark, tmp_path, monkeypatch):
    stored_ledger = StoredLedger(spark, str(tmp_path))
    mock_screening = Mock(side_effect=InterruptedError)
    stored_ledger.load(
        ledger(spark, *CHAIN_PAYMENTS, *[(2, 5, "A", "B", "PAYMENT")] * 20)
    )
    monkeypatch.setattr(corrections, "Screening", mock_screening)
    with pytest.raises(InterruptedError):
        StoredLedger(spark, str(tmp_path)).screen()
    screened_payments, _ = mock_screening.call_args.args
    assert spark.read.parquet(*screened_payments.inputFiles()).count() == len(
        CHAIN_PAYMENTS
    )


def test_partitioned_ledger_preserves_edge_case_rows_and_moves_payments_between_partitions(
    spark, tmp_path
):
    rows = make_payment_rows([(1, 5, "A", "B"), (2, 5, "A", "B", "PAYMENT")])
    rows += (
        make_payment_rows(
            [
                (None, None, None, None, payment_type)
                for payment_type in (None, "", "transfer", "CASH_OUT")
            ],
            3,
        )
        * 2
    )
    stored_ledger = StoredLedger(spark, str(tmp_path))
    stored_ledger.load(make_df(spark, rows, PAYMENT_SCHEMA))
    assert collect_rows(
        read_payments(spark, str(tmp_path / "payments"))
    ) == collect_rows(make_df(spark, rows, PAYMENT_SCHEMA))
    assert collect_rows(
        stored_ledger.payments.read(F.col("type").isin("TRANSFER", "PAYMENT")), "txn_id"
    ) == [(1,), (2,)]
    type_corrections = [
        make_correction(1, 1, (1, 5, "A", "B", "PAYMENT")),
        make_correction(2, 2, (2, 5, "A", "B")),
    ]
    stored_ledger.merge(make_df(spark, type_corrections, UPDATE_SCHEMA))
    assert collect_rows(stored_ledger.payments.read(is_monitored()), "txn_id") == [
        (2,),
        (6,),
        (6,),
    ]
    stored_ledger.payments.compact()
    assert collect_rows(stored_ledger.payments.read(is_monitored()), "txn_id") == [
        (2,),
        (6,),
        (6,),
    ]


@pytest.mark.parametrize("payments", [[], [(1, 5, "A", "B", "PAYMENT")]])
def test_partitioned_ledger_without_monitored_payments_is_readable(
    spark, tmp_path, payments
):
    stored_ledger = StoredLedger(spark, str(tmp_path))
    stored_ledger.load(ledger(spark, *payments))
    assert (
        stored_ledger.payments.read().count(),
        stored_ledger.payments.read(is_monitored()).count(),
    ) == (len(payments), 0)


def test_incremental_profiles_match_full_recompute(spark, awkward_dir, tmp_path):
    payments = inputs.payments(spark, awkward_dir)
    load_filters = {
        "early": "txn_id < -100000",
        "middle": "txn_id BETWEEN -100000 AND 100000",
        "late": "txn_id > 100000",
    }
    loads = {
        name: payments.filter(condition) for name, condition in load_filters.items()
    }
    with pytest.raises(Exception, match="lost connection"):
        failing_load = payments.filter("raise_error('lost connection') IS NULL")
        SenderProfiles(spark, str(tmp_path)).add_loads(loads | {"middle": failing_load})

    profiles = SenderProfiles(spark, str(tmp_path))
    assert profiles.add_loads(loads) == ["middle", "late"]
    assert not profiles.add_load("early", loads["early"])
    assert collect_rows(profiles.history()) == collect_rows(
        build_sender_history(payments)
    )


@pytest.mark.parametrize("name", vars(RuleSet()))
def test_rule_check_detects_missing_evidence_for_each_rule(spark, name):
    class EmptyEvidenceRule(type(getattr(RuleSet(), name))):
        def evidence(self, *args):
            return super().evidence(*args).limit(0)

    payments = ledger(
        spark,
        *CHAIN_PAYMENTS,
        (1, 60_000, "S", "X"),
        (40, 6_000, "S", "X"),
        (41, 6_000, "S", "Y"),
    )
    with pytest.raises(RuleCheckError, match=name.upper()[:5]):
        run_rule_check(payments, replace(RuleSet(), **{name: EmptyEvidenceRule()}))


def test_reloading_ledger_resets_alert_baseline(spark, tmp_path):
    stored_ledger = StoredLedger(spark, str(tmp_path))
    stored_ledger.load(ledger(spark, *CHAIN_PAYMENTS))
    stored_ledger.screen()
    stored_ledger.load(ledger(spark, (1, 5, "X", "Y"), (2, 5, "Y", "Z")))
    assert stored_ledger.refresh_alerts(make_df(spark, [], UPDATE_SCHEMA)).isEmpty()
    assert collect_rows(stored_ledger.alerts.read(), "account_id") == [("X",)]


def test_refresh_reports_all_changes_despite_failure_after_each_write(
    spark, tmp_path, monkeypatch
):
    StoredLedger(spark, str(tmp_path)).load(
        ledger(spark, *CHAIN_PAYMENTS, (40, 5, "X", "B"))
    )
    updates = make_df(spark, [make_correction(1, 2, (41, 95, "B", "C"))], UPDATE_SCHEMA)
    original_publish = VersionedTable._publish
    failure_points = [
        "alerts",
        "payments",
        "applied_updates",
        "alert_changes",
        "alerts",
    ]

    def publish_then_fail(table, *args):
        original_publish(table, *args)
        if table._root.uri.endswith(f"/{failure_points[0]}"):
            raise ConnectionError(failure_points.pop(0))

    monkeypatch.setattr(VersionedTable, "_publish", publish_then_fail)
    while failure_points:
        with pytest.raises(ConnectionError):
            StoredLedger(spark, str(tmp_path)).refresh_alerts(updates)
    changes = StoredLedger(spark, str(tmp_path)).refresh_alerts(updates)
    assert collect_rows(changes, "account_id", "status") == [
        ("A", "withdrawn"),
        ("X", "raised"),
    ]


def test_incremental_register_matches_full_recompute(
    spark, awkward_dir, tmp_path, monkeypatch
):
    table = inputs.path(awkward_dir, "payments")
    register = str(tmp_path / "register")
    initial_rows = collect_rows(update_register(spark, table, register, last_day=1))
    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "_write", Mock(side_effect=ConnectionError))
        with pytest.raises(ConnectionError):
            update_register(spark, table, register)
        assert (
            initial_rows
            and collect_rows(update_register(spark, table, register, last_day=1))
            == initial_rows
        )
    assert_matches_sql(
        update_register(spark, table, register), DAILY_MONITORING_JOB_SQL, awkward_dir
    )


def test_publishing_writes_full_drill_down_and_overwrites_previous_output(
    spark, awkward_dir, tmp_path
):
    publish_dashboard(
        spark, inputs.path(awkward_dir, "payments"), str(tmp_path / "site")
    )
    fan_in = [(1, amount, f"A{amount}", "B") for amount in range(1001, 1050)] + [
        (1, 1047.01, "Z", "B")
    ]
    table = write_parquet(
        tmp_path / "payments.parquet",
        make_payment_rows([*fan_in, (2, 5, "B", "C")]),
        PAYMENT_SCHEMA,
    )
    report = publish_dashboard(
        spark, table, str(tmp_path / "site"), Selection(account_pattern="^a")
    )
    # The threshold is midway between 1,047.00 and 1,047.01, so half-even rounding gives 1,047.00.
    assert collect_rows(report.filter("section IN ('threshold', 'drill_down')")) == [
        ("drill_down", "Rapid Movement", money(49), "49"),
        ("threshold", "VELOCITY_SPIKE", money(1047), "$1,047.00"),
    ]
    files = sorted(tmp_path.glob("site/drill_down/*.csv"))
    amounts = [
        row["alert_amount"]
        for file in files
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert amounts == [f"{amount}.00" for amount in range(1049, 1000, -1)]
