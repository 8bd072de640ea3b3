"""Test the CLI in-process using the shared Spark session."""

import pytest

from ledgerscan.cli import main
from ledgerscan.queries import inputs
from ledgerscan.queries.ingestion import ALERT_REFRESH_SQL
from ledgerscan.sources.versioned import VersionedTable
from tests.awkward_data import HEADER
from tests.support import assert_matches_sql

pytestmark = pytest.mark.usefixtures("spark")


def test_ingest_alerts_explore_and_overview_end_to_end(tmp_path, capsys):
    extract_path, table_path, export_path = (
        str(tmp_path / name) for name in ("extract.csv", "table", "export")
    )
    (tmp_path / "extract.csv").write_text(
        f"{HEADER}\n1,TRANSFER,100,A,0,B,0\n31,CASH_OUT,95,B,0,C,0\n"
    )
    assert main(["ingest", extract_path, table_path, str(tmp_path / "quarantine")]) == 0
    assert (
        main(
            [
                "alerts",
                table_path,
                export_path,
                "--rules",
                '{"rapid_movement": {"max_step_gap": 30}}',
            ]
        )
        == 0
    )
    assert (
        main(
            ["explore", export_path, "--label", "Rapid Movement", "--min-amount", "100"]
        )
        == 0
    )
    assert (
        "Funds moved through intermediary B to C within 30 hours"
        in capsys.readouterr().out
    )
    assert main(["explore", export_path, "--output", str(tmp_path / "found")]) == 0
    assert (
        "A,Rapid Movement,100.00,2," in next(tmp_path.glob("found/*.csv")).read_text()
    )
    assert main(["overview", export_path]) == 0
    assert "$99.75" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("options", "stored"),
    [
        (["--columns", "reason", "absent"], {"reason": "r", "absent": None}),
        (["--all-columns"], {"Reason": "R", "a.`b` c": "x"}),
    ],
)
def test_ingest_preserves_extra_columns_with_arbitrary_names(
    spark, tmp_path, options, stored
):
    extra_columns = {"reason": "r", "a.`b` c": "x", "txn_id": "7", "Reason": "R"}
    extract_path = tmp_path / "extract.csv"
    table_path = str(tmp_path / "table")
    extract_path.write_text(
        f"{HEADER},{','.join(extra_columns)}\n1,TRANSFER,100,A,0,B,0,{','.join(extra_columns.values())}\n"
    )
    assert (
        main(
            [
                "ingest",
                str(extract_path),
                table_path,
                str(tmp_path / "quarantine"),
                *options,
            ]
        )
        == 0
    )
    row = spark.read.parquet(table_path).first().asDict()
    assert stored.items() <= row.items()
    assert row["other_fields"] == {
        name: value for name, value in extra_columns.items() if name not in stored
    }


def test_correct_command_writes_full_report(spark, awkward_dir, tmp_path):
    updates_path, payments_path = (
        inputs.path(awkward_dir, table) for table in ("payment_updates", "payments")
    )
    report_path = str(tmp_path / "report")
    assert (
        main(
            [
                "correct",
                updates_path,
                str(tmp_path / "ledger"),
                "--start-from",
                payments_path,
                "--output",
                report_path,
            ]
        )
        == 0
    )
    assert_matches_sql(spark.read.parquet(report_path), ALERT_REFRESH_SQL, awkward_dir)


def test_stream_and_query_commands_write_results(spark, awkward_dir, tmp_path):
    assert (
        main(
            [
                "stream",
                "dormancy",
                inputs.path(awkward_dir, "payments"),
                str(tmp_path / "stream"),
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "query",
                "rule_dormant_activity",
                awkward_dir,
                "--output",
                str(tmp_path / "batch"),
            ]
        )
        == 0
    )
    streamed_df = VersionedTable(spark, str(tmp_path / "stream" / "table")).read()
    assert (
        streamed_df.count() == spark.read.parquet(str(tmp_path / "batch")).count() > 0
    )


def test_missing_input_exits_with_error_message(tmp_path, capsys):
    assert main(["overview", str(tmp_path / "nowhere")]) == 1
    assert capsys.readouterr().err.startswith("ledgerscan: Found no alert export at")


def test_rejects_unknown_threshold_name(capsys):
    with pytest.raises(SystemExit):
        main(["check-rules", "table", "--rules", '{"velocity": {"percentil": 99}}'])
    assert "percentil" in capsys.readouterr().err
