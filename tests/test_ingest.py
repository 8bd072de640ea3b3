"""Tests for ingesting CSV files from disk. All extracts, including their malformed rows, are synthetic."""

import gzip
from contextlib import ExitStack
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerscan.functions.csv_text import parse_number, split_fields
from ledgerscan.jobs.ingest import IngestReport, run_ingest
from ledgerscan.operators import parsing
from ledgerscan.operators.parsing import ALL_HEADERS, get_loaded_payments, parse_lines
from ledgerscan.schemas import MONEY
from ledgerscan.sources.extracts import index_blocks, read_extract_lines
from tests.awkward_data import HEADER
from tests.support import (
    make_df,
    money,
    get_physical_plan,
    collect_rows,
    session_settings,
)


@pytest.fixture
def extracts(tmp_path: Path) -> Path:
    extracts_dir = tmp_path / "extracts"
    extracts_dir.mkdir()
    lines = [
        HEADER,
        "1,TRANSFER,1.25E7,A,0,B,0",
        "",
        "2,PAYMENT,5,A,0,M,0",
        "h3,CASH_OUT,5,A,0,B,0",
        "4,TRANSFER",
    ]
    (extracts_dir / "a.csv").write_text("\r\n".join(lines), newline="")
    reordered = 'nameDest,nameOrig,memo,type,step,oldbalanceOrg,amount,isFraud,branch,memo\n"B,2", C ,"a ""b""",'
    (extracts_dir / "b.csv.gz").write_bytes(
        gzip.compress(f"{reordered}CASH_OUT,5,,310.455,1,007,again\n".encode())
    )
    (extracts_dir / "c.csv").write_text("step,type\n6,TRANSFER\n")
    return extracts_dir


def test_ingest_maps_columns_by_file_header_and_is_idempotent(
    spark, extracts, tmp_path
):
    table = str(tmp_path / "table")
    quarantine = str(tmp_path / "quarantine")
    for _ in range(2):
        report = run_ingest(spark, str(extracts), table, quarantine)
        assert report == IngestReport(
            rejected_lines=3, loaded_rows=3, stored_rows=2, kept_pct=Decimal("66.7")
        )
    assert collect_rows(spark.read.parquet(table)) == [
        (2, 1, "TRANSFER", money(12_500_000), "A", "B", money(0), 0, None, None),
        (
            8,
            5,
            "CASH_OUT",
            money(310.46),
            " C ",
            "B,2",
            None,
            1,
            'a "b"',
            {"branch": "007", "memo#10": "again"},
        ),
    ]
    assert collect_rows(spark.read.parquet(quarantine), "reason", "line_text") == [
        ("bad_number", "h3,CASH_OUT,5,A,0,B,0"),
        ("bad_shape", "4,TRANSFER"),
        ("missing_column", "6,TRANSFER"),
    ]


def test_missing_input_raises_with_path_and_writes_nothing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        run_ingest(
            spark,
            str(tmp_path / "nowhere"),
            str(tmp_path / "table"),
            str(tmp_path / "quarantine"),
        )
    assert not list(tmp_path.iterdir())


def test_line_ids_follow_file_order_across_partitions(spark, tmp_path):
    for name, numbers in {
        "a.csv": range(1, 700),
        "b.csv": range(700, 710),
        "c.csv": range(710, 2000),
    }.items():
        (tmp_path / name).write_text("".join(f"{number}\n" for number in numbers))
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines = collect_rows(
            read_extract_lines(spark, str(tmp_path / "*.csv")), "line_id", "line_text"
        )
    assert lines == [(number, str(number)) for number in range(1, 2000)]


def test_split_files_are_staged_once_and_preserve_line_ids(
    spark, tmp_path, scratch_rows, as_if_large
):
    payments = [f"{step},TRANSFER,5,A,0,B,0" for step in range(200)]
    files = {
        "a.csv": [""] * 3,
        "b.csv": [*[""] * 1500, HEADER, *payments, "", HEADER, *payments],
        "c.csv": [HEADER],
    }
    source, table, quarantine = (
        tmp_path / name for name in ("extracts", "table", "quarantine")
    )
    source.mkdir()
    for name, lines in files.items():
        (source / name).write_text("".join(f"{line}\n" for line in lines))
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        report = run_ingest(spark, str(source), str(table), str(quarantine))
    numbered_lines = list(
        enumerate((line for lines in files.values() for line in lines), start=1)
    )
    expected = [
        (line_id, int(line.split(",")[0]))
        for line_id, line in numbered_lines
        if line in payments
    ]
    assert report == IngestReport(
        rejected_lines=1, loaded_rows=400, stored_rows=400, kept_pct=Decimal(100)
    )
    assert collect_rows(spark.read.parquet(str(table)), "txn_id", "step") == expected
    assert collect_rows(
        spark.read.parquet(str(quarantine)), "line_id", "line_text"
    ) == [(1706, HEADER)]
    assert [
        label for label, row_count in scratch_rows if row_count >= len(payments)
    ] == ["parsed"]


def test_stages_only_stored_or_rejected_lines_and_preserves_line_ids(
    spark, tmp_path, scratch_rows
):
    duplicate_line = "1,TRANSFER,5,,0,,0,x"
    unmonitored_lines = ["2,PAYMENT,5,A,0,B,0,y", ",,,,,,,"] * 10
    files = {
        "a.csv": [
            "",
            f'{HEADER},"branch"',
            duplicate_line,
            *unmonitored_lines,
            "",
            duplicate_line,
            "h,PAYMENT,5,A,0,B,0,",
        ],
        "b.csv": ["Daily extract", f"{HEADER},desk"],
    }
    source, table, quarantine = (
        tmp_path / name for name in ("extracts", "table", "quarantine")
    )
    source.mkdir()
    for name, lines in files.items():
        (source / name).write_text("\n".join(lines))
    report = run_ingest(
        spark, str(source), str(table), str(quarantine), optional_headers=ALL_HEADERS
    )
    assert report == IngestReport(
        rejected_lines=2, loaded_rows=22, stored_rows=2, kept_pct=Decimal("9.1")
    )
    stored = spark.read.parquet(str(table))
    rejected = spark.read.parquet(str(quarantine))
    assert collect_rows(stored, "txn_id", "nameorig", "branch") == [
        (3, None, "x"),
        (25, None, "x"),
    ]
    assert "desk" not in stored.columns
    assert collect_rows(rejected, "line_id", "reason") == [
        (26, "bad_number"),
        (28, "missing_column"),
    ]
    assert dict(scratch_rows)["parsed"] == 4


def ingest_with_change_between_reads(
    spark, work_dir: Path, monkeypatch, conf_overrides: dict[str, str]
) -> list[tuple]:
    (work_dir / "a.csv").write_text(
        "\n".join([HEADER, *(f"{step},TRANSFER,5,A,0,B,0" for step in range(2, 300))])
    )
    with ExitStack() as stack:

        def index_then_override_conf(*args, **kwargs):
            blocks = index_blocks(*args, **kwargs)
            stack.enter_context(session_settings(spark, conf_overrides))
            return blocks

        stack.enter_context(
            session_settings(spark, {"spark.sql.files.openCostInBytes": "1"})
        )
        monkeypatch.setattr(parsing, "index_blocks", index_then_override_conf)
        run_ingest(
            spark, *(str(work_dir / name) for name in ("a.csv", "table", "quarantine"))
        )
    return collect_rows(spark.read.parquet(str(work_dir / "table")), "txn_id", "step")


def test_line_ids_are_stable_when_parallelism_increases_between_reads(
    spark, tmp_path, monkeypatch
):
    conf_overrides = {"spark.sql.leafNodeDefaultParallelism": "37"}
    assert ingest_with_change_between_reads(
        spark, tmp_path, monkeypatch, conf_overrides
    ) == [(n, n) for n in range(2, 300)]
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_ingest_fails_when_file_splits_change_between_reads(
    spark, tmp_path, monkeypatch
):
    conf_overrides = {
        "spark.sql.files.minPartitionNum": str(
            2 * spark.sparkContext.defaultParallelism
        )
    }
    with pytest.raises(Exception, match="changed while they were read"):
        ingest_with_change_between_reads(spark, tmp_path, monkeypatch, conf_overrides)


@pytest.mark.parametrize(
    ("text", "stored"),
    [("", 0), (f"{HEADER}\n", 0), (f"{HEADER}\n1,TRANSFER,5,A,0,B,0\n", 1)],
)
def test_valid_extract_reports_no_rejected_lines(spark, tmp_path, text, stored):
    (tmp_path / "a.csv").write_text(text)
    report = run_ingest(
        spark, *(str(tmp_path / name) for name in ("a.csv", "table", "quarantine"))
    )
    assert report[:3] == (0, stored, stored)


def test_filtering_parsed_lines_does_not_split_them_again(spark, extracts):
    payments = get_loaded_payments(
        parse_lines(read_extract_lines(spark, str(extracts)))
    )
    assert get_physical_plan(payments).count("split(") == 1


def test_split_fields_enforces_strict_quoting_and_handles_long_lines(spark):
    cases = {
        'a,"b,c","""",,""': ["a", "b,c", '"', "", ""],
        '"' + '""x' * 20_000 + '"' + "," * 20_000: ['"x' * 20_000] + [""] * 20_000,
        'a,"b': None,
        'a,b"c': None,
        '"a" ,b': None,
    }
    lines = make_df(spark, zip(cases), "line string")
    assert dict(lines.select("line", split_fields(F.col("line"))).collect()) == cases


def test_money_parsing_rounds_half_away_from_zero_and_rejects_invalid_values(spark):
    valid = {
        "0.005": 0.01,
        "-0.005": -0.01,
        "+1.5e2": 150,
        "5e-3": 0.01,
        "1E-999999999999": 0,
        "0E99": 0,
    }
    valid |= {
        "0" * 60 + "7": 7,
        "0." + "3" * 80: 0.33,
        "9999999999999999.994": "9999999999999999.99",
    }
    invalid = [
        "9999999999999999.995",
        "1E16",
        "1E999999999999",
        "1 ",
        "1\n",
        "1e",
        "1d",
        "Infinity",
        "１",
        "-",
    ]
    texts = make_df(spark, zip([*valid, *invalid]), "text string")
    parsed = dict(texts.select("text", parse_number(F.col("text"), MONEY)).collect())
    assert parsed == {
        text: money(value) for text, value in valid.items()
    } | dict.fromkeys(invalid)
