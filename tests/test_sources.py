"""Tests for CSV exports, versioned tables, scratch storage and output path validation."""

from itertools import product
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from ledgerscan.schemas import ALERT_SCHEMA, PAYMENT_SCHEMA, SchemaError
from ledgerscan.sources import versioned
from ledgerscan.sources.alert_csv import read_alerts_csv, write_alerts_csv
from ledgerscan.sources.scratch import materialize, scratch_scope, shared_folder
from ledgerscan.sources.tables import check_outputs, read_payments, replace_table
from ledgerscan.sources.versioned import VersionedTable
from tests.support import assert_same_rows, make_df, ledger, money, collect_rows

SPECIAL_CHARACTERS = " ,\"\\\r\n\t#'\0\ufeff\u2028aé送💸"


def pairs(spark, *rows):
    return make_df(spark, rows, "k long, v string")


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product(SPECIAL_CHARACTERS, repeat=length)
    ]
    texts += [None, "null", "NaN", "\\N", "x" * 100_000]
    alerts = [(text, "R", money("12345678901234567.8"), text, None) for text in texts]
    export_path = str(tmp_path / "new" / "export")
    for _ in range(2):
        write_alerts_csv(make_df(spark, alerts, ALERT_SCHEMA), export_path)
    assert_same_rows(
        read_alerts_csv(spark, export_path, keep_empty_text=True).collect(), alerts
    )


def test_export_writes_plain_csv_with_header_and_no_scientific_notation(
    spark, tmp_path
):
    write_alerts_csv(
        make_df(spark, [("C1", "R", money(1e7), 'a "b"', 2)], ALERT_SCHEMA),
        str(tmp_path),
    )
    (part_file,) = tmp_path.glob("part-*")
    assert part_file.read_text().splitlines() == [
        ",".join(ALERT_SCHEMA.names),
        'C1,R,10000000.00,"a ""b""",2',
    ]


def test_read_alerts_csv_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "alerts.csv").write_text(
        "rule,account_id,alert_amount,alert_details,transaction_count\nR,C1,1,x,2\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_alerts_csv(spark, str(tmp_path)).collect()


def test_upsert_updates_inserts_and_deletes_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_PENDING_UPSERTS", 3)
    table, expected = VersionedTable(spark, str(tmp_path)), {}
    batches = [
        {1: "a", 2: "b", 9: None},
        {2: None, 3: "c"},
        {2: "d", 3: "e"},
        {1: None},
        {4: "f"},
    ]
    for batch_id, batch in enumerate(batches):
        updates = pairs(spark, *batch.items()).withColumn(
            "stays", F.col("v").isNotNull()
        )
        table.upsert(updates, ["k"], keep_flag="stays", progress=batch_id)
        expected = {
            key: value for key, value in (expected | batch).items() if value is not None
        }
        reopened = VersionedTable(spark, str(tmp_path))
        assert (dict(collect_rows(reopened.read())), reopened.progress()) == (
            expected,
            batch_id,
        )


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(pairs(spark, (1, "a")), progress="first")
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(1).select(F.raise_error("disk full").cast("long").alias("k")),
            progress="second",
        )
    assert (collect_rows(table.read()), table.progress()) == ([(1, "a")], "first")


def test_append_rejects_schema_mismatch(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.append(pairs(spark, (1, "a")))
    with pytest.raises(SchemaError):
        table.append(spark.range(1))


def test_table_deletes_old_versions_from_current_run_only(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).replace(pairs(spark, (0, "earlier run")))
    (previous_run_dir,) = tmp_path.glob("rows-*")
    table = VersionedTable(spark, str(tmp_path))
    for key in range(4):
        table.replace(pairs(spark, (key, "this run")))
    assert previous_run_dir.exists()
    assert len(list(tmp_path.glob("rows-*"))) == 3


def test_read_payments_from_versioned_table_ignores_column_case(spark, tmp_path):
    payments = ledger(spark, (1, 5, "A")).withColumnRenamed("nameorig", "nameOrig")
    VersionedTable(spark, str(tmp_path)).replace(
        payments.withColumn("amount", F.lit(5.25))
    )
    stored = read_payments(spark, str(tmp_path))
    assert stored.schema.simpleString() == PAYMENT_SCHEMA.simpleString()
    assert collect_rows(stored, "nameorig", "amount") == [("A", money(5.25))]


def test_replace_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("years of work")
    with pytest.raises(FileExistsError, match=str(tmp_path)):
        replace_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "thesis.txt").exists()


def test_check_outputs_rejects_overlapping_paths(spark):
    check_outputs(spark, ["/data/out", "/data/out2"], inputs=["/data/outbox"])
    for outputs, inputs in [
        (["/data"], ["/data/in"]),
        (["/data/in/out"], ["file:/data/in/"]),
        (["/a", "/a"], []),
    ]:
        with pytest.raises(ValueError, match="overlaps"):
            check_outputs(spark, outputs, inputs)


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        scratch_file = Path(
            urlparse(materialize(spark.range(1), "example").inputFiles()[0]).path
        )
        assert scratch_file.exists() and scratch_file.is_relative_to(
            urlparse(shared_folder(spark)).path
        )
    assert not scratch_file.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)
