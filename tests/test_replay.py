"""Tests for counting flagged days per account, using synthetic payments."""

from ledgerscan.jobs.alert_register import update_register
from ledgerscan.operators.replay import compute_flagged_days
from ledgerscan.queries.detection import DAILY_MONITORING_JOB_SQL
from ledgerscan.rules import RuleSet, Screening, StructuringRule
from ledgerscan.schemas import PAYMENT_SCHEMA
from tests.support import (
    assert_matches_sql,
    ledger,
    make_payment_rows,
    get_physical_plan,
    collect_rows,
    write_parquet,
)


def make_structuring_payments(step: int | None, sender: str | None) -> list[tuple]:
    return [(step, 6_000, sender, "X"), (step, 6_000, sender, "Y")]


def test_flagged_days_are_counted_without_per_day_explode_or_collect_set(spark):
    payments = ledger(
        spark,
        *make_structuring_payments(1, "A"),
        *make_structuring_payments(7, "A"),
        *make_structuring_payments(50, "A"),
        (2, 5, "X", "Z"),
    )
    screening = Screening(
        payments, RuleSet(structuring=StructuringRule(window_hours=6))
    )
    flagged_days = compute_flagged_days(screening, [7, *range(200)])
    rules = ("RAPID_MOVEMENT", "STRUCTURING", "VELOCITY_SPIKE")
    assert collect_rows(flagged_days) == [("A", rule, 0, 199, 200) for rule in rules]
    plan = get_physical_plan(flagged_days)
    assert "collect_set" not in plan and "explode(filter" not in plan


def test_overlapping_and_lapsing_windows_count_distinct_days_on_edge_case_data(
    spark, tmp_path
):
    def make_lapsing_alert_payments(day: int, sender: str) -> list[tuple]:
        return [
            *make_structuring_payments(24 * day, sender),
            (24 * (day + 1), -9_000, sender, "X"),
        ]

    rows = make_payment_rows(
        [
            *make_structuring_payments(0, "NESTED"),
            *make_lapsing_alert_payments(3, "NESTED"),
            *make_lapsing_alert_payments(0, "RETURNS"),
            *make_structuring_payments(24 * 6, "RETURNS"),
            *make_lapsing_alert_payments(-3, ""),
            *make_structuring_payments(0, None),
            *make_structuring_payments(None, "UNDATED"),
            (24 * 9, None, "NESTED", None),
        ]
    )
    duplicates = (
        make_payment_rows(
            [(24 * 4, 3_000, "TWICE", "X"), (24 * 4, 3_000, "TWICE", "Y")], first_id=100
        )
        * 2
    )
    payments_path = write_parquet(
        tmp_path / "payments.parquet", rows + duplicates, PAYMENT_SCHEMA
    )
    register = update_register(spark, payments_path, str(tmp_path / "register"))
    assert collect_rows(
        register.filter("rule = 'STRUCTURING'"),
        "account_id",
        "first_day",
        "last_day",
        "days_flagged",
    ) == [
        ("", -3, -3, 1),
        ("NESTED", 0, 9, 6),
        ("RETURNS", 0, 9, 3),
        ("TWICE", 4, 9, 3),
    ]
    assert_matches_sql(register, DAILY_MONITORING_JOB_SQL, str(tmp_path))
