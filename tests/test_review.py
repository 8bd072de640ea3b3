"""Tests for ordering, tie-breaking and parameters in the dashboard KPIs and the alert explorer."""

import pytest

from ledgerscan.jobs import review
from ledgerscan.operators import explorer, kpis
from ledgerscan.operators.explorer import Selection
from ledgerscan.queries import dashboard, exploration
from ledgerscan.schemas import ALERT_SCHEMA
from ledgerscan.sources.alert_csv import write_alerts_csv
from tests.support import make_df, money, get_physical_plan, collect_rows


@pytest.fixture
def alerts(spark):
    rows = [
        ("Z1", "RAPID_MOVEMENT", 100),
        ("Z1", "RAPID_MOVEMENT", 100),
        ("Z1", "DORMANT_ACTIVITY", 500),
        ("Z1", "VELOCITY_SPIKE", 1000.5),
        ("Z2", "RAPID_MOVEMENT", 1700.5),
        ("ç3", "CUSTOM", 9.5),
        (None, "CUSTOM", None),
    ]
    return make_df(
        spark,
        [(account, rule, money(amount), "x", 2) for account, rule, amount in rows],
        ALERT_SCHEMA,
    )


def test_top_accounts_breaks_ties_by_id_and_lists_rules_in_execution_order(alerts):
    top_accounts = kpis.top_accounts(alerts, limit=2).select(
        "account_rank", "account_id", "rules_labelled"
    )
    assert top_accounts.collect() == [
        (1, "Z1", "Velocity Spike, Dormant Activity, Rapid Movement"),
        (2, "Z2", "Rapid Movement"),
    ]


def test_export_summary_rounds_half_to_even_and_includes_rules_without_alerts(
    spark, alerts, tmp_path
):
    write_alerts_csv(alerts, str(tmp_path))
    report = collect_rows(review.summarize_export(spark, str(tmp_path)).as_report())
    assert ("headline", "total_flagged_amount", money(3410.5), "$3,410") in report
    assert ("rule", "STRUCTURING", 0, "Structuring") in report


def test_default_amount_range_excludes_largest_alert(alerts):
    assert collect_rows(explorer.compute_amount_bounds(alerts)) == [(9, 1700, 5, 2)]


@pytest.mark.parametrize(
    ("selection", "matches"),
    [
        (Selection(), 7),
        (Selection("Rapid Movement"), 3),
        (Selection("RAPID_MOVEMENT"), 0),
        (Selection("CUSTOM"), 2),
        (Selection(min_amount=100, max_amount=1000.5), 4),
        (Selection(account_pattern="z"), 5),
        (Selection(account_pattern="^Ç.$"), 1),
    ],
)
def test_filters_apply_independently(alerts, selection, matches):
    assert explorer.select_alerts(alerts, selection).count() == matches


def test_invalid_account_pattern_fails_before_reading_alerts(alerts):
    with pytest.raises(ValueError, match=r"'C\[1' is not a valid regular expression"):
        explorer.select_alerts(alerts, Selection(account_pattern="C[1"))


def test_rule_label_filter_is_pushed_down(spark, awkward_dir):
    assert "PushedFilters: [In(rule" in get_physical_plan(
        dashboard.alerts_for_rule(spark, awkward_dir)
    )


@pytest.mark.parametrize(
    ("query", "sort_key"),
    [
        (dashboard.explore_alerts, lambda row: -row.alert_amount),
        (dashboard.explorer_rule_counts, lambda row: row.alert_count),
        (dashboard.kpi_alerts_by_rule, lambda row: -row.alert_count),
        (exploration.type_fraud_counts, lambda row: -row.tx_count),
        (exploration.preview_transactions, lambda row: row.txn_id),
        (
            exploration.repeat_sender_transactions,
            lambda row: (row.nameorig, row.step is None, row.step, row.txn_id),
        ),
    ],
)
def test_query_returns_rows_in_documented_order(spark, awkward_dir, query, sort_key):
    rows = query(spark, awkward_dir).collect()
    assert len(rows) > 1 and rows == sorted(rows, key=sort_key)
