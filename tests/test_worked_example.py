"""Tests against hand-computed results for a ledger of twelve payments at the rule boundaries.

S's structuring window includes steps 0 and 71, but not 72. D's activity spans exactly 30 hours, starts with
exactly 50,000 and has the highest total. A pays B, which forwards funds after 1, 24, 24 and 25 hours. S, B and
a null sender have payments labelled as fraud. Sender totals are 400 (B), 8,000 (A), 27,999.99 (S) and 60,000 (D).
"""

from concurrent.futures import Future, ThreadPoolExecutor
from itertools import product

import pytest

from ledgerscan.operators.quality import find_account_record_issues
from ledgerscan.queries.index import discover_queries
from ledgerscan.rules import StructuringRule
from ledgerscan.rules.alerts import (
    DORMANT_ACTIVITY,
    RAPID_MOVEMENT,
    STRUCTURING,
    VELOCITY_SPIKE,
)
from ledgerscan.schemas import ACCOUNT_SCHEMA, ALERT_SCHEMA, PAYMENT_SCHEMA
from tests.support import (
    Payment,
    assert_same_rows,
    make_df,
    ledger,
    money,
    make_payment_rows,
    collect_rows,
    write_parquet,
)

PAYMENTS = [
    Payment(0, 9_000, "S", "X", fraud=1),
    Payment(71, "9999.99", "S", "Y"),
    Payment(72, 9_000, "S", "X"),
    Payment(10, 50_000, "D", "X"),
    Payment(40, 10_000, "D", "X"),
    Payment(100, 8_000, "A", "B"),
    Payment(101, 100, "B", "C", fraud=1),
    Payment(124, 100, "B", "C"),
    Payment(125, 100, "B", "C"),
    Payment(124, 100, "B", "C"),
    Payment(5, 1, None, "X", fraud=1),
    Payment(5, 9_500, "P", "X", type="PAYMENT", fraud=1),
]
ACCOUNTS = [
    ("S", "personal", "low", -10),
    ("D", "business", "medium", -2150),
    ("A", "personal", None, 0),
]
PAST_ALERTS = [
    ("A", RAPID_MOVEMENT),
    ("A", RAPID_MOVEMENT),
    ("S", "structuring"),
    (None, STRUCTURING),
]

S_WINDOW = money("18999.99")
S_TOTAL = money("27999.99")
STRUCTURING_TOTALS = {
    (72, 10_000, 2): S_WINDOW,
    (168, 10_000, 2): S_TOTAL,
    (168, 10_000, 3): S_TOTAL,
}
VELOCITY_THRESHOLDS = {
    75: 35_999.9925,
    90: 50_399.997,
    95: 55_199.9985,
    99: 59_039.9997,
}

EXPECTED = {
    "structuring_threshold_sweep": [
        (
            (*params, 1, STRUCTURING_TOTALS[params], 1, 1)
            if params in STRUCTURING_TOTALS
            else (*params, 0, 0, 0, 0)
        )
        for params in product((24, 72, 168), (5_000, 10_000), (2, 3, 5))
    ],
    "velocity_percentile_sweep": [
        (pct, count, VELOCITY_THRESHOLDS[pct], int(count <= 2), 0)
        for pct, count in product(VELOCITY_THRESHOLDS, (1, 2, 5))
    ],
    "dormancy_threshold_sweep": [
        (
            (gap, amount, 1, 50_000, 0)
            if gap == 30 and amount <= 50_000
            else (gap, amount, 0, 0, 0)
        )
        for gap, amount in product((30, 100, 168, 336), (10_000, 50_000, 250_000))
    ],
    "chain_gap_sweep": [
        (1, 1, 1, 0),
        (6, 1, 1, 0),
        (12, 1, 1, 0),
        (24, 3, 1, 0),
        (48, 4, 1, 0),
        (72, 4, 1, 0),
    ],
    "velocity_threshold_drift": [
        (0, 2, 47_950.0, 0),
        (1, 2, 57_450.0, 1),
        (2, 2, 57_949.9995, 1),
        (3, 2, 58_399.9995, 1),
        (4, 4, 55_199.9985, 1),
        (5, 4, 55_199.9985, 1),
    ],
    "peer_group_velocity": [
        ("S", "personal", S_TOTAL, 3, 2, 26_999.9905),
        ("D", "business", 60_000, 2, 1, 60_000.0),
        ("B", "unknown", 400, 4, 1, 400.0),
    ],
    "risk_rated_dormant_alerts": [("D", 50_000, "medium", 2160, False)],
    "rolling_band_structuring": [("S", 71, 0, 2, S_WINDOW), ("S", 72, 71, 2, S_WINDOW)],
    "rule_backtest": [
        (STRUCTURING, 1, 1, 1, 1.0, 0.5),
        *(
            (rule, 1, 0, 2, 0.0, 0.0)
            for rule in (VELOCITY_SPIKE, DORMANT_ACTIVITY, RAPID_MOVEMENT)
        ),
        ("ALL", 3, 1, 1, 1 / 3, 0.5),
    ],
    "rule_overlap": [
        (True, False, False, False, 1, 1),
        (False, True, True, False, 1, 0),
        (False, False, False, True, 1, 0),
        (False, False, False, False, 1, 1),
    ],
    "missed_fraud": [
        (7, 101, "TRANSFER", 100, "B", "C"),
        (11, 5, "TRANSFER", 1, None, "X"),
    ],
    "account_case_files": [
        ("S", 1, 0, 0, 0, S_WINDOW, S_TOTAL, 0, 1, "personal", "low"),
        ("D", 0, 1, 1, 0, 110_000, 60_000, 0, 0, "business", "medium"),
        ("A", 0, 0, 0, 3, 24_000, 8_000, 0, 2, "personal", None),
    ],
    "alert_run_comparison": [
        ("A", RAPID_MOVEMENT, 3, 2, "recurring"),
        ("S", STRUCTURING, 1, 0, "new"),
        ("S", "structuring", 0, 1, "lapsed"),
        ("D", VELOCITY_SPIKE, 1, 0, "new"),
        ("D", DORMANT_ACTIVITY, 1, 0, "new"),
    ],
    "alert_payment_lineage": [
        (STRUCTURING, 1, "S", 9_000, 1),
        (STRUCTURING, 2, "S", money("9999.99"), 1),
        *((rule, 4, "D", 50_000, 1) for rule in (VELOCITY_SPIKE, DORMANT_ACTIVITY)),
        *((rule, 5, "D", 10_000, 1) for rule in (VELOCITY_SPIKE, DORMANT_ACTIVITY)),
        (RAPID_MOVEMENT, 6, "A", 8_000, 3),
        *((RAPID_MOVEMENT, txn_id, "B", 100, 1) for txn_id in (7, 8, 10)),
    ],
    "flagged_exposure": [
        (STRUCTURING, S_WINDOW, 2, S_WINDOW),
        (VELOCITY_SPIKE, 60_000, 2, 60_000),
        (DORMANT_ACTIVITY, 50_000, 1, 50_000),
        (RAPID_MOVEMENT, 24_000, 1, 8_000),
        ("ALL", money("152999.99"), 5, money("86999.99")),
    ],
    "band_summary": [("watch", 11, 3, 1), ("narrow", 11, 4, 2), ("wide", 11, 5, 3)],
    "band_sender_activity": [(2, 1), (3, 1)],
    "band_repeat_distribution": [(1, 2), (3, 1)],
    "fraud_by_hour_of_day": [
        (0, 2, 1, 0.5),
        (4, 3, 0, 0.0),
        (5, 3, 2, 2 / 3),
        *((h, 1, 0, 0.0) for h in (10, 16, 23)),
    ],
    "duplicate_alert_impact": [("A", RAPID_MOVEMENT, "changed", 3, 2, 24_000, 16_000)],
    "structuring_hourly_evidence": [
        (variant, "S", 0, step, 1, money(amount))
        for variant in (STRUCTURING, "BAND_WIDE")
        for step, amount in ((0, 9_000), (71, "9999.99"))
    ],
    "source_of_funds": [
        (txn_id, 6, "B", "A", 100, gap)
        for txn_id, gap in ((7, 1), (8, 24), (9, 25), (10, 24))
    ],
    "daily_monitoring_job": [
        ("S", STRUCTURING, 2, 5, 4, 1, S_WINDOW),
        ("D", VELOCITY_SPIKE, 1, 5, 5, 1, 60_000),
        ("D", DORMANT_ACTIVITY, 1, 5, 5, 1, 50_000),
        ("A", RAPID_MOVEMENT, 4, 5, 2, 3, 24_000),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, Future]:
    """Run the queries concurrently, since a single small query leaves most cores idle."""
    data_dir = tmp_path_factory.mktemp("worked")
    queries = discover_queries()
    write_parquet(
        data_dir / "payments.parquet", make_payment_rows(PAYMENTS), PAYMENT_SCHEMA
    )
    write_parquet(data_dir / "accounts.parquet", ACCOUNTS, ACCOUNT_SCHEMA)
    write_parquet(data_dir / "past_alerts.parquet", PAST_ALERTS, ALERT_SCHEMA)

    def run_query(name: str) -> list:
        return queries[name](spark, str(data_dir)).collect()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])


def test_funnel_requires_min_total_and_two_non_null_senders_in_one_window(spark):
    at_threshold = [(0, 9_000, "A", "F"), (71, 1_000, "B", "F")]
    below_threshold = [
        (0, 9_000, "A", "G"),
        (71, "999.99", "B", "G"),
        (72, 1, "C", "G"),
    ]
    with_null_sender = [(1, 9_000, "A", "H"), (2, 9_000, None, "H")]
    funnels = StructuringRule().funnel_hits(
        ledger(spark, *at_threshold, *below_threshold, *with_null_sender)
    )
    assert collect_rows(funnels) == [("F", 0, 2, money(10_000), 2)]


def test_account_record_issues_are_classified(spark):
    payments = ledger(
        spark, (-10, 1, "S"), (-2151, 1, "D"), (0, 1, "A"), (0, 1, "s "), (0, 1, "B")
    )
    issues = find_account_record_issues(
        payments, make_df(spark, ACCOUNTS, ACCOUNT_SCHEMA)
    )
    assert collect_rows(issues, "nameorig", "gap", "listed_as") == [
        ("A", "unrated", None),
        ("B", "unlisted", None),
        ("D", "before_opening", None),
        ("s ", "mistyped", "S"),
    ]
