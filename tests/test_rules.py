"""Boundary tests for the detection rules, using hand-written ledgers."""

import pytest
from pyspark.sql import functions as F

from ledgerscan.functions.text import format_ordinal
from ledgerscan.queries import inputs
from ledgerscan.rules import (
    BandStructuringRule,
    DormancyRule,
    RapidMovementRule,
    RuleSet,
    Screening,
    StructuringRule,
    VelocityRule,
    combine_alerts,
)
from ledgerscan.rules.screening import aggregate_alerts
from ledgerscan.rules.velocity import find_sender_baseline_spikes
from ledgerscan.schemas import SchemaError
from tests.support import (
    ledger,
    money,
    get_physical_plan,
    collect_rows,
    session_settings,
)

STRUCTURING_PAYMENTS = [
    (1, 6000, "EXACT", "D1"),
    (71, 4000, "EXACT", "D2", "CASH_OUT"),
    (71, 6000, "STRADDLES", "D1"),
    (72, 6000, "STRADDLES", "D2"),
    (5, 9000, "ONE_RECEIVER", "D1"),
    (5, 9500.5, "ONE_RECEIVER", "D1"),
    (6, 100, "ONE_RECEIVER", None),
    (9, 10000, "AT_LIMIT", "D1"),
    (9, 9999.99, "AT_LIMIT", "D2"),
    (3, 7000, "UNMONITORED", "D1"),
    (4, 7000, "UNMONITORED", "D2", "PAYMENT"),
]

VELOCITY_PAYMENTS = [
    (1, 100, "V1"),
    (1, 200, "V2"),
    (1, 150, "V3"),
    (2, 150, "V3"),
    (1, 400, "V4"),
]
VELOCITY_PAYMENTS += [(1, 500, "V5"), (700, 500, "V5")]

RAPID_MOVEMENT_PAYMENTS = [
    (10, 1000, "A", "B"),
    (10, 900, "B", "SAME_HOUR"),
    (11, 1, "B", "TWICE"),
    (11, 2, "B", "TWICE"),
    (34, 900, "B", "JUST_IN"),
    (35, 700, "B", "TOO_LATE"),
    (12, 600, "B", "A"),
    (50, 300, "SELF", "SELF"),
    (51, 200, "SELF", None),
]


def test_structuring_requires_min_total_and_two_receivers_in_one_window(spark):
    details = "Sender made 2 sub-threshold transactions totaling $10000.0 across 2 destinations within a 3 day window"
    alerts = StructuringRule().alerts(ledger(spark, *STRUCTURING_PAYMENTS))
    assert collect_rows(alerts) == [("EXACT", "STRUCTURING", money(10000), details, 2)]


def test_custom_structuring_thresholds_apply_to_alerts_and_details(spark):
    rule = StructuringRule(
        window_hours=100, individual_max=10_000.01, combined_min=12_000
    )
    alerts = collect_rows(
        rule.alerts(ledger(spark, *STRUCTURING_PAYMENTS)), "account_id", "alert_details"
    )
    assert [account for account, _ in alerts] == ["AT_LIMIT", "STRADDLES"]
    assert alerts[0][1].endswith(
        "$19999.99 across 2 destinations within a 100 hour window"
    )


def test_rolling_windows_detect_payments_across_tumbling_window_boundaries(spark):
    payments = ledger(
        spark,
        *STRUCTURING_PAYMENTS,
        (0, 6000, "APART", "D1"),
        (72, 6000, "APART", "D2"),
    )
    assert collect_rows(
        StructuringRule().rolling_hits(payments), "nameorig", "end_step"
    ) == [
        ("EXACT", 71),
        ("STRADDLES", 72),
    ]


def test_band_rule_ignores_receivers_and_includes_upper_bound(spark):
    hits = BandStructuringRule().evidence(ledger(spark, *STRUCTURING_PAYMENTS))
    assert collect_rows(hits, "nameorig", "total_amount", "steps") == [
        ("AT_LIMIT", money(19999.99), [9, 9]),
        ("ONE_RECEIVER", money(18500.5), [5, 5]),
    ]


def test_velocity_threshold_is_interpolated(spark):
    hits = VelocityRule().evidence(ledger(spark, *VELOCITY_PAYMENTS))
    assert collect_rows(hits) == [("V5", money(1000), 2, 880.0, "VELOCITY_SPIKE")]


def test_velocity_flags_total_at_threshold_and_skips_single_payment_senders(spark):
    alerts = VelocityRule(percentile=50).alerts(ledger(spark, *VELOCITY_PAYMENTS))
    details = "Sender exceeds 50th percentile threshold across 2 transactions"
    assert collect_rows(alerts, "account_id", "alert_details") == [
        ("V3", details),
        ("V5", details),
    ]


def test_format_ordinal_uses_correct_suffix():
    assert [
        format_ordinal(number) for number in (91, 92, 93, 12, 95.0, 99.1)
    ] == "91st 92nd 93rd 12th 95th 99.1th".split()


def test_velocity_distinguishes_totals_beyond_double_precision(spark):
    payments = ledger(
        spark, (1, "9000000000000000.01", "LOWER"), (1, "9000000000000000.02", "HIGHER")
    )
    assert collect_rows(VelocityRule(min_count=1).alerts(payments), "account_id") == [
        ("HIGHER",)
    ]


def test_dormancy_checks_activity_span_and_earliest_amount(spark):
    payments = ledger(
        spark,
        *[(1, 50000, "ON_BOTH_LIMITS"), (31, 10, "ON_BOTH_LIMITS")],
        *[(1, 10, "WAKES_UP"), (200, 900000, "WAKES_UP")],
        *[(1, 60000, "SHORT_SPAN"), (30, 60000, "SHORT_SPAN")],
        *[
            (None, 1, "UNSORTED"),
            (40, 5, "UNSORTED"),
            (0, None, "UNSORTED"),
            (1, 12345678.9, "UNSORTED"),
        ],
        *[(1, 70000.25, "TIED"), (1, 20, "TIED"), (50, 30, "TIED")],
    )
    assert collect_rows(
        DormancyRule().alerts(payments),
        "account_id",
        "alert_details",
        "transaction_count",
    ) == [
        (
            "ON_BOTH_LIMITS",
            "Account dormant for 30 hours then reactivated with $50000.0",
            2,
        ),
        ("TIED", "Account dormant for 49 hours then reactivated with $70000.25", 3),
        (
            "UNSORTED",
            "Account dormant for 40 hours then reactivated with $12345678.9",
            3,
        ),
    ]
    assert collect_rows(
        DormancyRule().reactivations(payments), "nameorig", "silent_hours"
    ) == [("WAKES_UP", 199)]


def test_rapid_movement_raises_one_alert_per_pair(spark):
    alerts = RapidMovementRule().alerts(ledger(spark, *RAPID_MOVEMENT_PAYMENTS))
    assert collect_rows(alerts, "account_id", "alert_amount", "alert_details") == [
        (
            "A",
            money(1000),
            "Funds moved through intermediary B to JUST_IN within 24 hours",
        ),
        (
            "A",
            money(1000),
            "Funds moved through intermediary B to TWICE within 1 hours",
        ),
        (
            "A",
            money(1000),
            "Funds moved through intermediary B to TWICE within 1 hours",
        ),
        ("SELF", money(300), None),
    ]


def test_pass_through_bounds_are_exact_and_inclusive(spark):
    outgoing = [
        (2, amount, "B", f"GETS_{amount}") for amount in (89.99, 90, 100, 100.01)
    ]
    chains = RapidMovementRule().pass_through_chains(
        ledger(spark, (1, 100, "A", "B"), *outgoing)
    )
    assert collect_rows(chains, "account_c", "forwarded_share") == [
        ("GETS_100", 1.0),
        ("GETS_90", 0.9),
    ]


def test_priority_score_increases_with_amount_and_decreases_with_delay(spark):
    outgoing = [
        (2, 500.01, "B", "1st"),
        (2, 500, "B", "2nd"),
        (3, 500, "B", "3rd"),
        (2, None, "B", "zero"),
    ]
    scores = RapidMovementRule().priority_scores(
        ledger(spark, (1, 1000, "A", "B"), *outgoing)
    )
    scores_in_txn_order = [
        score for _, score in collect_rows(scores, "txn_id_2", "score")
    ]
    assert scores_in_txn_order == sorted(set(scores_in_txn_order), reverse=True)
    assert scores_in_txn_order[-1] == 0


def test_baseline_spike_requires_three_days_of_history_and_at_least_three_times_the_mean(
    spark,
):
    def make_history(sender: str, *daily_amounts: float) -> list[tuple]:
        return [(48 * day, amount, sender) for day, amount in enumerate(daily_amounts)]

    payments = [
        *make_history("ON_LIMIT", 1, 1, 8, 10),
        *make_history("A_CENT_SHORT", 1, 1, 8, 9.99),
        *make_history("NEW", 1, 1, 99),
    ]
    assert collect_rows(
        find_sender_baseline_spikes(ledger(spark, *payments)), "nameorig", "day_no"
    ) == [("ON_LIMIT", 6)]


@pytest.mark.usefixtures("as_if_large")
def test_tallies_match_aggregated_alerts_with_custom_thresholds(spark):
    rules = RuleSet.from_settings(
        {"velocity": {"percentile": 60}, "rapid_movement": {"max_step_gap": 25}}
    )
    screening = Screening(
        ledger(
            spark,
            *STRUCTURING_PAYMENTS,
            *VELOCITY_PAYMENTS,
            *RAPID_MOVEMENT_PAYMENTS * 4,
        ),
        rules,
    )
    assert collect_rows(screening.tallies()) == collect_rows(
        aggregate_alerts(screening.alerts())
    )


def test_combine_alerts_accepts_custom_rules_only_with_all_alert_columns(spark):
    alerts = StructuringRule().alerts(ledger(spark, *STRUCTURING_PAYMENTS))
    custom = alerts.withColumn("rule", F.lit("WATCHLIST"))
    assert collect_rows(combine_alerts(alerts, custom, custom), "rule") == [
        ("STRUCTURING",),
        ("WATCHLIST",),
        ("WATCHLIST",),
    ]
    with pytest.raises(SchemaError, match="rule number 2"):
        combine_alerts(alerts, custom.drop("alert_details"))


def test_rule_pushes_down_filters_and_prunes_columns(spark, awkward_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            StructuringRule().alerts(inputs.payments(spark, awkward_dir))
        )
    assert (
        "In(type, [CASH_OUT,TRANSFER])" in plan and "LessThan(amount,10000.00)" in plan
    )
    assert (
        "ReadSchema: struct<step:bigint,type:string,amount:decimal(18,2),nameorig:string,namedest:string>"
        in plan
    )


def test_screening_reports_missing_columns(spark):
    with pytest.raises(SchemaError, match="step, namedest"):
        Screening(ledger(spark).drop("step", "namedest"))


@pytest.mark.parametrize(
    "settings",
    [
        {"structuring": {"window_hours": 0}},
        {"velocity": {"percentile": 101}},
        {"rapid_movement": {"max_step_gap": 0}},
        {"smurfing": {}},
    ],
)
def test_invalid_settings_are_rejected(settings):
    with pytest.raises(ValueError):
        RuleSet.from_settings(settings)
