"""Test that approximate aggregations stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from ledgerscan.operators.estimates import (
    estimate_active_accounts,
    estimate_amount_quantiles,
)
from ledgerscan.queries import estimation
from ledgerscan.queries.definitions import WITH_RULES
from tests.support import ledger, money, collect_rows, run_sql, get_shared_data_dir

RANK_ERROR = 0.001


@pytest.fixture(params=["shared", "awkward", "empty"])
def data_dir(request, awkward_dir, empty_dir) -> str:
    return {
        "shared": get_shared_data_dir("sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[request.param]


def assert_near_rank(estimate, pct: int, sorted_values: list) -> None:
    if not sorted_values:
        assert estimate is None
        return
    count = len(sorted_values)
    assert sorted_values[0] <= estimate <= sorted_values[-1]
    assert bisect_left(sorted_values, estimate) <= (pct / 100 + RANK_ERROR) * count + 1
    assert bisect_right(sorted_values, estimate) >= (pct / 100 - RANK_ERROR) * count - 1


def test_velocity_thresholds(spark, data_dir):
    totals = sorted(
        total
        for (total,) in run_sql(
            f"{WITH_RULES} SELECT total_amount FROM senders", data_dir
        )
    )
    rows = collect_rows(estimation.approx_velocity_threshold(spark, data_dir))
    assert [row[:2] for row in rows] == [(pct, len(totals)) for pct in (90, 95, 99)]
    for pct, _, threshold in rows:
        assert_near_rank(threshold, pct, totals)


def test_amount_quantiles(spark, data_dir):
    sql = "SELECT type, list(amount ORDER BY amount) FROM payments WHERE type NOTNULL AND amount NOTNULL GROUP BY 1"
    amounts_by_type = dict(run_sql(sql, data_dir))
    rows = collect_rows(estimation.approx_amount_quantiles(spark, data_dir))
    assert len(rows) == 6 * len(amounts_by_type)
    for payment_type, pct, count, estimate in rows:
        assert count == len(amounts_by_type[payment_type])
        assert_near_rank(estimate, pct, amounts_by_type[payment_type])


def test_extreme_amounts_do_not_overflow(spark):
    max_amount = "9999999999999999.99"
    quantiles_df = estimate_amount_quantiles(
        ledger(spark, (1, max_amount, "A"), (1, f"-{max_amount}", "A")),
        percents=[1, 99],
    )
    assert collect_rows(quantiles_df, "amount_estimate") == [
        (-money(max_amount),),
        (money(max_amount),),
    ]


def test_active_accounts(spark, data_dir):
    sql = f"""{WITH_RULES}, dated AS (SELECT *, floor(step / 24) AS day_no FROM monitored WHERE step NOTNULL)
    SELECT day_no, count(*), count(DISTINCT nameorig), count(DISTINCT namedest),
        (SELECT count(DISTINCT nameorig) FROM dated WHERE day_no BETWEEN today.day_no - 2 AND today.day_no)
    FROM dated today GROUP BY day_no ORDER BY day_no"""
    estimates = collect_rows(estimation.approx_active_accounts(spark, data_dir))
    for estimated, exact in zip(estimates, run_sql(sql, data_dir), strict=True):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05)


def test_active_accounts_exclude_null_ids_but_count_empty_strings(spark):
    daily_df = estimate_active_accounts(
        ledger(spark, (1, 5, "", None), (48, 5, None, None), (72, 5, None, "B"))
    )
    assert collect_rows(daily_df) == [(0, 1, 1, 0, 1), (2, 1, 0, 0, 1), (3, 1, 0, 1, 0)]


def test_hub_accounts(spark, data_dir):
    expected = []
    for side, column in (("receiver", "namedest"), ("sender", "nameorig")):
        counts = Counter(
            run_sql(
                f"{WITH_RULES} SELECT {column} FROM monitored WHERE {column} NOTNULL",
                data_dir,
            )
        )
        total = counts.total()
        expected += [
            (side, account, total, count)
            for (account,), count in counts.items()
            if 1000 * count >= total
        ]
    assert collect_rows(estimation.approx_hub_accounts(spark, data_dir)) == sorted(
        expected
    )
