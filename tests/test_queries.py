"""Tests that each built-in query matches its reference SQL."""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from ledgerscan.queries.index import discover_queries
from tests.support import (
    assert_matches_sql,
    large_input_plans,
    get_physical_plan,
    get_shared_data_dir,
)

QUERIES_WITH_SQL = {
    name: (query, sql)
    for name, query in discover_queries().items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}

# Queries whose plan changes when tables are too large to broadcast and keys are skewed or have many rows.
SIZE_DEPENDENT_QUERIES = [
    "account_case_files",
    "alert_payment_lineage",
    "chain_evidence",
    "chain_gap_sweep",
    "dormant_reactivation",
    "ingest_job",
    "intermediary_summary",
    "laundering_networks",
    "layering_chains",
    "missed_fraud",
    "pass_through_chains",
    "peer_group_velocity",
    "repeat_sender_transactions",
    "risk_propagation",
    "round_trip_cycles",
    "sender_velocity_summary",
    "structuring_evidence",
    "trace_fraud_funds",
    "velocity_threshold_drift",
]

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def check(spark: SparkSession, name: str, data_dir: str) -> None:
    query, sql = QUERIES_WITH_SQL[name]
    result = query(spark, data_dir)
    assert_matches_sql(result, sql, data_dir)
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        if operator in get_physical_plan(result)
    ]


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward_dir, empty_dir) -> dict[tuple[str, str], Future]:
    """Run the selected comparisons concurrently, since a single small query leaves most cores idle."""
    selected = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]

    def run_checks(**data_dirs: str) -> dict[tuple[str, str], Future]:
        cases = [
            (case["name"], case["data"])
            for case in selected
            if case["data"] in data_dirs
        ]
        with ThreadPoolExecutor(6) as pool:
            return {
                (name, data): pool.submit(check, spark, name, data_dirs[data])
                for name, data in cases
            }

    futures = run_checks(
        shared=get_shared_data_dir("sf0.001"), awkward=awkward_dir, empty=empty_dir
    )
    with large_input_plans(spark):
        return futures | run_checks(as_if_large=awkward_dir)


@pytest.mark.parametrize("data", ["shared", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(outcomes, name, data):
    outcomes[name, data].result()


@pytest.mark.parametrize("data", ["as_if_large"])
@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_input_plan_matches_reference_sql(outcomes, name, data):
    outcomes[name, data].result()
