"""Tests that iterative jobs delete each intermediate table once the next one is written."""

from collections import Counter

import pytest

from ledgerscan.graph.communities import account_communities
from ledgerscan.graph.paths import layering_chains
from ledgerscan.graph.tracing import trace_fraud_funds
from ledgerscan.plans.components import connected_components
from ledgerscan.sources import scratch
from tests.support import ledger


def linked_accounts(payments):
    return connected_components(payments, "nameorig", "namedest")


@pytest.mark.parametrize(
    "job", [account_communities, layering_chains, trace_fraud_funds, linked_accounts]
)
def test_iterative_job_retains_one_table_per_label_until_scope_exit(
    spark, job, tmp_path, scratch_rows, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: tmp_path.as_uri())
    payments = ledger(
        spark, *((hop + 1, 100, f"A{hop}", f"A{hop + 1}") for hop in range(5))
    )
    with scratch.scratch_scope():
        assert job(
            payments.withColumn("isfraud", (payments.step == 1).cast("int"))
        ).collect()
        retained_counts = Counter(
            table_dir.name.rpartition("-")[0] for table_dir in tmp_path.glob("*/*")
        )
        write_counts = Counter(label for label, _ in scratch_rows)
        assert set(retained_counts.values()) == {1} and max(write_counts.values()) > 1
    assert not list(tmp_path.glob("*/*"))
