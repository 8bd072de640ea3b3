"""Streaming implementations of the four payment detection rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscan.functions.hours import step_to_period
from ledgerscan.graph.chains import FIRST_HOP, SECOND_HOP, Chains
from ledgerscan.operators.filters import filter_monitored
from ledgerscan.operators.senders import (
    build_sender_history,
    compute_sender_totals,
    volume_aggs,
)
from ledgerscan.plans.percentiles import (
    bucket_id,
    locate_percentiles,
    resolve_percentiles,
)
from ledgerscan.plans.skew import skew_aware_lookup
from ledgerscan.rules import (
    DormancyRule,
    RapidMovementRule,
    StructuringRule,
    VelocityRule,
)
from ledgerscan.rules.dormancy import compute_dormancy_metrics
from ledgerscan.rules.screening import RULE_INPUT_COLUMNS
from ledgerscan.rules.structuring import SENDER_WINDOW_KEYS
from ledgerscan.schemas import MONEY_TOTAL
from ledgerscan.sources.scratch import materialize
from ledgerscan.sources.versioned import VersionedTable
from ledgerscan.streaming.job import (
    StreamJob,
    drain_batch,
    deduplicate_stream,
    is_batch_committed,
)

# Maximum number of periods in the IN filter on history. A batch that touches more falls back to a full scan.
_LISTED_PERIODS = 500


class StructuringStream(StreamJob):
    """Upsert one alert per sender and window as payments arrive, and retract it if a refund invalidates it."""

    def __init__(
        self,
        payments: DataFrame,
        folder: str,
        rule: StructuringRule = StructuringRule(),
    ):
        super().__init__(payments, folder)
        self._rule = rule

    def changes(self) -> DataFrame:
        # Count distinct receivers by deduplicating the stream. A set per window would grow without bound in one row.
        candidates = self._rule.candidates(self.stream)
        receiver_keys = [*SENDER_WINDOW_KEYS, "namedest"]
        new_receivers = deduplicate_stream(
            candidates.select(receiver_keys).dropna(), receiver_keys
        )
        events = candidates.select(*SENDER_WINDOW_KEYS, "amount").unionByName(
            new_receivers, allowMissingColumns=True
        )
        return events.groupBy(SENDER_WINDOW_KEYS).agg(
            *volume_aggs(), F.count("namedest").alias("unique_destinations")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        alerts = batch.filter(self._rule.is_spread_out()).select(
            F.col("nameorig").alias("account_id"),
            "window_id",
            "transaction_count",
            F.col("total_amount").alias("alert_amount"),
            "unique_destinations",
            self._rule.is_hit().alias("is_hit"),
        )
        self.table.upsert(
            alerts, ["account_id", "window_id"], keep_flag="is_hit", progress=batch_id
        )


class VelocityStream(StreamJob):
    """Maintain velocity alerts against a population percentile threshold that is recomputed for every batch.

    ``total_changes`` is a changelog, sorted by percentile bucket, that adds a sender's new total (+1) and
    retracts its previous one (-1). ``buckets`` stores the sender count per bucket. Each batch looks up and writes
    only its own senders, locates the threshold bucket from the counts, and reads the totals in or above that bucket.
    """

    _TOTAL = ["bucket", "nameorig", "total_amount", "transaction_count"]

    def __init__(
        self, payments: DataFrame, folder: str, rule: VelocityRule = VelocityRule()
    ):
        super().__init__(payments, folder)
        self._rule = rule
        self.total_changes = VersionedTable(self.spark, f"{folder}/total_changes")
        self.buckets = VersionedTable(self.spark, f"{folder}/buckets")

    def changes(self) -> DataFrame:
        return compute_sender_totals(self.stream).withColumn(
            "bucket", bucket_id(F.col("total_amount"))
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self.total_changes, batch_id):
            drain_batch(batch)
        else:
            self._log_changes(batch, batch_id)
        # At most two buckets determine the percentile, so they are safe to collect.
        threshold_buckets = locate_percentiles(
            self.buckets.read(), [self._rule.percentile], by=[]
        ).toArrow()
        min_bucket = min(threshold_buckets["bucket"].to_pylist(), default=0)
        top_totals = materialize(
            self._net(self.total_changes.read().filter(F.col("bucket") >= min_bucket)),
            "top-totals",
        )
        values = top_totals.select("bucket", F.col("total_amount").alias("value"))
        percentiles = resolve_percentiles(
            values.join(
                F.broadcast(self.spark.createDataFrame(threshold_buckets)), "bucket"
            ),
            by=[],
        )
        hits = self._rule.hits(top_totals, percentiles)
        alerts = hits.withColumnsRenamed(
            {"nameorig": "account_id", "total_amount": "alert_amount"}
        )
        self.table.replace(alerts, progress=batch_id)

    def _log_changes(self, batch: DataFrame, batch_id: int) -> None:
        """Update the bucket counts, then the changelog, so a batch retried after a restart still reads the old totals."""
        deltas = materialize(
            batch.select(*self._TOTAL, F.lit(1).cast("long").alias("sign")),
            "new-totals",
        )
        if batch_id > 0:
            old_totals = self._net(
                self.total_changes.read().join(deltas, "nameorig", "left_semi")
            )
            deltas = deltas.unionByName(
                materialize(old_totals.withColumn("sign", -F.col("sign")), "old-totals")
            )
        if not is_batch_committed(self.buckets, batch_id):
            partial_counts = deltas.select("bucket", "sign")
            partial_counts = (
                partial_counts.union(self.buckets.read())
                if batch_id > 0
                else partial_counts
            )
            bucket_sizes = partial_counts.groupBy("bucket").agg(
                F.sum("sign").alias("bucket_size")
            )
            self.buckets.replace(
                bucket_sizes.filter(F.col("bucket_size") > 0), progress=batch_id
            )
        self.total_changes.append(
            deltas,
            batch_id,
            arrange=lambda df: self._net(df).orderBy("bucket", "nameorig"),
        )

    def _net(self, changelog: DataFrame) -> DataFrame:
        return (
            changelog.groupBy(self._TOTAL)
            .agg(F.sum("sign").alias("sign"))
            .filter(F.col("sign") != 0)
        )


class DormancyStream(StreamJob):
    """Upsert one alert per sender. A late-arriving payment with an earlier step can trigger or retract it."""

    def __init__(
        self, payments: DataFrame, folder: str, rule: DormancyRule = DormancyRule()
    ):
        super().__init__(payments, folder)
        self._rule = rule

    def changes(self) -> DataFrame:
        return build_sender_history(self.stream)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        alerts = compute_dormancy_metrics(batch).filter(self._rule.spans_enough())
        alerts = alerts.select(
            F.col("nameorig").alias("account_id"),
            "step_gap",
            F.col("first_transaction_amount").cast(MONEY_TOTAL).alias("alert_amount"),
            "transaction_count",
            self._rule.is_hit().alias("is_hit"),
        )
        self.table.upsert(alerts, ["account_id"], keep_flag="is_hit", progress=batch_id)


class RapidMovementStream(StreamJob):
    """Append each chain exactly once, as soon as both of its payments have arrived.

    Either payment may arrive late, so all payments are retained indefinitely. They are stored in the ``history``
    Parquet table rather than in stream-stream join state, where a hot account would overload one partition.
    History is sorted by period, so each batch reads only its own and adjacent periods, and joins only with
    the payments in those periods that involve its accounts.
    """

    def __init__(
        self,
        payments: DataFrame,
        folder: str,
        rule: RapidMovementRule = RapidMovementRule(),
    ):
        super().__init__(payments, folder)
        self._max_step_gap = rule.max_step_gap
        self.history = VersionedTable(self.spark, f"{folder}/history")

    def changes(self) -> DataFrame:
        period = step_to_period(F.col("step"), self._max_step_gap).alias("period")
        return (
            filter_monitored(self.stream)
            .dropna(subset=["step"])
            .select(*RULE_INPUT_COLUMNS, period)
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        new_payments = materialize(
            batch.withColumn("batch_id", F.lit(batch_id).cast("long")), "arrived"
        )
        if not is_batch_committed(self.history, batch_id):
            self.history.append(
                new_payments,
                batch_id,
                arrange=lambda df: df.orderBy("period", "txn_id"),
            )
        max_gap = self._max_step_gap
        if batch_id == 0:
            chains = Chains(new_payments, max_gap).pairs()
        else:
            related = self._related_history(new_payments, batch_id)
            first_hops, second_hops = (
                related.filter(F.col("hop") == hop).drop("hop")
                for hop in (FIRST_HOP, SECOND_HOP)
            )
            chains = Chains(
                new_payments, max_gap, second_hops=new_payments.unionByName(second_hops)
            ).pairs()
            chains = chains.unionByName(
                Chains(first_hops, max_gap, second_hops=new_payments).pairs()
            )
        alerts = chains.select(
            "txn_id_1",
            "txn_id_2",
            "account_a",
            "account_b",
            "account_c",
            F.col("amount_1").cast(MONEY_TOTAL).alias("alert_amount"),
            "step_gap",
        )
        self.table.append(alerts, progress=batch_id)

    def _related_history(self, new_payments: DataFrame, batch_id: int) -> DataFrame:
        """Return payments from earlier batches that could form a chain with a new payment, tagged with their ``hop``."""

        def build_join_key(hop: int, intermediary_col: str, offset: int = 0) -> Column:
            period = F.try_add("period", F.lit(offset))
            return F.struct(
                F.lit(hop).alias("hop"),
                F.col(intermediary_col).alias("via"),
                period.alias("near"),
            )

        key_exprs = [
            build_join_key(FIRST_HOP, "nameorig", offset) for offset in (-1, 0)
        ]
        key_exprs += [
            build_join_key(SECOND_HOP, "namedest", offset) for offset in (0, 1)
        ]
        lookup_keys = materialize(
            new_payments.select(F.inline(F.array(key_exprs))).dropna().distinct(),
            "wanted-history",
        )
        history = self.history.read().filter(F.col("batch_id") < batch_id)
        periods = [
            row.near
            for row in lookup_keys.select("near").distinct().take(_LISTED_PERIODS + 1)
        ]
        if len(periods) <= _LISTED_PERIODS:
            history = history.filter(F.col("period").isin(periods))
        keyed_history = history.select(
            "*",
            F.inline(
                F.array(
                    build_join_key(FIRST_HOP, "namedest"),
                    build_join_key(SECOND_HOP, "nameorig"),
                )
            ),
        )
        return materialize(
            skew_aware_lookup(
                keyed_history, lookup_keys, lookup_keys.columns, "left_semi"
            ).drop("via", "near"),
            "related-history",
        )
