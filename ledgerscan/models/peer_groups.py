"""Cluster senders into behavioural peer groups, for comparisons where no customer segments exist."""

import json
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscan.models.features import log_scale
from ledgerscan.operators.senders import group_by_sender, volume_aggs
from ledgerscan.session import run_concurrently
from ledgerscan.sources.locations import Location
from ledgerscan.sources.scratch import materialize
from ledgerscan.sources.tables import require_input

MEASURES = ("transaction_count", "total_amount", "unique_destinations")


def compute_peer_measures(payments: DataFrame) -> DataFrame:
    """Compute the ``MEASURES`` for each sender."""
    return group_by_sender(payments).agg(
        *volume_aggs(), F.count_distinct("namedest").alias("unique_destinations")
    )


@dataclass(frozen=True)
class PeerGroups:
    """Standardisation parameters for the log-scaled measures, and the cluster centres in that feature space."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, senders: DataFrame, num_groups: int = 8, num_runs: int = 2
    ) -> "PeerGroups":
        """Fit k-means on materialized ``compute_peer_measures`` output, keeping the lowest-cost of ``num_runs`` fits."""
        log_measures = [log_scale(name) for name in MEASURES]
        means, stddevs = senders.agg(
            F.array([F.zeroifnull(F.avg(value)) for value in log_measures]),
            F.array(
                [
                    F.when(F.min(value) < F.max(value), F.stddev_pop(value)).otherwise(
                        0.0
                    )
                    for value in log_measures
                ]
            ),
        ).first()
        base_model = cls(means, stddevs, centres=[[0.0] * len(MEASURES)])
        if not any(stddevs):
            return base_model
        features = senders.select(
            array_to_vector(F.array(base_model._point())).alias("features")
        )
        fit_tasks = (
            partial(KMeans(k=num_groups, seed=seed, tol=0.01).fit, features)
            for seed in range(num_runs)
        )
        best_model = min(
            run_concurrently(senders.sparkSession, *fit_tasks),
            key=lambda model: model.summary.trainingCost,
        )
        return replace(
            base_model,
            centres=sorted(centre.tolist() for centre in best_model.clusterCenters()),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PeerGroups":
        """Load a saved model for assigning new senders to peer groups."""
        return cls(**json.loads(require_input(spark, path, "peer groups").read_text()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scaling parameters and cluster centres to a new JSON file."""
        Location(spark, path).publish_text(json.dumps(asdict(self), indent=2))

    def assign(self, senders: DataFrame) -> DataFrame:
        """Add ``peer_group``, the index of the nearest cluster centre, to ``compute_peer_measures`` output."""
        point = F.col("_point")
        distances = F.array(
            [
                sum(
                    (point[i] - coord) * (point[i] - coord)
                    for i, coord in enumerate(centre)
                )
                for centre in self.centres
            ]
        )
        nearest = (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
        return (
            senders.withColumn("_point", F.array(self._point()))
            .withColumn("peer_group", nearest)
            .drop("_point")
        )

    def _point(self) -> list[Column]:
        return [
            (log_scale(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in zip(MEASURES, self.means, self.deviations)
        ]


def fit_peer_groups(
    payments: DataFrame, model_path: str, num_groups: int = 8
) -> DataFrame:
    """Fit up to ``num_groups`` peer groups, save them to ``model_path`` and return each sender with its group."""
    senders = materialize(compute_peer_measures(payments), "peer-measures")
    model = PeerGroups.fit(senders, num_groups)
    model.save(payments.sparkSession, model_path)
    return model.assign(senders)
