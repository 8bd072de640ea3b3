"""Interval joins: match rows that share a key and fall within a given number of hours of each other.

Time is bucketed into periods that are added to the join key, so a row is compared only with rows in nearby
periods, not with its key's full history. Null keys and null steps never match.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscan.functions.hours import step_to_period
from ledgerscan.plans.skew import HotKeys, skew_aware_lookup, salted_join
from ledgerscan.sources.scratch import materialize

# Period length as a multiple of the interval. At 4, a quarter of the left rows are replicated to a second period.
_INTERVALS_PER_PERIOD = 4

_PERIOD = "_period"


@dataclass(frozen=True)
class Interval:
    """The range join condition ``min_gap <= right_step - left_step <= max_gap``."""

    left_step: str
    right_step: str
    min_gap: int
    max_gap: int

    def holds(self) -> Column:
        """Return the condition as a predicate on joined rows."""
        return (F.col(self.right_step) - F.col(self.left_step)).between(
            self.min_gap, self.max_gap
        )

    def reversed(self) -> "Interval":
        """Return the equivalent condition with the left and right sides swapped."""
        return Interval(self.right_step, self.left_step, -self.max_gap, -self.min_gap)

    def with_periods(
        self,
        left: DataFrame,
        right: DataFrame,
        keys: Sequence[str],
        intervals: int = _INTERVALS_PER_PERIOD,
    ) -> tuple[DataFrame, DataFrame]:
        """Bucket right rows by period and explode each left row into the one or two periods its interval overlaps."""
        period_hours = intervals * (self.max_gap - self.min_gap + 1)
        # Add the gap to the offset within the period, rather than to the step, to avoid overflow.
        period = step_to_period(F.col(self.left_step), period_hours)
        offset = F.pmod(self.left_step, period_hours)
        first, last = (
            period + F.floor((offset + gap) / period_hours)
            for gap in (self.min_gap, self.max_gap)
        )
        left = left.dropna(subset=[*keys, self.left_step])
        right = right.dropna(subset=[*keys, self.right_step])
        return (
            left.withColumn(_PERIOD, F.explode(F.sequence(first, last))),
            right.withColumn(
                _PERIOD, step_to_period(F.col(self.right_step), period_hours)
            ),
        )


def interval_lookup(
    df: DataFrame,
    hourly_df: DataFrame,
    keys: Sequence[str],
    interval: Interval,
    dense: bool = False,
) -> DataFrame:
    """Inner join to a lookup table with few rows per key and hour, which bounds the fan-out of each row.

    If the table is ``dense`` (it has rows in most hours), comparisons cost more than the shuffle, so the
    join uses shorter periods and is spread across all partitions.
    """
    if dense:
        joined = salted_join(
            *interval.with_periods(df, hourly_df, keys, intervals=1), [*keys, _PERIOD]
        )
    else:
        joined = skew_aware_lookup(
            *interval.with_periods(df, hourly_df, keys), [*keys, _PERIOD]
        )
    return joined.filter(interval.holds()).drop(_PERIOD)


class IntervalJoin:
    """A many-to-many inner join on ``keys`` and an ``interval``. Both sides should be cheap to scan.

    ``differing`` names a left and a right column; pairs in which the two are equal are excluded.

    Comparing all rows within a key and period is cheapest for nearly every key, but quadratic for a
    high-fan-out key (many rows on both sides), even if no pair matches. Rows with such keys are split out
    into ``crowded``, a (left, right) tuple of DataFrames, or ``None`` if there are none. Callers that don't
    need every pair can use ``calm_pairs`` and handle the ``crowded`` rows with a cheaper plan.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        keys: Sequence[str],
        interval: Interval,
        differing: tuple[str, str] | None = None,
    ):
        self._keys = list(keys)
        self.interval = interval
        self._differing = differing
        self._hot_keys = HotKeys(
            [*keys, _PERIOD], *interval.with_periods(left, right, keys)
        )
        self._calm = (left, right)
        self.crowded: tuple[DataFrame, ...] | None = None
        if (fanout_periods := self._hot_keys.crowded()) is not None:
            fanout_keys = materialize(
                fanout_periods.drop(_PERIOD).distinct(), "crowded-keys"
            )
            self._calm = tuple(
                skew_aware_lookup(side, fanout_keys, keys, "left_anti")
                for side in (left, right)
            )
            self.crowded = tuple(
                materialize(
                    skew_aware_lookup(side, fanout_keys, keys, "left_semi"), "crowded"
                )
                for side in (left, right)
            )

    def calm_pairs(self) -> DataFrame:
        """Return the matching pairs, excluding high-fan-out keys."""
        pairs = self._hot_keys.join(
            *self.interval.with_periods(*self._calm, self._keys)
        )
        return pairs.filter(self.interval.holds() & self.differ()).drop(_PERIOD)

    def pairs(self) -> DataFrame:
        """Return all matching pairs, at a cost linear in the input and output sizes."""
        if self.crowded is None:
            return self.calm_pairs()
        return self.calm_pairs().unionByName(self.crowded_pairs(*self.crowded))

    def differ(self) -> Column:
        """Return a predicate that is true if the ``differing`` columns are unequal or either is null."""
        if self._differing is None:
            return F.lit(True)
        left_value, right_value = map(F.col, self._differing)
        return F.coalesce(left_value != right_value, F.lit(True))

    def crowded_pairs(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Join some or all ``crowded`` rows: match left rows to distinct right hours, then equi-join on the hour."""
        hour_keys = [*self._keys, self.interval.right_step]
        if self._differing is None:
            matched = interval_lookup(
                left,
                right.select(hour_keys).distinct(),
                self._keys,
                self.interval,
                dense=True,
            )
            return salted_join(materialize(matched, "timed"), right, hour_keys)

        # The extra join key ``_lane`` stops left and right rows that both have the hour's mode (its most
        # frequent value) from pairing. Any other value filters out at most half of the hour's rows.
        left_col, right_col = self._differing
        hours = right.groupBy(*hour_keys, right_col).count().groupBy(hour_keys)
        mode_value = F.max(F.struct("count", right_col))[right_col].alias("_commonest")
        hours = materialize(hours.agg(mode_value), "hours")

        def is_mode(column: str) -> Column:
            return (F.col(column) == F.col("_commonest")).eqNullSafe(True)

        matched = interval_lookup(left, hours, self._keys, self.interval, dense=True)
        matched = materialize(
            matched.withColumn("_lane", is_mode(left_col)).drop("_commonest"), "timed"
        )
        match_flags = F.when(is_mode(right_col), F.lit([False])).otherwise(
            F.lit([False, True])
        )
        right = (
            skew_aware_lookup(right, hours, hour_keys)
            .withColumn("_lane", F.explode(match_flags))
            .drop("_commonest")
        )
        return (
            salted_join(matched, right, [*hour_keys, "_lane"])
            .filter(self.differ())
            .drop("_lane")
        )
