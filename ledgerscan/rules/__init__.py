"""Detection rules. Each is a frozen dataclass of thresholds with ``alerts`` and ``evidence`` methods."""

from ledgerscan.rules.alerts import combine_alerts
from ledgerscan.rules.dormancy import DormancyRule
from ledgerscan.rules.rapid_movement import RapidMovementRule
from ledgerscan.rules.screening import RuleSet, Screening
from ledgerscan.rules.structuring import BandStructuringRule, StructuringRule
from ledgerscan.rules.velocity import VelocityRule

__all__ = [
    "BandStructuringRule",
    "DormancyRule",
    "RapidMovementRule",
    "RuleSet",
    "Screening",
    "StructuringRule",
    "VelocityRule",
    "combine_alerts",
]
