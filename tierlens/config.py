"""Tunable parameters of the risk model."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class RiskThresholds:
    """Tier rules, tested first to last on the rounded seller metrics with strict inequalities.

    WATCH: fewer than ``min_orders`` delivered orders.
    HIGH: score below ``high_score``, or late rate above ``dual_late`` with score below ``dual_score``.
    MEDIUM: late rate above ``medium_late`` or score below ``medium_score``.
    LOW: everything else.
    """

    min_orders: int = 10
    high_score: Decimal = Decimal("3.00")
    dual_late: Decimal = Decimal("0.30")
    dual_score: Decimal = Decimal("3.50")
    medium_late: Decimal = Decimal("0.10")
    medium_score: Decimal = Decimal("3.80")


DEFAULT_THRESHOLDS = RiskThresholds()

# Tier labels in risk-rank order: HIGH first, WATCH ahead of LOW.
TIER_ORDER = ("HIGH", "MEDIUM", "WATCH", "LOW")

# Upper-inclusive late-rate band edges; rates above the last edge fall in the open band.
LATE_BAND_EDGES = (Decimal("0.05"), Decimal("0.10"), Decimal("0.20"), Decimal("0.30"))

# Minimum delivered orders for a seller to enter the lateness-versus-review analysis.
ELIGIBLE_MIN_ORDERS = 10
