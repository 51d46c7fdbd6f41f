"""Payout policies.

A policy fixes the commission tiers, the minimum paid per tier, the fee the
company keeps and the share of tips passed on to the courier. Two policies are
in use:

* ``CODED_POLICY`` settles a courier-month the way the production ledger job
  does: the lowest tier pays 6 %, the tier minimum is applied once to the
  month's commission, and the reward adds tips to the commission *before* the
  minimum is applied.
* ``WRITTEN_POLICY`` follows the written payout rules: the lowest tier pays
  5 %, the minimum applies to every order, and the reward is the raised pay
  plus tips.

Tier bounds are compared on the exact, unrounded mean rating.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Tier:
    name: str
    lower: Decimal | None      # inclusive lower bound of the mean rating; None = open
    rate: Decimal              # share of the order total paid to the courier
    minimum: Decimal           # least amount paid in this tier


@dataclass(frozen=True)
class PayoutPolicy:
    tiers: tuple[Tier, ...]
    processing_fee: Decimal = Decimal("0.25")
    tip_share: Decimal = Decimal("0.95")
    minimum_per_order: bool = False
    reward_includes_minimum: bool = False
    count_each_order_once: bool = False


# Tier names, mean-rating bounds, commission rates and minimums of the coded ledger.
CODED_TIERS = (
    Tier("below_4", None, Decimal("0.06"), Decimal("100")),
    Tier("4_to_4.5", Decimal("4"), Decimal("0.07"), Decimal("150")),
    Tier("4.5_to_4.9", Decimal("4.5"), Decimal("0.08"), Decimal("175")),
    Tier("from_4.9", Decimal("4.9"), Decimal("0.10"), Decimal("200")),
)

# The written rules differ only in the lowest tier's rate.
WRITTEN_TIERS = (
    Tier("below_4", None, Decimal("0.05"), Decimal("100")),
    Tier("4_to_4.5", Decimal("4"), Decimal("0.07"), Decimal("150")),
    Tier("4.5_to_4.9", Decimal("4.5"), Decimal("0.08"), Decimal("175")),
    Tier("from_4.9", Decimal("4.9"), Decimal("0.10"), Decimal("200")),
)

CODED_POLICY = PayoutPolicy(tiers=CODED_TIERS)
WRITTEN_POLICY = PayoutPolicy(
    tiers=WRITTEN_TIERS,
    minimum_per_order=True,
    reward_includes_minimum=True,
    count_each_order_once=True,
)
