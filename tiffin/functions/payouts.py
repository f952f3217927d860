"""The company's payout rules, in exact decimal arithmetic."""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(19,5)"
COURIER_MONEY = "decimal(14,2)"


class PayTier(NamedTuple):
    below_rating: Decimal | None
    share: Decimal
    minimum: int


# Commercial terms: the processing fee rate per order, the courier's share of tips, and the pay tiers that set the
# courier's share of the order total and guaranteed minimum by average rating.
PROCESSING_FEE_SHARE = Decimal("0.25")
COURIER_TIP_SHARE = Decimal("0.95")
PAY_TIERS = (
    PayTier(Decimal("4"), Decimal("0.05"), 100),
    PayTier(Decimal("4.5"), Decimal("0.07"), 150),
    PayTier(Decimal("4.9"), Decimal("0.08"), 175),
    PayTier(None, Decimal("0.10"), 200),
)


def _apply_rate(amount: Column, rate: Column) -> Column:
    # Nested sums widen to precision 38, where Spark would round the product. Downcast first to keep it exact.
    return amount.cast(MONEY) * rate


def processing_fee(total: Column) -> Column:
    return _apply_rate(total, F.lit(PROCESSING_FEE_SHARE))


def restaurant_reward(total: Column, bonus_payments: Column) -> Column:
    """Return the total net of the processing fee and the amount customers paid with bonuses."""
    return _apply_rate(total, F.lit(1 - PROCESSING_FEE_SHARE)) - bonus_payments.cast(
        MONEY
    )


def pay_tier(rating_sum: Column, rating_count: Column) -> Column:
    """Return the 1-based tier for the average rating. Avoids division to stay exact at tier boundaries."""
    return sum(
        (
            (rating_sum >= rating_count * tier.below_rating).cast("int")
            for tier in PAY_TIERS[:-1]
        ),
        F.lit(1),
    )


def tier_share(tier: Column, total: Column) -> Column:
    return _apply_rate(
        total, F.element_at(F.lit([terms.share for terms in PAY_TIERS]), tier)
    )


def tier_minimum(tier: Column) -> Column:
    return F.element_at(F.lit([terms.minimum for terms in PAY_TIERS]), tier)


def courier_pay(tier: Column, total: Column) -> Column:
    return F.greatest(tier_share(tier, total), tier_minimum(tier))


def courier_reward(pay: Column, tips: Column) -> Column:
    return pay + _apply_rate(tips, F.lit(COURIER_TIP_SHARE))
