"""Exact money arithmetic in whole cents.

Amounts arrive as doubles. Each amount is taken to whole cents once (half
away from zero, from the double's shortest decimal form), sums are exact
integer sums, and ratios are rounded half up in integer arithmetic, so that
results never depend on binary floating point or summation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)


def to_cents(amount: Column) -> Column:
    """Whole cents of a double amount as a long (half away from zero).

    NULL stays NULL, and so does an amount too large for money.
    """
    return (amount.try_cast(DecimalType(20, 2)) * F.lit(100)).cast("long")


def cents_to_money(cents: Column) -> Column:
    """Long cents as ``decimal(18,2)``."""
    return (cents.cast(DecimalType(20, 0)) / F.lit(100)).cast(MONEY)


def ratio_half_up(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to a whole number (longs in, long out).

    NULL when ``den`` is 0 or NULL. Uses ``(2|n| + d) div 2d`` with the sign
    restored, which is exact for any size of operands that fit in a long.
    """
    wide = "decimal(38,0)"
    top = F.abs(num).cast(wide) * F.lit(2) + F.abs(den).cast(wide)
    bottom = F.abs(den).cast(wide) * F.lit(2)
    # top - top % bottom is an exact multiple of bottom, so the division is exact.
    mag = ((top - top % bottom) / bottom).cast("long")
    sign = (F.signum(num) * F.signum(den)).cast("long")
    return F.when(den == 0, F.lit(None).cast("long")).otherwise(mag * sign)


def average_money(sum_cents: Column, count: Column) -> Column:
    """Average in money units, rounded half up to cents."""
    return cents_to_money(ratio_half_up(sum_cents, count))


def share_pct(part_cents: Column, total_cents: Column) -> Column:
    """``100 * part / total`` rounded half up to 2 places, NULL when the total is 0."""
    return cents_to_money(ratio_half_up(part_cents * F.lit(10_000), total_cents))
