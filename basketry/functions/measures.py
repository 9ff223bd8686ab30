"""Business measures shared by all jobs.

Money is computed in decimals so sums are exact and independent of how the data
is partitioned; rounding happens once, after summing.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN_CUSTOMER = "UNKNOWN"
MONEY = T.DecimalType(38, 2)

_HUNDRED = Decimal("100")
_CENT = Decimal("0.01")


def customer_key(customer_id: Column) -> Column:
    """The order's customer: the stored id, or UNKNOWN when null or empty."""
    return F.when(customer_id.isNull() | (customer_id == F.lit("")),
                  F.lit(UNKNOWN_CUSTOMER)).otherwise(customer_id)


def is_known(customer: Column) -> Column:
    return customer != F.lit(UNKNOWN_CUSTOMER)


def line_revenue(quantity: Column | None = None, unit_price: Column | None = None,
                 discount_percent: Column | None = None) -> Column:
    """quantity x unit_price x (1 - discount / 100), exact (decimal, scale 6).

    Discounts outside 0..100 are used as given; a null price or discount makes
    the line's revenue null.
    """
    q = F.col("quantity") if quantity is None else quantity
    p = F.col("unit_price") if unit_price is None else unit_price
    d = F.col("discount_percent") if discount_percent is None else discount_percent
    return q * p * (F.lit(_HUNDRED) - d) * F.lit(_CENT)


def purchase_revenue() -> Column:
    """Line revenue of purchase lines (quantity > 0), else null."""
    return F.when(F.col("quantity") > 0, line_revenue())


def purchased_units() -> Column:
    return F.when(F.col("quantity") > 0, F.col("quantity")).otherwise(F.lit(0))


def returned_units() -> Column:
    return F.when(F.col("quantity") < 0, -F.col("quantity")).otherwise(F.lit(0))


def money(value: Column) -> Column:
    """Round half away from zero to 2 places, as DECIMAL(38,2)."""
    return F.round(value, 2).cast(MONEY)


def rounded_quotient(numerator: Column, denominator: Column, places: int) -> Column:
    """numerator / denominator rounded half away from zero, as a double.

    Works on exact integers or decimals: the quotient is formed with integral
    division, so no intermediate rounding can move a value across a tie.
    Null when the denominator is zero or null.
    """
    scale = F.lit(Decimal(10) ** places)
    num = numerator.cast(T.DecimalType(38, 6))
    den = denominator.cast(T.DecimalType(38, 6))
    twice = F.lit(Decimal(2))
    # floor((2|n| 10^p + |d|) / (2|d|)) is |n/d| rounded half up, in integers.
    whole = F.call_function("div", F.abs(num) * scale * twice + F.abs(den), F.abs(den) * twice)
    sign = F.signum(num.cast("double")) * F.signum(den.cast("double"))
    out = sign * whole.cast("double") / F.lit(float(10 ** places))
    return F.when(den != 0, out + F.lit(0.0))


def percent_change(current: Column, previous: Column, places: int = 1) -> Column:
    """(current - previous) / previous x 100, rounded; 0.0 when previous <= 0."""
    change = rounded_quotient((current - previous) * F.lit(Decimal(100)), previous, places)
    return F.when(previous > 0, change).otherwise(F.lit(0.0))
