"""Exact ordering keys and tie rules shared by the locators.

Winners are picked with one aggregate per query: ``min(struct(-score, shop_id))`` takes the
highest score and, on ties, the smallest ``shop_id`` in binary order.  Fractions are
compared exactly through their leading decimal digits computed with integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size and number of the digit groups of the exact fraction key: 16 groups of 2 digits separate
# any two fractions whose denominators are below 1e16; remainders times the group size stay
# within a long while the denominator is below 9e16.
FRACTION_GROUP = 100
FRACTION_GROUPS = 16


def int_div(a: Column, b: Column) -> Column:
    """Integer division of two longs, rounding toward zero."""
    return F.call_function("div", a, b)


def fraction_digits(num: Column, den: Column, groups: int = FRACTION_GROUPS) -> list[Column]:
    """Integer part and base-100 digits of a non-negative fraction ``num / den`` (den > 0).

    Equal fractions give equal digits; distinct ones with ``den**2 < 1e32`` differ in them,
    so the digit list orders fractions exactly.
    """
    num = num.cast("long")
    den = den.cast("long")
    digits = [int_div(num, den)]
    rem = F.pmod(num, den)
    for _ in range(groups):
        scaled = rem * F.lit(FRACTION_GROUP)
        digits.append(int_div(scaled, den))
        rem = F.pmod(scaled, den)
    return digits


def best_fraction(num: Column, den: Column, shop: Column) -> Column:
    """Aggregate: struct of the largest fraction's negated digits, then the smallest shop."""
    fields = [(-d).alias(f"d{i}") for i, d in enumerate(fraction_digits(num, den))]
    return F.min(F.struct(*fields, shop.alias("shop_id"), num.alias("num"), den.alias("den")))


def best(score: Column, shop: Column) -> Column:
    """Aggregate: struct(neg, shop_id) of the highest score, smallest shop on ties."""
    return F.min(F.struct((-score).alias("neg"), shop.alias("shop_id")))


def within_relative(value: Column, top: Column, tol: float = 1e-9) -> Column:
    """True when ``value`` lies within a relative ``tol`` of ``top``."""
    return F.abs(top - value) <= F.lit(tol) * F.greatest(F.abs(top), F.abs(value))
