"""Expressions for monetary amounts, ratios and the two rounding modes used in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketloom.schemas import MONEY_TYPE


def money(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY_TYPE``, replacing null with 0."""
    return F.zeroifnull(amount).cast(MONEY_TYPE)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return ratio(part * 100, total)


def rounded_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """Divide two exact numerics, rounding half away from zero. Return null if the denominator is 0.

    The business queries use this rounding mode. Plain division rounds implicitly and could push the
    quotient across the midpoint, so it is truncated to one extra digit to avoid double rounding.
    """
    scale_factor = 10 ** (digits + 1)
    truncated = F.call_function(
        "div", numerator * scale_factor, F.nullifzero(denominator)
    )
    return F.round(truncated, -1) / scale_factor


def round_half_even(value: Column, digits: int | None) -> Column:
    """Scale a double, round it half to even and scale it back. Skip rounding if ``digits`` is ``None``.

    The chart datasets and the segment summary use this rounding mode.
    """
    if digits is None:
        return value.cast("double")
    return F.rint(value.cast("double") * 10**digits) / 10**digits


def nan_as_null(value: Column) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return F.when(~F.isnan(value), value)
