"""Measure conversions and display formats for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hours_from_seconds(total_seconds: Column, places: int = 2) -> Column:
    """Seconds as hours rounded half-up to ``places``, as a double."""
    return ratio_half_up(total_seconds, F.lit(3600), places)


def round_half_up(c: Column, places: int = 2) -> Column:
    """Round half-up on a decimal view of the value and return a double."""
    return F.round(c.cast("decimal(38,10)"), places).cast("double")


def ratio_half_up(num: Column, den: Column, places: int) -> Column:
    """``num / den`` of two integers rounded half-up (away from zero) to ``places``, as a double.

    Computed with exact integer division, ``(2 |num| 10^p + |den|) div (2 |den|)``,
    because a decimal division already rounds its quotient to a fixed scale and a
    second rounding could then move a value across a half.  Null when ``den`` is 0.
    """
    scale = 10**places
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    q = integral_div(F.abs(n) * F.lit(2 * scale) + F.abs(d), F.abs(d) * F.lit(2))
    signed = F.when(F.signum(n) * F.signum(d) < 0, -q).otherwise(q)
    return F.when(d != 0, (signed.cast("decimal(38,0)") / F.lit(scale)).cast("double"))


def integral_div(a: Column, b: Column) -> Column:
    """The exact integral quotient ``a div b``, truncated toward zero, as a long."""
    return F.call_function("div", a, b)


def net_amount(food: Column, alcohol: Column, discount: Column) -> Column:
    """Net revenue of one order and payment: ``(food + alcohol) * (1 - discount)``, exact."""
    return (food + alcohol) * (F.lit(1) - discount)


def whole_number_text(c: Column) -> Column:
    """A figure truncated toward zero and written with ',' between groups of three digits."""
    # A cast to long truncates toward zero; a decimal-to-decimal cast would round.
    return F.format_number(c.cast("long"), 0)


def mean_half_up(total: Column, count: Column, scale: int, places: int = 2) -> Column:
    """Mean ``total / count`` of values with ``scale`` decimal places, rounded half-up exactly.

    The total is scaled to an integer first, so the rounding is exact however many
    rows are averaged.  Returned as ``decimal(38, places)``.
    """
    factor = F.lit(10**scale)
    ratio = ratio_half_up(total * factor, count * factor, places)
    return ratio.cast(f"decimal(38,{places})")
