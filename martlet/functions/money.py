"""Exact money and exact rounding.

Prices arrive as doubles holding two-decimal amounts.  Casting them to
``decimal(18,2)`` recovers the written amount exactly, so every sum is exact and
rounding happens once, at the end, half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_OUT = "decimal(38,2)"


def money(col: Column | str) -> Column:
    """A two-decimal amount as an exact decimal (NULL and NaN stay NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c.cast(MONEY))


def round_ratio(num: Column, den: Column, scale: int) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` decimals, exactly.

    ``num`` and ``den`` must be integral (counts, cents, microseconds).  The
    quotient is formed with integer division, so no intermediate rounding can
    push a value across a half-way point.  Returns ``decimal(38, scale)``;
    NULL when ``den`` is 0 or either side is NULL.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    unit = 10 ** scale
    top = F.abs(n) * (2 * unit) + F.abs(d)
    bottom = F.abs(d) * 2
    # exact floor(top / bottom): subtract the remainder so the division is exact
    q = ((top - F.pmod(top, bottom)) / bottom).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, (signed / F.lit(unit)).cast(f"decimal(38,{scale})"))


def round_ratio_double(num: Column, den: Column, scale: int) -> Column:
    """:func:`round_ratio` as a double (the nearest double to the rounded value)."""
    return round_ratio(num, den, scale).cast("double")


def round_money(col: Column) -> Column:
    """An exact decimal sum rounded half away from zero to cents, as ``decimal(38,2)``."""
    return F.round(col, 2).cast(MONEY_OUT)
