"""Exact decimal rounding of ratios of integers, half away from zero.

Rounding a double that was already rounded by division can land on the wrong
side of a half (1.005 is stored below 1.005). These helpers round the exact
rational value ``num / den`` instead, with integer arithmetic in decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio(num: Column, den: Column, places: int = 2) -> Column:
    """``num / den`` rounded half away from zero; NULL when ``den`` is 0 or NULL."""
    scale = 10**places
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    # Decimal division rounds its quotient; without the remainder it is whole.
    a, b = F.abs(n) * (2 * scale) + F.abs(d), F.abs(d) * 2
    signed = F.signum(n) * F.signum(d) * ((a - a % b) / b).cast("double")
    return F.when(d != 0, signed / F.lit(float(scale)))
