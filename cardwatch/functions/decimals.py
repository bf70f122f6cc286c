"""Exact decimal arithmetic for mart measures.

Spark's decimal ``avg`` rounds to six places before the final cast rounds
again, which can misround a tie. Means and ratios here are computed in whole
units: for ``n`` units and a positive count ``d``, ``(2|n| + d) div 2d`` is
``|n| / d`` rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def div_half_up(num: Column, den: Column, scale: int, precision: int) -> Column:
    """``num / den`` rounded half up to ``scale`` places as ``decimal(precision, scale)``.

    ``num`` must be exact at ``scale`` places after scaling (money has two
    places, counts none). NULL when ``den`` is zero or NULL.
    """
    units = (num * F.lit(10 ** scale)).cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    top = F.abs(units) * 2 + d
    # exact integer quotient: subtract the remainder first so the division is exact
    q = ((top - F.pmod(top, d * 2)) / (d * 2)).cast("decimal(38,0)")
    signed = F.when(units < 0, -q).otherwise(q)
    value = (signed / F.lit(10 ** scale)).cast(f"decimal({precision},{scale})")
    return F.when(d > 0, value)


def safe_ratio(num: Column, den: Column, scale: int, precision: int) -> Column:
    """Guarded ratio: 0 when the denominator is 0 or missing."""
    zero = F.lit(0).cast(f"decimal({precision},{scale})")
    return F.coalesce(div_half_up(F.coalesce(num, F.lit(0)), den, scale, precision), zero)
