"""Exact decimal arithmetic for rounded metrics.

Doubles round some ratios the wrong way (23 x 100 / 160 is 14.375 and must
give 14.38), so metrics that are rounded are computed as decimals, which
Spark rounds half away from zero, and only widened to double at the end.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_ratio(numer, denom, scale: int = 1, places: int = 1) -> Column:
    """round(numer x scale / denom, places), half away from zero; NULL when denom is 0 or NULL."""
    n = _col(numer).cast("decimal(28,2)") * F.lit(scale).cast("decimal(10,0)")
    d = _col(denom).cast("decimal(20,0)")
    return F.round(F.try_divide(n, F.when(d != 0, d)), places)


def rounded_mean(values, places: int = 2) -> Column:
    """Aggregate: exact mean of decimal values rounded half away from zero (sum / count)."""
    v = _col(values)
    n = F.count(v).cast("decimal(20,0)")
    return F.round(F.try_divide(F.sum(v), F.when(n > 0, n)), places)


def to_double(c) -> Column:
    return _col(c).cast("double")
