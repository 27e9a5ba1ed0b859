"""Column expressions for money amounts.

Amounts are stored as doubles holding whole cents. Sums of doubles depend on
the order of addition, which differs between runs and engines, so reports sum
integer cents instead: each amount is scaled by 100 and rounded to the nearest
integer with halves away from zero before it is added.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_amount(c: str | Column) -> Column:
    """True when the value is neither null nor NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def cents(c: str | Column) -> Column:
    """Value × 100 rounded half away from zero, as bigint; null for null or NaN."""
    c = _col(c)
    return F.when(is_amount(c), F.round(c * 100).cast("bigint"))


def sum_cents(c: str | Column) -> Column:
    """Sum of :func:`cents` over a group; null when no value counts."""
    return F.sum(cents(c))


def count_amounts(c: str | Column) -> Column:
    """Number of values that are neither null nor NaN."""
    return F.count(F.when(is_amount(c), F.lit(1)))


def nan_as_null(c: str | Column) -> Column:
    """The value with NaN replaced by null (so it sorts lowest, like null)."""
    c = _col(c)
    return F.when(~F.isnan(c), c)
