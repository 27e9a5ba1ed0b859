"""Join helpers where null keys form a real group."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner",
                 null_safe: bool = True) -> DataFrame:
    """Join on same-named ``keys``; with ``null_safe`` a null key matches a null key.

    The right side's key columns are dropped, so the result has one copy of
    each key (taken from the left, or from the right for rows only it has).
    """
    if not keys:
        raise ValueError("join_on_keys needs at least one key")
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[F.col(c) for c in right.columns if c not in keys])
    conds = [(F.col(k).eqNullSafe(F.col(f"__r_{k}")) if null_safe else F.col(k) == F.col(f"__r_{k}"))
             for k in keys]
    joined = left.join(r, reduce(lambda a, b: a & b, conds), how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    for k in keys:
        if how in ("right", "right_outer"):
            joined = joined.withColumn(k, F.col(f"__r_{k}"))
        elif how in ("full", "outer", "full_outer"):
            joined = joined.withColumn(k, F.coalesce(F.col(k), F.col(f"__r_{k}")))
    return joined.drop(*[f"__r_{k}" for k in keys])
