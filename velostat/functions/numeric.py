"""Exact rounding and ranking helpers shared by the indicators."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def half_even_ratio(num: Column, den: Column) -> Column:
    """``num / den`` rounded half-even to a whole number, computed exactly on integers.

    ``num`` and ``den`` are integer columns with ``den > 0``; NULL when ``den`` is
    0 or NULL.  No step before the last goes through floating point, so quotients
    larger than 2**53 still round correctly.
    """
    n = num.cast("long")
    d = den.cast("long")
    q0 = F.call_function("div", n, d)
    q = F.when(n - q0 * d < 0, q0 - 1).otherwise(q0)
    r = n - q * d
    twice = r * 2
    up = (twice > d) | ((twice == d) & (F.pmod(q, F.lit(2)) == 1))
    rounded = q + F.when(up, 1).otherwise(0)
    return F.when(d > 0, rounded.cast("double"))


def percent_share(part: Column, total: Column) -> Column:
    """``part / total * 100`` rounded half-even to two decimals; NULL when ``total`` is 0."""
    return F.bround(F.try_divide(part.cast("double"), total.cast("double")) * 100, 2)


def rank_in_group(group: str | list[str], count_col: str, key_col: str) -> Column:
    """1, 2, ... within ``group`` by ``count_col`` descending, ties by ``key_col`` ascending, NULL last."""
    keys = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*keys).orderBy(F.col(count_col).desc(), F.col(key_col).asc_nulls_last())
    return F.row_number().over(w).cast("int")
