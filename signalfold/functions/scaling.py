"""Scaling expressions over a window or a frame of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def minmax_over(col: Column, window: WindowSpec) -> Column:
    """``(x - min) / (max - min)`` over ``window``; 0 everywhere when constant.

    A null ``x`` stays null; a partition with no non-null value gives 0.
    """
    lo = F.min(col).over(window)
    hi = F.max(col).over(window)
    return F.when(hi.isNull() | lo.isNull() | (hi == lo), F.lit(0.0)).otherwise(
        (col - lo) / (hi - lo)
    )


def minmax_all(col: Column, keys: list[str]) -> Column:
    """Min-max scale across all rows of each series (``keys=[]``: one series)."""
    return minmax_over(col, Window.partitionBy(*keys))


def clamp01(col: Column) -> Column:
    return F.least(F.greatest(col, F.lit(0.0)), F.lit(1.0))


def scale_against(value: Column, lo: Column, hi: Column) -> Column:
    """Place ``value`` between a history's min and max, clamped to [0, 1].

    0 when there is no history or its bounds agree to a relative 1e-9.
    """
    close = F.abs(hi - lo) <= F.lit(1e-9) * F.greatest(F.abs(hi), F.abs(lo))
    return (
        F.when(lo.isNull() | hi.isNull() | close, F.lit(0.0))
        .otherwise(clamp01((value - lo) / (hi - lo)))
        .cast("double")
    )
