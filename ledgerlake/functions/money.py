"""Exact money arithmetic.

Revenue is quantity × price on doubles. Each line becomes a decimal with twelve places, which is
finer than a double of that size can tell apart, and a decimal sum is the same under any
partitioning or order. The total is returned as a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_DECIMAL = "decimal(38,12)"


def partial_sum(col: Column) -> Column:
    """A sum to be completed by total_of: the exact sum of finite values, and that of infinite ones."""
    infinite = F.abs(col) == float("inf")
    return F.struct(F.sum(F.when(~infinite, col).cast(LINE_DECIMAL)).alias("finite"), F.sum(F.when(infinite, col)).alias("infinite"))


def total_of(partial: str) -> Column:
    """The sum of partial sums as a double; infinite when a value is."""
    return F.coalesce(F.sum(f"{partial}.infinite"), F.sum(f"{partial}.finite").cast("double"))


def exact_sum(col: Column) -> Column:
    """Exact, order-independent sum of money values, as a double; infinite when a value is."""
    infinite = F.sum(F.when(F.abs(col) == float("inf"), col))
    return F.coalesce(infinite, F.sum(col.cast(LINE_DECIMAL)).cast("double"))


def exact_sum_if(cond: Column, col: Column) -> Column:
    """Exact sum over rows where `cond` holds; 0 when none do."""
    return F.coalesce(exact_sum(F.when(cond, col)), F.lit(0.0))


def rate_pct(part: Column, whole: Column) -> Column:
    """part × 100 / whole as a double; null when whole is 0."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))
