"""Exact sums of decimal amounts stored as doubles.

Adding doubles gives results that depend on the order of the rows, so the
same mart built twice, or on another partitioning, could differ in the last
bits.  Amounts are decimal numbers, so each is turned into a decimal of
``DECIMALS`` places, those are summed exactly and the total becomes a double
at the end.  The result is the same whatever the plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Up to 20 digits before the point and 8 after it.
DECIMALS = "decimal(28,8)"


def to_units(c: Column) -> Column:
    """An amount as an exact decimal; NaN, infinite and larger amounts are NULL, so that sums skip them."""
    return c.try_cast(DECIMALS)


def units_sum(c: Column) -> Column:
    """Aggregate: exact sum of the amounts; NULLs skipped, all NULL gives NULL."""
    return F.sum(to_units(c))


def from_units(c: Column) -> Column:
    return c.cast("double")


def exact_sum(c: Column) -> Column:
    """Aggregate: exact sum of a decimal amount, returned as a double."""
    return from_units(units_sum(c))


def minutes_sum_from_seconds(seconds: Column) -> Column:
    """Aggregate: sum of whole seconds returned in fractional minutes."""
    return F.sum(seconds).cast("double") / F.lit(60.0)
