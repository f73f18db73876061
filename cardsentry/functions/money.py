"""Exact money sums.

Double sums depend on the order rows are added in, which differs between
runs, partitionings and engines.  Amounts are therefore summed as decimals
and rounded to cents only at the end.  Amounts too large for that are summed
as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Enough scale for any amount a double prints with, and 29 integer digits: room
# for a hundred billion of the largest amounts.
EXACT_TYPE = "decimal(38,9)"
LARGEST = 1e18


def exact_sum(amount: Column | str) -> Column:
    """Sum of ``amount`` as a double: decimal, and rounded to two decimals, but for
    amounts above ``LARGEST``."""
    c = F.col(amount) if isinstance(amount, str) else amount
    fits = F.abs(c) <= LARGEST
    return rounded_sum(F.sum(F.when(fits, c).cast(EXACT_TYPE)), F.sum(F.when(~fits, c)))


def rounded_sum(exact: Column, huge: Column) -> Column:
    """The sum of amounts up to ``LARGEST`` and above it, as a double."""
    exact = F.round(exact, 2).cast("double")
    return F.when(huge.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + huge)
