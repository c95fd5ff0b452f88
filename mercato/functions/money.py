"""Exact sums of money amounts stored as doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_sum(amount: str) -> Column:
    """Sum of amounts as decimals, so that the same amounts in another order give an equal sum."""
    return F.sum(F.col(amount).cast("decimal(38,12)")).cast("double")
