"""Small numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def zero_if_negligible(value: Column, tolerance: float) -> Column:
    """Replace values whose magnitude is below ``tolerance`` with 0 to suppress floating-point noise."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)
