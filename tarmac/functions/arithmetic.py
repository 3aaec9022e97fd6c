"""Arithmetic on counts and estimates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(numerator: str, denominator: str = "flights") -> Column:
    """Divide ``numerator`` by ``denominator``, returning null on division by zero."""
    return F.try_divide(numerator, denominator)


def exact_product(left_col: str, right_col: str) -> Column:
    """Multiply two counts without 64-bit overflow, for comparing ratios by cross-multiplication."""
    return F.col(left_col).cast("decimal(19, 0)") * F.col(right_col)


def zero_if_negligible(value: Column, tolerance: float = 1e-9) -> Column:
    """Replace values within ``tolerance`` of zero with 0 to suppress floating-point error."""
    return F.when(F.abs(value) <= tolerance, 0.0).otherwise(value)
