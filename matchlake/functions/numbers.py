"""Helpers for comparing computed floating-point values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_for_comparison(value: Column) -> Column:
    """Round to nine decimal places so that floating-point error does not affect comparisons or ties."""
    return F.round(value, 9)
