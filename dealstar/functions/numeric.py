"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(value: Column, places: int = 2) -> Column:
    """Round a double to ``places`` decimals, halves to even, on its binary value.

    Scales, rounds to the nearest integer (``rint`` breaks ties to even) and
    scales back, so 3.125 becomes 3.12 while 1.015 (stored just below) stays
    1.01. Spark's ``round``/``bround`` work on the decimal expansion instead.
    """
    factor = float(10 ** places)
    return F.rint(value * F.lit(factor)) / F.lit(factor)
