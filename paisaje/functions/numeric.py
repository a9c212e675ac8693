"""Numeric rules: missing values, rounding modes and strict sums."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nan_to_null(c: Column) -> Column:
    """Treat NaN as missing: documents use NaN and null interchangeably."""
    return F.nanvl(c, F.lit(None).cast(T.DoubleType()))


def money(c: Column, precision: int = 10) -> Column:
    """Round to cents, half away from zero, as ``decimal(precision, 2)``.

    ``round`` on a double works on its shortest decimal representation, so a
    price stored as 487.59999999999997 becomes 487.60.
    """
    return F.round(c, 2).cast(T.DecimalType(precision, 2))


def mean_present(*cols: Column) -> Column:
    """Mean of the non-null values among ``cols``; null when all are null."""
    total = reduce(lambda a, b: a + b, [F.coalesce(c, F.lit(0)) for c in cols])
    present = reduce(lambda a, b: a + b, [F.when(c.isNotNull(), 1).otherwise(0) for c in cols])
    return F.when(present > 0, total / present)


def round_half_even_to_long(c: Column) -> Column:
    """Round to an integer with ties to even (100.5 -> 100, 101.5 -> 102)."""
    return F.bround(c, 0).cast(T.LongType())


def sum_strict(*cols: Column) -> Column:
    """Plain ``+`` across columns: null as soon as any term is null."""
    return reduce(lambda a, b: a + b, cols)


def positive_log10(c: Column) -> Column:
    """Base-10 logarithm, null for null or non-positive input."""
    return F.when(c > 0, F.log10(c.cast(T.DoubleType())))
