"""Numeric checks, formulas and aggregates."""

import math
from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    covar_pop,
    format_string,
    lit,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def is_finite(value: Column) -> Column:
    """Return true unless ``value`` is NaN or infinite, and null for null input. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def is_valid_price(value: Column) -> Column:
    """Return whether ``value`` is finite and positive, using two comparisons that push down to the Parquet scan."""
    return (value > 0) & (value < math.inf)


def clip(value: Column, bound: float) -> Column:
    """Clip ``value`` to ``[-bound, bound]``, preserving nulls."""
    return when(value > bound, bound).when(value < -bound, -bound).otherwise(value)


def relative_change(before: Column, after: Column) -> Column:
    """Return the change relative to the mean magnitude of both values. It lies in [-2, 2], even if either is zero."""
    mean_magnitude = (F.abs(before) + F.abs(after)) / 2
    return when(mean_magnitude == 0, 0.0).otherwise((after - before) / mean_magnitude)


def varies(value: Column | str) -> Column:
    """Aggregate: return whether a group has multiple distinct values. Unlike variance, this has no rounding error."""
    return F.min(value) < F.max(value)


def correlation(left: Column | str, right: Column | str) -> Column:
    """Aggregate: return the Pearson correlation of two non-null columns; null, not an error, if either is constant."""
    ratio = try_divide(covar_pop(left, right), stddev_pop(left) * stddev_pop(right))
    return when(varies(left) & varies(right) & is_finite(ratio), clip(ratio, 1.0))


def content_digest(*columns: Column | str) -> Column:
    """Aggregate: compute a 128-bit digest of a group of distinct rows, independent of order and partitioning."""
    hashes = [bit_xor(xxhash64(lit(seed), *columns)) for seed in (1, 2)]
    return format_string("%016x%016x", *hashes)
