"""Approximate aggregates backed by mergeable sketches that stay small regardless of group size."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_PRECISION = 14
# Limits the rank error of an approximate quantile to 0.05% of the group's rows.
_QUANTILE_ACCURACY = 2_000


def hll_sketch(value: Column) -> Column:
    """Build a HyperLogLog sketch of the non-null values, hashing them first so empty strings are not skipped."""
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _HLL_PRECISION
    )


def approx_quantiles(value: Column, probabilities: Iterable[float]) -> Column:
    """Return an array of approximate quantiles, each an observed value, or null if the group has no values."""
    return F.percentile_approx(value, list(probabilities), _QUANTILE_ACCURACY)
