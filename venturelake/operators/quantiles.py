"""Exact quantiles for groups of any size.

Spark's `percentile` and `median` hold all of a group's distinct values in one task. This module instead counts
each distinct value and uses a distributed running total of the counts to find the values at the target positions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, shiftright, when

from venturelake.operators.joins import lookup_join
from venturelake.operators.numbering import with_group_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Whiskers extend up to this multiple of the IQR; the tolerance keeps values exactly on a fence from being outliers.
_WHISKER_IQR_MULTIPLIER = 1.5
_FENCE_TOLERANCE = 1e-9

_BITS_PER_PASS = 11


def exact_quantiles(
    df: DataFrame, group_col: str, value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return `value_count` and one column per named quantile for each group, ignoring null groups and values.

    Quantile p is the value at position p * (n - 1) of the sorted values, interpolated linearly.
    """
    return _quantiles_from_counts(
        _cumulative_value_counts(df, group_col, value_col), group_col, quantiles
    )


def box_plot(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute the exact quartiles, whiskers and outlier count for each group."""
    counts = _cumulative_value_counts(df, group_col, value_col)
    joined_df = lookup_join(
        counts.drop("value_count"),
        _quantiles_from_counts(counts, group_col, QUARTILES),
        group_col,
        "inner",
    )
    fence_offset = _WHISKER_IQR_MULTIPLIER * (col("q3") - col("q1")) + _FENCE_TOLERANCE
    within_fences = col("_value").between(
        col("q1") - fence_offset, col("q3") + fence_offset
    )
    return joined_df.groupBy(group_col, "value_count", *QUARTILES).agg(
        F.min(when(within_fences, col("_value"))).alias("lower_whisker"),
        F.max(when(within_fences, col("_value"))).alias("upper_whisker"),
        F.sum(when(within_fences, 0).otherwise(col("count"))).alias("outlier_count"),
    )


def nth_smallest(df: DataFrame, value: Column, n: int) -> int:
    """Return the n-th smallest value (1-based) of a non-null 64-bit integer column without sorting or shuffling rows.

    Uses radix selection: each pass buckets the remaining candidates by their next 11 bits and keeps only the
    bucket containing the target value.
    """
    for shift in reversed(range(0, 64, _BITS_PER_PASS)):
        buckets = df.groupBy(shiftright(value, shift)).agg(
            count("*"), F.min(value), F.max(value)
        )
        for _, bucket_size, bucket_min, bucket_max in sorted(buckets.collect()):
            if n <= bucket_size:
                break
            n -= bucket_size
        else:
            raise ValueError("There are too few rows")
        if n in (1, bucket_size) or bucket_min == bucket_max:
            break
        df = df.filter(value.between(bucket_min, bucket_max))
    return bucket_min if n == 1 else bucket_max


def _cumulative_value_counts(
    df: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    """Return each group's distinct values with their `count`, its `running_total` and the group's `value_count`."""
    counts = (
        df.select(group_col, col(value_col).alias("_value"))
        .dropna()
        .groupBy(group_col, "_value")
        .count()
    )
    return with_group_totals(counts, group_col, "count", "_value").withColumnRenamed(
        "group_total", "value_count"
    )


def _quantiles_from_counts(
    counts: DataFrame, group_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    def quantile(p: float) -> Column:
        position = p * (col("value_count") - 1)
        lower = F.min(when(col("running_total") > floor(position), col("_value")))
        upper = F.min(when(col("running_total") > ceil(position), col("_value")))
        return lower + (upper - lower) * F.max(position - floor(position))

    return counts.groupBy(group_col, "value_count").agg(
        *(quantile(p).alias(name) for name, p in quantiles.items())
    )
