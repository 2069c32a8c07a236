"""Bounded-size sampling for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from venturelake.functions.numbers import SEED

_HASH_BUCKETS = 1 << 62
_SAFETY_FACTOR = 0.97


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a sample close to but never above `max_rows` rows, or all rows if `df` is within the limit.

    Rows are selected by a hash of their values, so the result is independent of partitioning. The sample is a filter
    whose fraction is reduced until a count confirms the limit, so it is never gathered into a single task.
    """
    hash_bucket = pmod(xxhash64(lit(SEED), *df.columns), lit(_HASH_BUCKETS)) + 1
    sample, fraction = df, 1.0
    while (count := sample.count()) > max_rows:
        fraction *= _SAFETY_FACTOR * max_rows / count
        sample = df.filter(hash_bucket <= fraction * _HASH_BUCKETS)
    return sample
