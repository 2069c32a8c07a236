"""Skew-tolerant equi-joins that avoid sending all rows of a hot key to a single task."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    desc,
    explode,
    grouping,
    isnull,
    last,
    lit,
    pmod,
    sequence,
    struct,
    when,
    width_bucket,
    xxhash64,
)

from venturelake.functions.numbers import SEED

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 5
_MAX_ID_RANGES = 64

# Salts are hash-partitioned, so several per partition are needed for an even distribution.
_SALTS_PER_PARTITION = 4


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    *,
    source: DataFrame | None = None,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one row per join key.

    If the lookup table is within the broadcast threshold, Spark broadcasts it and avoids a shuffle. If `df` is small
    instead, as in a micro-batch, only the matching lookup rows are shuffled. If both are large, hot keys are salted.

    The last two strategies first scan the keys in `source`, which defaults to `df`. If `df` is expensive to compute,
    pass the materialized table it was selected from. The first non-key column of `source` should be the row id.
    """
    source = df if source is None else source
    if can_broadcast(lookup_df):
        return df.join(lookup_df, key, how)
    if can_broadcast(source):
        return df.join(prefilter_by_keys(lookup_df, source, key), key, how)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = _find_hot_keys(source, key, num_partitions)
    if not hot_keys:
        return df.join(lookup_df, key, how)

    # Deriving the salt from the row id keeps it deterministic across task retries and allows predicate pushdown.
    id_col = next((column for column in source.columns if column != key), key)
    is_hot = col(key).isin(hot_keys) | isnull(key)
    num_salts = _SALTS_PER_PARTITION * num_partitions
    salted_df = df.withColumn(
        "_salt", when(is_hot, pmod(xxhash64(id_col), lit(num_salts))).otherwise(0)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def semi_join(
    df: DataFrame, existing_df: DataFrame, key: str, *, source: DataFrame | None = None
) -> DataFrame:
    """Return rows whose key is in `existing_df`, without duplicating rows on multiple matches. See `lookup_join`."""
    return lookup_join(
        df, existing_df.select(key).distinct(), key, "left_semi", source=source
    )


def anti_join(df: DataFrame, existing_df: DataFrame, *keys: str) -> DataFrame:
    """Return rows whose keys are not in `existing_df`. Expects unique keys in `df`; null keys never match."""
    return df.join(existing_df.select(*keys).distinct(), list(keys), "left_anti")


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter to the keys in `keys_df` ahead of expensive work, but only if a broadcast avoids the shuffle."""
    return (
        df.join(keys_df.select(key), key, "left_semi") if can_broadcast(keys_df) else df
    )


def prune_by_id_ranges(
    stored_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Filter stored rows to a small set of ranges covering the batch's integer ids.

    The range predicates are pushed down to the scan. Ids mostly increase over time, so each file covers a narrow
    range, and a batch with late-arriving rows reads only the files for those rows and the newest files.
    """
    ids_df = batch_df.select(key).dropna()
    min_id, max_id = (
        ids_df.agg(agg_fn(key).cast("double")).scalar() for agg_fn in (F.min, F.max)
    )
    bucket = width_bucket(col(key).cast("double"), min_id, max_id, lit(_MAX_ID_RANGES))
    ranges = (
        ids_df.withColumn("_stretch", bucket)
        .groupBy("_stretch")
        .agg(F.min(key), F.max(key))
        .collect()
    )
    return stored_df.filter(
        reduce(
            or_,
            (col(key).between(lower, upper) for _, lower, upper in ranges),
            lit(False),
        )
    )


def as_of(
    df: DataFrame, history_df: DataFrame, key: str, date_col: str, history_date_col: str
) -> DataFrame:
    """As-of join each row to the latest history row for its key on or before its date. Unmatched rows get nulls.

    `history_df` must have one row per key and date. Only the distinct (key, date) pairs of `df` are unioned with it,
    so each window partition has at most two rows per calendar day regardless of key skew.
    """
    value_cols = [name for name in history_df.columns if name != key]
    versions_df = history_df.select(
        key, col(history_date_col).alias(date_col), struct(*value_cols).alias("_found")
    )
    timeline_df = versions_df.unionByName(
        df.select(key, date_col).dropna().distinct(), allowMissingColumns=True
    ).dropna(subset=date_col)
    is_probe = isnull("_found")
    window = (
        Window.partitionBy(key)
        .orderBy(date_col, is_probe)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    join_key = concat(
        col(date_col).cast("string"), lit(" "), col(key).cast("string")
    ).alias("_moment")
    filled_df = timeline_df.select(
        join_key,
        is_probe.alias("_asked"),
        last("_found", True).over(window).alias("_last"),
    )
    joined_df = lookup_join(
        df.select("*", join_key), filled_df.filter("_asked"), "_moment"
    )
    return joined_df.select(*df.columns, "_last.*")


def can_broadcast(df: DataFrame) -> bool:
    """The test that Spark itself applies: the table's estimated size against `autoBroadcastJoinThreshold`."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _find_hot_keys(df: DataFrame, key: str, num_partitions: int) -> list:
    """Return keys, including null, with more rows than half an average partition (at most 2 * `num_partitions` keys).

    Sampling is sufficient because the choice of hot keys never affects the join result.
    """
    sample_df = df.select(key).sample(_SAMPLE_FRACTION, SEED)
    counts_df = sample_df.rollup(key).agg(
        count("*").alias("rows"), grouping(key).alias("is_total")
    )
    frequent_df = counts_df.filter(col("rows") >= _MIN_SAMPLED_ROWS).orderBy(
        desc("is_total"), desc("rows")
    )
    total, *candidates = frequent_df.take(1 + 2 * num_partitions) or [None]
    return [
        candidate[key]
        for candidate in candidates
        if candidate.rows * 2 * num_partitions > total.rows
    ]
