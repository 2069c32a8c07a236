"""Feature preprocessing: label encoding, median imputation, standardization and the train/test split."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    concat,
    count,
    lit,
    stddev_pop,
    struct,
    when,
)

from venturelake.functions.numbers import SEED, stable_hash, has_variation
from venturelake.operators.joins import lookup_join
from venturelake.operators.numbering import with_group_row_number
from venturelake.operators.quantiles import exact_quantiles, nth_smallest

TEST_FRACTION = Fraction(3, 10)
UNSEEN_CATEGORY = -1


def fit_category_codes(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Build the encoding table for string columns: column_name, category, code and row_count.

    Each column's categories are numbered from 0 in code point order, with nulls last. Unlike `StringIndexer`
    labels, the table stays distributed, so it supports columns of any cardinality.
    """
    unpivoted_df = df.unpivot([], list(columns), "column_name", "category")
    counts = unpivoted_df.groupBy("column_name", "category").agg(
        count("*").alias("row_count")
    )
    codes = with_group_row_number(
        counts, "code", "column_name", asc_nulls_last("category"), start=0
    )
    return codes.select("column_name", "category", col("code").cast("int"), "row_count")


def label_encode(
    df: DataFrame, codes: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Add label-encoded columns, using -1 for unseen categories. `columns` maps input names to output names."""

    def null_safe_key(col_name: str) -> Column:
        # Null is also a category, so it needs a join key that matches itself and cannot collide with a real value.
        return coalesce(concat(lit("="), col_name), lit("null"))

    encoded_df = keyed_df = df.withColumns(
        {f"_{column}": null_safe_key(column) for column in columns}
    )
    for column, output_col in columns.items():
        lookup_df = (
            codes.filter(col("column_name") == column)
            .select(null_safe_key("category"), "code")
            .toDF(f"_{column}", output_col)
        )
        encoded_df = lookup_join(encoded_df, lookup_df, f"_{column}", source=keyed_df)
    return encoded_df.select(*df.columns, *columns.values()).fillna(
        UNSEEN_CATEGORY, subset=list(columns.values())
    )


def fit_medians(df: DataFrame, columns: Collection[str]) -> dict[str, float | None]:
    """Return the exact median of each double column, or None for a column with no non-null values."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "value")
    medians = exact_quantiles(unpivoted_df, "column_name", "value", {"median": 0.5})
    return dict.fromkeys(columns) | {
        row.column_name: row["median"] for row in medians.collect()
    }


def standardize(
    df: DataFrame, columns: Collection[str], fit_on: DataFrame | None = None
) -> DataFrame:
    """Replace each column with its z-score; constant columns become 0.

    The mean and standard deviation are computed eagerly from `fit_on`, which defaults to `df`. This uses the
    population standard deviation, whereas MLlib's `StandardScaler` uses the sample standard deviation.
    """
    stat_exprs = (
        struct(avg(name), when(has_variation(name), stddev_pop(name)))
        for name in columns
    )
    stats = (df if fit_on is None else fit_on).agg(*stat_exprs).first()
    return df.withColumns(
        {
            name: (
                (col(name) - mean) / stddev
                if stddev and math.isfinite(stddev)
                else lit(0.0)
            )
            for name, (mean, stddev) in zip(columns, stats)
        }
    )


def assign_train_test_split(
    df: DataFrame, key: str, seed: int = SEED, test_fraction: Fraction = TEST_FRACTION
) -> Column:
    """Return a column labeling exactly `test_fraction` of the rows (rounded up) 'test' and the rest 'train'.

    Test rows have the lowest hashes of the unique integer key, so only the hash threshold is needed and no rows
    are shuffled. `randomSplit` would give approximate sizes and assignments that depend on partitioning.
    """
    key_hash = stable_hash(seed, key)
    test_count = math.ceil(df.count() * test_fraction)
    if not test_count:
        return lit("train")
    return when(key_hash <= nth_smallest(df, key_hash, test_count), "test").otherwise(
        "train"
    )
