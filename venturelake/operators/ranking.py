"""Top-k selection, ranking and share-of-total calculations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from venturelake.functions.numbers import safe_divide
from venturelake.operators.joins import lookup_join
from venturelake.operators.numbering import with_running_total


def top_k(df: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    """Return the first k rows in the given order, with `rank` as the first column.

    Each task keeps only its local top k, and the ranking window processes at most k rows.
    """
    return (
        df.orderBy(*order_by)
        .limit(k)
        .select(row_number().over(Window.orderBy(*order_by)).alias("rank"), "*")
    )


def with_rank(df: DataFrame, output_col: str, value: Column) -> DataFrame:
    """Add the 1-based ascending rank of `value`, which must not be null. Ties share a rank, as in SQL `RANK`."""
    keyed_df = df.withColumn("_value", value)
    counts = with_running_total(
        keyed_df.groupBy("_value").count(), "through", "count", "_value"
    )
    ranks = counts.select(
        "_value", (col("through") - col("count") + 1).alias(output_col)
    )
    return lookup_join(keyed_df, ranks, "_value").drop("_value")


def scalar_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return a global aggregate as a scalar subquery that can be used in any DataFrame."""
    return df.agg(agg_expr).scalar()


def with_share(aggregated_df: DataFrame, measure: str) -> DataFrame:
    """Add `share`, each row's fraction of the measure's total.

    Spark computes the input aggregation once and reuses it for both the rows and the total.
    """
    return aggregated_df.withColumn(
        "share", safe_divide(measure, scalar_aggregate(aggregated_df, F.sum(measure)))
    )
