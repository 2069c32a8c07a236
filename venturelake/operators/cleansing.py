"""Row-level cleaning, deduplication by key, and DataFrame unions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, desc, explode, isnotnull, lit
from pyspark.sql.types import StructType

from venturelake.functions.numbers import finite_or_null
from venturelake.schemas import DOUBLE, ROW_ORDER, SOURCE_SYSTEMS


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, in schema order, and cast them to the declared types."""
    return df.selectExpr(
        *(
            f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        )
    )


def tag_source(df: DataFrame, source: str) -> DataFrame:
    """Add a `source_system` column identifying the upstream system for `source`."""
    return df.withColumn("source_system", lit(SOURCE_SYSTEMS[source]))


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in all double columns, so missing values are always null."""
    double_cols = [field.name for field in df.schema if field.dataType == DOUBLE]
    return (
        df.withColumns({name: finite_or_null(name) for name in double_cols})
        if double_cols
        else df
    )


def add_column_and_drop_nulls(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column from an expensive expression and drop rows where it is null.

    Predicate pushdown would inline a regular column's expression into the filter and evaluate it twice.
    Wrapping it in a generator (`explode`) prevents this.
    """
    return df.withColumn(col_name, explode(array(expr))).filter(isnotnull(col_name))


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to `order_by` (default: lowest `row_order`).

    Spark plans this as a window group limit on both sides of the shuffle. Each map task emits only its first
    row per key, so even a hot key with a third of all rows sends just one row per task to the window.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*order_by or [ROW_ORDER])
    )
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def latest_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `order_by` values."""
    return first_per_key(df, keys, *map(desc, order_by))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def row_counts(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of every table in a single job."""
    names_df = union_by_name(
        df.select(lit(name).alias("name")) for name, df in tables.items()
    )
    return dict.fromkeys(tables, 0) | dict(names_df.groupBy("name").count().collect())
