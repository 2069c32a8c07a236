"""Consecutive row numbers and running totals that avoid shuffling a whole table or group into one task.

Rows are split into ordered blocks. A window computes the cumulative sum within each block, and the total of the
preceding blocks is added as an offset. Blocks derive from keys or materialized positions, so results are
deterministic across task retries.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
)
from pyspark.sql.types import IntegralType

from venturelake.operators.joins import can_broadcast
from venturelake.runtime import materialize, create_small_dataframe
from venturelake.schemas import BIGINT, columns

_BLOCK_BITS = 14
_MAX_BROADCAST_BLOCKS = 20_000
_MIN_BLOCK_ROWS = 16

# `monotonically_increasing_id` stores the row counter in this many low bits and the partition ID in the high bits.
ROW_COUNTER_BITS = 33

_OFFSETS_SCHEMA = columns(_block=BIGINT, _offset=BIGINT)


def with_row_number(
    df: DataFrame, output_col: str, key: Column | str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers beginning at `start`, ordered by a unique key."""
    return with_running_total(df, output_col, lit(1), key, base=start - 1)


def with_running_total(
    df: DataFrame,
    output_col: str,
    weight: Column | str,
    key: Column | str,
    base: int = 0,
) -> DataFrame:
    """Add the inclusive running total of the integer `weight`, offset by `base` and ordered by a unique key.

    Integer keys are assigned to blocks by their high bits, which caps each block at 16,384 rows regardless of key
    distribution. Block totals are computed eagerly, in a pass that reads only the key and weight. Non-integer keys,
    and sparse keys that produce many nearly empty blocks, require sorting and materializing the data first.
    """
    positioned_df = df.withColumn(
        "_position", col(key) if isinstance(key, str) else key
    )
    block_id = shiftright("_position", _BLOCK_BITS)
    is_integer = isinstance(positioned_df.schema["_position"].dataType, IntegralType)
    if (
        not is_integer
        or (
            offsets := _compute_block_offsets(
                positioned_df, block_id, weight, _MIN_BLOCK_ROWS
            )
        )
        is None
    ):
        positioned_df = _with_sort_position(df, key)
        offsets = _compute_block_offsets(positioned_df, block_id, weight)
    positioned_df = positioned_df.withColumn("_block", block_id)
    cumulative_df = positioned_df.withColumn(
        "_so_far", F.sum(weight).over(_cumulative_window("_position", "_block"))
    )
    return cumulative_df.join(offsets, "_block", "left").select(
        *df.columns, (col("_offset") + col("_so_far") + base).alias(output_col)
    )


def with_group_row_number(
    df: DataFrame,
    output_col: str,
    group_col: str,
    order_by: Column | str,
    start: int = 1,
) -> DataFrame:
    """Add row numbers beginning at `start` within each non-null group; see `with_group_totals`."""
    totals_df = with_group_totals(df, group_col, lit(1), order_by)
    return totals_df.select(
        *df.columns, (col("running_total") + (start - 1)).alias(output_col)
    )


def with_group_totals(
    df: DataFrame, group_col: str, weight: Column | str, order_by: Column | str
) -> DataFrame:
    """Add the `running_total` and `group_total` of `weight` within each non-null group.

    Blocks are the partitions produced by sorting on `group_col` and `order_by`. A large group spans many
    partitions, and only its per-partition subtotals are shuffled into a single task.
    """
    positioned_df = _with_sort_position(df, group_col, order_by).withColumn(
        "_block", shiftright("_position", ROW_COUNTER_BITS)
    )
    block_totals = positioned_df.groupBy(group_col, "_block").agg(
        F.sum(weight).alias("_weight")
    )
    offsets = block_totals.select(
        group_col,
        "_block",
        (
            F.sum("_weight").over(_cumulative_window("_block", group_col))
            - col("_weight")
        ).alias("_offset"),
        F.sum("_weight").over(Window.partitionBy(group_col)).alias("group_total"),
    )
    cumulative_df = positioned_df.withColumn(
        "_so_far",
        F.sum(weight).over(_cumulative_window("_position", group_col, "_block")),
    )
    return cumulative_df.join(offsets, [group_col, "_block"]).select(
        *df.columns,
        (col("_offset") + col("_so_far")).alias("running_total"),
        "group_total",
    )


def get_max_id(df: DataFrame, id_col: Column | str, default: int = 0) -> int:
    """Return the maximum ID, from which new IDs continue, or `default` if there is none."""
    return df.agg(coalesce(F.max(id_col), lit(default))).first()[0]


def _cumulative_window(order_by: str, *partition_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _with_sort_position(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a `_position` column that increases in sort order.

    The result is materialized because range partition boundaries change each time the sort runs.
    """
    return materialize(
        df.orderBy(*order_by).withColumn("_position", monotonically_increasing_id())
    )


def _compute_block_offsets(
    df: DataFrame, block_id: Column, weight: Column | str, min_avg_rows: int = 0
) -> DataFrame | None:
    """Compute each block's offset: the total weight of all preceding blocks.

    If there are too many blocks to broadcast, compute the offsets recursively, or return None when the sampled
    blocks average fewer than `min_avg_rows` rows.
    """
    block_totals = df.groupBy(block_id.alias("block")).agg(
        F.sum(weight).alias("weight"), count("*").alias("rows")
    )
    if not can_broadcast(block_totals):
        block_totals = materialize(block_totals)
    first_blocks = block_totals.orderBy("block").take(_MAX_BROADCAST_BLOCKS + 1)
    weights = {row.block: row.weight for row in first_blocks}
    if None in weights:
        raise ValueError("Rows cannot be numbered by a key that is null")
    if len(first_blocks) > _MAX_BROADCAST_BLOCKS:
        if sum(row.rows for row in first_blocks) < min_avg_rows * len(first_blocks):
            return None
        cumulative_df = with_running_total(block_totals, "through", "weight", "block")
        return cumulative_df.select("block", col("through") - col("weight")).toDF(
            *_OFFSETS_SCHEMA.names
        )
    block_ids = sorted(weights)
    offsets = accumulate((weights[block] for block in block_ids), initial=0)
    return broadcast(
        create_small_dataframe(
            block_totals.sparkSession, _OFFSETS_SCHEMA, zip(block_ids, offsets)
        )
    )
