"""Array helpers built on Spark's higher-order functions, evaluated per row in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    concat,
    element_at,
    flatten,
    least,
    lit,
    sequence,
    size,
    transform,
    when,
    zip_with,
)

_BLOCK_SIZES = (2048, 16)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a higher-order function."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def scan_array(
    values: Column, initial: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return the prefix scan of `values`: `initial` followed by each accumulated result, as in a running sum.

    Spark copies the accumulated array at every step, so a single `aggregate` would take quadratic time. Instead, each
    level stores only the accumulator at the start of each block and recurses into smaller blocks. Only the innermost
    blocks store every result. Values are always combined in order, so `combine` need not be associative.
    """

    def scan(arr: Column) -> Column:
        def combine_at(acc: Column, index: Column) -> Column:
            return combine(acc, arr[index])

        def scan_range(
            start: Column, stop: Column, start_acc: Column, block_sizes: tuple[int, ...]
        ) -> Column:
            if not block_sizes:
                return F.slice(
                    _scan_block(sequence(start, stop - 1), start_acc, combine_at),
                    2,
                    stop - start,
                )
            block_size = block_sizes[0]

            def reduce_block(acc: Column, block_end: Column) -> Column:
                return aggregate(
                    sequence(block_end - block_size, block_end - 1), acc, combine_at
                )

            def scan_subrange(block_start: Column, acc: Column) -> Column:
                return scan_range(
                    block_start,
                    least(block_start + block_size, stop),
                    acc,
                    block_sizes[1:],
                )

            block_starts = sequence(start, stop - 1, lit(block_size))
            block_start_accs = _scan_block(
                array_remove(block_starts, start), start_acc, reduce_block
            )
            return flatten(zip_with(block_starts, block_start_accs, scan_subrange))

        result = concat(
            array(initial), scan_range(lit(0), size(arr), initial, _BLOCK_SIZES)
        )
        return when(size(arr) > 0, result).otherwise(array(initial))

    return let(values, scan)


def _scan_block(
    values: Column, initial: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute `scan_array` with a single `aggregate`. Suitable only for small arrays."""

    def append_result(acc: Column, value: Column) -> Column:
        return concat(acc, array(combine(element_at(acc, -1), value)))

    return aggregate(values, array(initial), append_result)
