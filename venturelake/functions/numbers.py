"""Numeric functions that return null for undefined results instead of NaN, infinity or an error."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    covar_pop,
    lit,
    rint,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
)

# Default seed for all random operations.
SEED = 42

# Dollar amounts below this limit fit in decimal(17,0) when converted to cents.
_MAX_AMOUNT_FOR_CENTS = 1e14


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    value = col(value) if isinstance(value, str) else value
    return when(F.abs(value) < math.inf, value)


def is_positive(value: Column | str) -> Column:
    """Return true for finite positive values, otherwise false. A plain `> 0` would accept NaN."""
    return coalesce(finite_or_null(value) > 0, lit(False))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null when the result is undefined."""
    return finite_or_null(try_divide(numerator, denominator))


def round_even(value: Column, digits: int = 0) -> Column:
    """Round half to even on `value * 10**digits` in double precision, matching NumPy and pandas.

    Spark's `bround` uses a double's decimal string representation, so it differs for values such as 1.015.
    """
    scale = 10.0**digits
    return finite_or_null(rint(value * scale) / scale)


def to_count(value: Column) -> Column:
    """Truncate toward zero to a 32-bit integer, returning null on overflow."""
    return value.try_cast("int")


def _round_to_cents(amount: Column) -> Column:
    return when(F.abs(amount) < _MAX_AMOUNT_FOR_CENTS, rint(amount * 100)).otherwise(
        0.0
    )


def to_decimal_cents(amount_col: str) -> Column:
    """Convert dollars to whole cents, as a decimal that can be summed without rounding error."""
    return _round_to_cents(col(amount_col)).cast("bigint").cast("decimal(17,0)")


def dollar_remainder(amount_col: str) -> Column:
    """Return the dollar amount not captured by `to_decimal_cents`, which is exactly zero for typical amounts."""
    return col(amount_col) - _round_to_cents(col(amount_col)) / 100


def cents_to_dollars(cents: Column, remainder: Column) -> Column:
    """Combine the sums of `to_decimal_cents` and `dollar_remainder` into a dollar amount."""
    return cents.cast("double") / 100 + remainder


def sum_money(amount_col: str) -> Column:
    """Aggregate function: sum monetary amounts, returning 0 if there are none.

    Cents are summed exactly so that thresholds and ties do not depend on partitioning.
    """
    return coalesce(
        cents_to_dollars(
            F.sum(to_decimal_cents(amount_col)), F.sum(dollar_remainder(amount_col))
        ),
        lit(0.0),
    )


def has_variation(value: Column | str) -> Column:
    """Aggregate function: check whether values differ. Avoids variance, which can be nonzero for equal doubles."""
    return F.min(value) < F.max(value)


def correlation(x_col: str, y_col: str) -> Column:
    """Aggregate function: return the Pearson correlation of two non-null columns, or null if either is constant."""
    stddev_product = stddev_pop(x_col) * stddev_pop(y_col)
    return when(
        has_variation(x_col) & has_variation(y_col),
        safe_divide(covar_pop(x_col, y_col), stddev_product),
    )


def stable_hash(seed: int, key: str) -> Column:
    """Return a uniform 64-bit hash of seed and key, stable across task retries. Integer keys never collide."""
    return xxhash64(lit(seed), key)
