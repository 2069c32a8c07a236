"""Derived business metrics. Each returns null when the result is undefined."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_divide, when

from venturelake.functions.numbers import round_even

# A startup is labelled successful if it is in one of these stages and has raised more than this many dollars.
SUCCESS_STAGES = ("Series B", "Series C", "Growth")
SUCCESS_MIN_RAISED = 5_000_000


def valuation_multiple(valuation: Column | str, amount: Column | str) -> Column:
    """Return the ratio of valuation to amount raised, rounded to 2 decimals."""
    return round_even(try_divide(valuation, amount), 2)


def ltv_cac_ratio(
    lifetime_value: Column | str, acquisition_cost: Column | str
) -> Column:
    """Return the ratio of customer lifetime value to acquisition cost, rounded to 2 decimals."""
    return round_even(try_divide(lifetime_value, acquisition_cost), 2)


def runway_months(revenue: Column | str, burn: Column | str) -> Column:
    """Return the months of burn covered by annual revenue, rounded to 1 decimal. Null revenue is treated as 0.

    The sources have no cash balance, so this differs from the standard cash / burn definition.
    """
    return round_even(try_divide(coalesce(revenue, lit(0.0)), burn) * 12, 1)


def market_cap_billions(market_cap: Column) -> Column:
    """Convert market capitalization to billions, rounded to 2 decimals."""
    return round_even(market_cap / 1e9, 2)


def percent_change(first: Column, last: Column) -> Column:
    """Return the percentage change from the first price to the last, rounded to 2 decimals."""
    return round_even(try_divide(last - first, first) * 100, 2)


def average_deal_size(total: Column | str, deals: Column | str) -> Column:
    """Return the average amount per deal, rounded to 2 decimals."""
    return round_even(try_divide(total, deals), 2)


def success_label(
    stage: Column,
    total_raised: Column,
    stages: Sequence[str] = SUCCESS_STAGES,
    min_raised: float = SUCCESS_MIN_RAISED,
) -> Column:
    """Return 1 if the startup is in one of `stages` and raised more than `min_raised`, otherwise 0."""
    return when(stage.isin(*stages) & (total_raised > min_raised), 1).otherwise(0)
