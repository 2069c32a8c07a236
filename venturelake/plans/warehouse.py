"""Dimension tables, fact tables and key constraints of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, nullifzero, pmod

from venturelake.functions.numbers import SEED, stable_hash
from venturelake.operators.cleansing import conform_to_schema, tag_source
from venturelake.operators.constraints import Key
from venturelake.operators.joins import lookup_join
from venturelake.operators.numbering import with_row_number
from venturelake.operators.ranking import scalar_aggregate
from venturelake.plans.calendar import Calendar
from venturelake.plans.cleaned import (
    clean_accelerators,
    clean_investors,
    clean_quotes,
    clean_rounds,
    clean_startups,
    clean_dated_reports,
)
from venturelake.runtime import materialize
from venturelake.schemas import ROW_ORDER, WAREHOUSE_SCHEMAS, get_surrogate_key_column

WAREHOUSE_KEYS = (
    Key("dim_startup", "startup_key", referenced_by=("fact_funding", "fact_revenue")),
    Key("dim_startup", "startup_id"),
    Key("dim_investor", "investor_key", referenced_by=("fact_funding",)),
    Key("dim_investor", "investor_id"),
    Key("dim_accelerator", "accelerator_key"),
    Key("dim_accelerator", "accelerator_id"),
    Key("dim_date", "date_key", referenced_by=("fact_funding", "fact_revenue")),
    Key("dim_date", "date"),
    Key("fact_funding", "funding_key"),
    Key("fact_funding", "funding_id"),
    Key("fact_revenue", "revenue_key"),
    Key("fact_revenue", "metric_id"),
    Key("fact_market_data", "market_key"),
)


def dim_startup(startups: DataFrame) -> DataFrame:
    """Clean the startups and assign surrogate keys 1..n in id order."""
    return _with_surrogate_key("dim_startup", clean_startups(startups), "startup_id")


def dim_investor(investors: DataFrame) -> DataFrame:
    """Clean the investors and assign surrogate keys 1..n in id order."""
    return _with_surrogate_key(
        "dim_investor", clean_investors(investors), "investor_id"
    )


def dim_accelerator(accelerators: DataFrame) -> DataFrame:
    """Clean the accelerator cohorts and assign surrogate keys 1..n in file order."""
    return _with_surrogate_key(
        "dim_accelerator", clean_accelerators(accelerators), ROW_ORDER
    )


def fact_funding(
    rounds: DataFrame,
    startups: DataFrame,
    investors: DataFrame,
    calendar: Calendar,
    seed: int = SEED,
) -> DataFrame:
    """Build the funding facts from materialized `clean_rounds`, with surrogate keys 1..n in id order.

    `startups` and `investors` are the dimension tables.
    """
    return _with_surrogate_key(
        "fact_funding",
        calendar.keyed(resolve_clean_rounds(rounds, startups, investors, seed)),
        "funding_id",
    )


def fact_revenue(
    reports: DataFrame, startups: DataFrame, calendar: Calendar
) -> DataFrame:
    """Build the revenue facts, with surrogate keys 1..n in id order. `startups` is the dimension table."""
    return _with_surrogate_key(
        "fact_revenue", calendar.keyed(resolve_reports(reports, startups)), "metric_id"
    )


def fact_market_data(quotes: DataFrame, order: str = ROW_ORDER) -> DataFrame:
    """Build one fact per quote, with surrogate keys 1..n in the given order."""
    return _with_surrogate_key("fact_market_data", clean_quotes(quotes), order)


def resolve_rounds(
    rounds: DataFrame, startups: DataFrame, investors: DataFrame, seed: int = SEED
) -> DataFrame:
    """Clean and materialize the raw rounds, then apply `resolve_clean_rounds`."""
    return resolve_clean_rounds(
        materialize(clean_rounds(rounds)), startups, investors, seed
    )


def resolve_clean_rounds(
    rounds: DataFrame, startups: DataFrame, investors: DataFrame, seed: int = SEED
) -> DataFrame:
    """Look up the startup and investor keys for materialized `clean_rounds`.

    Rounds with no date or an unknown startup are dropped. An unknown investor yields a null key.
    If the source has no `investor_id` column, investors are assigned at random.
    """
    valid_rounds = tag_source(
        _with_startup_key(rounds.dropna(subset="date"), startups, rounds),
        "funding_rounds",
    )
    if "investor_id" not in rounds.columns:
        return assign_random_investors(valid_rounds, investors, seed)
    return lookup_join(
        valid_rounds,
        investors.select("investor_id", "investor_key"),
        "investor_id",
        source=rounds,
    )


def resolve_reports(reports: DataFrame, startups: DataFrame) -> DataFrame:
    """Look up each report's `startup_key`, dropping reports with no valid date or an unknown startup."""
    return tag_source(
        _with_startup_key(clean_dated_reports(reports), startups, reports),
        "revenue_metrics",
    )


def assign_random_investors(
    rounds: DataFrame, investors: DataFrame, seed: int = SEED
) -> DataFrame:
    """Assign each round an `investor_key` sampled uniformly from the dimension, or null if the dimension is empty.

    The assignment is synthetic: it makes the star join possible, but does not reflect who actually invested.
    """
    investor_count = nullifzero(scalar_aggregate(investors, count("*")))
    return rounds.withColumn(
        "investor_key", pmod(stable_hash(seed, "funding_id"), investor_count) + 1
    )


def _with_startup_key(
    facts: DataFrame, startups: DataFrame, source: DataFrame
) -> DataFrame:
    return lookup_join(
        facts,
        startups.select("startup_id", "startup_key"),
        "startup_id",
        "inner",
        source=source,
    )


def _with_surrogate_key(table: str, df: DataFrame, order: str) -> DataFrame:
    return conform_to_schema(
        with_row_number(df, get_surrogate_key_column(table), order),
        WAREHOUSE_SCHEMAS[table],
    )
