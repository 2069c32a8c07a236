"""The two denormalized tables used by all reports and models: deals and revenue reports.

Each can be built from the published warehouse or directly from the sources, with identical results. Building
from the sources skips the surrogate keys, which no report exposes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import month, quarter, year

from venturelake.functions.numbers import SEED
from venturelake.operators.joins import lookup_join
from venturelake.plans.cleaned import (
    clean_investors,
    clean_startups,
    clean_dated_reports,
    clean_dated_rounds,
)
from venturelake.plans.warehouse import dim_investor, assign_random_investors
from venturelake.runtime import materialize
from venturelake.schemas import (
    APPENDED_REVENUE_FACTS_SCHEMA,
    REVENUE_MEASURES,
    get_surrogate_key_column,
)

_ROUND_COLUMNS = (
    "funding_id",
    "round_type",
    "amount_raised",
    "valuation",
    "valuation_multiple",
    "number_of_investors",
)
_REVENUE_FACT_COLUMNS = (
    "metric_id",
    *REVENUE_MEASURES,
    "ltv_cac_ratio",
    "runway_months",
)
_DATE_COLUMNS = ("date", "month", "year", "quarter")
_STARTUP_COLUMNS = (
    "startup_id",
    "company_name",
    "industry",
    "business_model",
    "employee_count",
    "headquarters_country",
    "stage",
)
_REPORT_STARTUP_COLUMNS = ("company_name", "industry", "stage")
_INVESTOR_COLUMNS = (
    "investor_name",
    "investor_type",
    "investment_focus",
    "investor_id",
)

DEAL_COLUMNS = (*_ROUND_COLUMNS, *_DATE_COLUMNS, *_STARTUP_COLUMNS, *_INVESTOR_COLUMNS)
REPORT_COLUMNS = (
    *_REVENUE_FACT_COLUMNS,
    "date",
    "month",
    "year",
    *_REPORT_STARTUP_COLUMNS,
)


def funding_star(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Return the deals: funding facts that have an investor, joined to the date, startup and investor dimensions."""
    joined = _join_dimensions(
        warehouse,
        "fact_funding",
        dim_date=_DATE_COLUMNS,
        dim_startup=_STARTUP_COLUMNS,
        dim_investor=_INVESTOR_COLUMNS,
    )
    return joined.select(*DEAL_COLUMNS)


def revenue_star(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Join the revenue facts to the date and startup dimensions."""
    return _join_dimensions(
        warehouse,
        "fact_revenue",
        dim_date=_DATE_COLUMNS,
        dim_startup=_REPORT_STARTUP_COLUMNS,
    ).select(*REPORT_COLUMNS)


def dated_revenue_facts(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Return the revenue facts with `date` in place of `date_key`."""
    return _join_dimensions(warehouse, "fact_revenue", dim_date=("date",)).select(
        *APPENDED_REVENUE_FACTS_SCHEMA.names
    )


def deals_from_sources(
    rounds: DataFrame, startups: DataFrame, investors: DataFrame, seed: int = SEED
) -> DataFrame:
    """Build the rows of `funding_star` from raw source tables.

    If `rounds` has no `investor_id` column, investors get the same random assignment as in the warehouse load.
    """
    startup_lookup = clean_startups(startups).select(*_STARTUP_COLUMNS)
    joined = lookup_join(
        clean_dated_rounds(rounds), startup_lookup, "startup_id", "inner", source=rounds
    )
    if "investor_id" in rounds.columns:
        joined = lookup_join(
            joined,
            clean_investors(investors).select(*_INVESTOR_COLUMNS),
            "investor_id",
            "inner",
            source=rounds,
        )
    else:
        investor_lookup = materialize(
            dim_investor(investors).select("investor_key", *_INVESTOR_COLUMNS)
        )
        assignments = assign_random_investors(
            rounds.select("funding_id"), investor_lookup, seed
        )
        joined = lookup_join(
            assign_random_investors(joined, investor_lookup, seed),
            investor_lookup,
            "investor_key",
            "inner",
            source=assignments,
        )
    return _with_date_parts(joined).select(*DEAL_COLUMNS)


def reports_from_sources(reports: DataFrame, startups: DataFrame) -> DataFrame:
    """Build the rows of `revenue_star` from raw source tables."""
    startup_lookup = clean_startups(startups).select(
        "startup_id", *_REPORT_STARTUP_COLUMNS
    )
    joined = lookup_join(
        clean_dated_reports(reports),
        startup_lookup,
        "startup_id",
        "inner",
        source=reports,
    )
    return _with_date_parts(joined).select(*REPORT_COLUMNS)


def _join_dimensions(
    warehouse: Mapping[str, DataFrame], fact_table: str, **dimensions: tuple[str, ...]
) -> DataFrame:
    joined = facts = warehouse[fact_table]
    for dimension, columns in dimensions.items():
        join_key = get_surrogate_key_column(dimension)
        joined = lookup_join(
            joined,
            warehouse[dimension].select(join_key, *columns),
            join_key,
            "inner",
            source=facts,
        )
    return joined


def _with_date_parts(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"month": month("date"), "year": year("date"), "quarter": quarter("date")}
    )
