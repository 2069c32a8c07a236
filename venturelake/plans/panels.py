"""Dashboard KPIs and chart tables, computed from the deals in `plans.stars` and the revenue reports.

Groups with a null key are excluded, keys are compared exactly, and ties are broken by ascending key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    row_number,
    try_divide,
    xxhash64,
)

from venturelake.functions.dates import period_label
from venturelake.functions.numbers import round_even, sum_money
from venturelake.operators.cleansing import union_by_name
from venturelake.operators.quantiles import QUARTILES, box_plot
from venturelake.operators.ranking import top_k, with_share

_REVENUE_KPIS = ("monthly_revenue", "ltv_cac_ratio", "runway_months")

# 2**14 HLL registers give a 0.8% standard error; the quantile sketch's relative rank error is 1 / accuracy.
_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 1_000


def funding_kpis(deals: DataFrame) -> DataFrame:
    """Return one row of funding totals, averages, and distinct counts of startups and investor names."""
    return deals.agg(
        sum_money("amount_raised").alias("total_funding"),
        count("*").alias("total_deals"),
        try_divide(sum_money("amount_raised"), count("*")).alias("avg_deal_size"),
        avg("valuation").alias("avg_valuation"),
        count_distinct("startup_id").alias("unique_startups"),
        count_distinct("investor_name").alias("unique_investors"),
    )


def revenue_totals(reports: DataFrame, *group_columns: Column | str) -> DataFrame:
    """Pre-aggregate dated reports or revenue facts into the per-group counts and sums needed for the revenue KPIs.

    Aggregating by startup before a join leaves one row per startup, regardless of its number of reports.
    """
    return reports.groupBy(*group_columns).agg(
        count("*").alias("reports"),
        *(F.sum(name).alias(f"{name}_sum") for name in _REVENUE_KPIS),
        *(count(name).alias(f"{name}_count") for name in _REVENUE_KPIS),
    )


def revenue_kpi_aggregates() -> list[Column]:
    """Build the three revenue KPI aggregates over `revenue_totals`. Ratios use their stored, rounded values."""
    return [
        try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(f"avg_{name}")
        for name in _REVENUE_KPIS
    ]


def revenue_kpis(totals: DataFrame) -> DataFrame:
    """Aggregate `revenue_totals` into one row with the report count and mean revenue, LTV/CAC ratio and runway."""
    return totals.agg(
        coalesce(F.sum("reports"), lit(0)).alias("report_count"),
        *revenue_kpi_aggregates(),
    )


def kpi_row(deals: DataFrame, revenue_facts: DataFrame) -> DataFrame:
    """Combine the funding and revenue KPIs into one row."""
    kpis = union_by_name(
        [funding_kpis(deals), revenue_kpis(revenue_totals(revenue_facts))]
    )
    return kpis.agg(*(F.max(name).alias(name) for name in kpis.columns))


def funding_by(deals: DataFrame, *group_columns: str) -> DataFrame:
    """Compute `total_funding` and `deal_count` per group. Spark prunes either aggregate if it is unused."""
    totals = deals.groupBy(*group_columns).agg(
        sum_money("amount_raised").alias("total_funding"),
        count("*").alias("deal_count"),
    )
    return totals.dropna(subset=list(group_columns))


def funding_by_industry(deals: DataFrame) -> DataFrame:
    """Compute total funding, rounded to whole dollars, and deal count per industry."""
    return funding_by(deals, "industry").withColumn(
        "total_funding", round_even(col("total_funding"))
    )


def industry_participation(deals: DataFrame) -> DataFrame:
    """Compute deal count, total funding, and distinct counts of startups and investor ids per industry."""
    industries = deals.groupBy("industry").agg(
        count("*").alias("deal_count"),
        sum_money("amount_raised").alias("total_funding"),
        count_distinct("startup_id").alias("unique_startups"),
        count_distinct("investor_id").alias("unique_investors"),
    )
    return industries.dropna(subset="industry")


def top_industries(deals: DataFrame, k: int = 5) -> DataFrame:
    """Return the top k industries by total funding."""
    return top_k(funding_by_industry(deals), k, desc("total_funding"), "industry")


def industry_ranking(deals: DataFrame, k: int = 8) -> DataFrame:
    """Return the top k industries by total funding, with an ascending `sort_order` for the bar chart."""
    top_funded = (
        funding_by(deals, "industry")
        .orderBy(desc("total_funding"), "industry")
        .limit(k)
    )
    sort_order = row_number().over(Window.orderBy("total_funding", "industry"))
    return top_funded.select(
        sort_order.alias("sort_order"), "industry", "total_funding"
    )


def quarterly_funding(deals: DataFrame) -> DataFrame:
    """Compute total funding for each calendar quarter that has a deal, in chronological order."""
    quarters = funding_by(deals, "year", "quarter").orderBy("year", "quarter")
    return quarters.select(
        "year",
        "quarter",
        period_label("year", "quarter").alias("period"),
        "total_funding",
    )


def round_type_distribution(deals: DataFrame) -> DataFrame:
    """Compute the count and share of deals per round type."""
    return with_share(
        funding_by(deals, "round_type").drop("total_funding"), "deal_count"
    )


def funding_by_investor_type(deals: DataFrame) -> DataFrame:
    """Compute total funding per investor type, attributing each round entirely to its lead investor."""
    return funding_by(deals, "investor_type").drop("deal_count")


def multiple_by_stage(deals: DataFrame) -> DataFrame:
    """Compute box plot statistics of the valuation multiple per startup stage."""
    return box_plot(deals, "stage", "valuation_multiple")


def top_countries(deals: DataFrame, k: int = 5) -> DataFrame:
    """Return the top k headquarters countries by deal count."""
    counts = funding_by(deals, "headquarters_country").drop("total_funding")
    return top_k(counts, k, desc("deal_count"), "headquarters_country")


def funding_by_business_model(deals: DataFrame) -> DataFrame:
    """Compute total funding and share of funding per business model."""
    return with_share(
        funding_by(deals, "business_model").drop("deal_count"), "total_funding"
    )


def approx_participants(deals: DataFrame) -> DataFrame:
    """Estimate distinct counts of startups and investor names per quarter and overall (period 'all').

    Only one fixed-size HLL sketch per task and quarter is shuffled, and the overall row merges those sketches.
    Names are hashed first because the sketch ignores empty strings.
    """
    quarters = deals.groupBy("year", "quarter").agg(
        count("*").alias("deal_count"),
        hll_sketch_agg("startup_id", _SKETCH_BITS).alias("startups"),
        hll_sketch_agg(xxhash64("investor_name"), _SKETCH_BITS).alias("investors"),
    )
    overall = quarters.agg(
        lit("all").alias("period"),
        coalesce(F.sum("deal_count"), lit(0)).alias("deal_count"),
        hll_union_agg("startups").alias("startups"),
        hll_union_agg("investors").alias("investors"),
    )
    return union_by_name(
        [quarters.withColumn("period", period_label("year", "quarter")), overall]
    ).select(
        "period",
        "deal_count",
        hll_sketch_estimate("startups").alias("approx_startups"),
        hll_sketch_estimate("investors").alias("approx_investors"),
    )


def approx_valuation_quartiles(deals: DataFrame) -> DataFrame:
    """Estimate valuation quartiles per stage and overall, in a single pass with bounded memory."""
    approx_quartiles = percentile_approx(
        "valuation", list(QUARTILES.values()), _QUANTILE_ACCURACY
    )
    stats = (
        deals.filter(isnotnull("valuation"))
        .rollup("stage")
        .agg(
            (grouping("stage") == 1).alias("is_total"),
            count("*").alias("value_count"),
            approx_quartiles.alias("quartiles"),
        )
    )
    return stats.filter(
        (col("value_count") > 0) & (col("is_total") | isnotnull("stage"))
    ).select(
        "is_total",
        coalesce("stage", lit("all")).alias("stage"),
        "value_count",
        *(col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)),
    )
