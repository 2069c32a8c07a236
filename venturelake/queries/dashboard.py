"""Queries for the individual dashboard KPIs and panels, and for the full dashboard build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venturelake.jobs.dashboard import build_dashboard, get_dashboard_metrics
from venturelake.plans import panels
from venturelake.plans.cleaned import clean_dated_reports
from venturelake.queries.common import (
    DEAL_SOURCES,
    read_deals,
    create_scratch_warehouse,
)
from venturelake.queries.sql_parts import WITH_CLEAN, sum_money_sql, round_sql
from venturelake.runtime import create_scratch_folder
from venturelake.sources.catalog import Sources


def _totals_by_sql(group_column: str) -> str:
    return f"""(
        SELECT {group_column}, {sum_money_sql("amount_raised")} AS total_funding, count(*) AS deal_count
        FROM deal WHERE {group_column} IS NOT NULL GROUP BY {group_column})"""


def funding_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return total funding, deal count, average deal size and valuation, and distinct startup and investor counts."""
    return panels.funding_kpis(read_deals(spark, folder))


FUNDING_KPIS_SQL = f"""{WITH_CLEAN}
SELECT {sum_money_sql("amount_raised")} AS total_funding, count(*) AS total_deals, avg(amount_raised) AS avg_deal_size,
    avg(valuation) AS avg_valuation, count(DISTINCT startup_id) AS unique_startups,
    count(DISTINCT investor_name) AS unique_investors
FROM deal"""


def revenue_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the revenue report count and the average revenue, LTV/CAC ratio and runway."""
    sources = Sources(spark, folder)
    totals = panels.revenue_totals(
        clean_dated_reports(sources["revenue_metrics"]), "startup_id"
    )
    return panels.revenue_kpis(
        totals.join(sources["startups"].select("startup_id").distinct(), "startup_id")
    )


REVENUE_KPIS_SQL = f"""{WITH_CLEAN}
SELECT count(*) AS report_count, avg(monthly_revenue) AS avg_monthly_revenue,
    avg(ltv_cac_ratio) AS avg_ltv_cac_ratio, avg(runway_months) AS avg_runway_months
FROM report"""


def funding_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Return total funding, rounded to whole dollars, and deal count per industry."""
    return panels.funding_by_industry(read_deals(spark, folder))


FUNDING_BY_INDUSTRY_SQL = f"""{WITH_CLEAN}
SELECT industry, {round_sql("total_funding", 0)} AS total_funding, deal_count FROM {_totals_by_sql("industry")}"""


def top_industries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five industries by total funding, with their deal counts."""
    return panels.top_industries(read_deals(spark, folder))


TOP_INDUSTRIES_SQL = f"""
SELECT row_number() OVER (ORDER BY total_funding DESC, industry)::INT AS rank, *
FROM ({FUNDING_BY_INDUSTRY_SQL}) QUALIFY rank <= 5"""


def industry_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top eight industries by total funding, numbered in ascending order of funding."""
    return panels.industry_ranking(read_deals(spark, folder))


INDUSTRY_RANKING_SQL = f"""{WITH_CLEAN}
SELECT row_number() OVER (ORDER BY total_funding, industry)::INT AS sort_order, industry, total_funding
FROM (SELECT * FROM {_totals_by_sql("industry")} ORDER BY total_funding DESC, industry LIMIT 8)"""


def quarterly_funding(spark: SparkSession, folder: str) -> DataFrame:
    """Return total funding per calendar quarter."""
    return panels.quarterly_funding(read_deals(spark, folder))


QUARTERLY_FUNDING_SQL = f"""{WITH_CLEAN}
SELECT year, quarter, year || '-Q' || quarter AS period, {sum_money_sql("amount_raised")} AS total_funding
FROM deal GROUP BY year, quarter"""


def round_type_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and share of deals per round type."""
    return panels.round_type_distribution(read_deals(spark, folder))


ROUND_TYPE_DISTRIBUTION_SQL = f"""{WITH_CLEAN}
SELECT round_type, deal_count, deal_count / sum(deal_count) OVER () AS share FROM {_totals_by_sql("round_type")}"""


def funding_by_investor_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return total funding per lead investor type."""
    return panels.funding_by_investor_type(read_deals(spark, folder))


FUNDING_BY_INVESTOR_TYPE_SQL = f"""{WITH_CLEAN}
SELECT investor_type, total_funding FROM {_totals_by_sql("investor_type")}"""


def multiple_by_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact quartiles, whiskers and outlier count of the valuation multiple per startup stage."""
    return panels.multiple_by_stage(read_deals(spark, folder))


MULTIPLE_BY_STAGE_SQL = f"""{WITH_CLEAN}, box AS (
    SELECT stage, quantile_cont(valuation_multiple, 0.25) AS q1, quantile_cont(valuation_multiple, 0.5) AS median,
        quantile_cont(valuation_multiple, 0.75) AS q3, 1.5 * (q3 - q1) + 1e-9 AS reach
    FROM deal GROUP BY stage
), placed AS (
    SELECT box.*, valuation_multiple, valuation_multiple BETWEEN q1 - reach AND q3 + reach AS inside
    FROM deal JOIN box USING (stage) WHERE valuation_multiple IS NOT NULL)
SELECT stage, count(*) AS value_count, q1, median, q3, min(valuation_multiple) FILTER (inside) AS lower_whisker,
    max(valuation_multiple) FILTER (inside) AS upper_whisker, count(*) FILTER (NOT inside) AS outlier_count
FROM placed GROUP BY stage, q1, median, q3"""


def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five headquarters countries by deal count."""
    return panels.top_countries(read_deals(spark, folder))


TOP_COUNTRIES_SQL = f"""{WITH_CLEAN}
SELECT row_number() OVER (ORDER BY deal_count DESC, headquarters_country)::INT AS rank,
    headquarters_country, deal_count
FROM {_totals_by_sql("headquarters_country")} QUALIFY rank <= 5"""


def funding_by_business_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return total funding and funding share per business model."""
    return panels.funding_by_business_model(read_deals(spark, folder))


FUNDING_BY_BUSINESS_MODEL_SQL = f"""{WITH_CLEAN}
SELECT business_model, total_funding, total_funding / sum(total_funding) OVER () AS share
FROM {_totals_by_sql("business_model")}"""


def approx_distinct_participants(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct counts of funded startups and active investors, per quarter and overall."""
    return panels.approx_participants(read_deals(spark, folder))


def approx_valuation_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate valuation quartiles, per stage and overall."""
    return panels.approx_valuation_quartiles(read_deals(spark, folder))


def dashboard_build(spark: SparkSession, folder: str) -> DataFrame:
    """Load a warehouse, build the dashboard from it and return the displayed metrics."""
    warehouse = create_scratch_warehouse(
        spark, folder, *DEAL_SOURCES, "revenue_metrics", "live_market_data"
    )
    return get_dashboard_metrics(
        build_dashboard(
            spark, warehouse.root, create_scratch_folder(spark, "dashboard")
        )
    )


DASHBOARD_NUMBERS_SQL = f"""
SELECT 'kpi' AS panel, label, value
FROM (SELECT COLUMNS(*)::DOUBLE FROM ({FUNDING_KPIS_SQL}) WHERE total_deals > 0)
    UNPIVOT INCLUDE NULLS (value FOR label IN (COLUMNS(*)))
UNION ALL SELECT 'kpi', label, value
FROM (SELECT * EXCLUDE (report_count) FROM ({REVENUE_KPIS_SQL}) WHERE report_count > 0)
    UNPIVOT INCLUDE NULLS (value FOR label IN (COLUMNS(*)))
UNION ALL SELECT 'quarter', period, total_funding FROM ({QUARTERLY_FUNDING_SQL})
UNION ALL SELECT 'industry', industry, total_funding FROM ({INDUSTRY_RANKING_SQL})
UNION ALL SELECT 'round_type', round_type, deal_count FROM ({ROUND_TYPE_DISTRIBUTION_SQL})
UNION ALL SELECT 'investor_type', investor_type, total_funding FROM ({FUNDING_BY_INVESTOR_TYPE_SQL})
UNION ALL SELECT 'stage', stage, median FROM ({MULTIPLE_BY_STAGE_SQL})
UNION ALL SELECT 'country', headquarters_country, deal_count FROM ({TOP_COUNTRIES_SQL})
UNION ALL SELECT 'market', ticker, price_change_30d FROM ({WITH_CLEAN} SELECT * FROM quote)
UNION ALL SELECT 'business_model', business_model, total_funding FROM ({FUNDING_BY_BUSINESS_MODEL_SQL})"""
