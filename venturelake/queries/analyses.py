"""Analyses of startups, investors, industries and the economy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venturelake.plans import analyses, links
from venturelake.queries.common import read_deals
from venturelake.queries.sql_parts import (
    REPORT_MEASURES,
    WITH_CLEAN,
    parse_date_sql,
    finite_or_null_sql,
    deduplicate_sql,
    sum_money_sql,
    trim_sql,
)
from venturelake.schemas import INDICATOR_MEASURES
from venturelake.sources.catalog import Sources


def newest_startups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most recently added startups, based on id."""
    return analyses.newest_startups(Sources(spark, folder)["startups"])


NEWEST_STARTUPS_SQL = f"""{WITH_CLEAN}
SELECT row_number() OVER (ORDER BY startup_id DESC)::INT AS rank, startup_id, company_name
FROM startup QUALIFY rank <= 5"""


def latest_startup_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each startup with its latest revenue report, or with nulls if it has none."""
    sources = Sources(spark, folder)
    startups = sources["startups"].select("startup_id").distinct()
    return analyses.with_latest_report(startups, sources["revenue_metrics"])


LATEST_STARTUP_METRICS_SQL = f"""{WITH_CLEAN}
SELECT startup_id, metric_id, date AS reporting_date, {REPORT_MEASURES}
FROM startup LEFT JOIN latest_report USING (startup_id)"""


def startup_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return each startup's deal count, total funding and latest reported metrics."""
    sources = Sources(spark, folder)
    return analyses.startup_scorecard(
        sources["startups"], read_deals(spark, folder), sources["revenue_metrics"]
    )


STARTUP_SCORECARD_SQL = f"""{WITH_CLEAN}, funded AS (
    SELECT startup_id, count(*) AS deals, {sum_money_sql("amount_raised")} AS raised FROM deal GROUP BY startup_id)
SELECT startup_id, industry, stage, coalesce(deals, 0) AS deal_count, coalesce(raised, 0) AS total_raised,
    date AS reporting_date, monthly_revenue, ltv_cac_ratio, runway_months
FROM startup LEFT JOIN funded USING (startup_id) LEFT JOIN latest_report USING (startup_id)"""


def stage_band_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rounds of known startups, flagging any whose type or amount is unexpected for the startup's stage."""
    sources = Sources(spark, folder)
    return analyses.stage_band_check(sources["funding_rounds"], sources["startups"])


STAGE_BAND_CHECK_SQL = f"""{WITH_CLEAN}
SELECT funding_id, startup_id, stage, round_type, amount_raised,
    CASE WHEN stage IN ('Pre-Seed', 'Seed') THEN round_type IN ('Pre-Seed', 'Seed')
        WHEN stage = 'Series A' THEN round_type IN ('Seed', 'Series A', 'Bridge')
        WHEN stage = 'Series B' THEN round_type IN ('Series A', 'Series B', 'Bridge')
        ELSE round_type IN ('Series B', 'Series C', 'Bridge') END IS TRUE AS type_ok,
    CASE WHEN stage IN ('Pre-Seed', 'Seed') THEN amount_raised BETWEEN 1e5 AND 2e6
        WHEN stage = 'Series A' THEN amount_raised BETWEEN 2e6 AND 1e7
        WHEN stage = 'Series B' THEN amount_raised BETWEEN 1e7 AND 3e7
        ELSE amount_raised BETWEEN 2e7 AND 1e8 END IS TRUE AS amount_ok,
    NOT (type_ok AND amount_ok) AS flagged
FROM first_round JOIN startup USING (startup_id)"""


def funding_progression(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, mean interval and valuation step-up of each transition between round types."""
    return analyses.funding_progression(read_deals(spark, folder))


FUNDING_PROGRESSION_SQL = f"""{WITH_CLEAN}
SELECT previous.round_type AS from_type, round_type AS to_type, count(*) AS deal_count,
    avg(date - previous.date) AS avg_days_between,
    geomean(CASE WHEN valuation > 0 AND previous.valuation > 0 THEN valuation / previous.valuation END)
        AS valuation_step_up
FROM (SELECT *, lag(deal) OVER (PARTITION BY startup_id ORDER BY date, funding_id) AS previous FROM deal)
WHERE from_type IS NOT NULL AND to_type IS NOT NULL GROUP BY ALL"""


def accelerator_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each accelerator program's cohorts, average terms and success rate."""
    return analyses.accelerator_summary(Sources(spark, folder)["accelerators"])


ACCELERATOR_SUMMARY_SQL = f"""
SELECT accelerator_name, count(*) AS cohorts, max(year) AS latest_year,
    coalesce(sum(startups_accepted), 0)::BIGINT AS startups_accepted, avg(funding_provided) AS avg_funding_provided,
    avg(equity_taken) AS avg_equity_taken, sum(weight * success_rate) / sum(weight) AS success_rate
FROM (
    SELECT *, CASE WHEN success_rate IS NOT NULL AND startups_accepted > 0 THEN startups_accepted END AS weight
    FROM ({deduplicate_sql("accelerators", "accelerator_id", "equity_taken", "funding_provided", "success_rate")}))
WHERE accelerator_name IS NOT NULL GROUP BY accelerator_name"""


def industry_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the revenue KPIs per industry and month."""
    sources = Sources(spark, folder)
    return analyses.industry_revenue_trend(
        sources["revenue_metrics"], sources["startups"]
    )


INDUSTRY_REVENUE_TREND_SQL = f"""{WITH_CLEAN}
SELECT industry, date_trunc('month', date)::DATE AS month_start, count(*) AS report_count,
    count(DISTINCT startup_id) AS startup_count, avg(monthly_revenue) AS avg_monthly_revenue,
    avg(ltv_cac_ratio) AS avg_ltv_cac_ratio, avg(runway_months) AS avg_runway_months
FROM report WHERE industry IS NOT NULL GROUP BY ALL"""


def investor_focus_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each investor's stated focus with the industries it actually invests in."""
    return analyses.investor_focus_fit(read_deals(spark, folder))


INVESTOR_FOCUS_FIT_SQL = f"""{WITH_CLEAN}, favourite AS (
    SELECT investor_id, industry AS top_industry FROM deal WHERE industry IS NOT NULL
    GROUP BY investor_id, industry
    QUALIFY row_number() OVER (PARTITION BY investor_id ORDER BY count(*) DESC, industry) = 1)
SELECT investor_id, investment_focus, count(*) AS deal_count,
    count(*) FILTER (industry = investment_focus) AS in_focus_deals,
    in_focus_deals / deal_count AS focus_share, top_industry
FROM deal LEFT JOIN favourite USING (investor_id) GROUP BY investor_id, investment_focus, top_industry"""


def investor_portfolio_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each investor's holdings: count, total invested, mean equity stake and exit outcomes."""
    sources = Sources(spark, folder)
    return analyses.portfolio_summary(
        sources["investors"], sources["portfolio_companies"]
    )


PORTFOLIO_SUMMARY_SQL = f"""{WITH_CLEAN}
SELECT investor_id, name AS investor_name, investor_type, count(portfolio_id) AS holdings,
    {sum_money_sql(finite_or_null_sql("investment_amount"))} AS total_invested, avg({finite_or_null_sql("equity_percentage")}) AS avg_equity,
    count(*) FILTER (exit_status = 'Active') AS active_count,
    count(*) FILTER (exit_status IN ('Exited-IPO', 'Exited-Acquisition')) AS exit_count,
    count(*) FILTER (exit_status = 'Failed') AS failed_count
FROM investor LEFT JOIN portfolio_companies USING (investor_id) GROUP BY investor_id, name, investor_type"""


def industry_competition(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each industry's startup funding with the metrics of its established competitors."""
    return analyses.industry_competition(
        read_deals(spark, folder), Sources(spark, folder)["competitors"]
    )


INDUSTRY_COMPETITION_SQL = f"""{WITH_CLEAN}
SELECT industry, count(DISTINCT startup_id) AS funded_startups, {sum_money_sql("amount_raised")} AS total_funding,
    count(competitor_id) AS competitor_count, {sum_money_sql(finite_or_null_sql("estimated_revenue"))} AS competitor_revenue,
    avg({finite_or_null_sql("growth_rate")}) AS avg_growth_rate
FROM (SELECT * FROM deal UNION ALL BY NAME SELECT * FROM competitors)
WHERE industry IS NOT NULL GROUP BY industry"""


def market_trend_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of each published market trend's deals and funding that the warehouse covers."""
    return analyses.trend_coverage(
        read_deals(spark, folder), Sources(spark, folder)["market_trends"]
    )


TREND_COVERAGE_SQL = f"""{WITH_CLEAN}
SELECT trend_id, trend.industry, trend.quarter, count(funding_id) AS own_deals,
    {sum_money_sql("amount_raised")} AS own_amount, own_deals / nullif(total_deals, 0) AS deal_coverage,
    own_amount / nullif({finite_or_null_sql("total_amount_invested")}, 0) AS amount_coverage
FROM market_trends trend
LEFT JOIN deal ON deal.industry = trend.industry AND 'Q' || deal.quarter || ' ' || year = trend.quarter
GROUP BY trend_id, trend.industry, trend.quarter, total_deals, total_amount_invested"""


def funding_economy_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate monthly funding totals and deal counts with each economic indicator."""
    return analyses.economy_correlation(
        read_deals(spark, folder), Sources(spark, folder)["economic_indicators"]
    )


_MONTHLY_VALUES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS indicator_name, date_trunc('month', {parse_date_sql("date")}) AS month_start,
        avg({finite_or_null_sql(name)}::DECIMAL(38, 12))::DOUBLE AS value
    FROM economic_indicators GROUP BY month_start"""
    for name in INDICATOR_MEASURES
)

ECONOMY_CORRELATION_SQL = f"""{WITH_CLEAN}, funding AS (
    SELECT date_trunc('month', date) AS month_start, {sum_money_sql("amount_raised")} AS amount, count(*) AS deals
    FROM deal GROUP BY ALL
), paired AS (SELECT * FROM ({_MONTHLY_VALUES_SQL}) JOIN funding USING (month_start))
SELECT indicator_name, count(value) AS month_count, {finite_or_null_sql("corr(value, amount)")} AS amount_correlation,
    {finite_or_null_sql("corr(value, deals)")} AS deal_correlation
FROM (SELECT unnest({list(INDICATOR_MEASURES)}) AS indicator_name) LEFT JOIN paired USING (indicator_name)
GROUP BY indicator_name"""


def cross_source_name_links(spark: SparkSession, folder: str) -> DataFrame:
    """Match each round's free-text lead investor to an investor, and each portfolio holding to a startup, by name."""
    return links.link_by_name(Sources(spark, folder).require(links.LINKED_SOURCES))


NAME_LINKS_SQL = WITH_CLEAN + "\nUNION ALL".join(
    f"""
    SELECT '{table}' AS source_table, source_id,
        CASE WHEN typed IS NULL THEN 'no_name' ELSE ['unmatched', 'matched', 'ambiguous'][least(count(id), 2) + 1] END
            AS status,
        count(id) AS candidate_count, CASE WHEN count(id) = 1 THEN min(id) END AS matched_id
    FROM (SELECT #1 AS source_id, nullif(lower({trim_sql(source_column)}), '') AS typed FROM {source_relation})
    LEFT JOIN (SELECT #1 AS id, lower({lookup_column}) AS typed FROM {lookup_relation}) USING (typed)
    GROUP BY source_id, typed"""
    for table, source_relation, source_column, lookup_relation, lookup_column in (
        ("funding_rounds", "first_round", "lead_investor", "investor", "name"),
        (
            "portfolio_companies",
            "portfolio_companies",
            "company_name",
            "startup",
            "company",
        ),
    )
)


def revenue_at_funding(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each deal's valuation with the startup's latest reported revenue as of the funding date."""
    return links.revenue_at_funding(
        read_deals(spark, folder), Sources(spark, folder)["revenue_metrics"]
    )


REVENUE_AT_FUNDING_SQL = f"""{WITH_CLEAN}
SELECT funding_id, deal.startup_id, deal.date, valuation, metric_id, earlier.date AS reporting_date, monthly_revenue,
    CASE WHEN monthly_revenue > 0 THEN {finite_or_null_sql("valuation / (12 * monthly_revenue)")} END AS revenue_multiple
FROM deal LEFT JOIN dated_report earlier ON earlier.startup_id = deal.startup_id AND earlier.date <= deal.date
QUALIFY row_number() OVER (PARTITION BY funding_id ORDER BY earlier.date DESC, metric_id DESC) = 1"""
