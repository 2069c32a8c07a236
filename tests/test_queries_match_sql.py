"""Each ready-made query returns what its SQL states: on sample data, on awkward rows and on empty tables."""

import pytest

from tests.support import assert_matches_sql
from venturelake.queries import (
    analyses,
    dashboard,
    features,
    market,
    quality,
    streams,
    updates,
    warehouse,
)
from venturelake.runtime import map_concurrently, scratch_scope

SQL_BY_QUERY = {
    warehouse.warehouse_full_refresh: warehouse.WAREHOUSE_SIZES_SQL,
    warehouse.warehouse_load_report: warehouse.LOAD_REPORT_SQL,
    updates.warehouse_incremental_refresh: updates.EXTENDED_WAREHOUSE_SQL,
    analyses.cross_source_name_links: analyses.NAME_LINKS_SQL,
    analyses.revenue_at_funding: analyses.REVENUE_AT_FUNDING_SQL,
    warehouse.warehouse_db_export: warehouse.WAREHOUSE_SIZES_SQL,
    warehouse.dim_startup_load: warehouse.DIM_STARTUP_SQL,
    warehouse.dim_investor_load: warehouse.DIM_INVESTOR_SQL,
    warehouse.dim_accelerator_load: warehouse.DIM_ACCELERATOR_SQL,
    warehouse.dim_date_load: warehouse.DIM_DATE_SQL,
    warehouse.date_bounds: warehouse.DATE_BOUNDS_SQL,
    warehouse.fact_funding_load: warehouse.FACT_FUNDING_SQL,
    warehouse.fact_revenue_load: warehouse.FACT_REVENUE_SQL,
    warehouse.fact_market_load: warehouse.FACT_MARKET_SQL,
    warehouse.economic_indicators_clean: warehouse.CLEAN_INDICATORS_SQL,
    warehouse.funding_star: warehouse.FUNDING_STAR_SQL,
    warehouse.revenue_star: warehouse.REVENUE_STAR_SQL,
    warehouse.deals_by_parameters: warehouse.INDUSTRY_YEAR_DEALS_SQL,
    quality.source_table_counts: quality.SOURCE_COUNTS_SQL,
    quality.constraint_violations: quality.CONSTRAINT_VIOLATIONS_SQL,
    quality.rejected_fact_rows: quality.REJECTED_ROWS_SQL,
    quality.source_column_profile: quality.COLUMN_PROFILE_SQL,
    quality.conflicting_duplicates: quality.CONFLICTING_DUPLICATES_SQL,
    warehouse.competitors_csv_roundtrip: warehouse.INGESTED_COMPETITORS_SQL,
    dashboard.dashboard_build: dashboard.DASHBOARD_NUMBERS_SQL,
    dashboard.funding_kpis: dashboard.FUNDING_KPIS_SQL,
    dashboard.revenue_kpis: dashboard.REVENUE_KPIS_SQL,
    dashboard.funding_by_industry: dashboard.FUNDING_BY_INDUSTRY_SQL,
    dashboard.top_industries: dashboard.TOP_INDUSTRIES_SQL,
    dashboard.industry_ranking: dashboard.INDUSTRY_RANKING_SQL,
    dashboard.quarterly_funding: dashboard.QUARTERLY_FUNDING_SQL,
    dashboard.round_type_distribution: dashboard.ROUND_TYPE_DISTRIBUTION_SQL,
    dashboard.funding_by_investor_type: dashboard.FUNDING_BY_INVESTOR_TYPE_SQL,
    dashboard.multiple_by_stage: dashboard.MULTIPLE_BY_STAGE_SQL,
    dashboard.top_countries: dashboard.TOP_COUNTRIES_SQL,
    dashboard.funding_by_business_model: dashboard.FUNDING_BY_BUSINESS_MODEL_SQL,
    analyses.newest_startups: analyses.NEWEST_STARTUPS_SQL,
    analyses.latest_startup_metrics: analyses.LATEST_STARTUP_METRICS_SQL,
    analyses.startup_scorecard: analyses.STARTUP_SCORECARD_SQL,
    analyses.stage_band_check: analyses.STAGE_BAND_CHECK_SQL,
    analyses.funding_progression: analyses.FUNDING_PROGRESSION_SQL,
    analyses.accelerator_summary: analyses.ACCELERATOR_SUMMARY_SQL,
    analyses.industry_revenue_trend: analyses.INDUSTRY_REVENUE_TREND_SQL,
    analyses.investor_focus_fit: analyses.INVESTOR_FOCUS_FIT_SQL,
    analyses.industry_competition: analyses.INDUSTRY_COMPETITION_SQL,
    analyses.investor_portfolio_summary: analyses.PORTFOLIO_SUMMARY_SQL,
    analyses.market_trend_coverage: analyses.TREND_COVERAGE_SQL,
    analyses.funding_economy_correlation: analyses.ECONOMY_CORRELATION_SQL,
    market.market_performance: market.MARKET_PERFORMANCE_SQL,
    market.market_summary: market.MARKET_SUMMARY_SQL,
    market.market_volatility: market.MARKET_VOLATILITY_SQL,
    market.price_snapshot: market.PRICE_SNAPSHOT_SQL,
    market.monthly_market_backfill: market.MONTHLY_MARKET_SQL,
    market.market_refresh: market.REFRESHED_MARKET_SQL,
    market.market_cache_bootstrap: market.FETCH_MANIFEST_SQL,
    market.market_fact_replace: market.MARKET_REPLACEMENTS_SQL,
    updates.source_update_run: updates.UPDATE_COUNTS_SQL,
    updates.update_then_reload: updates.FUNDING_MOVEMENT_SQL,
    updates.append_startups: updates.NEW_STARTUPS_SQL,
    updates.append_investors: updates.NEW_INVESTORS_SQL,
    updates.append_funding_rounds: updates.NEW_ROUNDS_SQL,
    updates.append_competitors: updates.MERGED_COMPETITORS_SQL,
    updates.add_missing_months: updates.MERGED_INDICATORS_SQL,
    updates.add_missing_trends: updates.MERGED_TRENDS_SQL,
    updates.roll_forward_revenue: updates.NEXT_REPORTS_SQL,
    updates.roll_forward_catch_up: updates.CAUGHT_UP_REPORTS_SQL,
    features.startup_features: features.STARTUP_FEATURES_SQL,
    features.success_label_balance: features.LABEL_BALANCE_SQL,
    features.category_codes: features.CATEGORY_CODES_SQL,
    features.funding_features: features.FUNDING_FEATURES_SQL,
    features.investor_metrics: features.INVESTOR_METRICS_SQL,
    features.investor_features_scaled: features.SCALED_INVESTORS_SQL,
    streams.stream_market_refresh: market.REFRESHED_MARKET_SQL,
    streams.stream_fact_revenue: streams.STREAMED_REVENUE_FACTS_SQL,
    streams.stream_latest_metrics: streams.LATEST_REPORTS_SQL,
    streams.stream_quarterly_funding: streams.QUARTER_INDUSTRY_FUNDING_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_its_sql(spark, sample, awkward, empty, query):
    def compare(folder):
        assert_matches_sql(query(spark, folder), folder, SQL_BY_QUERY[query])

    with scratch_scope():
        map_concurrently(compare, [sample, awkward, empty])
