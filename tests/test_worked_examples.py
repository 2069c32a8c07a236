"""Tests of analytical queries against hand-calculated results, covering ties, nulls and boundary values."""

import math
from datetime import date, datetime

import pytest

from tests.support import assert_same_rows, collect_sorted_rows, write_sources
from venturelake.queries import analyses, features, market, quality


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


TABLES = {
    "startups": table(
        "startup_id company_name industry stage employee_count",
        (1, "Acme", "SaaS", "Seed", 9),
        (2, " acme ", "AI", "Series A", -1),
        (3, "Bolt", None, None, None),
        (4, "", "AI", "Seed", 0),
        (1, "Acme", "Changed", "Growth", 9),
        (3, "Bolt", None, None, None),
    ),
    "investors": table(
        "investor_id investor_name investor_type investment_focus",
        (10, "Fund", "VC", "SaaS"),
        (20, "Angel", None, None),
    ),
    "funding_rounds": table(
        "funding_id startup_id investor_id round_type amount_raised valuation funding_date number_of_investors",
        (1, 1, 10, "Seed", 2e6, 4e6, "2023-12-31", 1),
        (2, 1, 20, "Series A", 2_000_001.0, 16e6, "2024-01-01", 3),
        (3, 1, 20, "Bridge", 1e5, None, "2024-01-01", None),
        (4, 2, 10, "Series A", 2e6, 6e6, "2024-03-31", 2),
        (5, 3, 99, None, None, None, "soon", None),
    ),
    "revenue_metrics": table(
        "metric_id startup_id reporting_date monthly_revenue burn_rate lifetime_value customer_acquisition_cost",
        (1, 1, "2024-01-01 23:00", 5.0, 1.0, 1.0, 1.0),
        (2, 1, "2024-01-01", 1e5, 48e5, 1.0, 8.0),
        (3, 1, "2024-02-30", 9.0, 1.0, 1.0, 1.0),
        (4, 2, "2024-04-01", None, 2.0, 3.0, 0.0),
    ),
    "portfolio_companies": table(
        "portfolio_id company_name", (1, "ACME"), (2, "\tbolt "), (3, " "), (4, "B olt")
    ),
    "market_trends": table(
        "trend_id industry quarter total_deals total_amount_invested",
        (1, "SaaS", "Q4 2023", 4, 1e6),
        (2, "SaaS", "Q4 2023", 0, None),
        (3, "AI", "Q2 2024", 2, 5.0),
        (4, None, "Q1 2024", 2, 5.0),
    ),
    "accelerators": table(
        "accelerator_id accelerator_name year startups_accepted success_rate funding_provided",
        ("A", "Launch", 2024, 1, 100.0, 10.0),
        ("B", "Launch", 2024, 3, 20.0, None),
        ("C", "Launch", 2020, 0, 90.0, 20.0),
        ("D", "Idle", None, None, 50.0, None),
        ("A", "Launch", 2030, 1, 100.0, 10.0),
    ),
    "price_bars": table(
        "ticker ts close",
        ("B", datetime(2025, 1, 1), 10.0),
        ("B", datetime(2025, 1, 31, 23, 59, 59), 11.0),
        ("A", datetime(2025, 1, 2), 20.0),
        ("A", datetime(2025, 1, 3), 22.0),
        ("C", datetime(2025, 1, 2), 10.0),
        ("C", datetime(2025, 1, 3), 8.0),
        ("D", datetime(2025, 1, 2), None),
        ("D", datetime(2025, 1, 3), 5.0),
        ("B", datetime(2025, 2, 1), 99.0),
    ),
}

# Maps each query to the columns to compare (empty for all columns), followed by the expected rows.
EXPECTED_RESULTS = {
    analyses.stage_band_check: (
        "funding_id type_ok amount_ok flagged",
        (1, True, True, False),
        (2, False, False, True),
        (3, False, True, True),
        (4, True, True, False),
        (5, False, False, True),
    ),
    analyses.startup_scorecard: (
        "",
        (1, "SaaS", "Seed", 3, 4_100_001.0, date(2024, 1, 1), 1e5, 0.12, 0.2),
        (2, "AI", "Series A", 1, 2e6, date(2024, 4, 1), None, None, 0.0),
        (3, None, None, 0, 0.0, None, None, None, None),
        (4, "AI", "Seed", 0, 0.0, None, None, None, None),
    ),
    analyses.investor_focus_fit: (
        "",
        (10, "SaaS", 2, 1, 0.5, "AI"),
        (20, None, 2, 0, 0.0, "SaaS"),
    ),
    analyses.market_trend_coverage: (
        "trend_id own_deals own_amount deal_coverage amount_coverage",
        (1, 1, 2e6, 0.25, 2.0),
        (2, 1, 2e6, None, None),
        (3, 0, 0.0, 0.0, 0.0),
        (4, 0, 0.0, 0.0, 0.0),
    ),
    analyses.funding_progression: (
        "",
        ("Seed", "Series A", 1, 1.0, 4.0),
        ("Series A", "Bridge", 1, 0.0, None),
    ),
    analyses.accelerator_summary: (
        "",
        ("Idle", 1, None, 0, None, None, None),
        ("Launch", 3, 2024, 4, 15.0, None, 40.0),
    ),
    analyses.revenue_at_funding: (
        "funding_id metric_id revenue_multiple",
        (1, None, None),
        (2, 2, 40 / 3),
        (3, 2, None),
        (4, None, None),
    ),
    analyses.cross_source_name_links: (
        "",
        *(
            ("funding_rounds", funding_id, "no_name", 0, None)
            for funding_id in range(1, 6)
        ),
        ("portfolio_companies", 1, "ambiguous", 2, None),
        ("portfolio_companies", 2, "matched", 1, 3),
        ("portfolio_companies", 3, "no_name", 0, None),
        ("portfolio_companies", 4, "unmatched", 0, None),
    ),
    market.monthly_market_backfill: (
        "",
        (date(2025, 1, 1), 4, 3, 0.0, math.sqrt(300), "A", 10.0, "C", -20.0),
        (date(2025, 2, 1), 1, 1, 0.0, None, "B", 0.0, "B", 0.0),
    ),
    features.funding_features: (
        "funding_id valuation_filled valuation_multiple_filled valuation_per_investor valuation_per_employee"
        " investors_x_employees round_encoded investor_type_encoded year_normalized quarter_encoded",
        (1, 4e6, 2.0, 2e6, 4e5, 9.0, 1.0, 0.0, 0.0, 4.0),
        (2, 16e6, 8.0, 4e6, 16e5, 27.0, 2.0, 1.0, 0.5, 1.0),
        (3, 6e6, 3.0, 0.0, 6e5, 0.0, 0.0, 1.0, 0.5, 1.0),
        (4, 6e6, 3.0, 2e6, 0.0, -2.0, 2.0, 0.0, 0.5, 1.0),
    ),
    quality.conflicting_duplicates: (
        "",
        ("accelerators", "A", 2, 2),
        ("startups", "1", 2, 2),
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.mark.parametrize("query", EXPECTED_RESULTS, ids=lambda query: query.__name__)
def test_query_matches_expected_result(spark, folder, query):
    columns, *expected = EXPECTED_RESULTS[query]
    assert_same_rows(
        collect_sorted_rows(query(spark, folder), *columns.split()), expected
    )


def test_column_profile_counts_data_quality_issues_by_type(spark, folder):
    profile = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(quality.source_column_profile(spark, folder))
    }
    assert profile["startups", "company_name"] == (6, 0, 1, 1, 0)
    assert profile["startups", "employee_count"] == (6, 2, 0, 0, 0)
    assert profile["portfolio_companies", "company_name"] == (4, 0, 0, 2, 0)
    assert profile["revenue_metrics", "reporting_date"] == (4, 0, 0, 0, 1)
    assert profile["competitors", "industry"] == (0, 0, 0, 0, 0)
