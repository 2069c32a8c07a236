"""Tests for random investor assignment in the warehouse load."""

import csv
import json
import math
from collections import Counter
from itertools import accumulate

import pytest
from tests.support import collect_sorted_rows, source, write_sources
from venturelake.plans import warehouse
from venturelake.queries import warehouse as queries
from venturelake.queries.quality import rejected_fact_rows
from venturelake.schemas import ROW_ORDER, SOURCE_SCHEMAS
from venturelake.sources.catalog import Sources

STARTUP = {"startup_id": 10, "company_name": "Acme", "industry": "SaaS"}
INVESTOR = {"investor_id": 20, "investor_name": "Bolt"}
ROUND = {
    "funding_id": 1,
    "startup_id": 10,
    "investor_id": 20,
    "amount_raised": 100.0,
    "funding_date": "2024-05-01",
}
REPORT = {
    "metric_id": 1,
    "startup_id": 10,
    "reporting_date": "2024-05-01",
    "monthly_revenue": 50.0,
}


class TestDrawnInvestors:
    def test_assignment_is_uniform_and_deterministic(self, spark, sample):
        assignments = collect_sorted_rows(
            queries.random_investor_assignment(spark, sample)
        )
        investor_ids = sorted(
            {
                investor_id
                for (investor_id,) in collect_sorted_rows(
                    Sources(spark, sample)["investors"], "investor_id"
                )
            }
        )
        counts_by_key = Counter(key for _, key, _ in assignments)
        cumulative_counts = accumulate(
            counts_by_key[key] for key in range(1, len(investor_ids) + 1)
        )
        max_deviation = max(
            abs(observed - len(assignments) * key / len(investor_ids))
            for key, observed in enumerate(cumulative_counts, start=1)
        )

        assert max_deviation <= 3 * math.sqrt(len(assignments))
        assert all(
            investor_ids[key - 1] == investor_id for _, key, investor_id in assignments
        )
        assert assignments == collect_sorted_rows(
            queries.random_investor_assignment(spark, sample)
        )

    def test_keeps_funding_rounds_when_no_investors_exist(self, spark, tmp_path):
        source_dir = write_sources(tmp_path, startups=[STARTUP], funding_rounds=[ROUND])
        assert collect_sorted_rows(
            queries.random_investor_assignment(spark, source_dir)
        ) == [(1, None, None)]
