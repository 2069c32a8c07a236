"""Test that approximate and sampling queries stay within their stated error bounds."""

import math
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit

from tests.support import collect_sorted_rows, run_duckdb
from venturelake.operators.quantiles import QUARTILES
from venturelake.plans.panels import approx_participants
from venturelake.queries import dashboard, features
from venturelake.queries.sql_parts import WITH_CLEAN


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_deals(folder, columns):
    return run_duckdb(folder, f"{WITH_CLEAN} SELECT {columns} FROM deal")[1]


def test_approx_distinct_participants_within_tolerance(spark, folder):
    deals_by_period = defaultdict(list, all=[])
    for period, *participants in query_deals(
        folder, "year || '-Q' || quarter, startup_id, investor_name"
    ):
        deals_by_period[period].append(participants)
        deals_by_period["all"].append(participants)

    estimates = collect_sorted_rows(
        dashboard.approx_distinct_participants(spark, folder)
    )
    assert [row[:2] for row in estimates] == sorted(
        (period, len(deals)) for period, deals in deals_by_period.items()
    )
    for period, _, *approx_counts in estimates:
        for position, approx_count in enumerate(approx_counts):
            assert approx_count == pytest.approx(
                len({deal[position] for deal in deals_by_period[period]}),
                rel=0.05,
                abs=2,
            )


def test_approx_participants_within_tolerance_beyond_sketch_exact_range(spark):
    deals_df = spark.range(600_000).select(
        lit(2024).alias("year"),
        (col("id") % 2 + 1).alias("quarter"),
        col("id").alias("startup_id"),
        (col("id") % 99_999).cast("string").alias("investor_name"),
    )
    for _, deal_count, startup_count, investor_count in approx_participants(
        deals_df
    ).collect():
        assert (startup_count, investor_count) == pytest.approx(
            (deal_count, 99_999), rel=0.05
        )


def test_approx_valuation_quartiles_within_rank_error(spark, folder):
    groups = defaultdict(list)
    for stage, valuation in query_deals(folder, "stage, valuation"):
        if valuation is not None:
            groups[True, "all"].append(valuation)
            groups[False, stage].append(valuation)
    groups.pop((False, None), None)

    estimates = dashboard.approx_valuation_quartiles(spark, folder).collect()
    assert {row[:2]: row.value_count for row in estimates} == {
        group: len(valuations) for group, valuations in groups.items()
    }
    for row in estimates:
        values = groups[row[:2]]
        for name, p in QUARTILES.items():
            assert row[name] in values
            assert (
                sum(value < row[name] for value in values)
                <= (p + 0.01) * len(values) + 1
            )
            assert (
                sum(value <= row[name] for value in values)
                >= (p - 0.01) * len(values) - 1
            )


def test_holdout_has_exact_size_and_is_uniform_over_ids(spark, folder):
    assignments = collect_sorted_rows(features.deal_holdout_split(spark, folder))
    cumulative_test_counts = list(
        accumulate((split == "test" for _, split in assignments), initial=0)
    )

    assert [(funding_id,) for funding_id, _ in assignments] == query_deals(
        folder, "funding_id"
    )
    assert cumulative_test_counts[-1] == math.ceil(3 * len(assignments) / 10)
    assert all(
        abs(count - 0.3 * k) <= 2 * math.sqrt(len(assignments)) + 1
        for k, count in enumerate(cumulative_test_counts)
    )
