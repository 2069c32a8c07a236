"""Test the CLI end to end, running commands in the order of a typical workflow."""

import json

import pytest

from tests.support import assert_matches_sql
from venturelake import cli
from venturelake.queries.dashboard import TOP_COUNTRIES_SQL


@pytest.fixture
def run(spark, capsys):
    """Return a helper that runs a CLI command in the test Spark session and parses its JSON output."""

    def run_command(command, *extra_args):
        cli.main([*command.split(), *extra_args])
        return json.loads(capsys.readouterr().out or "null")

    return run_command


def test_end_to_end_from_sources_to_dashboard_and_models(run, small_sample, tmp_path):
    cache = tmp_path / "quotes"
    warehouse = tmp_path / "warehouse"
    run(f"bootstrap-quotes --sources {small_sample} --cache {cache} --as-of 2025-10-01")
    load_report = run(
        f"refresh --sources {cache} {small_sample} --warehouse {warehouse}"
    )
    assert (
        load_report["manifest"]["tickers_fetched"]
        == load_report["loaded"]["fact_market_data"]
        > 0
    )

    update_report, reload_report = run(
        f"update --sources {cache} {small_sample} --copy {tmp_path}/copy --warehouse {warehouse}"
    )
    new_startup_count = update_report["changes"]["startups"]["added"]
    assert (
        reload_report["loaded"]["dim_startup"] - load_report["loaded"]["dim_startup"]
        == new_startup_count
        > 0
    )

    assert not any(
        run(
            f"extend --sources {tmp_path}/copy {small_sample} --warehouse {warehouse}"
        ).values()
    )
    assert len(run(f"unused --store {warehouse}")) == len(load_report["loaded"]) + 1

    market_report = run(
        f"market --sources {small_sample} --cache {cache} --warehouse {warehouse}"
    )
    assert market_report["deleted_rows"] == load_report["loaded"]["fact_market_data"]

    kpis = run(f"dashboard --warehouse {warehouse} --output {tmp_path}/dashboard")
    assert kpis["report_count"] == reload_report["loaded"]["fact_revenue"]

    model_size_args = "--success-forest 2 2 --funding-forest 2 2 --funding-boosting 2 2"
    scores = run(
        f"train --warehouse {warehouse} --output {tmp_path}/models {model_size_args}"
    )
    assert [model["trained"] for model in scores] == [True] * 3


def test_runs_query_by_name(spark, run, small_sample, tmp_path):
    run(f"query top_countries --folder {small_sample} --output {tmp_path}/answer")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/answer"), small_sample, TOP_COUNTRIES_SQL
    )
