"""Queries that run each streaming job until it has processed all available input files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venturelake.jobs.market import MARKET_FACT
from venturelake.jobs.updates import ensure_writable_copy
from venturelake.plans.stars import dated_revenue_facts
from venturelake.queries.common import (
    appended_rows,
    create_scratch_store,
    create_scratch_warehouse,
)
from venturelake.queries.sql_parts import REPORT_MEASURES, WITH_CLEAN, sum_money_sql
from venturelake.runtime import create_scratch_folder
from venturelake.schemas import SOURCE_SCHEMAS
from venturelake.sources.catalog import Sources
from venturelake.streaming import funding, market, revenue, updates
from venturelake.streaming.ingest import read_stream


def _stream_table_updates(
    spark: SparkSession, folder: str, table: str, *consulted: str
) -> DataFrame:
    writable_copy = ensure_writable_copy(
        Sources(spark, folder),
        create_scratch_folder(spark, "sources"),
        [table, *consulted],
    )
    updates.stream_updates(
        read_stream(spark, folder, "source_updates"), writable_copy, table
    ).awaitTermination()
    return appended_rows(writable_copy.read(table))


def stream_new_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed's rounds into a writable copy, deduplicated and with new IDs, and return the appended rows."""
    return _stream_table_updates(spark, folder, "funding_rounds", "startups")


def stream_missing_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed's trends into a writable copy, deduplicated by industry and quarter, and return the appended rows."""
    return _stream_table_updates(spark, folder, "market_trends").select(
        *SOURCE_SCHEMAS["market_trends"].names, "update_id"
    )


def stream_market_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stream price bars into the market fact table and return the facts as of the latest bar."""
    warehouse = create_scratch_store(spark, "warehouse")
    market.stream_market_refresh(
        read_stream(spark, folder, "price_bars"), warehouse
    ).awaitTermination()
    return warehouse.read(MARKET_FACT)


def stream_fact_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Stream revenue reports into a warehouse with no existing revenue facts and return the facts with their dates."""
    warehouse = create_scratch_warehouse(spark, folder, "startups")
    revenue.stream_fact_revenue(
        read_stream(spark, folder, "revenue_metrics"), warehouse
    ).awaitTermination()
    return dated_revenue_facts(warehouse.current())


STREAMED_REVENUE_FACTS_SQL = f"""{WITH_CLEAN}
SELECT metric_id, startup_key, date, {REPORT_MEASURES}, ltv_cac_ratio, runway_months,
    'OLTP1_Startups' AS source_system
FROM report"""


def stream_latest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Stream revenue reports into a table of the latest report per startup and return that table."""
    store = create_scratch_store(spark, "revenue")
    revenue.stream_latest_metrics(
        read_stream(spark, folder, "revenue_metrics"), store
    ).awaitTermination()
    return revenue.read_latest_metrics(store.current())


LATEST_REPORTS_SQL = f"""{WITH_CLEAN}
SELECT startup_id, metric_id, date AS reporting_date, {REPORT_MEASURES} FROM latest_report"""


def stream_quarterly_funding(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the funding round stream by quarter and industry and return the totals."""
    sources = Sources(spark, folder)
    store = create_scratch_store(spark, "funding")
    rounds = read_stream(spark, folder, "funding_rounds")
    funding.stream_quarterly_funding(
        rounds, sources["startups"], sources["investors"], store
    ).awaitTermination()
    return store.read(funding.TOTALS_TABLE).select(
        "period", "industry", "deal_count", "total_funding"
    )


QUARTER_INDUSTRY_FUNDING_SQL = f"""{WITH_CLEAN}
SELECT year || '-Q' || quarter AS period, industry, count(*) AS deal_count, {sum_money_sql("amount_raised")} AS total_funding
FROM deal WHERE industry IS NOT NULL GROUP BY ALL"""
