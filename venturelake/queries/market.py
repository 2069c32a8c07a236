"""Market quote queries: listings, summaries and refreshes from price bars."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venturelake.jobs.market import MARKET_FACT, bootstrap_quote_cache, refresh_market
from venturelake.plans import market
from venturelake.plans.cleaned import clean_quotes
from venturelake.plans.warehouse import fact_market_data
from venturelake.queries.common import create_scratch_store
from venturelake.queries.sql_parts import (
    WITH_CLEAN,
    nullify_non_finite_sql,
    finite_or_null_sql,
    round_sql,
)
from venturelake.runtime import create_scratch_folder, create_small_dataframe
from venturelake.schemas import INDICATOR_MEASURES
from venturelake.sources.catalog import Sources
from venturelake.sources.manifest import read_manifest

_PRICE_CHANGE_SQL = round_sql("(last_close - first_close) / first_close * 100", 2)
_FIRST_LAST_CLOSE_SQL = f"""first({finite_or_null_sql("close")} ORDER BY ts) AS first_close,
    last({finite_or_null_sql("close")} ORDER BY ts) AS last_close"""
_BEST_WORST_SQL = """first(ticker ORDER BY change DESC, ticker) FILTER (change IS NOT NULL) AS best_ticker,
    max(change) AS best_change,
    first(ticker ORDER BY change, ticker) FILTER (change IS NOT NULL) AS worst_ticker,
    min(change) AS worst_change"""


def market_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cached quote with its monthly price change and a gain flag."""
    return market.market_performance(
        clean_quotes(Sources(spark, folder)["live_market_data"])
    )


MARKET_PERFORMANCE_SQL = f"""{WITH_CLEAN}
SELECT * EXCLUDE (market_cap, row_order), (price_change_30d > 0) IS TRUE AS is_gain FROM quote"""


def market_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average price change of the cached quotes, with the best- and worst-performing tickers."""
    return market.market_summary(Sources(spark, folder)["live_market_data"])


MARKET_SUMMARY_SQL = f"""{WITH_CLEAN}
SELECT count(change) AS quote_count, avg(change) AS avg_change, {_BEST_WORST_SQL}
FROM (SELECT ticker, price_change_30d AS change FROM quote)"""


def market_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Return the economic indicators with volatility set to the standard deviation of price changes across tickers."""
    sources = Sources(spark, folder)
    return market.with_market_volatility(
        sources["economic_indicators"], sources["live_market_data"]
    )


MARKET_VOLATILITY_SQL = f"""{WITH_CLEAN}
SELECT * REPLACE ((SELECT {round_sql("stddev_samp(price_change_30d)", 2)} FROM quote) AS market_volatility_index)
FROM (SELECT {nullify_non_finite_sql(*INDICATOR_MEASURES)} FROM economic_indicators)"""


def monthly_market_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the market summary and volatility for each month in the full price bar history."""
    return market.monthly_market_history(Sources(spark, folder)["price_bars"])


MONTHLY_MARKET_SQL = f"""
SELECT month_start, count(*) AS ticker_count, count(change) AS change_count, avg(change) AS avg_change,
    stddev_samp(change) AS volatility, {_BEST_WORST_SQL}
FROM (
    SELECT month_start, ticker, {_PRICE_CHANGE_SQL} AS change
    FROM (SELECT date_trunc('month', ts)::DATE AS month_start, ticker, {_FIRST_LAST_CLOSE_SQL} FROM price_bars GROUP BY ALL))
GROUP BY month_start"""


def price_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quotes that a market refresh would publish, without writing anything."""
    bars = Sources(spark, folder)["price_bars"]
    return market.price_snapshot(bars, market.get_latest_bar_time(bars))


PRICE_SNAPSHOT_SQL = f"""
WITH clock AS (SELECT max(ts) AS as_of FROM price_bars), outer_bars AS (
    SELECT ticker, {_FIRST_LAST_CLOSE_SQL}, last(price_bars ORDER BY ts) AS bar
    FROM price_bars WHERE ts > (SELECT as_of - INTERVAL 1 MONTH FROM clock) GROUP BY ticker)
SELECT ticker, coalesce(bar.company_name, ticker) AS company_name, {round_sql("last_close", 2)} AS current_price,
    coalesce(bar.market_cap, 0) AS market_cap, bar.volume AS volume, {_PRICE_CHANGE_SQL} AS price_change_30d,
    coalesce(bar.sector, CASE WHEN ticker LIKE '^%' THEN 'Index' ELSE 'Technology' END) AS sector,
    (SELECT strftime(as_of, '%Y-%m-%d %H:%M:%S') FROM clock) AS fetch_date
FROM outer_bars"""


def market_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the quote cache and market fact table from the last month of price bars and return the facts."""
    warehouse = create_scratch_store(spark, "warehouse")
    refresh_market(
        Sources(spark, folder), create_scratch_folder(spark, "quotes"), warehouse.root
    )
    return warehouse.read(MARKET_FACT)


REFRESHED_MARKET_SQL = f"""
SELECT row_number() OVER (ORDER BY ticker) AS market_key, ticker, company_name, current_price,
    market_cap::DOUBLE AS market_cap, {round_sql("market_cap / 1e9", 2)} AS market_cap_billions, volume,
    price_change_30d, sector, fetch_date::TIMESTAMP AS fetch_date, 'API_YahooFinance' AS source_system
FROM ({PRICE_SNAPSHOT_SQL})"""


def market_cache_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap the quote cache from the price bars and read back its fetch manifest."""
    cache_folder = create_scratch_folder(spark, "quotes")
    bootstrap_quote_cache(Sources(spark, folder), cache_folder)
    return read_manifest(Sources(spark, cache_folder))


FETCH_MANIFEST_SQL = f"""
SELECT coalesce(strftime(max(ts), '%Y-%m-%dT%H:%M:%S.%f'), 'N/A') AS fetch_timestamp,
    'Quote service price bars' AS data_source, (SELECT count(*) FROM ({PRICE_SNAPSHOT_SQL})) AS tickers_fetched,
    'success' AS api_status
FROM price_bars"""


def market_fact_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Load the market fact table from the quote cache, refresh it three times and return each run's row counts.

    The first and third runs are as of the latest price bar. The second is as of one day before the earliest,
    so it finds no bars and must leave the table unchanged.
    """
    sources = Sources(spark, folder)
    warehouse = create_scratch_store(spark, "warehouse")
    cache_folder = create_scratch_folder(spark, "quotes")
    warehouse.replace(MARKET_FACT, fact_market_data(sources["live_market_data"]))
    min_ts, max_ts = sources["price_bars"].agg(F.min("ts"), F.max("ts")).first()

    runs = []
    for run_no, as_of in enumerate(
        [max_ts, min_ts and min_ts - timedelta(days=1), max_ts], start=1
    ):
        report = refresh_market(sources, cache_folder, warehouse.root, as_of)
        rows_after = warehouse.read(MARKET_FACT).count()
        runs.append(
            (
                run_no,
                report.replaced,
                report.deleted_rows,
                report.inserted_rows,
                rows_after,
            )
        )
    schema = "run_no int, replaced boolean, deleted_rows bigint, inserted_rows bigint, rows_after bigint"
    return create_small_dataframe(spark, schema, runs)


MARKET_REPLACEMENTS_SQL = f"""
WITH size AS (SELECT count(*) AS fresh, (SELECT count(*) FROM live_market_data) AS cached FROM ({PRICE_SNAPSHOT_SQL})),
run AS (SELECT unnest([1, 2, 3]) AS run_no, * FROM size)
SELECT run_no, fresh > 0 AND run_no <> 2 AS replaced,
    CASE WHEN NOT replaced THEN 0 WHEN run_no = 1 THEN cached ELSE fresh END AS deleted_rows,
    CASE WHEN replaced THEN fresh ELSE 0 END AS inserted_rows,
    CASE WHEN fresh > 0 THEN fresh ELSE cached END AS rows_after
FROM run"""
