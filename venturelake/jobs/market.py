"""Market refresh job: builds the quote cache and the market fact table from price bars."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from venturelake.operators.cleansing import tag_source
from venturelake.plans.market import market_summary, get_latest_bar_time, price_snapshot
from venturelake.plans.warehouse import fact_market_data
from venturelake.runtime import run_concurrently, materialize, scratch_scope
from venturelake.schemas import WAREHOUSE_SCHEMAS
from venturelake.sources.catalog import Sources
from venturelake.sources.manifest import write_manifest
from venturelake.sources.store import Transaction, TableStore

log = logging.getLogger(__name__)

QUOTE_CACHE = "live_market_data"
MARKET_FACT = "fact_market_data"


@dataclass(frozen=True)
class MarketReport:
    """Result of a market refresh: changes to the fact table and the `market_summary` of the new quotes."""

    replaced: bool = False
    deleted_rows: int = 0
    inserted_rows: int = 0
    summary: dict[str, object] | None = None


@scratch_scope()
def refresh_market(
    sources: Sources, cache: str, target: str, as_of: datetime | None = None
) -> MarketReport:
    """Overwrite the CSV quote cache and market facts with the price snapshot at `as_of` (default: latest bar).

    Both are left unchanged if the snapshot is empty or a write fails.
    """
    bars_df = sources["price_bars"]
    quotes_df = materialize(
        price_snapshot(bars_df, as_of or get_latest_bar_time(bars_df))
    )
    with TableStore(sources.spark, target).draft() as warehouse_txn, TableStore(
        sources.spark, cache
    ).draft() as cache_txn:
        report = replace_market_facts(warehouse_txn, quotes_df)
        if report.replaced:
            cache_txn.replace(QUOTE_CACHE, tag_source(quotes_df, QUOTE_CACHE), "csv")
    log.info("Market refreshed: %s", report)
    return report


def replace_market_facts(txn: Transaction, quotes_df: DataFrame) -> MarketReport:
    """Overwrite the market facts with materialized quotes. Skip empty input, as stale data is preferable to none."""
    txn.create(MARKET_FACT, WAREHOUSE_SCHEMAS[MARKET_FACT])
    inserted_count, deleted_count = run_concurrently(
        quotes_df.count, txn[MARKET_FACT].count
    )
    if not inserted_count:
        log.warning("The snapshot is empty; the market facts stay as they are")
        return MarketReport()
    txn.truncate(MARKET_FACT, WAREHOUSE_SCHEMAS[MARKET_FACT])
    summary, _ = run_concurrently(
        market_summary(quotes_df).first,
        lambda: txn.replace(MARKET_FACT, fact_market_data(quotes_df, order="ticker")),
    )
    return MarketReport(True, deleted_count, inserted_count, summary.asDict())


def bootstrap_quote_cache(
    sources: Sources, cache: str, as_of: datetime | None = None
) -> None:
    """Write the quote cache required by the initial warehouse load, along with its fetch manifest."""
    bars_df = sources["price_bars"]
    as_of = as_of or get_latest_bar_time(bars_df)
    with TableStore(sources.spark, cache).draft() as txn:
        write_manifest(
            txn, txn.replace(QUOTE_CACHE, price_snapshot(bars_df, as_of), "csv"), as_of
        )
