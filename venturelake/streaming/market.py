"""Streaming refresh of the market fact table from incoming price bars."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    col,
    collect_set,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from venturelake.jobs.market import MARKET_FACT, replace_market_facts
from venturelake.plans.market import get_latest_bar_time, price_snapshot
from venturelake.runtime import materialize
from venturelake.schemas import WAREHOUSE_SCHEMAS
from venturelake.sources.store import Transaction, TableStore
from venturelake.streaming.ingest import write_stream

RECENT_BARS_TABLE = "recent_price_bars"
DAILY_BARS_TABLE = "daily_price_bars"

# Maximum lookback window length. Retaining only the current window is not enough: with month-end clamping,
# the window for 31 March 01:00 starts earlier than the one for 30 March 23:00.
_RETENTION = timedelta(days=31)


def stream_market_refresh(
    bars: DataFrame, warehouse: TableStore, trigger_interval: str | None = None
) -> StreamingQuery:
    """Replace the market facts after each micro-batch with a snapshot as of the latest bar seen so far.

    Handles late, duplicate and out-of-order bars. Each full day in the window needs only the first and last bar per
    ticker, and a batch rewrites only the daily partitions it affects. The full set of bars is read only for the
    window's first day. Expired bars are purged once a month.
    """
    with warehouse.draft() as draft:
        draft.create(MARKET_FACT, WAREHOUSE_SCHEMAS[MARKET_FACT])
    return write_stream(
        bars, warehouse, "market_refresh", _apply_bars, trigger_interval
    )


def _apply_bars(draft: Transaction, batch: DataFrame) -> None:
    latest_bar_time = get_latest_bar_time(batch)
    if latest_bar_time is None:
        return
    metadata = {
        key: datetime.fromisoformat(value)
        for key, value in draft.notes(RECENT_BARS_TABLE).items()
    }
    as_of = max(latest_bar_time, metadata.get("as_of", latest_bar_time))
    trimmed_at = metadata.get("trimmed_at", as_of)

    retained_days = range(_to_epoch_day(as_of - _RETENTION), _to_epoch_day(as_of) + 1)
    day = col("day")
    bars_with_day = batch.withColumn("day", unix_date(col("ts").cast("date")))
    appended_bars = draft.append(
        RECENT_BARS_TABLE,
        bars_with_day.filter(day >= retained_days.start).sortWithinPartitions("day"),
    )
    draft.create(DAILY_BARS_TABLE, appended_bars.schema)
    if affected_days := appended_bars.agg(collect_set("day")).first()[0]:
        draft.replace_partitions(
            DAILY_BARS_TABLE,
            _get_daily_first_and_last_bars(
                draft.partitions(DAILY_BARS_TABLE, affected_days).union(appended_bars)
            ),
            day,
        )

    if as_of - trimmed_at > _RETENTION:
        daily_bars = draft.partitions(DAILY_BARS_TABLE, retained_days)
        trimmed_at = as_of
        draft.truncate(DAILY_BARS_TABLE, appended_bars.schema)
        draft.replace_partitions(DAILY_BARS_TABLE, daily_bars, day)
        draft.replace(
            RECENT_BARS_TABLE,
            draft[RECENT_BARS_TABLE]
            .filter(day >= retained_days.start)
            .sortWithinPartitions("day"),
        )
    draft.note(
        RECENT_BARS_TABLE, as_of=as_of.isoformat(), trimmed_at=trimmed_at.isoformat()
    )

    first_day_bars = draft[RECENT_BARS_TABLE].filter(
        day == unix_date(add_months(lit(as_of.date()), -1))
    )
    bars = draft.partitions(DAILY_BARS_TABLE, retained_days).union(first_day_bars)
    replace_market_facts(draft, materialize(price_snapshot(bars, as_of)))


def _get_daily_first_and_last_bars(bars: DataFrame) -> DataFrame:
    """Return the first and last bar for each ticker and day."""
    first_and_last = array(min_by(struct("*"), "ts"), max_by(struct("*"), "ts"))
    return (
        bars.groupBy("ticker", "day")
        .agg(array_distinct(first_and_last).alias("ends"))
        .select(inline("ends"))
    )


def _to_epoch_day(timestamp: datetime) -> int:
    return (timestamp - datetime(1970, 1, 1)).days
