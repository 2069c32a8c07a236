"""Stock market quotes derived from price bars, with performance listings and summaries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    min_by,
    stddev_samp,
    struct,
    substring_index,
    when,
)

from venturelake.functions.dates import month_start, timestamp_literal
from venturelake.functions.measures import percent_change
from venturelake.functions.numbers import is_positive, round_even
from venturelake.operators.ranking import scalar_aggregate

# Fallback sectors for tickers whose profile has none. Index tickers are identified by their prefix.
INDEX_PREFIX = "^"
INDEX_SECTOR = "Index"
DEFAULT_SECTOR = "Technology"


def get_latest_bar_time(bars: DataFrame) -> datetime | None:
    """Return the latest bar timestamp, or None if there are no bars."""
    return bars.agg(F.max("ts")).first()[0]


def price_snapshot(bars: DataFrame, as_of: datetime | None) -> DataFrame:
    """Return one quote per ticker with bars in the one-month window ending at `as_of`, or no rows if it is None.

    Price, volume and profile come from the last bar, and the change is measured from the first bar to the last,
    even if those bars contain nulls. Aggregating strings forces a sort-based aggregation, so bars are
    pre-aggregated to their first and last values per ticker, company name and sector.
    """
    window_end = timestamp_literal(as_of)
    in_window = (col("ts") > window_end - expr("INTERVAL 1 MONTH")) & (
        col("ts") <= window_end
    )
    fallback_sector = when(
        col("ticker").startswith(INDEX_PREFIX), INDEX_SECTOR
    ).otherwise(DEFAULT_SECTOR)
    grouped_bars = bars.filter(in_window).groupBy("ticker", "company_name", "sector")
    first_last_bars = grouped_bars.agg(
        F.min("ts").alias("first_ts"),
        min_by("close", "ts").alias("first_close"),
        *(
            _latest_value(name).alias(name)
            for name in ("ts", "close", "market_cap", "volume")
        ),
    )
    return first_last_bars.groupBy("ticker").agg(
        coalesce(_latest_value("company_name"), "ticker").alias("company_name"),
        round_even(_latest_value("close"), 2).alias("current_price"),
        coalesce(_latest_value("market_cap"), lit(0)).alias("market_cap"),
        _latest_value("volume").alias("volume"),
        percent_change(min_by("first_close", "first_ts"), _latest_value("close")).alias(
            "price_change_30d"
        ),
        coalesce(_latest_value("sector"), fallback_sector).alias("sector"),
        substring_index(window_end.cast("string"), ".", 1).alias("fetch_date"),
    )


def market_performance(market_df: DataFrame) -> DataFrame:
    """Select performance columns from cleaned quotes or market facts. `is_gain` requires a strictly positive change."""
    return market_df.select(
        "ticker",
        "company_name",
        "current_price",
        "market_cap_billions",
        "volume",
        "price_change_30d",
        "sector",
        "fetch_date",
        "source_system",
        is_positive("price_change_30d").alias("is_gain"),
    )


def market_summary(quotes: DataFrame) -> DataFrame:
    """Return one row with the count and mean of non-null price changes, and the best and worst tickers."""
    change = col("price_change_30d")
    return quotes.agg(
        count(change).alias("quote_count"),
        avg(change).alias("avg_change"),
        *_best_worst_aggregates(change),
    )


def with_market_volatility(indicators: DataFrame, quotes: DataFrame) -> DataFrame:
    """Set every row's volatility index to the sample standard deviation of price changes across tickers."""
    volatility = scalar_aggregate(
        quotes, round_even(stddev_samp("price_change_30d"), 2)
    )
    return indicators.withColumn("market_volatility_index", volatility)


def monthly_market_history(bars: DataFrame) -> DataFrame:
    """Compute the market summary and volatility for each calendar month in a single pass over the bars."""
    grouped_bars = bars.groupBy(month_start(col("ts")).alias("month_start"), "ticker")
    change = col("change")
    return (
        grouped_bars.agg(_price_change_pct().alias("change"))
        .groupBy("month_start")
        .agg(
            count("*").alias("ticker_count"),
            count(change).alias("change_count"),
            avg(change).alias("avg_change"),
            stddev_samp(change).alias("volatility"),
            *_best_worst_aggregates(change),
        )
    )


def _latest_value(column: str) -> Column:
    return max_by(column, "ts")


def _price_change_pct() -> Column:
    return percent_change(min_by("close", "ts"), _latest_value("close"))


def _best_worst_aggregates(change: Column) -> list[Column]:
    """Build aggregates for the best and worst tickers and their changes. Ties go to the ticker that sorts first."""

    def first_ticker_by(sort_key: Column) -> Column:
        return F.min(when(change.isNotNull(), struct(sort_key, "ticker")))["ticker"]

    return [
        first_ticker_by(-change).alias("best_ticker"),
        F.max(change).alias("best_change"),
        first_ticker_by(change).alias("worst_ticker"),
        F.min(change).alias("worst_change"),
    ]
