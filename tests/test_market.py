"""Tests for quotes derived from price bars and for the market refresh job."""

from datetime import datetime

import pytest

from tests.support import collect_sorted_rows, source, write_sources
from venturelake.jobs import market as jobs
from venturelake.plans import market
from venturelake.schemas import ROW_ORDER, SOURCE_SCHEMAS, drop_fields
from venturelake.sources.catalog import Sources
from venturelake.sources.store import TableStore

AS_OF = datetime(2025, 3, 31, 16)
QUOTE_COLUMNS = drop_fields(SOURCE_SCHEMAS["live_market_data"], ROW_ORDER).names

BARS = [
    {"ticker": "AAA", "ts": datetime(2025, 2, 28, 16), "close": 1.0},
    {
        "ticker": "AAA",
        "ts": datetime(2025, 2, 28, 17),
        "close": 100.0,
        "company_name": "Old name",
        "sector": "Energy",
    },
    {"ticker": "AAA", "ts": datetime(2025, 3, 14, 16), "close": 90.0},
    {"ticker": "AAA", "ts": AS_OF, "close": 110.004, "volume": 2**33, "market_cap": 7},
    {"ticker": "^IDX", "ts": AS_OF, "close": 5.0},
    {"ticker": "GONE", "ts": datetime(2025, 1, 2, 16), "close": 5.0},
]


def test_snapshot_uses_calendar_month_window_and_fills_nulls_in_latest_profile(spark):
    future_bar = {"ticker": "AAA", "ts": datetime(2025, 4, 1), "close": 0.0}
    assert collect_sorted_rows(
        market.price_snapshot(source(spark, "price_bars", *BARS, future_bar), AS_OF)
    ) == [
        ("AAA", "AAA", 110.0, 7, 2**33, 10.0, "Technology", "2025-03-31 16:00:00"),
        ("^IDX", "^IDX", 5.0, 0, None, 0.0, "Index", "2025-03-31 16:00:00"),
    ]


def test_market_summary_and_volatility(spark):
    price_changes = [4.03, 13.98, -5.34, -2.09, -0.51, -13.39, -0.37, -0.17]
    rows = (
        {"ticker": ticker, "price_change_30d": change}
        for ticker, change in zip("ABCDEFGH", price_changes)
    )
    quotes_df = source(spark, "live_market_data", *rows)
    indicators_df = market.with_market_volatility(
        source(spark, "economic_indicators", {}), quotes_df
    )

    assert collect_sorted_rows(market.market_summary(quotes_df)) == [
        (8, pytest.approx(-0.4825), "B", 13.98, "F", -13.39)
    ]
    assert collect_sorted_rows(indicators_df, "market_volatility_index") == [(7.77,)]


class TestRefresh:
    @pytest.fixture
    def places(self, spark, tmp_path):
        sources = Sources(spark, write_sources(tmp_path / "bars", price_bars=BARS))
        return sources, str(tmp_path / "cache"), str(tmp_path / "warehouse")

    @staticmethod
    def tickers(sources, cache_dir, warehouse_dir):
        cached_rows = collect_sorted_rows(
            Sources(sources.spark, cache_dir)[jobs.QUOTE_CACHE], "ticker"
        )
        assert (
            collect_sorted_rows(
                TableStore(sources.spark, warehouse_dir).read(jobs.MARKET_FACT),
                "ticker",
            )
            == cached_rows
        )
        return [ticker for (ticker,) in cached_rows]

    def test_each_snapshot_overwrites_cache_and_fact_table(self, places, tmp_path):
        jobs.refresh_market(*places, as_of=datetime(2025, 1, 31))
        assert self.tickers(*places) == ["GONE"]

        report = jobs.refresh_market(*places)
        assert (report.deleted_rows, report.inserted_rows) == (1, 2)
        assert (report.summary["best_ticker"], report.summary["avg_change"]) == (
            "AAA",
            5.0,
        )
        assert self.tickers(*places) == ["AAA", "^IDX"]
        headers = {
            file.read_text().splitlines()[0]
            for file in (tmp_path / "cache").rglob("*.csv")
        }
        assert headers == {",".join([*QUOTE_COLUMNS, "source_system"])}

    def test_empty_snapshot_or_failed_write_preserves_existing_quotes(
        self, places, monkeypatch
    ):
        def raise_disk_full(*_):
            raise OSError("The disk is full")

        jobs.refresh_market(*places, as_of=datetime(2025, 1, 31))
        assert jobs.refresh_market(
            *places, as_of=datetime(2020, 1, 1)
        ) == jobs.MarketReport(replaced=False)
        monkeypatch.setattr("venturelake.sources.store.write_csv", raise_disk_full)
        with pytest.raises(OSError, match="disk"):
            jobs.refresh_market(*places)
        assert self.tickers(*places) == ["GONE"]

    def test_bootstrapped_cache_has_quote_columns_and_is_readable_as_source(
        self, spark, places
    ):
        sources, cache_dir, _ = places
        jobs.bootstrap_quote_cache(sources, cache_dir)
        assert (
            TableStore(spark, cache_dir).read(jobs.QUOTE_CACHE).columns == QUOTE_COLUMNS
        )
        assert (
            Sources(spark, cache_dir)[jobs.QUOTE_CACHE]
            .select(ROW_ORDER)
            .distinct()
            .count()
            == 2
        )
