"""Tests that streaming results match batch results despite out-of-order data and restarts."""

from datetime import datetime
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    append_source_file,
    collect_sorted_rows,
    source,
)
from venturelake.jobs.market import MARKET_FACT
from venturelake.jobs.sql import run_sql
from venturelake.jobs.updates import ensure_writable_copy
from venturelake.plans.warehouse import WAREHOUSE_KEYS
from venturelake.queries import streams as stream_sql
from venturelake.queries.common import appended_rows
from venturelake.queries.market import REFRESHED_MARKET_SQL
from venturelake.queries.updates import NEW_ROUNDS_SQL, NEW_TRENDS_SQL
from venturelake.sources.catalog import MissingSourceError, Sources
from venturelake.sources.store import Transaction, TableStore
from venturelake.streaming import funding, market, revenue
from venturelake.streaming.ingest import read_stream
from venturelake.streaming.updates import stream_updates


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def run_in_parts(spark, tmp_path, monkeypatch):
    """Return a runner that appends an edge-case table in three batches and runs `start_query` after each.

    The second batch fails once before publishing. The third fails just after publishing, so Spark replays it.
    """
    original_publish = Transaction.publish

    def fail_before_publish(txn):
        if txn.progress != txn.base.progress:
            raise OSError("Stopped on purpose")

    def fail_after_publish(txn):
        original_publish(txn)
        fail_before_publish(txn)

    def run(table, start_query, after_batch=lambda: None):
        rows = generate_edge_case_tables()[table]
        for batch_index, failing_publish in enumerate(
            [None, fail_before_publish, fail_after_publish]
        ):
            append_source_file(tmp_path, table, rows[batch_index::3])
            if failing_publish:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="on purpose"
                ):
                    patch.setattr(Transaction, "publish", failing_publish)
                    start_query(
                        read_stream(spark, str(tmp_path), table)
                    ).awaitTermination()
            start_query(read_stream(spark, str(tmp_path), table)).awaitTermination()
            after_batch()

    return run


def corrupt_table_files(store, table):
    """Zero out a table's files except for their footers, so reading any row fails. Return a restore callback."""
    files = {
        Path(uri.removeprefix("file://")) for uri in store.read(table).inputFiles()
    }
    original_contents = {file: file.read_bytes() for file in files}
    for file, content in original_contents.items():
        footer_size = 8 + int.from_bytes(content[-8:-4], "little")
        file.write_bytes(content[-footer_size:].rjust(len(content), b"\0"))
        file.with_name(f".{file.name}.crc").unlink()
    return lambda: [
        file.write_bytes(content) for file, content in original_contents.items()
    ]


def test_market_facts_match_batch_result(awkward, store, run_in_parts):
    run_in_parts("price_bars", lambda bars: market.stream_market_refresh(bars, store))
    assert_matches_sql(store.read(MARKET_FACT), awkward, REFRESHED_MARKET_SQL)


def test_evicts_tickers_and_bars_outside_window(spark, store, tmp_path):
    def ingest_and_get_tickers(*bars):
        append_source_file(
            tmp_path,
            "price_bars",
            ({"ticker": ticker, "ts": ts} for ticker, ts in bars),
        )
        market.stream_market_refresh(
            read_stream(spark, str(tmp_path), "price_bars"), store
        ).awaitTermination()
        return [
            ticker
            for (ticker,) in collect_sorted_rows(store.read(MARKET_FACT), "ticker")
        ]

    assert ingest_and_get_tickers(
        ("EDGE", datetime(2025, 2, 28, 12)), ("NOW", datetime(2025, 3, 30, 23))
    ) == ["NOW"]
    assert ingest_and_get_tickers() == ["NOW"]
    assert ingest_and_get_tickers(("NOW", datetime(2025, 3, 31, 1))) == ["EDGE", "NOW"]
    assert ingest_and_get_tickers(("NEXT", datetime(2025, 6, 1))) == ["NEXT"]
    assert ingest_and_get_tickers(("LATE", datetime(2025, 4, 1))) == ["NEXT"]
    assert store.read(market.RECENT_BARS_TABLE).count() == 1


def test_late_bar_reads_raw_bars_only_for_first_day_of_window(spark, store, tmp_path):
    def ingest_and_get_price_change(*bars):
        append_source_file(
            tmp_path,
            "price_bars",
            ({"ticker": "A", "ts": ts, "close": close} for ts, close in bars),
        )
        market.stream_market_refresh(
            read_stream(spark, str(tmp_path), "price_bars"), store
        ).awaitTermination()
        return store.read(MARKET_FACT).first().price_change_30d

    assert (
        ingest_and_get_price_change(
            (datetime(2025, 5, 20), 100.0), (datetime(2025, 6, 10, 12), 150.0)
        )
        == 50
    )
    corrupt_table_files(store, market.RECENT_BARS_TABLE)
    folders_before = store.current().tables[market.DAILY_BARS_TABLE].folders
    assert (
        ingest_and_get_price_change(
            *((datetime(2025, 5, 10, hour), 5.0 * hour) for hour in (9, 15, 20))
        )
        == 100
    )
    assert set(folders_before) < set(
        store.current().tables[market.DAILY_BARS_TABLE].folders
    )


def test_latest_metrics_match_batch_result(awkward, store, run_in_parts):
    run_in_parts(
        "revenue_metrics", lambda reports: revenue.stream_latest_metrics(reports, store)
    )
    assert_matches_sql(
        revenue.read_latest_metrics(store.current()),
        awkward,
        stream_sql.LATEST_REPORTS_SQL,
    )


def test_small_report_batches_are_append_only_until_compaction(spark, store, tmp_path):
    def ingest_reports(day, startup_ids):
        reports = (
            {"metric_id": i, "startup_id": i, "reporting_date": f"2025-01-{day}"}
            for i in startup_ids
        )
        append_source_file(tmp_path, "revenue_metrics", reports)
        revenue.stream_latest_metrics(
            read_stream(spark, str(tmp_path), "revenue_metrics"), store
        ).awaitTermination()

    def count_by_day():
        return collect_sorted_rows(
            run_sql(
                store,
                "SELECT day(reporting_date), count(*) FROM latest_metrics GROUP BY ALL",
            )
        )

    ingest_reports(20, range(100))
    restore_files = corrupt_table_files(store, revenue.LATEST_METRICS_LOG_TABLE)
    ingest_reports(10, [1])
    ingest_reports(30, [2])
    restore_files()
    assert (
        count_by_day() == [(20, 99), (30, 1)]
        and store.read(revenue.LATEST_METRICS_LOG_TABLE).count() == 102
    )
    ingest_reports(25, range(100))
    assert (
        count_by_day() == [(25, 99), (30, 1)]
        and store.read(revenue.LATEST_METRICS_LOG_TABLE).count() == 100
    )


def test_late_round_prunes_log_scan_by_id(spark, store, tmp_path):
    deal = {"startup_id": 1, "investor_id": 1, "funding_date": "2024-01-01"}
    startups = source(spark, "startups", {"startup_id": 1, "industry": "SaaS"})
    investors = source(spark, "investors", {"investor_id": 1})

    def ingest_and_get_total(funding_ids, **fields):
        append_source_file(
            tmp_path,
            "funding_rounds",
            (deal | {"funding_id": i, **fields} for i in funding_ids),
        )
        rounds = read_stream(spark, str(tmp_path), "funding_rounds")
        funding.stream_quarterly_funding(
            rounds, startups, investors, store
        ).awaitTermination()
        return store.read(funding.TOTALS_TABLE).first().total_funding

    assert ingest_and_get_total(range(100, 900), amount_raised=1.0) == 800
    corrupt_table_files(store, funding.COUNTED_ROUNDS_TABLE)
    assert ingest_and_get_total(range(100), amount_raised=1.0) == 900
    assert ingest_and_get_total([5, 901], amount_raised=10.0, row_order=0) == 919


def test_quarterly_funding_matches_batch_result(spark, awkward, store, run_in_parts):
    startups, investors = (
        Sources(spark, awkward).require(["startups", "investors"]).values()
    )
    run_in_parts(
        "funding_rounds",
        lambda rounds: funding.stream_quarterly_funding(
            rounds, startups, investors, store
        ),
    )

    totals_df = store.read(funding.TOTALS_TABLE).select(
        "period", "industry", "deal_count", "total_funding"
    )
    assert_matches_sql(totals_df, awkward, stream_sql.QUARTER_INDUSTRY_FUNDING_SQL)


def test_invalid_duplicate_with_lower_row_order_retracts_round_from_totals(
    spark, store, tmp_path
):
    deal = {
        "funding_id": 1,
        "startup_id": 1,
        "investor_id": 1,
        "amount_raised": 5.0,
        "funding_date": "2024-01-01",
    }
    startups = source(spark, "startups", {"startup_id": 1, "industry": "SaaS"})
    investors = source(spark, "investors", {"investor_id": 1})

    def ingest_and_get_totals(*rows):
        append_source_file(tmp_path, "funding_rounds", rows)
        rounds = read_stream(spark, str(tmp_path), "funding_rounds")
        funding.stream_quarterly_funding(
            rounds, startups, investors, store
        ).awaitTermination()
        return collect_sorted_rows(
            store.read(funding.TOTALS_TABLE), "period", "total_funding"
        )

    assert ingest_and_get_totals(deal | {"row_order": 9}) == [("2024-Q1", 5.0)]
    assert ingest_and_get_totals() == [("2024-Q1", 5.0)]
    assert ingest_and_get_totals(deal | {"row_order": 2, "amount_raised": 0.0}) == []
    assert ingest_and_get_totals(deal | {"row_order": 5}) == []


def test_new_rounds_get_stable_gapless_ids(spark, awkward, store, run_in_parts):
    writable_copy = ensure_writable_copy(
        Sources(spark, awkward), store.root, ["funding_rounds", "startups"]
    )
    snapshots = []
    run_in_parts(
        "source_updates",
        lambda feed: stream_updates(feed, writable_copy, "funding_rounds"),
        lambda: snapshots.append(
            set(
                collect_sorted_rows(appended_rows(writable_copy.read("funding_rounds")))
            )
        ),
    )

    appended_df = appended_rows(writable_copy.read("funding_rounds"))
    assert_matches_sql(
        appended_df.drop("funding_id"),
        awkward,
        f"SELECT * EXCLUDE (funding_id) FROM ({NEW_ROUNDS_SQL})",
    )
    assert_matches_sql(
        appended_df.select("funding_id"),
        awkward,
        f"SELECT funding_id FROM ({NEW_ROUNDS_SQL})",
    )
    assert all(earlier < later for earlier, later in pairwise(snapshots))


def test_each_missing_trend_is_inserted_once_from_a_matching_update(
    spark, awkward, store, run_in_parts
):
    writable_copy = ensure_writable_copy(
        Sources(spark, awkward), store.root, ["market_trends"]
    )
    run_in_parts(
        "source_updates",
        lambda feed: stream_updates(feed, writable_copy, "market_trends"),
    )

    inserted_df = appended_rows(writable_copy.read("market_trends"))
    for columns in (["industry", "quarter"], ["trend_id"]):
        assert_matches_sql(
            inserted_df.select(columns),
            awkward,
            f"SELECT {', '.join(columns)} FROM ({NEW_TRENDS_SQL})",
        )
    payloads = {
        update["update_id"]: update["new_trend"]
        for update in generate_edge_case_tables()["source_updates"]
    }
    for trend in inserted_df.collect():
        assert all(
            trend[name] == payloads[trend.update_id][name]
            for name in ("industry", "total_deals")
        )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (stream_sql.stream_new_rounds, NEW_ROUNDS_SQL),
        (stream_sql.stream_missing_trends, NEW_TRENDS_SQL),
    ],
    ids=["funding", "trends"],
)
def test_feed_delivered_at_once_matches_batch_result(
    spark, awkward, empty, query, statement
):
    for source_dir in (awkward, empty):
        assert_matches_sql(query(spark, source_dir), source_dir, statement)


def test_stream_with_trigger_interval_keeps_running(spark, store, tmp_path):
    report = {"startup_id": 1, "reporting_date": "2025-01-01"}
    append_source_file(tmp_path, "revenue_metrics", [])
    query = revenue.stream_latest_metrics(
        read_stream(spark, str(tmp_path), "revenue_metrics"), store, "1 second"
    )
    try:
        for metric_id in (1, 2):
            append_source_file(
                tmp_path, "revenue_metrics", [report | {"metric_id": metric_id}]
            )
            query.processAllAvailable()
            assert collect_sorted_rows(
                revenue.read_latest_metrics(store.current()), "metric_id"
            ) == [(metric_id,)]
    finally:
        query.stop()


def test_stream_restart_raises_when_checkpoint_is_missing(spark, awkward, store):
    with store.draft() as txn:
        txn.progress[revenue.LATEST_METRICS] = 41
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        revenue.stream_latest_metrics(
            read_stream(spark, awkward, "revenue_metrics"), store
        )


def test_read_stream_raises_when_source_table_is_missing(spark, tmp_path):
    with pytest.raises(MissingSourceError):
        read_stream(spark, str(tmp_path), "price_bars")
