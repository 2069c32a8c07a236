"""Tests for applying the update feed and rolling revenue metrics forward."""

from datetime import datetime
from random import Random

import numpy as np
import pytest

from tests.support import append_source_file, collect_sorted_rows, source, write_sources
from venturelake.jobs.updates import (
    TableUpdate,
    apply_next_reports,
    apply_updates,
    update_sources,
    ensure_writable_copy,
)
from venturelake.plans import roll_forward, updates
from venturelake.schemas import OPERATIONAL_TABLES
from venturelake.sources.catalog import MissingSourceError, Sources
from venturelake.sources.store import TableStore

METRIC_COLUMNS = ("monthly_revenue", "burn_rate", "customer_count")


def update(update_id, table, **fields):
    return {
        "update_id": update_id,
        "submitted_at": datetime(2025, 8, 15, 23, 30),
        "target_table": table,
        **fields,
    }


def make_growth_update(update_id, startup_id, revenue=1.0, burn=1.0, customers=1.0):
    factors = {
        "revenue_factor": revenue,
        "burn_factor": burn,
        "customer_factor": customers,
    }
    opening_values = {
        "opening_revenue": 1_000.005,
        "opening_burn": 500.0,
        "opening_customers": 40,
    }
    return update(
        update_id,
        "revenue_metrics",
        startup_id=startup_id,
        new_report=factors | opening_values,
    )


class TestUpdateRun:
    def test_update_is_atomic_and_idempotent(
        self, spark, awkward, tmp_path, monkeypatch
    ):
        def interrupt(*_):
            raise KeyboardInterrupt

        sources = Sources(spark, awkward)
        root = str(tmp_path)
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(updates, "new_trends", interrupt)
            update_sources(sources, sources["source_updates"], root)

        first_run = update_sources(sources, sources["source_updates"], root)
        assert first_run.rows_before == {
            name: sources[name].count() for name in first_run.rows_before
        }
        assert all(
            first_run.changes[name].added > 0 for name in updates.PAYLOAD_COLUMNS
        )

        second_run = update_sources(sources, sources["source_updates"], root)
        assert set(second_run.changes.values()) == {TableUpdate(offered=0, added=0)}
        assert second_run.rows_before == second_run.rows_after == first_run.rows_after

        updated_sources = sources.overlaid_by(root)
        assert all(
            sources[name].exceptAll(updated_sources[name]).isEmpty()
            for name in OPERATIONAL_TABLES
        )
        assert TableStore(spark, root).current().tables["competitors"].format == "csv"

    def test_missing_operational_table_raises_before_any_write(self, spark, tmp_path):
        with pytest.raises(MissingSourceError):
            update_sources(
                Sources(spark, tmp_path),
                source(spark, "source_updates"),
                str(tmp_path / "copy"),
            )
        assert not list(tmp_path.iterdir())

    def test_missing_file_source_is_skipped(self, spark, tmp_path):
        for name in OPERATIONAL_TABLES:
            append_source_file(tmp_path, name, [])
        feed = source(spark, "source_updates", update(1, "competitors"))
        report = update_sources(Sources(spark, tmp_path), feed, str(tmp_path / "copy"))
        assert report.rows_after == dict.fromkeys(OPERATIONAL_TABLES, 0)

    def test_ids_stay_sequential_across_runs_with_late_updates(self, spark, tmp_path):
        def apply_startup_updates(*entries):
            feed_rows = (
                update(update_id, "startups", new_startup={"company_name": name})
                for update_id, name in entries
            )
            with writable_copy.draft() as txn:
                return apply_updates(
                    txn, source(spark, "source_updates", *feed_rows), "startups"
                )

        source_dir = write_sources(
            tmp_path / "sources",
            startups=[{"startup_id": 2**40, "company_name": "Old"}],
        )
        writable_copy = ensure_writable_copy(
            Sources(spark, source_dir), str(tmp_path / "copy"), ["startups"]
        )
        assert apply_startup_updates(
            (9, "B"), (7, None), (5, "A"), (5, "A")
        ) == TableUpdate(offered=3, added=2)
        assert apply_startup_updates((9, "B"), (1, "Late")) == TableUpdate(
            offered=1, added=1
        )
        assert collect_sorted_rows(
            writable_copy.read("startups"), "startup_id", "company_name", "row_order"
        ) == [
            (2**40 + offset, name, offset + 1)
            for offset, name in enumerate(["Old", "A", "B", "Late"])
        ]


class TestRollForward:
    @staticmethod
    def step_by_step(feed_rows, base_metrics):
        def round_to_cents(amount):
            with np.errstate(over="ignore"):
                rounded = np.round(amount, 2)
            return float(rounded) if np.isfinite(rounded) else None

        def try_cast_int32(count):
            return int(count) if -(2**31) <= int(count) < 2**31 else None

        latest, expected = dict(base_metrics), []
        for feed_row in sorted(feed_rows, key=lambda row: row["update_id"]):
            report = feed_row["new_report"]
            startup_id = feed_row["startup_id"]
            factors = (
                report["revenue_factor"],
                report["burn_factor"],
                report["customer_factor"],
            )
            if startup_id in latest:
                steps = zip(
                    (round_to_cents, round_to_cents, try_cast_int32),
                    latest[startup_id],
                    factors,
                )
                latest[startup_id] = [
                    None if None in (prev, factor) else cast(prev * factor)
                    for cast, prev, factor in steps
                ]
            else:
                latest[startup_id] = [
                    report["opening_revenue"],
                    report["opening_burn"],
                    report["opening_customers"],
                ]
            expected.append((feed_row["update_id"], *latest[startup_id]))
        return expected

    @pytest.mark.parametrize(
        ("first_wave", "hot_chain_dies"),
        [(100_000, False), (200, False), (200, True)],
        ids=["one wave", "several waves", "waves that end early"],
    )
    def test_roll_forward_matches_sequential_reference(
        self, spark, first_wave, hot_chain_dies
    ):
        rng = Random(5)
        startup_ids = [1 if i % 3 else rng.randrange(2, 900) for i in range(18_000)]
        feed_rows = [
            make_growth_update(
                update_id,
                startup_id,
                rng.uniform(0.9, 1.105),
                rng.uniform(0.9, 1.105),
                rng.uniform(0.99, 1.011),
            )
            for update_id, startup_id in enumerate(startup_ids)
        ]
        feed_rows[0] = make_growth_update(0, 2, revenue=1e308, customers=1e9)
        if hot_chain_dies:
            feed_rows[100] = make_growth_update(100, 1, None, None, None)
        rng.shuffle(feed_rows)
        base_metrics = {1: (12_345.67, 9_999.99, 100_000), 2: (1.015, None, 7)}
        reports = [
            {
                "metric_id": startup_id,
                "startup_id": startup_id,
                "reporting_date": "2025-01-01",
                **dict(zip(METRIC_COLUMNS, metrics)),
            }
            for startup_id, metrics in base_metrics.items()
        ]

        result_df = roll_forward.roll_forward_all(
            updates.extract_updates(
                source(spark, "source_updates", *feed_rows), "revenue_metrics"
            ),
            spark.range(900).toDF("startup_id"),
            source(spark, "revenue_metrics", *reports),
            first_wave,
        )
        assert collect_sorted_rows(
            result_df, "update_id", *METRIC_COLUMNS
        ) == self.step_by_step(feed_rows, base_metrics)

    def test_incremental_runs_match_sequential_reference(self, spark, tmp_path):
        feed_rows = [
            make_growth_update(3, 1, 1.015, 0.5, 1.19),
            make_growth_update(1, 1),
            make_growth_update(2, 1, 1.1, None, 0.99),
            make_growth_update(4, 2),
        ]
        source_dir = write_sources(
            tmp_path,
            startups=[{"startup_id": 1}, {"startup_id": 2}],
            source_updates=feed_rows,
        )
        sources = Sources(spark, source_dir)
        writable_copy = ensure_writable_copy(
            sources, str(tmp_path / "copy"), ["startups", "revenue_metrics"]
        )

        run_results = []
        for _ in range(3):
            with writable_copy.draft() as txn:
                run_results.append(
                    collect_sorted_rows(
                        apply_next_reports(txn, sources["source_updates"])
                    )
                )
        assert run_results == [[(1, False), (4, False)], [(2, True)], [(3, True)]]
        assert collect_sorted_rows(
            writable_copy.read("revenue_metrics"), "update_id", *METRIC_COLUMNS
        ) == self.step_by_step(feed_rows, {})
