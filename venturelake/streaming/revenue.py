"""Streaming updates to the revenue fact table and each startup's latest report."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from venturelake.jobs.increments import append_missing_dates, append_with_surrogate_keys
from venturelake.operators.constraints import Key, enforce
from venturelake.operators.joins import anti_join, prune_by_id_ranges
from venturelake.plans.calendar import Calendar
from venturelake.plans.cleaned import latest_reports, report_history
from venturelake.plans.warehouse import resolve_reports
from venturelake.runtime import run_concurrently, materialize
from venturelake.sources.store import Transaction, Snapshot, TableStore
from venturelake.streaming.ingest import write_stream

log = logging.getLogger(__name__)

REVENUE_FACT_TABLE = "fact_revenue"
DROPPED_REPORTS = "dropped_reports"
LATEST_METRICS = "latest_metrics"
LATEST_METRICS_LOG_TABLE = "latest_metrics_log"


def stream_fact_revenue(
    reports: DataFrame, warehouse: TableStore, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append a fact to a published warehouse for each incoming report with a parseable date and a known startup.

    Each micro-batch looks up keys in the current dimensions and extends the date dimension as needed. Reports
    already in the warehouse are skipped, and a duplicate `metric_id` within a batch fails the query. Invalid
    reports are counted under `dropped_reports` in the store's `progress`.
    """
    if REVENUE_FACT_TABLE not in warehouse.current():
        raise FileNotFoundError(
            f"No warehouse is published at {warehouse.root}; run a full refresh first"
        )
    return write_stream(
        reports, warehouse, REVENUE_FACT_TABLE, _append_facts, trigger_interval
    )


def _append_facts(draft: Transaction, batch: DataFrame) -> None:
    facts = materialize(resolve_reports(batch, draft["dim_startup"]))
    input_count, valid_count = run_concurrently(batch.count, facts.count)
    draft.progress[DROPPED_REPORTS] = (
        draft.progress.get(DROPPED_REPORTS, 0) + input_count - valid_count
    )
    log.info(
        "%d reports arrived, %d of them dropped", input_count, input_count - valid_count
    )
    if not valid_count:
        return
    calendar, new_facts, _ = run_concurrently(
        lambda: Calendar.around({"revenue_metrics": facts}).keyed_like(
            draft["dim_date"]
        ),
        lambda: anti_join(
            facts,
            prune_by_id_ranges(draft[REVENUE_FACT_TABLE], facts, "metric_id"),
            "metric_id",
        ),
        lambda: enforce(
            {REVENUE_FACT_TABLE: facts}, [Key(REVENUE_FACT_TABLE, "metric_id")]
        ),
    )
    run_concurrently(
        lambda: append_missing_dates(draft, calendar),
        lambda: append_with_surrogate_keys(
            draft, REVENUE_FACT_TABLE, calendar.keyed(new_facts), "metric_id"
        ),
    )


def stream_latest_metrics(
    reports: DataFrame, store: TableStore, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert each startup's latest report for `read_latest_metrics`. Late reports never overwrite newer ones.

    Each micro-batch appends only its latest report per startup. The log is compacted once appended rows outnumber
    those left by the last compaction, limiting it to about two rows per startup at an amortized O(batch size) cost.
    """
    history = report_history(reports)
    with store.draft() as draft:
        draft.create(LATEST_METRICS_LOG_TABLE, history.schema)
    return write_stream(
        history, store, LATEST_METRICS, _upsert_latest, trigger_interval
    )


def read_latest_metrics(snapshot: Snapshot) -> DataFrame:
    """Return the latest streamed report for each startup."""
    return (
        latest_reports(snapshot[LATEST_METRICS_LOG_TABLE])
        if snapshot.notes(LATEST_METRICS_LOG_TABLE).get("appended")
        else snapshot[LATEST_METRICS_LOG_TABLE]
    )


def _upsert_latest(draft: Transaction, batch: DataFrame) -> None:
    merged_count, appended_count = (
        draft.notes(LATEST_METRICS_LOG_TABLE).get(key, 0)
        for key in ("merged", "appended")
    )
    appended_count += draft.append(
        LATEST_METRICS_LOG_TABLE, latest_reports(batch)
    ).count()
    if appended_count > merged_count:
        merged_count = (
            draft.replace(
                LATEST_METRICS_LOG_TABLE,
                latest_reports(draft[LATEST_METRICS_LOG_TABLE]),
            ).count()
            if merged_count
            else appended_count
        )
        appended_count = 0
    draft.note(LATEST_METRICS_LOG_TABLE, merged=merged_count, appended=appended_count)
