"""Source update job: applies the update feed to writable copies of the source tables.

Each table has a ledger of processed update IDs. Data and ledgers are committed atomically, so each
update is applied exactly once, even after duplicate delivery or an interrupted run.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date

from venturelake.jobs.refresh import LoadOptions, RefreshReport, full_refresh
from venturelake.operators.cleansing import (
    conform_to_schema,
    nullify_non_finite,
    row_counts,
    tag_source,
)
from venturelake.operators.ranking import scalar_aggregate
from venturelake.plans import roll_forward, updates
from venturelake.runtime import (
    run_concurrently,
    map_concurrently,
    materialize,
    scratch_scope,
)
from venturelake.schemas import (
    BIGINT,
    FILE_SOURCE_TABLES,
    OPERATIONAL_TABLES,
    SOURCE_SCHEMAS,
    extend_schema,
)
from venturelake.sources.catalog import Sources
from venturelake.sources.store import Transaction, Snapshot, TableStore

log = logging.getLogger(__name__)

_OPTIONAL_TABLES = ("economic_indicators", "competitors")


@dataclass(frozen=True)
class TableUpdate:
    """Counts of new updates received and rows added for one table."""

    offered: int = 0
    added: int = 0

    @property
    def skipped(self) -> int:
        return self.offered - self.added


@dataclass(frozen=True)
class UpdateReport:
    """Per-table row counts before and after a run, and the changes applied."""

    rows_before: dict[str, int]
    changes: dict[str, TableUpdate]
    rows_after: dict[str, int]


def ensure_writable_copy(
    sources: Sources, root: str, tables: Iterable[str]
) -> TableStore:
    """Return a store containing the given source tables, leaving those already present unchanged.

    Parquet sources are registered in place (zero-copy), so they must not change afterwards. All others are copied.
    Operational tables get an extra `update_id` column that traces each appended row to its update.
    """

    def import_table(name: str) -> None:
        df = missing_tables[name]
        schema = (
            df.schema
            if name in FILE_SOURCE_TABLES
            else extend_schema(df.schema, update_id=BIGINT)
        )
        if path := sources.parquet_path(name):
            txn.adopt(name, path, schema)
        else:
            txn.replace(name, df.to(schema))

    store = TableStore(sources.spark, root)
    with store.draft() as txn:
        missing_tables = sources.require(name for name in tables if name not in txn)
        map_concurrently(import_table, missing_tables)
    return store


def update_sources(sources: Sources, feed: DataFrame, root: str) -> UpdateReport:
    """Apply the entire feed to the writable copy at `root`, creating the copy on the first run.

    Fails before writing anything if an operational table is missing. A missing CSV source is skipped, and its
    updates remain pending.
    """
    current_sources = sources.overlaid_by(root)
    tables = [
        *OPERATIONAL_TABLES,
        *(name for name in _OPTIONAL_TABLES if current_sources.find(name) is not None),
    ]
    store = ensure_writable_copy(sources, root, tables)

    def count_rows(snapshot: Snapshot) -> dict[str, int]:
        return row_counts({name: snapshot[name] for name in tables})

    def update_table(name: str) -> TableUpdate:
        return (
            apply_updates(txn, feed, name)
            if name in updates.PAYLOAD_COLUMNS
            else TableUpdate()
        )

    with store.draft() as txn:
        changes = map_concurrently(update_table, tables)
    report = UpdateReport(count_rows(txn.base), changes, count_rows(store.current()))
    log.info("Sources updated: %s", report)
    return report


def update_and_reload(
    sources: Sources,
    feed: DataFrame,
    root: str,
    warehouse: str,
    options: LoadOptions = LoadOptions(),
) -> tuple[UpdateReport, RefreshReport]:
    """Apply the feed, then run a full warehouse refresh from the updated sources."""
    update_report = update_sources(sources, feed, root)
    return update_report, full_refresh(sources.overlaid_by(root), warehouse, options)


@scratch_scope()
def apply_updates(draft: Transaction, feed: DataFrame, table: str) -> TableUpdate:
    """Apply all pending updates for a table, validating them against the transaction's base snapshot."""
    pending_df = materialize(get_pending_updates(draft, feed, table))
    order_by = unix_date("day") if table == "economic_indicators" else "update_id"
    return _append_and_record_updates(
        draft,
        table,
        pending_df,
        _build_new_rows(table, pending_df, draft.base),
        order_by,
    )


def apply_next_reports(draft: Transaction, feed: DataFrame) -> DataFrame:
    """Apply only the earliest pending revenue update for each startup, deferring the rest to later runs.

    Returns each new report's `update_id` and `has_history` flag, which is false for a startup's first report.
    """
    table = "revenue_metrics"
    pending_df = materialize(
        roll_forward.first_update_per_startup(get_pending_updates(draft, feed, table))
    )
    existing_df = nullify_non_finite(draft[table])
    reports_df = materialize(
        roll_forward.roll_forward_once(pending_df, draft.base["startups"], existing_df)
    )
    _append_and_record_updates(draft, table, pending_df, reports_df, "startup_id")
    return reports_df.select("update_id", "has_history")


def get_pending_updates(snapshot: Snapshot, feed: DataFrame, table: str) -> DataFrame:
    """Return the feed's updates for a table that are not yet recorded in its ledger."""
    updates_df = updates.extract_updates(feed, table)
    if _ledger_table_name(table) not in snapshot:
        return updates_df
    # Update IDs increase over time, so this lower bound lets the scan skip most of a large ledger.
    processed_df = snapshot[_ledger_table_name(table)].filter(
        col("update_id") >= scalar_aggregate(feed, F.min("update_id"))
    )
    return updates_df.join(processed_df, "update_id", "left_anti")


def _append_and_record_updates(
    draft: Transaction,
    table: str,
    pending_df: DataFrame,
    new_df: DataFrame,
    order_by: Column | str,
) -> TableUpdate:
    """Append `new_df` with newly assigned IDs and record every update from `pending_df` in the ledger."""
    pending_count, last_ids = run_concurrently(
        pending_df.count,
        lambda: draft.notes(table).get("last_numbers")
        or updates.last_numbers(table, draft[table]),
    )
    needs_csv_rewrite = (
        table in FILE_SOURCE_TABLES and draft.tables[table].format != "csv"
    )
    if not pending_count and not needs_csv_rewrite:
        return TableUpdate()

    added_count, _ = run_concurrently(
        lambda: _write_rows_with_ids(draft, table, new_df, last_ids, order_by),
        lambda: draft.append(_ledger_table_name(table), pending_df.select("update_id")),
    )
    draft.note(
        table,
        last_numbers={
            name: last_id + added_count for name, last_id in last_ids.items()
        },
    )
    result = TableUpdate(pending_count, added_count)
    log.info(
        "%s: %d rows added, %d updates skipped", table, result.added, result.skipped
    )
    return result


def _write_rows_with_ids(
    draft: Transaction,
    table: str,
    new_df: DataFrame,
    last_ids: dict[str, int],
    order_by: Column | str,
) -> int:
    """Assign IDs, append to an operational table or rewrite a file source as CSV, and return the new row count."""
    existing_df = draft[table]
    with_ids_df = updates.assign_next_ids(table, new_df, last_ids, order_by)
    if table not in FILE_SOURCE_TABLES:
        return draft.append(
            table, tag_source(with_ids_df, table).select(*existing_df.columns)
        ).count()
    draft.replace(
        table,
        nullify_non_finite(existing_df).unionByName(
            conform_to_schema(with_ids_df, SOURCE_SCHEMAS[table])
        ),
        "csv",
    )
    return new_df.count()


def _build_new_rows(
    table: str, pending_df: DataFrame, snapshot: Mapping[str, DataFrame]
) -> DataFrame:
    match table:
        case "startups":
            return updates.new_startups(pending_df)
        case "investors":
            return updates.new_investors(pending_df)
        case "funding_rounds":
            return updates.new_rounds(pending_df, snapshot["startups"])
        case "revenue_metrics":
            return roll_forward.roll_forward_all(
                pending_df, snapshot["startups"], nullify_non_finite(snapshot[table])
            )
        case "market_trends":
            return updates.new_trends(pending_df, snapshot[table])
        case "economic_indicators":
            return updates.new_indicator_months(pending_df, snapshot[table])
        case _:
            return pending_df


def _ledger_table_name(table: str) -> str:
    return f"{table}_ledger"
