"""Append-only incremental load of a published warehouse. Existing rows and their keys never change."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from venturelake.jobs.refresh import LoadOptions
from venturelake.operators.cleansing import conform_to_schema
from venturelake.operators.constraints import enforce
from venturelake.operators.joins import anti_join
from venturelake.operators.numbering import get_max_id, with_row_number
from venturelake.plans import cleaned, warehouse
from venturelake.plans.calendar import DATED_SOURCES, Calendar
from venturelake.runtime import (
    run_concurrently,
    map_concurrently,
    materialize,
    scratch_scope,
)
from venturelake.schemas import (
    ROW_ORDER,
    WAREHOUSE_SCHEMAS,
    get_id_column,
    get_surrogate_key_column,
)
from venturelake.sources.catalog import Sources
from venturelake.sources.store import Transaction, TableStore

log = logging.getLogger(__name__)

# Dimension name -> (source table, cleaning function, sort column for assigning surrogate keys).
_DIMENSIONS = {
    "dim_startup": ("startups", cleaned.clean_startups, "startup_id"),
    "dim_investor": ("investors", cleaned.clean_investors, "investor_id"),
    "dim_accelerator": ("accelerators", cleaned.clean_accelerators, ROW_ORDER),
}


@scratch_scope()
def extend_warehouse(
    sources: Sources, target: str, options: LoadOptions = LoadOptions()
) -> dict[str, int]:
    """Append the rows a full refresh would produce whose ID or date is new, and return the count per table.

    This also backfills older rows, such as the funding rounds of a late-arriving startup. Existing facts without an
    investor are not updated. Market facts are loaded by a separate job. All keys are validated before publishing.
    """
    txn = TableStore(sources.spark, target).draft()
    if not txn.keys() >= WAREHOUSE_SCHEMAS.keys():
        raise FileNotFoundError(
            f"No warehouse is published at {target}; run a full refresh first"
        )
    tables = sources.staged(
        [*(source for source, *_ in _DIMENSIONS.values()), *DATED_SOURCES]
    )

    def append_dimension_rows(name: str) -> int:
        source, clean, order_by = _DIMENSIONS[name]
        return append_with_surrogate_keys(
            txn,
            name,
            anti_join(clean(tables[source]), txn[name], get_id_column(source)),
            order_by,
        )

    added_counts, rounds_df = run_concurrently(
        lambda: map_concurrently(append_dimension_rows, _DIMENSIONS),
        lambda: materialize(cleaned.clean_rounds(tables["funding_rounds"])),
    )
    calendar = Calendar.around(tables, options.today, rounds=rounds_df).keyed_like(
        txn["dim_date"]
    )
    startups_df = txn["dim_startup"]
    investors_df = txn["dim_investor"]

    def append_funding_facts() -> int:
        new_df = materialize(anti_join(rounds_df, txn["fact_funding"], "funding_id"))
        facts_df = warehouse.resolve_clean_rounds(
            new_df, startups_df, investors_df, options.seed
        )
        return append_with_surrogate_keys(
            txn, "fact_funding", calendar.keyed(facts_df), "funding_id"
        )

    def append_revenue_facts() -> int:
        new_df = materialize(
            anti_join(tables["revenue_metrics"], txn["fact_revenue"], "metric_id")
        )
        facts_df = warehouse.resolve_reports(new_df, startups_df)
        return append_with_surrogate_keys(
            txn, "fact_revenue", calendar.keyed(facts_df), "metric_id"
        )

    counts = run_concurrently(
        lambda: append_missing_dates(txn, calendar),
        append_funding_facts,
        append_revenue_facts,
    )
    added_counts |= dict(zip(("dim_date", "fact_funding", "fact_revenue"), counts))
    if any(added_counts.values()):
        enforce(txn, warehouse.WAREHOUSE_KEYS)
        txn.publish()
    log.info("Warehouse extended: %s", added_counts)
    return added_counts


def append_with_surrogate_keys(
    txn: Transaction, name: str, df: DataFrame, order_by: str
) -> int:
    """Append rows with surrogate keys continuing from the table's current maximum, and return the number added."""
    df = materialize(df)
    key_col = get_surrogate_key_column(name)
    if added_count := df.count():
        last_key = txn.notes(name).get("last_key") or get_max_id(txn[name], key_col)
        txn.append(
            name,
            conform_to_schema(
                with_row_number(df, key_col, order_by, last_key + 1),
                WAREHOUSE_SCHEMAS[name],
            ),
        )
        txn.note(name, last_key=last_key + added_count)
    return added_count


def append_missing_dates(txn: Transaction, calendar: Calendar) -> int:
    """Append the calendar dates missing from `dim_date`, and return the number added."""
    missing_dates_df = anti_join(
        calendar.dim_date(txn.store.spark), txn["dim_date"], "date"
    )
    if added_count := missing_dates_df.count():
        txn.append("dim_date", missing_dates_df)
    return added_count
