"""Ad-hoc SQL over published tables."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark.sql import DataFrame

from venturelake.plans.stars import funding_star, revenue_star
from venturelake.schemas import WAREHOUSE_SCHEMAS
from venturelake.sources.store import TableStore
from venturelake.streaming.revenue import (
    LATEST_METRICS_LOG_TABLE,
    LATEST_METRICS,
    read_latest_metrics,
)

_STAR_VIEWS = {"funding_star": funding_star, "revenue_star": revenue_star}

# Temp views are session-scoped, so threads querying different stores must not interleave.
_TEMP_VIEW_LOCK = threading.Lock()


def run_sql(
    store: TableStore, query: str, parameters: Mapping[str, Any] | Sequence[Any] = ()
) -> DataFrame:
    """Run a query against the store's current snapshot, binding `parameters` to its `:name` or `?` markers.

    Spark binds parameters after parsing, which prevents SQL injection. Warehouse stores also expose the
    `funding_star` and `revenue_star` views, whose joins handle skewed keys, and the latest-metrics stream's
    store exposes `latest_metrics`. All views registered here are dropped before returning.
    """
    snapshot = store.current()
    views = {
        name: snapshot[name]
        for name, table in snapshot.tables.items()
        if table.format != "files"
    }
    if views.keys() >= WAREHOUSE_SCHEMAS.keys():
        # Building a star view may sample its fact table, so build only those the query mentions.
        views |= {
            name: build_view(views)
            for name, build_view in _STAR_VIEWS.items()
            if name in query.lower()
        }
    if LATEST_METRICS_LOG_TABLE in views:
        views[LATEST_METRICS] = read_latest_metrics(snapshot)

    sql_args = dict(parameters) if isinstance(parameters, Mapping) else list(parameters)
    with _TEMP_VIEW_LOCK, ExitStack() as stack:
        for name, df in views.items():
            stack.enter_context(_temporary_view(name, df))
        return store.spark.sql(query, args=sql_args)


@contextmanager
def _temporary_view(name: str, rows: DataFrame) -> Iterator[None]:
    """Register a temp view for the duration of the context, then restore any existing view of the same name."""
    spark = rows.sparkSession
    backup_name = f"shadowed_{uuid.uuid4().hex}"
    view_exists = (
        spark._jsparkSession.sessionState().catalog().getRawTempView(name).isDefined()
    )
    if view_exists:
        spark.sql(f"ALTER VIEW `{name}` RENAME TO {backup_name}")
    try:
        rows.createTempView(name)
        yield
    finally:
        spark.catalog.dropTempView(name)
        if view_exists:
            spark.sql(f"ALTER VIEW {backup_name} RENAME TO `{name}`")
