"""Source tables, kept current from the arriving update feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from venturelake.jobs.updates import apply_updates
from venturelake.plans.updates import PAYLOAD_COLUMNS
from venturelake.sources.store import TableStore
from venturelake.streaming.ingest import write_stream


def stream_updates(
    feed: DataFrame, copy: TableStore, table: str, every: str | None = None
) -> StreamingQuery:
    """Apply one table's updates to a `writable_copy` as they arrive.

    Rules, ids and ledger are those of the batch job, so the two can take turns on one copy, and an update
    that is delivered again in any later batch adds nothing.
    """
    # A batch reaches the sink with its columns fixed, so the other tables' payloads are dropped before.
    payload = [column.removesuffix(".*") for column in PAYLOAD_COLUMNS[table]]
    own = feed.filter(col("target_table") == table).select(
        "update_id", "submitted_at", "target_table", *payload
    )
    return write_stream(
        own,
        copy,
        f"{table}_updates",
        lambda draft, batch: apply_updates(draft, batch, table),
        every,
    )
