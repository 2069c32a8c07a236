"""Streaming file ingestion, with exactly-once micro-batch writes to a table store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from venturelake.operators.cleansing import nullify_non_finite
from venturelake.runtime import scratch_scope
from venturelake.sources.catalog import MissingSourceError, Sources
from venturelake.sources.filesystem import join_path
from venturelake.sources.store import Transaction, TableStore

BYTES_PER_BATCH = 256 * 2**30


def read_stream(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream `<source_dir>/<table>.parquet` using the table's declared schema, validated as in `Sources`.

    A backlog is processed in micro-batches of bounded size to limit reprocessing after a failure.
    """
    sources = Sources(spark, source_dir)
    if not sources.parquet_path(table):
        raise MissingSourceError(f"No Parquet files of {table} at {source_dir}")
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    # Spark's file source requires a plain path to be a directory. A glob can also match a single file.
    path_glob = join_path(source_dir, f"{{{table}.parquet}}")
    return nullify_non_finite(
        spark.readStream.schema(sources[table].schema)
        .options(**rate_limit)
        .parquet(path_glob)
    )


def write_stream(
    stream_df: DataFrame,
    store: TableStore,
    stream_name: str,
    process_batch: Callable[[Transaction, DataFrame], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls `process_batch` with a store transaction and each micro-batch.

    The query runs every `trigger_interval`, such as "5 minutes"; if omitted, it processes all available data
    and stops. Spark replays the last batch after a failure, so each batch ID is committed atomically with
    its changes and already committed batches are skipped. The checkpoint is kept inside the store because
    the two are only valid together.

    State is held in the store's tables and no watermark is used, so rows are never dropped for arriving late.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(), TableStore(
            batch.sparkSession, store.root
        ).draft() as draft:
            if batch_id > draft.progress.get(stream_name, -1):
                process_batch(draft, batch)
                draft.progress[stream_name] = batch_id

    checkpoint = join_path(store.root, "_streams", stream_name)
    if stream_name in store.current().progress and not store.files.exists(checkpoint):
        raise FileNotFoundError(
            f"The stream {stream_name} has run before, but its checkpoint {checkpoint} is gone"
        )
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(commit_batch)
        .trigger(**trigger)
        .start(checkpointLocation=checkpoint)
    )
