"""Helpers for shared scratch storage, small DataFrames and concurrent Spark job submission."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from venturelake.sources.filesystem import TemporaryFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 12

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def ensure_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    It also becomes the context's checkpoint folder, with which MLlib cuts the lineage of long fits.
    Only a single-machine session may leave the setting out.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = TemporaryFolder(spark, tempfile.gettempdir(), "venturelake").path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder in shared storage that is deleted when the enclosing `scratch_scope` or the application exits."""
    folder = TemporaryFolder(
        spark, ensure_checkpoint_folder(spark), f"venturelake-{label}"
    )
    if stack := _cleanup_stack.get():
        stack.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created inside the block when it exits. Results must be persisted elsewhere."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in shared storage and read it back for reuse without recomputation.

    Unlike caching, this survives executor loss, and small results do not retain their shuffle partition count.
    Unlike checkpointing, it supports column pruning and gives the planner size statistics.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "stage")
    rows.write.parquet(folder, mode="append")
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_result(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the DataFrame returned by `build_df`, then delete its intermediate scratch folders."""
    folder = create_scratch_folder(spark, "result")
    with scratch_scope():
        df = build_df()
        df.write.parquet(folder, mode="append")
    return spark.read.schema(df.schema).parquet(folder)


def checkpoint(rows: DataFrame, eager: bool = True) -> DataFrame:
    """Checkpoint a DataFrame to shared storage for consumers that rely on its exact partitioning and row order."""
    ensure_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint(eager)


def create_small_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a DataFrame from a few rows, such as job metrics, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def map_concurrently(
    func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Apply `func` to each item concurrently and return the results keyed by item.

    This lets one Spark job's straggler tasks overlap with other independent jobs. Jobs inherit the caller's
    job group, scheduler pool and `scratch_scope`. Exceptions are raised only after all jobs have finished.
    """
    spark = SparkSession.active()
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_concurrently(*steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in argument order. See `map_concurrently`."""
    return list(
        map_concurrently(lambda index: steps[index](), range(len(steps))).values()
    )
