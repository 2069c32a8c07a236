"""Parallel scans of SQLite databases, for which Spark has no built-in connector.

A database is a single file or a directory of shards that each contain part of every table. Files on a mount shared
by all executors are read in place, with no size limit. On other storage, each task loads its shard into memory.
"""

from __future__ import annotations

import sqlite3
import sys
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyarrow.fs import LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, NumericType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from venturelake.runtime import create_small_dataframe
from venturelake.schemas import ROW_ORDER
from venturelake.sources.filesystem import HadoopFileSystem
from venturelake.sources.task_files import locate

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUFFIXES = (".db", ".sqlite", ".sqlite3")

_BYTES_PER_TASK = 64 * 2**20
_MAX_FETCH_BYTES = 2**30
_ROWS_PER_BATCH = 10_000


def read_sqlite(
    spark: SparkSession,
    database: str,
    table: str,
    schema: StructType,
    *,
    rows_per_slice: int = 500_000,
) -> DataFrame | None:
    """Read the declared columns present in a table, or return None if the database or table is missing.

    One task per file splits the table into slices of equal row count, regardless of rowid distribution, and
    the slices are then read in parallel. If `row_order` is declared but missing from the table, rowid is used.
    SQLite is dynamically typed, so non-numeric values in numeric columns are read as null.
    """
    sizes = {
        file: size
        for file, size in HadoopFileSystem(spark).file_sizes(database).items()
        if file.endswith(SUFFIXES)
    }
    if not sizes:
        return None
    with _connect(min(sizes, key=sizes.get)) as connection:
        source_cols = {
            name
            for (name,) in connection.execute(
                "SELECT name FROM pragma_table_info(?)", [table]
            )
        }
    if not source_cols:
        return None

    read_schema = StructType(
        [
            field
            for field in schema
            if field.name in source_cols or field.name == ROW_ORDER
        ]
    )
    select_list = ", ".join(
        _build_cast_sql(field) if field.name in source_cols else "rowid"
        for field in read_schema
    )
    query = f'SELECT {select_list} FROM "{table}" WHERE rowid BETWEEN ? AND ?'

    num_partitions = sum(size // _BYTES_PER_TASK + 1 for size in sizes.values())
    return (
        create_small_dataframe(spark, "file string", ([file] for file in sizes))
        .mapInArrow(
            partial(_compute_slice_bounds, table, rows_per_slice),
            "file string, first bigint, last bigint",
        )
        .repartition(num_partitions)
        .mapInArrow(
            partial(_read_slices, query, to_arrow_schema(read_schema)), read_schema
        )
    )


def _build_cast_sql(field: StructField) -> str:
    column = f'"{field.name}"'
    if not isinstance(field.dataType, NumericType):
        return f"CAST({column} AS TEXT)"
    sql_type = "INTEGER" if isinstance(field.dataType, IntegralType) else "REAL"
    return f"CASE WHEN typeof({column}) IN ('integer', 'real') THEN CAST({column} AS {sql_type}) END"


@contextmanager
def _connect(file: str) -> Iterator[sqlite3.Connection]:
    fs, path = locate(file)
    is_local = isinstance(fs, LocalFileSystem)
    with closing(
        sqlite3.connect(
            f"{Path(path).as_uri()}?mode=ro" if is_local else ":memory:", uri=True
        )
    ) as connection:
        if not is_local:
            with fs.open_input_file(path) as shard:
                if shard.size() > _MAX_FETCH_BYTES:
                    raise ValueError(
                        f"{file} is too large to fetch; shard it, or put it on a shared mount"
                    )
                connection.deserialize(shard.read())
        yield connection


def _compute_slice_bounds(
    table: str, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    boundary_query = f'SELECT rowid FROM "{table}" WHERE rowid BETWEEN ? AND ? ORDER BY rowid LIMIT 1 OFFSET {size}'
    for file in (file for batch in batches for file in batch["file"].to_pylist()):
        with _connect(file) as connection:
            (start,) = connection.execute(
                f'SELECT min(rowid) FROM "{table}"'
            ).fetchone()
            (max_rowid,) = connection.execute(
                f'SELECT max(rowid) FROM "{table}"'
            ).fetchone()
            while start is not None:
                (next_start,) = connection.execute(
                    boundary_query, [start, max_rowid]
                ).fetchone() or [None]
                end = max_rowid if next_start is None else next_start - 1
                yield pa.RecordBatch.from_pylist(
                    [{"file": file, "first": start, "last": end}]
                )
                start = next_start


def _read_slices(
    query: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for bounds in (bounds for batch in batches for bounds in batch.to_pylist()):
        with _connect(bounds["file"]) as connection:
            cursor = connection.execute(query, [bounds["first"], bounds["last"]])
            while rows := cursor.fetchmany(_ROWS_PER_BATCH):
                yield pa.record_batch(list(zip(*rows)), schema=schema)
