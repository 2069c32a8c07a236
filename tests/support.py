"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from venturelake.operators.cleansing import nullify_non_finite
from venturelake.schemas import INPUT_SCHEMAS, ROW_ORDER


def start_session(scratch_dir: Path) -> SparkSession:
    """Start a local Spark session that retries failed tasks once and uses a non-UTC time zone."""
    spark = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.checkpoint.dir", str(scratch_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(scratch_dir / "catalog"))
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an input table in Arrow. Omitted columns are null, and `row_order` defaults to the 1-based position."""
    numbered_rows = [
        {ROW_ORDER: position, **row} for position, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(
        numbered_rows, to_arrow_schema(INPUT_SCHEMAS[table_name])
    )


def source(spark: SparkSession, table_name: str, *rows: Mapping) -> DataFrame:
    """Build an input DataFrame as `Sources` would return it."""
    return nullify_non_finite(
        spark.createDataFrame(
            make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
        )
    )


def write_sources(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write each input table to `folder` as a single Parquet file. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def append_source_file(folder: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Atomically add a Parquet file to a table directory, so a running stream never reads a partial file."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), table_dir / ".arriving")
    (table_dir / ".arriving").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all rows as tuples sorted with nulls last, selecting only `columns` if given."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def run_duckdb(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the input tables in `folder` and return its column names and sorted rows."""
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
                table_name
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], sorted(
            result.fetchall(), key=_sort_key
        )


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    expected_columns, expected_rows = run_duckdb(folder, sql)
    assert df.columns == expected_columns
    assert_same_rows(collect_sorted_rows(df), expected_rows, folder)


def assert_same_rows(
    actual: Sequence[tuple], expected: Sequence[tuple], label: str = ""
) -> None:
    """Assert that sorted rows match, allowing for floating-point error from a different summation order."""
    assert len(actual) == len(
        expected
    ), f"{label}: {len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{label}: {actual_row} is not {expected_row}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and theirs is not None:
        return math.isclose(ours, theirs, rel_tol=1e-12, abs_tol=1e-9)
    return ours == theirs


def _sort_key(row: Sequence) -> list[tuple]:
    return [
        (value is None, float(f"{value:.9g}") if isinstance(value, float) else value)
        for value in row
    ]
