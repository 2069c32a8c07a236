"""Resolve source tables across storage locations and formats."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from venturelake.operators.cleansing import nullify_non_finite
from venturelake.runtime import map_concurrently, materialize
from venturelake.schemas import INPUT_SCHEMAS, drop_fields
from venturelake.sources import sqlite
from venturelake.sources.csv_files import read_csv
from venturelake.sources.filesystem import HadoopFileSystem, join_path
from venturelake.sources.jdbc import Database
from venturelake.sources.store import Snapshot, TableStore

Location = str | Database

# Some source systems do not link a funding round to its investor; the warehouse load then samples one.
_OPTIONAL_COLUMNS = {"funding_rounds": {"investor_id"}}


class MissingSourceError(FileNotFoundError):
    """Raised when a source table or one of its required columns is missing."""


class _ResolvedSource(NamedTuple):
    rows: DataFrame | None
    is_columnar: bool = False
    parquet_path: str | None = None


class Sources:
    """Catalog of source tables. Each table is read from the first location that contains it.

    A location is a `Database`, a SQLite database (a path ending in .db, .sqlite or .sqlite3), the root of a
    `TableStore`, or a directory containing `<table>.parquet` or `<table>.csv` (each a file or a directory).
    Store snapshots are pinned at construction, and directory listings when a table is first accessed.
    Tables are returned with their declared types, and NaN and infinite values are replaced with null.
    A table missing a required column raises `MissingSourceError`.

    multiline_csv: whether CSV values may contain line breaks. If False, large files are split across tasks.
    """

    def __init__(
        self, spark: SparkSession, *locations: Location, multiline_csv: bool = True
    ) -> None:
        self.spark = spark
        self.locations = [
            location if isinstance(location, Database) else str(location)
            for location in locations
        ]
        self.multiline_csv = multiline_csv
        self._found: dict[str, _ResolvedSource] = {}
        self.files = HadoopFileSystem(spark)
        self.releases: dict[str, Snapshot] = {
            location: TableStore(spark, location).current()
            for location in self.locations
            if isinstance(location, str) and not location.endswith(sqlite.SUFFIXES)
        }

    def __getitem__(self, name: str) -> DataFrame:
        return self.require([name])[name]

    def require(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Return the named tables, or raise `MissingSourceError` listing every missing table."""
        tables = map_concurrently(self.find, names)
        if missing := [name for name, df in tables.items() if df is None]:
            raise MissingSourceError(
                f"No table {', '.join(missing)} at {self.locations}"
            )
        return tables

    def staged(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Like `require`, but materialize text and database sources as Parquet for jobs that read them repeatedly."""
        tables = self.require(names)
        non_columnar = [name for name in tables if not self._locate(name).is_columnar]
        return tables | map_concurrently(
            lambda name: materialize(tables[name]), non_columnar
        )

    def find(self, name: str) -> DataFrame | None:
        """Return the named table, or None if no location contains it."""
        df = self._locate(name).rows
        if df is None:
            return None
        declared_cols = INPUT_SCHEMAS[name].names
        source_cols = df.columns
        if (
            missing_cols := set(declared_cols)
            - set(source_cols)
            - _OPTIONAL_COLUMNS.get(name, set())
        ):
            raise MissingSourceError(
                f"{name} lacks the column {', '.join(sorted(missing_cols))}"
            )
        selected_cols = [column for column in declared_cols if column in source_cols]
        return nullify_non_finite(
            df if selected_cols == source_cols else df.select(*selected_cols)
        )

    def overlaid_by(self, location: Location) -> Sources:
        """Return a new catalog in which `location` takes precedence over the existing locations."""
        return Sources(
            self.spark, location, *self.locations, multiline_csv=self.multiline_csv
        )

    def parquet_path(self, name: str) -> str | None:
        """Return the table's path if its source is plain Parquet files, otherwise None."""
        return self._locate(name).parquet_path

    def _locate(self, name: str) -> _ResolvedSource:
        if name not in self._found:
            candidates = (
                self._read(location, name, INPUT_SCHEMAS[name])
                for location in self.locations
            )
            if (
                resolved := next(
                    (source for source in candidates if source.rows is not None), None
                )
            ) is None:
                return _ResolvedSource(None)
            self._found[name] = resolved
        return self._found[name]

    def _read(
        self, location: Location, name: str, schema: StructType
    ) -> _ResolvedSource:
        if isinstance(location, Database):
            return _ResolvedSource(location.read_table(self.spark, name, schema))
        if location.endswith(sqlite.SUFFIXES):
            return _ResolvedSource(
                sqlite.read_sqlite(self.spark, location, name, schema)
            )
        snapshot = self.releases[location]
        if name in snapshot and snapshot.tables[name].format != "csv":
            return _ResolvedSource(
                snapshot[name], is_columnar=snapshot.tables[name].format == "parquet"
            )
        if name in snapshot:
            return _ResolvedSource(
                read_csv(
                    self.spark,
                    snapshot.location(name),
                    schema,
                    multiline=self.multiline_csv,
                )
            )
        if self.files.exists(path := join_path(location, f"{name}.parquet")):
            return _ResolvedSource(
                self.spark.read.schema(self._present(schema, path)).parquet(path),
                True,
                path,
            )
        if self.files.exists(path := join_path(location, f"{name}.csv")):
            return _ResolvedSource(
                read_csv(self.spark, path, schema, multiline=self.multiline_csv)
            )
        return _ResolvedSource(None)

    def _present(self, schema: StructType, path: str) -> StructType:
        """Drop schema fields missing from the Parquet files, which Spark would otherwise read as null.

        If there are no files, return the schema unchanged.
        """
        try:
            return drop_fields(
                schema, *set(schema.names) - set(self.spark.read.parquet(path).columns)
            )
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return schema
