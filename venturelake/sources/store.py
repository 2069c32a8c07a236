"""A file-based table store with atomic multi-table commits.

Spark writes every change to a new directory. A commit then adds one small manifest file that lists the
data directories of each table:

    <root>/<table>/<random name>/part-...      immutable data files written by Spark
    <root>/_releases/000000000007.json         manifest; readers see the highest version

A job that fails midway commits nothing, and readers are isolated from later commits.
The store never deletes data; `TableStore.unused_folders` lists cleanup candidates for a retention job.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from venturelake.runtime import map_concurrently, create_small_dataframe
from venturelake.sources.csv_files import read_csv, write_csv
from venturelake.sources.filesystem import HadoopFileSystem, join_path

Format = Literal["parquet", "csv", "json", "files"]

_FOLDERS_PER_MERGE = 32
_PARTITION = "part"
_PUBLISHING = threading.Lock()


class ConcurrentChangeError(RuntimeError):
    """Raised when another writer has committed to a table that this transaction also modified."""


@dataclass(frozen=True)
class StoredTable:
    """A table's manifest entry. `notes` holds metadata specific to this version of the data, such as its max ID."""

    schema: dict[str, Any]
    folders: list[str]
    format: Format = "parquet"
    notes: dict[str, Any] = field(default_factory=dict)
    appends: int = 0


class TableStore:
    """A versioned collection of tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.files = HadoopFileSystem(spark)
        self.root = self.files.qualified(root)

    def current(self) -> Snapshot:
        """Return the latest snapshot, which is empty if nothing has been committed yet."""
        manifest_path = self.files.last_match(
            join_path(self.root, "_releases", "[0-9]*.json")
        )
        if manifest_path is None:
            return Snapshot(self, 0, {}, {})
        manifest = json.loads(self.files.read_bytes(manifest_path))
        tables = {
            name: StoredTable(**entry) for name, entry in manifest["tables"].items()
        }
        return Snapshot(self, manifest["number"], tables, manifest["progress"])

    def read(self, name: str) -> DataFrame:
        """Read a committed table. For consistent reads across tables, use a single `current()` snapshot."""
        return self.current()[name]

    def draft(self) -> Transaction:
        """Begin a transaction. As a context manager, it commits on exit unless the block raises."""
        return Transaction(self.current())

    def replace(
        self, name: str, df: DataFrame, format: Format = "parquet"
    ) -> DataFrame:
        """Overwrite a single table, commit, and return the stored data."""
        with self.draft() as txn:
            return txn.replace(name, df, format)

    def unused_folders(self) -> list[str]:
        """List directories referenced only by older snapshots, aborted jobs or jobs that are still running."""
        snapshot = self.current()
        referenced = {
            "/".join(folder.split("/")[:2])
            for table in snapshot.tables.values()
            for folder in table.folders
        }
        data_paths = self.files.matches(join_path(self.root, "[^_]*", "[0-9a-f]" * 32))
        return [
            path
            for path in data_paths
            if "/".join(path.split("/")[-2:]) not in referenced
        ]


class Snapshot(Mapping[str, DataFrame]):
    """A consistent view of a store: its tables by name, and the `progress` of the streams writing to it."""

    def __init__(
        self,
        store: TableStore,
        number: int,
        tables: dict[str, StoredTable],
        progress: dict[str, Any],
    ) -> None:
        self.store = store
        self.number = number
        self.tables = tables
        self.progress = progress

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise KeyError(f"No table {name} is published at {self.store.root}")
        return self.scan(self.tables[name])

    def __contains__(self, name: object) -> bool:
        return name in self.tables

    def __iter__(self) -> Iterator[str]:
        return iter(self.tables)

    def __len__(self) -> int:
        return len(self.tables)

    def notes(self, name: str) -> dict[str, Any]:
        """Return the metadata recorded by the table's last writer, or an empty dict if the table does not exist."""
        return self.tables[name].notes if name in self.tables else {}

    def partitions(self, name: str, values: Iterable[int]) -> DataFrame:
        """Read the given partitions of a table written with `replace_partitions`."""
        table = self.tables[name]
        partition_dirs = {f"{_PARTITION}={value}" for value in values}
        return self.scan(
            replace(
                table,
                folders=[
                    path
                    for path in table.folders
                    if _get_basename(path) in partition_dirs
                ],
            )
        )

    def location(self, name: str) -> str:
        """Return the path of a table stored in a single directory, for tools that read its files directly."""
        (folder,) = self.tables[name].folders
        return self.path(folder)

    def path(self, folder: str) -> str:
        """Return a directory's full path. Store-managed directories are recorded relative to the root."""
        return folder if ":" in folder else join_path(self.store.root, folder)

    def scan(self, table: StoredTable, schema: StructType | None = None) -> DataFrame:
        """Read a table's data directories, defaulting to the schema they were written with."""
        spark = self.store.spark
        schema = schema or StructType.fromJson(table.schema)
        paths = [self.path(folder) for folder in table.folders]
        if not paths:
            return create_small_dataframe(spark, schema)
        if table.format == "csv":
            return read_csv(spark, paths[0], schema)
        return spark.read.schema(schema).format(table.format).load(paths)


class Transaction(Snapshot):
    """An uncommitted snapshot. It reads its own writes, which are invisible to others until `publish` is called."""

    def __init__(self, base: Snapshot) -> None:
        super().__init__(
            base.store, base.number, dict(base.tables), dict(base.progress)
        )
        self.base = base
        self._truncated: set[str] = set()

    def __enter__(self) -> Transaction:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        if exc_type is None:
            self.publish()

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        self.tables.setdefault(name, StoredTable(schema.jsonValue(), []))

    def truncate(self, name: str, schema: StructType) -> None:
        """Reset a table to empty. Its new contents skip conflict detection and overwrite concurrent commits."""
        self.tables[name] = StoredTable(schema.jsonValue(), [])
        self._truncated.add(name)

    def adopt(self, name: str, path: str, schema: StructType) -> None:
        """Register external Parquet files as a table without copying them. The files must not change."""
        self.tables[name] = StoredTable(
            schema.jsonValue(), [self.store.files.qualified(path)]
        )

    def attach(self, name: str, save: Callable[[str], None]) -> None:
        """Include a non-tabular artifact, such as a model, in the commit. `save` receives the output path."""
        folder = _generate_folder_path(name)
        save(self.path(folder))
        self.tables[name] = StoredTable({}, [folder], "files")

    def replace(
        self, name: str, df: DataFrame, format: Format = "parquet"
    ) -> DataFrame:
        """Overwrite a table and return the stored data."""
        self.tables[name] = self._write(name, df, format)
        return self[name]

    def replace_all(self, **tables: DataFrame) -> None:
        """Overwrite several tables concurrently."""
        map_concurrently(lambda name: self.replace(name, tables[name]), tables)

    def replace_once(
        self, name: str, build: Callable[[], DataFrame], run_id: str | None
    ) -> None:
        """Like `replace`, but reuse the output if an interrupted attempt of the same run finished writing it."""
        if run_id is None:
            self.replace(name, build())
            return
        # The completion marker is keyed by the data being replaced, so it no longer matches once the run commits.
        base_folders = self.base.tables[name].folders if name in self.base else []
        marker_path = join_path(
            self.store.root,
            "_runs",
            run_id,
            name,
            *map(_get_basename, base_folders[-1:]),
            "receipt.json",
        )
        if self.store.files.exists(marker_path):
            self.tables[name] = StoredTable(
                **json.loads(self.store.files.read_bytes(marker_path))
            )
        else:
            self.replace(name, build())
            self.store.files.create_once(
                marker_path, json.dumps(asdict(self.tables[name]))
            )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append to a Parquet table, matching columns by name, and return only the appended rows as stored.

        Columns missing from `df` are filled with null; columns not in the table schema raise `ValueError`.
        """
        self.create(name, df.schema.toNullable())
        table = self.tables[name]
        schema = StructType.fromJson(table.schema)
        if table.format != "parquet":
            raise ValueError(
                f"{name} is stored as {table.format} and can only be replaced"
            )
        if unknown_cols := set(df.columns) - set(schema.names):
            raise ValueError(f"{name} has no column {', '.join(sorted(unknown_cols))}")
        appended = self._write(name, df.to(schema), "parquet")
        updated_table = StoredTable(
            table.schema, table.folders + appended.folders, appends=table.appends + 1
        )
        self.tables[name] = self._merge_small_folders(name, updated_table)
        return self.scan(appended)

    def replace_partitions(
        self, name: str, df: DataFrame, partition_expr: Column
    ) -> None:
        """Overwrite only the partitions that have rows in `df` (dynamic partition overwrite)."""
        self.create(name, df.schema.toNullable())
        folder = _generate_folder_path(name)
        partitioned_df = df.withColumn(_PARTITION, partition_expr).hint(
            "rebalance", _PARTITION
        )
        partitioned_df.write.partitionBy(_PARTITION).parquet(self.path(folder))
        new_partitions = map(
            _get_basename,
            self.store.files.matches(join_path(self.path(folder), f"{_PARTITION}=*")),
        )
        partition_paths = {
            _get_basename(path): path for path in self.tables[name].folders
        }
        partition_paths |= {
            partition: join_path(folder, partition) for partition in new_partitions
        }
        self.tables[name] = StoredTable(
            self.tables[name].schema, list(partition_paths.values())
        )

    def note(self, name: str, **metadata: Any) -> None:
        """Record metadata about a table's current data. The next write clears it, so it cannot go stale."""
        self.tables[name] = replace(
            self.tables[name], notes=self.notes(name) | metadata
        )

    def publish(self) -> None:
        """Commit all changes atomically, preserving concurrent commits to other tables."""
        changed_tables = _get_changed_entries(self.base.tables, self.tables)
        progress = _get_changed_entries(self.base.progress, self.progress)
        if not changed_tables and not progress:
            return
        with _PUBLISHING:
            while not self._publish_after(
                self.store.current(), changed_tables, progress
            ):
                continue

    def _publish_after(
        self, latest: Snapshot, changed_tables: dict[str, StoredTable], progress: dict
    ) -> bool:
        tables_to_check = sorted(changed_tables.keys() - self._truncated)
        if conflicts := [
            name
            for name in tables_to_check
            if latest.tables.get(name) != self.base.tables.get(name)
        ]:
            raise ConcurrentChangeError(
                f"Another job changed {', '.join(conflicts)} at {self.store.root}"
            )
        manifest = {
            "number": latest.number + 1,
            "tables": {
                name: asdict(table)
                for name, table in (latest.tables | changed_tables).items()
            },
            "progress": latest.progress | progress,
        }
        manifest_path = join_path(
            self.store.root, "_releases", f"{latest.number + 1:012d}.json"
        )
        return self.store.files.create_once(manifest_path, json.dumps(manifest))

    def _merge_small_folders(self, name: str, table: StoredTable) -> StoredTable:
        """Apply tiered compaction so that streaming tables stay fast to open.

        Every 32 appends are compacted into one directory, every 32 of those into another, and so on.
        """
        appends = table.appends
        while appends % _FOLDERS_PER_MERGE == 0:
            retained = table.folders[:-_FOLDERS_PER_MERGE]
            to_compact = table.folders[-_FOLDERS_PER_MERGE:]
            compacted = self._write(
                name, self.scan(replace(table, folders=to_compact)), "parquet"
            )
            table = replace(table, folders=retained + compacted.folders)
            appends = appends // _FOLDERS_PER_MERGE
        return table

    def _write(self, name: str, df: DataFrame, format: Format) -> StoredTable:
        folder = _generate_folder_path(name)
        if format == "csv":
            write_csv(df, self.path(folder))
        else:
            df.write.format(format).save(self.path(folder))
        return StoredTable(df.schema.toNullable().jsonValue(), [folder], format)


def _generate_folder_path(name: str) -> str:
    return f"{name}/{uuid.uuid4().hex}"


def _get_basename(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def _get_changed_entries(
    before: Mapping[str, Any], after: Mapping[str, Any]
) -> dict[str, Any]:
    return {name: value for name, value in after.items() if before.get(name) != value}
