"""Test SQLite and JDBC reads and operational table extraction. Derby runs embedded in the Spark JVM."""

import sqlite3
from contextlib import closing
from dataclasses import replace

import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from tests.support import collect_sorted_rows, source
from venturelake import schemas
from venturelake.jobs.extract import extract_operational_tables
from venturelake.schemas import (
    BIGINT,
    DOUBLE,
    ROW_ORDER,
    SOURCE_SCHEMAS,
    STRING,
    columns,
)
from venturelake.sources import sqlite
from venturelake.sources.catalog import MissingSourceError, Sources
from venturelake.sources.jdbc import Database, embedded_database
from venturelake.sources.sqlite import read_sqlite

NOTES_SCHEMA = columns(id=BIGINT, text=STRING, amount=DOUBLE, row_order=BIGINT)


def create_notes_database(path, rows):
    with closing(sqlite3.connect(path)) as connection, connection:
        connection.execute(
            "CREATE TABLE notes (id INTEGER PRIMARY KEY, text TEXT, amount REAL)"
        )
        connection.executemany("INSERT INTO notes VALUES (?, ?, ?)", rows)
    return str(path)


def create_operational_database(path, table_names):
    """Create an operational SQLite database with one row per table and no `row_order` column."""
    with closing(sqlite3.connect(path)) as connection, connection:
        for name in table_names:
            primary_key, *other_columns = schemas.drop_fields(
                SOURCE_SCHEMAS[name], ROW_ORDER
            ).names
            connection.execute(
                f"CREATE TABLE {name} ({primary_key} INTEGER PRIMARY KEY, {', '.join(other_columns)})"
            )
            connection.execute(f"INSERT INTO {name} DEFAULT VALUES")
    return str(path)


class TestSqlite:
    @pytest.mark.parametrize("rows_per_slice", [1, 7, 1_000])
    def test_reads_each_row_exactly_once_for_any_slice_size(
        self, spark, tmp_path, rows_per_slice
    ):
        rows = [
            (key, f" Zoë\n{key}", key / 3)
            for key in [-(2**63), *range(-5, 30), 2**53 + 1, 2**63 - 1]
        ]
        actual_df = read_sqlite(
            spark,
            create_notes_database(tmp_path / "a.db", rows),
            "notes",
            NOTES_SCHEMA,
            rows_per_slice=rows_per_slice,
        )
        assert collect_sorted_rows(actual_df) == [(*row, row[0]) for row in rows]

    def test_nullifies_text_in_numeric_column_and_preserves_empty_strings(
        self, spark, tmp_path
    ):
        db_path = create_notes_database(tmp_path / "a.db", [(1, "", "plenty")])
        assert collect_sorted_rows(
            read_sqlite(spark, db_path, "notes", NOTES_SCHEMA)
        ) == [(1, "", None, 1)]

    def test_reads_shard_directory_as_one_database(self, spark, tmp_path):
        for shard, keys in enumerate([[1, 2], [], [3]]):
            create_notes_database(
                tmp_path / f"{shard}.db", [(key, None, None) for key in keys]
            )
        assert collect_sorted_rows(
            read_sqlite(spark, str(tmp_path), "notes", NOTES_SCHEMA), "id"
        ) == [(1,), (2,), (3,)]


def test_fetches_sqlite_shards_from_remote_storage(spark, tmp_path, monkeypatch):
    def locate_as_remote(uri):
        return SubTreeFileSystem("/", LocalFileSystem()), uri.removeprefix("file:/")

    monkeypatch.setattr(sqlite, "locate", locate_as_remote)
    for key in (1, 2):
        create_notes_database(tmp_path / f"{key}.db", [(key, "text", 0.5)])
    assert collect_sorted_rows(
        read_sqlite(spark, str(tmp_path), "notes", NOTES_SCHEMA)
    ) == [(1, "text", 0.5, 1), (2, "text", 0.5, 2)]


class TestExtract:
    def test_stages_all_tables_with_source_system(self, spark, tmp_path):
        staged_tables = extract_operational_tables(
            spark,
            create_operational_database(
                tmp_path / "startups.db", schemas.STARTUP_SYSTEM_TABLES
            ),
            create_operational_database(
                tmp_path / "investors.db", schemas.INVESTOR_SYSTEM_TABLES
            ),
            str(tmp_path / "staging"),
        )
        assert {
            name: collect_sorted_rows(df, "source_system")
            for name, df in staged_tables.items()
        } == {
            name: [(schemas.SOURCE_SYSTEMS[name],)]
            for name in schemas.OPERATIONAL_TABLES
        }
        assert (
            Sources(spark, tmp_path / "staging")["startups"].schema
            == SOURCE_SCHEMAS["startups"]
        )

    @pytest.mark.parametrize(
        "present", [(), ("investors",)], ids=["no database", "no table"]
    )
    def test_missing_source_fails_before_any_write(self, spark, tmp_path, present):
        startups_db = create_operational_database(
            tmp_path / "startups.db", schemas.STARTUP_SYSTEM_TABLES
        )
        investors_db = (
            create_operational_database(tmp_path / "investors.db", present)
            if present
            else str(tmp_path / "absent.db")
        )
        with pytest.raises(MissingSourceError, match="market_trends"):
            extract_operational_tables(
                spark, startups_db, investors_db, str(tmp_path / "staging")
            )
        assert not (tmp_path / "staging").exists()


class TestJdbc:
    @pytest.fixture
    def database(self, spark):
        with embedded_database(spark) as database:
            yield replace(database, connections=3)

    def test_reads_source_table_in_parallel(self, spark, database):
        startups_df = source(
            spark,
            "startups",
            *({"startup_id": 7 * key, "company_name": "Acme"} for key in range(20)),
        )
        database.append("startups", startups_df.drop(ROW_ORDER))
        actual_df = Sources(spark, database)["startups"]
        assert collect_sorted_rows(actual_df, "startup_id", ROW_ORDER) == [
            (7 * key, 7 * key) for key in range(20)
        ]
        assert actual_df.rdd.getNumPartitions() == 3
        assert Sources(spark, database).find("investors") is None

    def test_repr_does_not_leak_password(self):
        # Dummy password, not a real credential.
        assert "secret" not in repr(
            Database("jdbc:derby:x;password=secret", {"password": "secret"})
        )
