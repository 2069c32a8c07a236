"""Shared helpers for the query entry points."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from venturelake.jobs.refresh import LoadOptions, load_warehouse
from venturelake.plans.stars import deals_from_sources
from venturelake.runtime import create_scratch_folder
from venturelake.schemas import ROW_ORDER
from venturelake.sources.catalog import Sources
from venturelake.sources.store import TableStore

# The as-of date of the stored sources. The calendar is centred on it if they contain no parseable date.
LOAD_OPTIONS = LoadOptions(today=date(2025, 7, 10))

DEAL_SOURCES = ("funding_rounds", "startups", "investors")


def read_deals(spark: SparkSession, folder: str) -> DataFrame:
    """Build the deals from the source tables in `folder`."""
    return deals_from_sources(*Sources(spark, folder).require(DEAL_SOURCES).values())


def create_scratch_store(spark: SparkSession, label: str) -> TableStore:
    """Create an empty store that lasts for the lifetime of the application."""
    return TableStore(spark, create_scratch_folder(spark, label))


def create_scratch_table(name: str, df: DataFrame) -> DataFrame:
    """Write `df` as the named table in a new scratch store and read it back."""
    return create_scratch_store(df.sparkSession, name).replace(name, df)


def create_scratch_warehouse(
    spark: SparkSession, folder: str, *source_names: str
) -> TableStore:
    """Create a scratch warehouse loaded from only the named sources."""
    store = create_scratch_store(spark, "warehouse")
    load_warehouse(Sources(spark, folder).require(source_names), store, LOAD_OPTIONS)
    return store


def appended_rows(df: DataFrame) -> DataFrame:
    """Return the rows that updates appended to a writable copy of a table, with `update_id` as the first column."""
    data_columns = df.drop("update_id", ROW_ORDER).columns
    return df.filter(isnotnull("update_id")).select("update_id", *data_columns)
