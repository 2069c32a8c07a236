"""Extract job: copies tables from the two operational systems to staging."""

from __future__ import annotations

from pyspark.sql import SparkSession

from venturelake.operators.cleansing import tag_source
from venturelake.schemas import INVESTOR_SYSTEM_TABLES, STARTUP_SYSTEM_TABLES
from venturelake.sources.catalog import Location, Sources
from venturelake.sources.store import Snapshot, TableStore


def extract_operational_tables(
    spark: SparkSession,
    startup_system: Location,
    investor_system: Location,
    staging_path: str,
) -> Snapshot:
    """Copy the six operational tables to a staging store, tagging each with its source system.

    A warehouse load scans each source more than once, so it should read the staged copy instead of a live
    database. Fails before writing anything if a database or table is missing.
    """
    tables = {
        **Sources(spark, startup_system).require(STARTUP_SYSTEM_TABLES),
        **Sources(spark, investor_system).require(INVESTOR_SYSTEM_TABLES),
    }
    store = TableStore(spark, staging_path)
    with store.draft() as txn:
        txn.replace_all(**{name: tag_source(df, name) for name, df in tables.items()})
    return store.current()
