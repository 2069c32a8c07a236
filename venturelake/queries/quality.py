"""Data quality checks on the raw sources, for pre-load validation or troubleshooting a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venturelake.operators.constraints import count_ids, count_violations
from venturelake.plans import quality
from venturelake.queries.common import create_scratch_table
from venturelake.queries.sql_parts import (
    nullify_non_finite_sql,
    parse_date_sql,
    finite_or_null_sql,
    trim_sql,
)
from venturelake.schemas import DOUBLE, SOURCE_SCHEMAS, STRING, get_id_column
from venturelake.sources.catalog import Sources


def _finite_source_sql(name: str) -> str:
    double_columns = [
        field.name for field in SOURCE_SCHEMAS[name] if field.dataType == DOUBLE
    ]
    return f"(SELECT {nullify_non_finite_sql(*double_columns)} FROM {name})"


def source_table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows and distinct IDs in each of the ten source tables."""
    return count_ids(Sources(spark, folder).require(SOURCE_SCHEMAS))


SOURCE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT {get_id_column(name)}) AS distinct_ids
    FROM {name}"""
    for name in SOURCE_SCHEMAS
)


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw source rows that violate each unique, not-null and foreign key constraint."""
    table_names = {table for key in quality.SOURCE_KEYS for table, _ in key.rules}
    return count_violations(
        Sources(spark, folder).require(table_names), quality.SOURCE_KEYS
    )


_VIOLATION_COUNT_TEMPLATES = {
    "unique": "count({column}) - count(DISTINCT {column})",
    "not_null": "count(*) - count({column})",
    "foreign_key": "count({column}) FILTER ({column} NOT IN (SELECT {column} FROM {parent}))",
}

CONSTRAINT_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{key.column}' AS column_name, '{rule}' AS rule,
        {_VIOLATION_COUNT_TEMPLATES[rule].format(column=key.column, parent=key.table)} AS violations
    FROM {table}""" for key in quality.SOURCE_KEYS for table, rule in key.rules
)


def rejected_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the funding rounds and revenue reports that the warehouse load rejects, with the reason for each."""
    tables = Sources(spark, folder).require(
        ["funding_rounds", "revenue_metrics", "startups"]
    )
    return create_scratch_table("quarantine", quality.rejected_rows(*tables.values()))


REJECTED_ROWS_SQL = f"""
SELECT * FROM (
    SELECT 'funding_rounds' AS source_table, row_order AS source_row, funding_id AS source_id,
        CASE WHEN row_order > min(row_order) OVER (PARTITION BY funding_id) THEN 'duplicate_id'
            WHEN ({finite_or_null_sql("amount_raised")} > 0) IS NOT TRUE THEN 'bad_amount'
            WHEN (startup_id IN (SELECT startup_id FROM startups)) IS NOT TRUE THEN 'unknown_startup'
            WHEN {parse_date_sql("funding_date")} IS NULL THEN 'bad_date' END AS reason
    FROM funding_rounds
    UNION ALL
    SELECT 'revenue_metrics', metric_id, metric_id,
        CASE WHEN (startup_id IN (SELECT startup_id FROM startups)) IS NOT TRUE THEN 'unknown_startup'
            WHEN {parse_date_sql("reporting_date")} IS NULL THEN 'bad_date' END
    FROM revenue_metrics)
WHERE reason IS NOT NULL"""


def source_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the nulls, empty strings, whitespace-padded values and unparseable dates in each source column."""
    return quality.column_profile(Sources(spark, folder).require(SOURCE_SCHEMAS))


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
        count(*) - count(value) AS null_count, count(*) FILTER (text = '') AS empty_count,
        count(*) FILTER (text <> {trim_sql("text")}) AS padded_count,
        count(text) FILTER ({field.name in quality.DATE_COLUMNS} AND {parse_date_sql("text")} IS NULL) AS unreadable_count
    FROM (SELECT {field.name} AS value, {field.name if field.dataType == STRING else "NULL::TEXT"} AS text
        FROM {_finite_source_sql(name)})"""
    for name, schema in SOURCE_SCHEMAS.items()
    for field in schema
)


def conflicting_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the IDs whose duplicate rows have conflicting values; the load keeps only the first row."""
    return quality.conflicting_duplicates(
        Sources(spark, folder).require(quality.DEDUPLICATED_SOURCES)
    )


CONFLICTING_DUPLICATES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, {get_id_column(name)}::TEXT AS source_id, count(*) AS row_count,
        count(DISTINCT content) AS versions
    FROM (SELECT * EXCLUDE (row_order) FROM {_finite_source_sql(name)}) content GROUP BY source_id HAVING versions > 1"""
    for name in quality.DEDUPLICATED_SOURCES
)
