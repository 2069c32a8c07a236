"""Data quality checks that report problems in the raw sources and what the warehouse load will modify or reject."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    when,
)
from pyspark.sql.types import StructField

from venturelake.functions.dates import parse_date
from venturelake.functions.numbers import is_positive, sum_money
from venturelake.functions.text import strip_text
from venturelake.operators.cleansing import union_by_name
from venturelake.operators.constraints import Key
from venturelake.operators.joins import lookup_join
from venturelake.plans.warehouse import WAREHOUSE_KEYS
from venturelake.schemas import ROW_ORDER, STRING, get_id_column

SOURCE_KEYS = (
    Key("startups", "startup_id", referenced_by=("funding_rounds", "revenue_metrics")),
    Key(
        "investors",
        "investor_id",
        referenced_by=("funding_rounds", "portfolio_companies"),
    ),
    Key("accelerators", "accelerator_id"),
    Key("funding_rounds", "funding_id"),
    Key("revenue_metrics", "metric_id"),
)

# Sources that the load deduplicates by id (keeping the first row), and string columns that contain dates.
DEDUPLICATED_SOURCES = ("startups", "investors", "accelerators", "funding_rounds")
DATE_COLUMNS = (
    "founded_date",
    "funding_date",
    "reporting_date",
    "investment_date",
    "date",
    "fetch_date",
)


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the nulls, empty strings, whitespace-padded values and unparseable dates in each column."""

    def build_column_stats(field: StructField) -> Column:
        value = col(field.name)
        empty_count = padded_count = invalid_date_count = lit(0)
        if field.dataType == STRING:
            empty_count = count_if(value == "")
            padded_count = count_if(value != strip_text(value))
        if field.name in DATE_COLUMNS:
            invalid_date_count = count(value) - count(parse_date(value))
        return array(count(value), empty_count, padded_count, invalid_date_count)

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        column_stats = map_from_arrays(
            lit(df.columns), array(*map(build_column_stats, df.schema))
        )
        return df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            column_stats.alias("columns"),
        )

    profiles = union_by_name(profile_table(name, df) for name, df in tables.items())
    return profiles.select(
        "*", explode("columns").alias("column_name", "counts")
    ).selectExpr(
        "table_name",
        "column_name",
        "row_count",
        "row_count - counts[0] AS null_count",
        "counts[1] AS empty_count",
        "counts[2] AS padded_count",
        "counts[3] AS unreadable_count",
    )


def conflicting_duplicates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ids with conflicting rows, with their `versions` and `row_count`. The load keeps only the first row."""

    def find_conflicts(name: str, df: DataFrame) -> DataFrame:
        versions = df.groupBy(*df.drop(ROW_ORDER).columns).count()
        source_id = col(get_id_column(name)).cast("string").alias("source_id")
        by_id = versions.groupBy(lit(name).alias("table_name"), source_id)
        return by_id.agg(
            F.sum("count").alias("row_count"), count("*").alias("versions")
        ).filter("versions > 1")

    return union_by_name(find_conflicts(name, df) for name, df in tables.items())


def rejected_rows(
    rounds: DataFrame, reports: DataFrame, startups: DataFrame
) -> DataFrame:
    """Return the rounds and reports excluded from the fact tables, each with its first matching rejection reason."""
    known_startups = (
        startups.select("startup_id").distinct().withColumn("is_known", lit(True))
    )
    duplicate_ids = (
        rounds.groupBy("funding_id")
        .agg(F.min(ROW_ORDER).alias("first_row"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )

    def get_lookup_error(date_column: str) -> Column:
        return when(isnull("is_known"), "unknown_startup").when(
            isnull(parse_date(date_column)), "bad_date"
        )

    def select_rejected(
        table: str, df: DataFrame, position_column: str, reason: Column
    ) -> DataFrame:
        with_reason = df.select(
            lit(table), position_column, get_id_column(table), reason
        )
        return with_reason.toDF(
            "source_table", "source_row", "source_id", "reason"
        ).filter(isnotnull("reason"))

    round_reason = (
        when(col(ROW_ORDER) > col("first_row"), "duplicate_id")
        .when(~is_positive("amount_raised"), "bad_amount")
        .otherwise(get_lookup_error("funding_date"))
    )
    flagged = lookup_join(
        rounds,
        duplicate_ids,
        "funding_id",
        source=rounds.select(ROW_ORDER, "funding_id"),
    )
    flagged = lookup_join(
        flagged,
        known_startups,
        "startup_id",
        source=rounds.select(ROW_ORDER, "startup_id"),
    )
    return select_rejected("funding_rounds", flagged, ROW_ORDER, round_reason).union(
        select_rejected(
            "revenue_metrics",
            lookup_join(reports, known_startups, "startup_id"),
            "metric_id",
            get_lookup_error("reporting_date"),
        )
    )


def with_orphan_flag(warehouse: Mapping[str, DataFrame], fact_table: str) -> DataFrame:
    """Add a `dangles` flag to a fact table, true where a non-null foreign key is missing from its dimension."""
    joined = facts = warehouse[fact_table]
    is_orphan = lit(False)
    for key in WAREHOUSE_KEYS:
        if fact_table in key.referenced_by:
            dimension_keys = warehouse[key.table].select(
                key.column, lit(True).alias(key.table)
            )
            joined = lookup_join(joined, dimension_keys, key.column, source=facts)
            is_orphan |= isnotnull(key.column) & isnull(key.table)
    return joined.select(*facts.columns, is_orphan.alias("dangles"))


def warehouse_audit(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row with the warehouse's row counts, headline KPIs and number of orphaned facts."""
    amount = when(isnotnull("investor_key"), col("amount_raised"))
    audit_inputs = {
        "startup_rows": warehouse["dim_startup"].select(),
        "investor_rows": warehouse["dim_investor"].select(),
        "date_rows": warehouse["dim_date"].select(),
        "funding_rows": with_orphan_flag(warehouse, "fact_funding").select(
            "dangles", amount.alias("deal_amount")
        ),
        "revenue_rows": with_orphan_flag(warehouse, "fact_revenue").select(
            "dangles", "monthly_revenue"
        ),
    }
    return union_by_name(
        df.withColumn("part", lit(name)) for name, df in audit_inputs.items()
    ).agg(
        *(count_if(col("part") == name).alias(name) for name in audit_inputs),
        count("deal_amount").alias("total_deals"),
        sum_money("deal_amount").alias("total_funding"),
        avg("monthly_revenue").alias("avg_monthly_revenue"),
        count_if("dangles").alias("dangling_keys"),
    )
