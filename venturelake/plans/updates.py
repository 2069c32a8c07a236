"""Transform the update feed into new source rows.

The `new_*` functions take a table's updates and return the rows to insert, which keep their `update_id` but
have no ids of their own yet. `assign_next_ids` then assigns those.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    quarter,
    substr,
    substring,
    year,
)

from venturelake.functions.dates import format_date, month_start, trend_label
from venturelake.functions.measures import average_deal_size
from venturelake.functions.text import id_number, prefixed_id
from venturelake.operators.cleansing import first_per_key, nullify_non_finite
from venturelake.operators.joins import semi_join, anti_join
from venturelake.operators.numbering import with_row_number
from venturelake.schemas import ROW_ORDER, SOURCE_SCHEMAS, get_id_column

# The feed columns that hold the payload for each target table.
PAYLOAD_COLUMNS = {
    "startups": ("new_startup.*",),
    "funding_rounds": ("startup_id", "investor_id", "new_round.*"),
    "revenue_metrics": ("startup_id", "new_report.*"),
    "investors": ("new_investor.*",),
    "market_trends": ("new_trend.*",),
    "economic_indicators": ("new_month.*",),
    "competitors": ("new_competitor.*",),
}

# Prefix and minimum digit width of text ids. Text id sequences start at 0, integer ids at 1.
TEXT_ID_FORMATS = {"economic_indicators": ("IND", 4), "competitors": ("COMP", 6)}


def extract_updates(feed: DataFrame, table: str) -> DataFrame:
    """Extract one table's deduplicated updates, with the submission date as `day` and the payload flattened."""
    updates = feed.filter(col("target_table") == table)
    flattened = updates.select(
        "update_id",
        col("submitted_at").cast("date").alias("day"),
        *PAYLOAD_COLUMNS[table],
    )
    return nullify_non_finite(flattened).dropDuplicates(["update_id"])


def new_startups(offered: DataFrame) -> DataFrame:
    """Return the incoming startups with a non-null name."""
    return offered.filter(isnotnull("company_name"))


def new_investors(offered: DataFrame) -> DataFrame:
    """Return the incoming investors with a non-null name."""
    return offered.filter(isnotnull("investor_name"))


def new_rounds(offered: DataFrame, startups: DataFrame) -> DataFrame:
    """Return the incoming rounds of existing startups, dated by submission. Amounts are not validated here."""
    return semi_join(offered, startups, "startup_id").withColumn(
        "funding_date", format_date(col("day"))
    )


def new_trends(offered: DataFrame, trends: DataFrame) -> DataFrame:
    """Return the first update for each (industry, quarter) pair that is not already stored."""
    labelled = offered.withColumn("quarter", trend_label(year("day"), quarter("day")))
    deduplicated = first_per_key(
        labelled.filter(isnotnull("industry")), ["industry", "quarter"], "update_id"
    )
    return anti_join(deduplicated, trends, "industry", "quarter").withColumn(
        "average_deal_size", average_deal_size("total_amount_invested", "total_deals")
    )


def new_indicator_months(offered: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return the first update for each new month. A month counts as stored only if it has a row dated the 1st."""
    dated = offered.withColumn("date", format_date(month_start(col("day"))))
    existing_dates = indicators.select(
        substring("date", 1, len("yyyy-MM-dd")).alias("date")
    )
    return anti_join(
        first_per_key(dated, ["date"], "update_id"), existing_dates, "date"
    )


def last_numbers(table: str, existing: DataFrame) -> dict[str, int]:
    """Return the high-water marks of the table's id column and, if present, its `row_order`."""
    id_column = get_id_column(table)
    if table in TEXT_ID_FORMATS:
        max_exprs = [
            coalesce(
                F.max(id_number(TEXT_ID_FORMATS[table][0], id_column)), lit(-1)
            ).alias(id_column)
        ]
    else:
        sequence_columns = [
            name
            for name in (id_column, ROW_ORDER)
            if name in SOURCE_SCHEMAS[table].names
        ]
        max_exprs = [
            coalesce(F.max(name), lit(0)).alias(name) for name in sequence_columns
        ]
    return existing.agg(*max_exprs).first().asDict()


def assign_next_ids(
    table: str, df: DataFrame, last: Mapping[str, int], order: Column | str
) -> DataFrame:
    """Assign sequential ids in the given order, continuing from `last_numbers`. Gaps in stored ids are never reused."""
    id_exprs = {name: col("_place") + number for name, number in last.items()}
    if table in TEXT_ID_FORMATS:
        prefix, width = TEXT_ID_FORMATS[table]
        id_exprs = {
            name: prefixed_id(prefix, number, width)
            for name, number in id_exprs.items()
        }
    return with_row_number(df, "_place", order).withColumns(id_exprs).drop("_place")


def is_text_id_in_range(table: str, first: int, last: int) -> Column:
    """Check whether a text id matches one `assign_next_ids` generates for a number in [`first`, `last`]."""
    prefix, width = TEXT_ID_FORMATS[table]
    text_id = col(get_id_column(table))
    number = substr(text_id, lit(len(prefix) + 1)).try_cast("bigint")
    return coalesce(
        number.between(first, last) & (text_id == prefixed_id(prefix, number, width)),
        lit(False),
    )
