"""Source table cleaning: deduplication by ID, date parsing, name trimming and derived measures."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, unix_date

from venturelake.functions.dates import parse_date, parse_timestamp
from venturelake.functions.measures import (
    ltv_cac_ratio,
    market_cap_billions,
    runway_months,
    valuation_multiple,
)
from venturelake.functions.numbers import is_positive
from venturelake.functions.text import strip_text
from venturelake.operators.cleansing import (
    first_per_key,
    latest_per_key,
    tag_source,
    add_column_and_drop_nulls,
)
from venturelake.operators.ranking import with_rank
from venturelake.schemas import REVENUE_MEASURES

# Default values for missing cities and email addresses.
UNKNOWN_CITY = "Unknown"
UNKNOWN_EMAIL = "unknown@email.com"


def clean_startups(startups: DataFrame) -> DataFrame:
    """Keep the first row per startup, trim names, parse founding dates and fill missing cities."""
    cleaned_df = first_per_key(startups, ["startup_id"]).withColumns(
        {
            "company_name": strip_text("company_name"),
            "founded_date": parse_date("founded_date"),
            "headquarters_city": coalesce("headquarters_city", lit(UNKNOWN_CITY)),
        }
    )
    return tag_source(cleaned_df, "startups")


def clean_investors(investors: DataFrame) -> DataFrame:
    """Keep the first row per investor, trim names and fill missing email addresses."""
    cleaned_df = first_per_key(investors, ["investor_id"]).withColumns(
        {
            "investor_name": strip_text("investor_name"),
            "contact_email": coalesce("contact_email", lit(UNKNOWN_EMAIL)),
        }
    )
    return tag_source(cleaned_df, "investors")


def clean_accelerators(accelerators: DataFrame) -> DataFrame:
    """Deduplicate accelerator cohorts, keeping the first row per ID."""
    return tag_source(first_per_key(accelerators, ["accelerator_id"]), "accelerators")


def deduplicate_rounds(rounds: DataFrame) -> DataFrame:
    """Keep the first row per round and parse its funding date into `date` (null if invalid)."""
    return first_per_key(
        rounds.withColumn("date", parse_date("funding_date")), ["funding_id"]
    )


def clean_rounds(rounds: DataFrame) -> DataFrame:
    """Deduplicate rounds, keep those with a positive amount and add `valuation_multiple`.

    Deduplication runs before the filter, so a later duplicate never replaces an invalid first row.
    """
    valid_rounds = deduplicate_rounds(rounds).filter(is_positive("amount_raised"))
    return valid_rounds.withColumn(
        "valuation_multiple", valuation_multiple("valuation", "amount_raised")
    )


def clean_dated_rounds(rounds: DataFrame) -> DataFrame:
    """Return the cleaned rounds that have a valid funding date."""
    return clean_rounds(rounds).filter(isnotnull("date"))


def with_revenue_ratios(reports: DataFrame) -> DataFrame:
    """Add `ltv_cac_ratio` and `runway_months`."""
    return reports.withColumns(
        {
            "ltv_cac_ratio": ltv_cac_ratio(
                "lifetime_value", "customer_acquisition_cost"
            ),
            "runway_months": runway_months("monthly_revenue", "burn_rate"),
        }
    )


def clean_dated_reports(reports: DataFrame) -> DataFrame:
    """Keep revenue reports with a valid date and add `date` and revenue ratios. Resubmissions are not deduplicated."""
    return with_revenue_ratios(
        add_column_and_drop_nulls(reports, "date", parse_date("reporting_date"))
    )


def report_history(reports: DataFrame) -> DataFrame:
    """Parse `reporting_date` and drop reports without a startup ID or a valid date."""
    valid_reports = add_column_and_drop_nulls(
        reports.filter(isnotnull("startup_id")),
        "reporting_date",
        parse_date("reporting_date"),
    )
    return valid_reports.select(
        "startup_id", "metric_id", "reporting_date", *REVENUE_MEASURES
    )


def latest_reports(history: DataFrame) -> DataFrame:
    """Return each startup's latest report from `report_history`. Ties go to the last filed (highest `metric_id`)."""
    return latest_per_key(history, ["startup_id"], "reporting_date", "metric_id")


def clean_indicators(indicators: DataFrame) -> DataFrame:
    """Parse indicator dates and add their chronological rank as `sort_order`, with null dates last."""
    parsed_df = tag_source(
        indicators.withColumn("date", parse_date("date")), "economic_indicators"
    )
    epoch_day = coalesce(unix_date("date"), lit(sys.maxsize))
    return with_rank(parsed_df, "sort_order", epoch_day).select(
        "sort_order", *parsed_df.columns
    )


def clean_quotes(quotes: DataFrame) -> DataFrame:
    """Parse each quote's fetch timestamp and add its market capitalization in billions."""
    cleaned_df = quotes.withColumns(
        {
            "fetch_date": parse_timestamp("fetch_date"),
            "market_cap_billions": market_cap_billions(col("market_cap")),
        }
    )
    return tag_source(cleaned_df, "live_market_data")
