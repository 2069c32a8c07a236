"""Record linkage for sources without a shared join key, using name matching and as-of joins."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, lower, nullif, when

from venturelake.functions.numbers import is_positive, safe_divide
from venturelake.functions.text import strip_text
from venturelake.operators.cleansing import first_per_key, latest_per_key
from venturelake.operators.joins import as_of, lookup_join
from venturelake.plans.cleaned import report_history
from venturelake.runtime import materialize

LINKED_SOURCES = ("funding_rounds", "investors", "portfolio_companies", "startups")


def link_by_name(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Match each round's free-text lead investor to an investor, and each holding's company name to a startup.

    Names are lowercased and trimmed before comparison, and a match requires exactly one candidate. Candidates are
    aggregated by name before the join, so duplicate names never cause join fan-out.
    """

    def normalize_name(column: str) -> Column:
        return nullif(lower(strip_text(column)), lit("")).alias("name")

    def match_names(
        table: str,
        df: DataFrame,
        id_col: str,
        name_col: str,
        target: str,
        target_key: str,
        target_name_col: str,
    ) -> DataFrame:
        candidates = (
            first_per_key(sources[target], [target_key])
            .groupBy(normalize_name(target_name_col))
            .agg(F.count("*").alias("candidates"), F.min(target_key).alias("candidate"))
        )
        names_df, source_names_df = (
            frame.select(id_col, normalize_name(name_col))
            for frame in (df, sources[table])
        )
        count = coalesce("candidates", lit(0))
        status = (
            when(isnull("name"), "no_name")
            .when(count == 0, "unmatched")
            .when(count == 1, "matched")
        )
        return lookup_join(names_df, candidates, "name", source=source_names_df).select(
            lit(table).alias("source_table"),
            col(id_col).alias("source_id"),
            status.otherwise("ambiguous").alias("status"),
            count.alias("candidate_count"),
            when(count == 1, col("candidate")).alias("matched_id"),
        )

    rounds = first_per_key(sources["funding_rounds"], ["funding_id"])
    holdings = sources["portfolio_companies"]
    investor_links = match_names(
        "funding_rounds",
        rounds,
        "funding_id",
        "lead_investor",
        "investors",
        "investor_id",
        "investor_name",
    )
    return investor_links.union(
        match_names(
            "portfolio_companies",
            holdings,
            "portfolio_id",
            "company_name",
            "startups",
            "startup_id",
            "company_name",
        )
    )


def revenue_at_funding(deals: DataFrame, reports: DataFrame) -> DataFrame:
    """Join each deal to its startup's latest report as of the funding date.

    Also adds `revenue_multiple`, the valuation divided by annualized revenue.
    """
    history = report_history(reports).select(
        "startup_id", "metric_id", "reporting_date", "monthly_revenue"
    )
    daily_reports = latest_per_key(
        history, ["startup_id", "reporting_date"], "metric_id"
    )
    valuations = materialize(
        deals.select("funding_id", "startup_id", "date", "valuation")
    )
    multiple = when(
        is_positive("monthly_revenue"),
        safe_divide("valuation", 12 * col("monthly_revenue")),
    )
    return as_of(
        valuations, daily_reports, "startup_id", "date", "reporting_date"
    ).withColumn("revenue_multiple", multiple)
