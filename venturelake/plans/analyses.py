"""Analyses of startups, investors and industries that combine several sources."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    exp,
    isnotnull,
    lit,
    log,
    struct,
    when,
)

from venturelake.functions.dates import month_start, parse_date, trend_label
from venturelake.functions.numbers import (
    correlation,
    finite_or_null,
    safe_divide,
    sum_money,
    has_variation,
)
from venturelake.operators.cleansing import first_per_key
from venturelake.operators.joins import lookup_join
from venturelake.operators.numbering import with_group_row_number
from venturelake.operators.ranking import top_k
from venturelake.plans.cleaned import (
    clean_accelerators,
    clean_investors,
    clean_startups,
    clean_dated_reports,
    deduplicate_rounds,
    latest_reports,
    report_history,
    with_revenue_ratios,
)
from venturelake.plans.panels import funding_by, revenue_kpi_aggregates, revenue_totals
from venturelake.schemas import INDICATOR_MEASURES


class StageBand(NamedTuple):
    round_types: tuple[str, ...]
    least: float
    most: float


# Expected round types and amount range, in dollars, for each stage.
STAGE_BANDS = {
    "Pre-Seed": StageBand(("Pre-Seed", "Seed"), 100_000, 2_000_000),
    "Seed": StageBand(("Pre-Seed", "Seed"), 100_000, 2_000_000),
    "Series A": StageBand(("Seed", "Series A", "Bridge"), 2_000_000, 10_000_000),
    "Series B": StageBand(("Series A", "Series B", "Bridge"), 10_000_000, 30_000_000),
}
OTHER_STAGES_BAND = StageBand(
    ("Series B", "Series C", "Bridge"), 20_000_000, 100_000_000
)

# Maps each outcome count column to the holding exit statuses it includes.
OUTCOME_STATUSES = {
    "active_count": ("Active",),
    "exit_count": ("Exited-IPO", "Exited-Acquisition"),
    "failed_count": ("Failed",),
}


def newest_startups(startups: DataFrame, k: int = 5) -> DataFrame:
    """Return the k startups with the highest IDs, with their raw names. Only IDs are shuffled to find them."""
    top_ids = (
        startups.select("startup_id").distinct().orderBy(desc("startup_id")).limit(k)
    )
    top_startups = first_per_key(
        startups.join(broadcast(top_ids), "startup_id"), ["startup_id"]
    )
    return top_k(
        top_startups.select("startup_id", "company_name"), k, desc("startup_id")
    )


def with_latest_report(startups: DataFrame, reports: DataFrame) -> DataFrame:
    """Left join deduplicated startups to their latest reports.

    Both sides already have one row per startup, so the join cannot be skewed and reuses their partitioning.
    """
    return startups.join(latest_reports(report_history(reports)), "startup_id", "left")


def startup_scorecard(
    startups: DataFrame, deals: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return every startup with its funding to date and the metrics from its latest report."""
    profiles = clean_startups(startups).select("startup_id", "industry", "stage")
    profiles_with_funding = profiles.join(
        funding_by(deals, "startup_id"), "startup_id", "left"
    )
    return with_revenue_ratios(
        with_latest_report(profiles_with_funding, reports)
    ).select(
        *profiles.columns,
        coalesce("deal_count", lit(0)).alias("deal_count"),
        coalesce("total_funding", lit(0.0)).alias("total_raised"),
        "reporting_date",
        "monthly_revenue",
        "ltv_cac_ratio",
        when(isnotnull("reporting_date"), col("runway_months")).alias("runway_months"),
    )


def stage_band_check(
    rounds: DataFrame,
    startups: DataFrame,
    bands: Mapping[str, StageBand] = STAGE_BANDS,
    default_band: StageBand = OTHER_STAGES_BAND,
) -> DataFrame:
    """Return all rounds of known startups, flagging those with an unexpected type or amount for the startup's stage."""

    def check_band(band: StageBand) -> Column:
        in_range = col("amount_raised").between(band.least, band.most)
        return struct(
            coalesce(col("round_type").isin(*band.round_types), lit(False)).alias(
                "type_ok"
            ),
            coalesce(in_range, lit(False)).alias("amount_ok"),
        )

    stage_checks = (
        when(col("stage") == stage, check_band(band)) for stage, band in bands.items()
    )
    stages = clean_startups(startups).select("startup_id", "stage")
    return (
        lookup_join(
            deduplicate_rounds(rounds), stages, "startup_id", "inner", source=rounds
        )
        .withColumn("suitability", coalesce(*stage_checks, check_band(default_band)))
        .select(
            "funding_id",
            "startup_id",
            "stage",
            "round_type",
            "amount_raised",
            "suitability.*",
        )
        .withColumn("flagged", ~(col("type_ok") & col("amount_ok")))
    )


def funding_progression(deals: DataFrame) -> DataFrame:
    """Compute the count, average days elapsed and valuation step-up for each transition between round types.

    The step-up is the geometric mean of the ratio between a startup's consecutive valuations. Deals are paired with
    a self-join on row number, since `lag` would shuffle a startup's entire history into one task.
    """
    deal_history = deals.select(
        "startup_id", "date", "funding_id", "round_type", "valuation"
    )
    numbered_deals = with_group_row_number(
        deal_history, "place", "startup_id", struct("date", "funding_id")
    )
    previous_deals = numbered_deals.select(
        "startup_id", (col("place") + 1).alias("place"), struct("*").alias("previous")
    )
    log_step_up = log("valuation") - log("previous.valuation")
    return (
        numbered_deals.join(previous_deals, ["startup_id", "place"])
        .groupBy(
            col("previous.round_type").alias("from_type"),
            col("round_type").alias("to_type"),
        )
        .agg(
            count("*").alias("deal_count"),
            avg(datediff("date", "previous.date")).alias("avg_days_between"),
            finite_or_null(exp(avg(log_step_up))).alias("valuation_step_up"),
        )
        .dropna(subset=["from_type", "to_type"])
    )


def accelerator_summary(accelerators: DataFrame) -> DataFrame:
    """Aggregate cohorts by non-null accelerator name, weighting the success rate by startups accepted."""
    weight = when(
        isnotnull("success_rate") & (col("startups_accepted") > 0),
        col("startups_accepted"),
    )
    return (
        clean_accelerators(accelerators)
        .filter(isnotnull("accelerator_name"))
        .groupBy("accelerator_name")
        .agg(
            count("*").alias("cohorts"),
            F.max("year").alias("latest_year"),
            coalesce(F.sum("startups_accepted"), lit(0)).alias("startups_accepted"),
            avg("funding_provided").alias("avg_funding_provided"),
            avg("equity_taken").alias("avg_equity_taken"),
            safe_divide(F.sum(weight * col("success_rate")), F.sum(weight)).alias(
                "success_rate"
            ),
        )
    )


def industry_revenue_trend(reports: DataFrame, startups: DataFrame) -> DataFrame:
    """Compute revenue KPIs by industry and calendar month."""
    monthly_totals = revenue_totals(
        clean_dated_reports(reports),
        "startup_id",
        month_start(col("date")).alias("month_start"),
    )
    industries = clean_startups(startups).select("startup_id", "industry").dropna()
    return (
        monthly_totals.join(industries, "startup_id")
        .groupBy("industry", "month_start")
        .agg(
            F.sum("reports").alias("report_count"),
            count("*").alias("startup_count"),
            *revenue_kpi_aggregates(),
        )
    )


def investor_focus_fit(deals: DataFrame) -> DataFrame:
    """For each investor with deals, return the count and share of deals in its stated focus, and its top industry."""
    industry_counts = deals.groupBy(
        "investor_id", "investment_focus", "industry"
    ).count()
    in_focus_count = when(
        col("industry") == col("investment_focus"), col("count")
    ).otherwise(0)
    sort_key = when(isnotnull("industry"), struct(-col("count"), "industry"))
    return industry_counts.groupBy("investor_id", "investment_focus").agg(
        F.sum("count").alias("deal_count"),
        F.sum(in_focus_count).alias("in_focus_deals"),
        (F.sum(in_focus_count) / F.sum("count")).alias("focus_share"),
        F.min(sort_key)["industry"].alias("top_industry"),
    )


def portfolio_summary(investors: DataFrame, holdings: DataFrame) -> DataFrame:
    """Return every investor with its holding count, total invested, average equity and outcome counts."""
    totals = holdings.groupBy("investor_id").agg(
        count("*").alias("holdings"),
        sum_money("investment_amount").alias("total_invested"),
        avg("equity_percentage").alias("avg_equity"),
        *(
            count_if(col("exit_status").isin(*statuses)).alias(name)
            for name, statuses in OUTCOME_STATUSES.items()
        ),
    )
    profiles = clean_investors(investors).select(
        "investor_id", "investor_name", "investor_type"
    )
    return profiles.join(totals, "investor_id", "left").fillna(
        0, ["holdings", "total_invested", *OUTCOME_STATUSES]
    )


def industry_competition(deals: DataFrame, competitors: DataFrame) -> DataFrame:
    """Compare startup funding with competitor count, revenue and growth for each industry."""
    funding = deals.groupBy("industry").agg(
        count_distinct("startup_id").alias("funded_startups"),
        sum_money("amount_raised").alias("total_funding"),
    )
    competitor_stats = competitors.groupBy("industry").agg(
        count("*").alias("competitor_count"),
        sum_money("estimated_revenue").alias("competitor_revenue"),
        avg("growth_rate").alias("avg_growth_rate"),
    )
    joined_df = funding.join(competitor_stats, "industry", "full").filter(
        isnotnull("industry")
    )
    return joined_df.fillna(
        0,
        ["funded_startups", "total_funding", "competitor_count", "competitor_revenue"],
    )


def trend_coverage(deals: DataFrame, trends: DataFrame) -> DataFrame:
    """Compute the fraction of each published market trend's deal count and amount covered by the warehouse."""
    warehouse_totals = funding_by(deals, "industry", "year", "quarter").select(
        "industry",
        trend_label("year", "quarter").alias("quarter"),
        col("deal_count").alias("own_deals"),
        col("total_funding").alias("own_amount"),
    )
    joined_df = trends.join(warehouse_totals, ["industry", "quarter"], "left").fillna(
        0, ["own_deals", "own_amount"]
    )
    return joined_df.select(
        "trend_id",
        *warehouse_totals.columns,
        safe_divide("own_deals", "total_deals").alias("deal_coverage"),
        safe_divide("own_amount", "total_amount_invested").alias("amount_coverage"),
    )


def economy_correlation(deals: DataFrame, indicators: DataFrame) -> DataFrame:
    """Correlate each economic indicator's monthly average with monthly funding and deal count."""

    def monthly_average(name: str) -> Column:
        # Averaging identical doubles can introduce floating-point error, making a constant indicator appear to vary.
        return when(has_variation(name), avg(name)).otherwise(F.min(name)).alias(name)

    monthly_funding = funding_by(
        deals.withColumn("month_start", month_start(col("date"))), "month_start"
    )
    monthly_indicators = indicators.groupBy(
        month_start(parse_date("date")).alias("month_start")
    ).agg(*map(monthly_average, INDICATOR_MEASURES))
    correlations = (
        monthly_funding.join(monthly_indicators, "month_start")
        .unpivot(
            ["total_funding", "deal_count"],
            list(INDICATOR_MEASURES),
            "indicator_name",
            "value",
        )
        .filter(isnotnull("value"))
        .groupBy("indicator_name")
        .agg(
            count("*").alias("month_count"),
            correlation("value", "total_funding").alias("amount_correlation"),
            correlation("value", "deal_count").alias("deal_correlation"),
        )
    )
    indicator_names = deals.sparkSession.tvf.explode(
        lit(list(INDICATOR_MEASURES))
    ).toDF("indicator_name")
    return indicator_names.join(correlations, "indicator_name", "left").fillna(
        0, ["month_count"]
    )
