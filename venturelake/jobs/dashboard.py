"""Dashboard job: builds the KPI row and one table per panel."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from venturelake.operators.cleansing import union_by_name
from venturelake.plans import panels
from venturelake.plans.market import market_performance
from venturelake.plans.stars import funding_star
from venturelake.runtime import map_concurrently, materialize, scratch_scope
from venturelake.sources.store import Snapshot, TableStore

# Panel name -> (label column, value column).
PANELS = {
    "quarter": ("period", "total_funding"),
    "industry": ("industry", "total_funding"),
    "round_type": ("round_type", "deal_count"),
    "investor_type": ("investor_type", "total_funding"),
    "stage": ("stage", "median"),
    "country": ("headquarters_country", "deal_count"),
    "market": ("ticker", "price_change_30d"),
    "business_model": ("business_model", "total_funding"),
}

# KPI columns, keyed by the column that holds their input row count.
KPIS = {
    "total_deals": (
        "total_funding",
        "total_deals",
        "avg_deal_size",
        "avg_valuation",
        "unique_startups",
        "unique_investors",
    ),
    "report_count": ("avg_monthly_revenue", "avg_ltv_cac_ratio", "avg_runway_months"),
}

_UNUSED_COLUMNS = (
    "funding_id",
    "number_of_investors",
    "date",
    "month",
    "company_name",
    "employee_count",
)


@scratch_scope()
def build_dashboard(spark: SparkSession, warehouse: str, output: str) -> Snapshot:
    """Atomically rebuild the dashboard tables at `output` from the current warehouse snapshot.

    The funding star join is materialized once, and each panel reads only the two or three columns it needs.
    Revenue facts need no join because the load has already validated their startup and date foreign keys.
    """
    snapshot = TableStore(spark, warehouse).current()
    deals_df = materialize(funding_star(snapshot).drop(*_UNUSED_COLUMNS))
    builders = {
        "kpi": lambda: panels.kpi_row(deals_df, snapshot["fact_revenue"]),
        "top_industries": lambda: panels.top_industries(deals_df),
        "quarter": lambda: panels.quarterly_funding(deals_df),
        "industry": lambda: panels.industry_ranking(deals_df),
        "round_type": lambda: panels.round_type_distribution(deals_df),
        "investor_type": lambda: panels.funding_by_investor_type(deals_df),
        "stage": lambda: panels.multiple_by_stage(deals_df),
        "country": lambda: panels.top_countries(deals_df),
        "market": lambda: market_performance(snapshot["fact_market_data"]),
        "business_model": lambda: panels.funding_by_business_model(deals_df),
    }
    store = TableStore(spark, output)
    with store.draft() as txn:
        map_concurrently(lambda name: txn.replace(name, builders[name]()), builders)
    return store.current()


def get_dashboard_metrics(dashboard: Mapping[str, DataFrame]) -> DataFrame:
    """Return the dashboard's metrics as (panel, label, value) rows, omitting KPIs whose input was empty."""

    def select_metrics(
        df: DataFrame, panel: str, label: Column, value: Column
    ) -> DataFrame:
        return df.select(
            lit(panel).alias("panel"),
            label.alias("label"),
            value.cast("double").alias("value"),
        )

    kpi_dfs = (
        dashboard["kpi"]
        .filter(col(count_col) > 0)
        .unpivot([], list(kpi_cols), "label", "value")
        for count_col, kpi_cols in KPIS.items()
    )
    panel_dfs = (
        select_metrics(dashboard[panel], panel, col(label), col(value))
        for panel, (label, value) in PANELS.items()
    )
    return union_by_name(
        [
            select_metrics(union_by_name(kpi_dfs), "kpi", col("label"), col("value")),
            *panel_dfs,
        ]
    )
