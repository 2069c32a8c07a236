"""Queries that apply the update feed to writable source copies, per table or across all tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from venturelake.jobs.increments import extend_warehouse
from venturelake.jobs.refresh import full_refresh
from venturelake.jobs.updates import (
    apply_next_reports,
    apply_updates,
    update_and_reload,
    update_sources,
    ensure_writable_copy,
)
from venturelake.operators.cleansing import nullify_non_finite, union_by_name
from venturelake.plans.panels import funding_by
from venturelake.plans.quality import warehouse_audit
from venturelake.plans.stars import funding_star
from venturelake.plans.updates import is_text_id_in_range
from venturelake.queries.common import LOAD_OPTIONS, appended_rows, create_scratch_store
from venturelake.queries.sql_parts import (
    COMPETITOR_DOUBLE_COLUMNS,
    WITH_CLEAN,
    nullify_non_finite_sql,
    parse_date_sql,
    finite_or_null_sql,
    sum_money_sql,
    extract_updates_sql,
    round_sql,
)
from venturelake.runtime import (
    run_concurrently,
    create_scratch_folder,
    create_small_dataframe,
)
from venturelake.schemas import INDICATOR_MEASURES, get_id_column
from venturelake.sources.catalog import Sources
from venturelake.sources.store import Snapshot


def _apply_updates_to_copy(
    spark: SparkSession, folder: str, table: str, *consulted: str
) -> tuple[Snapshot, int]:
    """Apply one table's updates to a writable copy and return its snapshot and the number of rows added."""
    sources = Sources(spark, folder)
    store = ensure_writable_copy(
        sources, create_scratch_folder(spark, "sources"), [table, *consulted]
    )
    with store.draft() as draft:
        result = apply_updates(draft, sources["source_updates"], table)
    return store.current(), result.added


def _get_appended_rows(
    spark: SparkSession, folder: str, table: str, *consulted: str
) -> DataFrame:
    snapshot, _ = _apply_updates_to_copy(spark, folder, table, *consulted)
    return appended_rows(snapshot[table])


def _get_merged_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    snapshot, added_count = _apply_updates_to_copy(spark, folder, table)
    last_id = snapshot.notes(table)["last_numbers"][get_id_column(table)]
    return snapshot[table].withColumn(
        "is_new", is_text_id_in_range(table, last_id - added_count + 1, last_id)
    )


def _next_id_sql(table: str, order: str = "update_id") -> str:
    id_column = get_id_column(table)
    return f"(SELECT coalesce(max({id_column}), 0) FROM {table}) + row_number() OVER (ORDER BY {order}) AS {id_column}"


def _next_text_id_sql(table: str, prefix: str, width: int, order: str) -> str:
    id_column = get_id_column(table)
    numeric_id_sql = f"TRY_CAST(regexp_extract({id_column}, '^{prefix}([0-9]{{1,18}})$', 1) AS BIGINT)"
    max_id_sql = f"(SELECT coalesce(max({numeric_id_sql}), -1) FROM {table})"
    return f"printf('{prefix}%0{width}d', {max_id_sql} + row_number() OVER (ORDER BY {order})) AS {id_column}"


_EXISTING_STARTUP_FILTER = "WHERE startup_id IN (SELECT startup_id FROM startups)"


def append_startups(spark: SparkSession, folder: str) -> DataFrame:
    """Append the feed's startups with non-null names, assigning new IDs, and return the appended rows."""
    return _get_appended_rows(spark, folder, "startups")


NEW_STARTUPS_SQL = f"""
SELECT update_id, {_next_id_sql("startups")}, * EXCLUDE (update_id, submitted_at, startup_id, investor_id)
FROM ({extract_updates_sql("startups", "new_startup")}) WHERE company_name IS NOT NULL"""


def append_investors(spark: SparkSession, folder: str) -> DataFrame:
    """Append the feed's investors with non-null names, assigning new IDs, and return the appended rows."""
    return _get_appended_rows(spark, folder, "investors")


NEW_INVESTORS_SQL = f"""
SELECT update_id, {_next_id_sql("investors")}, * EXCLUDE (update_id, submitted_at, startup_id, investor_id)
FROM ({extract_updates_sql("investors", "new_investor", "total_aum")}) WHERE investor_name IS NOT NULL"""


def append_funding_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Append the feed's funding rounds for existing startups, assigning new IDs, and return the appended rows."""
    return _get_appended_rows(spark, folder, "funding_rounds", "startups")


NEW_ROUNDS_SQL = f"""
SELECT update_id, {_next_id_sql("funding_rounds")}, startup_id, round_type, amount_raised, valuation,
    strftime(submitted_at, '%Y-%m-%d') AS funding_date, lead_investor, number_of_investors, investor_id
FROM ({extract_updates_sql("funding_rounds", "new_round", "amount_raised", "valuation")}) {_EXISTING_STARTUP_FILTER}"""


def append_competitors(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the competitor CSV to add the feed's competitors with new IDs, and return the full table."""
    return _get_merged_table(spark, folder, "competitors")


MERGED_COMPETITORS_SQL = f"""
SELECT nullif(competitor_id, '') AS competitor_id, nullif(company_name, '') AS company_name,
    nullif(industry, '') AS industry, estimated_revenue, employee_count, market_share, growth_rate,
    nullif(funding_stage, '') AS funding_stage, nullif(competitive_advantage, '') AS competitive_advantage, is_new
FROM (
    SELECT {nullify_non_finite_sql(*COMPETITOR_DOUBLE_COLUMNS)}, false AS is_new FROM competitors
    UNION ALL BY NAME
    SELECT {_next_text_id_sql("competitors", "COMP", 6, "update_id")}, *, true AS is_new
    FROM ({extract_updates_sql("competitors", "new_competitor", *COMPETITOR_DOUBLE_COLUMNS)}))"""


def add_missing_months(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the indicator CSV to add one row per missing month from the feed, and return the full table."""
    return _get_merged_table(spark, folder, "economic_indicators")


MERGED_INDICATORS_SQL = f"""
WITH offered AS (
    SELECT *, strftime(submitted_at, '%Y-%m-01') AS date
    FROM ({extract_updates_sql("economic_indicators", "new_month", *INDICATOR_MEASURES)})
    QUALIFY row_number() OVER (PARTITION BY date ORDER BY update_id) = 1)
SELECT nullif(indicator_id, '') AS indicator_id, nullif(date, '') AS date, {", ".join(INDICATOR_MEASURES)},
    nullif(data_source, '') AS data_source, is_new
FROM (
    SELECT {nullify_non_finite_sql(*INDICATOR_MEASURES)}, false AS is_new FROM economic_indicators
    UNION ALL BY NAME
    SELECT {_next_text_id_sql("economic_indicators", "IND", 4, "date")}, *, true AS is_new FROM offered
    WHERE NOT EXISTS (FROM economic_indicators stored WHERE starts_with(stored.date, offered.date)))"""


def add_missing_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Insert one trend per new (industry, quarter) pair in the feed, and return the full table."""
    snapshot, _ = _apply_updates_to_copy(spark, folder, "market_trends")
    trends = nullify_non_finite(snapshot["market_trends"])
    return trends.withColumn("is_new", isnotnull("update_id")).drop("update_id")


NEW_TRENDS_SQL = f"""
WITH offered AS (
    SELECT *, 'Q' || quarter(submitted_at) || ' ' || year(submitted_at) AS quarter
    FROM ({extract_updates_sql("market_trends", "new_trend", "total_amount_invested")}) WHERE industry IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY industry, quarter ORDER BY update_id) = 1)
SELECT {_next_id_sql("market_trends")}, industry, quarter, total_deals, total_amount_invested,
    {round_sql("total_amount_invested / total_deals", 2)} AS average_deal_size, top_funded_stage, update_id
FROM offered ANTI JOIN market_trends USING (industry, quarter)"""

MERGED_TRENDS_SQL = f"""
SELECT {nullify_non_finite_sql("total_amount_invested", "average_deal_size")}, false AS is_new FROM market_trends
UNION ALL SELECT * EXCLUDE (update_id), true FROM ({NEW_TRENDS_SQL})"""


_REPORT_UPDATES_SQL = extract_updates_sql(
    "revenue_metrics",
    "new_report",
    *(
        "revenue_factor",
        "customer_factor",
        "burn_factor",
        "opening_revenue",
        "opening_burn",
    ),
    *("churn_rate", "customer_acquisition_cost", "lifetime_value"),
)

_ROLLED_FORWARD_METRICS_SQL = f"""
    CASE WHEN base.startup_id IS NULL THEN opening_revenue
        ELSE {round_sql("base.monthly_revenue * revenue_factor", 2)} END AS monthly_revenue,
    CASE WHEN base.startup_id IS NULL THEN opening_customers
        ELSE TRY_CAST(trunc(base.customer_count * customer_factor) AS INT) END AS customer_count,
    step.churn_rate, step.customer_acquisition_cost, step.lifetime_value,
    CASE WHEN base.startup_id IS NULL THEN opening_burn
        ELSE {round_sql("base.burn_rate * burn_factor", 2)} END AS burn_rate"""

_WITH_STEPS = f"""{WITH_CLEAN}, step AS (
    SELECT *, strftime(submitted_at, '%Y-%m-%d') AS reporting_date,
        row_number() OVER (PARTITION BY startup_id ORDER BY update_id) AS step_no
    FROM ({_REPORT_UPDATES_SQL}) {_EXISTING_STARTUP_FILTER})"""


def roll_forward_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Append and return each startup's next revenue report, using the factors in its earliest pending update."""
    sources = Sources(spark, folder)
    store = ensure_writable_copy(
        sources,
        create_scratch_folder(spark, "sources"),
        ["revenue_metrics", "startups"],
    )
    with store.draft() as draft:
        history_flags = apply_next_reports(draft, sources["source_updates"])
    return (
        appended_rows(store.read("revenue_metrics"))
        .join(history_flags, "update_id")
        .drop("update_id")
    )


NEXT_REPORTS_SQL = f"""{_WITH_STEPS}
SELECT {_next_id_sql("revenue_metrics", "step.startup_id")}, step.startup_id, step.reporting_date, {_ROLLED_FORWARD_METRICS_SQL},
    base.startup_id IS NOT NULL AS has_history
FROM step LEFT JOIN latest_report base ON base.startup_id = step.startup_id WHERE step_no = 1"""


def roll_forward_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Append and return one revenue report per pending update, each derived from the startup's previous report."""
    return _get_appended_rows(spark, folder, "revenue_metrics", "startups")


CAUGHT_UP_REPORTS_SQL = f"""{_WITH_STEPS}
SELECT update_id, {_next_id_sql("revenue_metrics")}, * EXCLUDE (update_id, step_no) FROM (
    WITH RECURSIVE made AS (
        SELECT step_no, update_id, step.startup_id, step.reporting_date, {_ROLLED_FORWARD_METRICS_SQL}
        FROM step LEFT JOIN latest_report base ON base.startup_id = step.startup_id WHERE step_no = 1
        UNION ALL
        SELECT step.step_no, step.update_id, step.startup_id, step.reporting_date, {_ROLLED_FORWARD_METRICS_SQL}
        FROM step JOIN made base ON base.startup_id = step.startup_id AND step.step_no = base.step_no + 1)
    SELECT * FROM made)"""


def source_update_run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the entire update feed and return each table's initial, added and final row counts."""
    sources = Sources(spark, folder)
    report = update_sources(
        sources, sources["source_updates"], create_scratch_folder(spark, "sources")
    )
    counts = (
        (name, report.rows_before[name], change.added, report.rows_after[name])
        for name, change in report.changes.items()
    )
    return create_small_dataframe(
        spark,
        "table_name string, rows_before bigint, rows_added bigint, rows_after bigint",
        counts,
    )


_ADDED_ROWS_SQL = {
    "startups": NEW_STARTUPS_SQL,
    "funding_rounds": NEW_ROUNDS_SQL,
    "revenue_metrics": f"FROM ({_REPORT_UPDATES_SQL}) {_EXISTING_STARTUP_FILTER}",
    "investors": NEW_INVESTORS_SQL,
    "portfolio_companies": "SELECT 1 WHERE false",
    "market_trends": NEW_TRENDS_SQL,
    "economic_indicators": f"FROM ({MERGED_INDICATORS_SQL}) WHERE is_new",
    "competitors": f"FROM ({MERGED_COMPETITORS_SQL}) WHERE is_new",
}

UPDATE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT *, rows_before + rows_added AS rows_after FROM (
        SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_before, count(*) AS rows_added
        FROM ({added_rows_sql}))""" for name, added_rows_sql in _ADDED_ROWS_SQL.items()
)


def update_then_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Load the warehouse, apply updates and reload, then compare funding by industry before and after."""
    sources = Sources(spark, folder)
    warehouse = create_scratch_store(spark, "warehouse")

    def get_industry_funding(phase: str) -> DataFrame:
        column_mapping = {
            "deal_count": f"deals_{phase}",
            "total_funding": f"raised_{phase}",
        }
        return funding_by(
            funding_star(warehouse.current()), "industry"
        ).withColumnsRenamed(column_mapping)

    full_refresh(sources, warehouse.root, LOAD_OPTIONS)
    funding_before = get_industry_funding("before")
    copy_folder = create_scratch_folder(spark, "sources")
    update_and_reload(
        sources, sources["source_updates"], copy_folder, warehouse.root, LOAD_OPTIONS
    )
    comparison = (
        get_industry_funding("after").join(funding_before, "industry", "left").fillna(0)
    )
    return comparison.select(
        "industry", "deals_before", "deals_after", "raised_before", "raised_after"
    )


FUNDING_MOVEMENT_SQL = f"""{WITH_CLEAN}, deal_after AS (
    SELECT industry, amount_raised
    FROM (FROM first_round UNION ALL BY NAME FROM ({NEW_ROUNDS_SQL}))
    JOIN (FROM startup UNION ALL BY NAME FROM ({NEW_STARTUPS_SQL})) USING (startup_id)
    JOIN (FROM investor UNION ALL BY NAME FROM ({NEW_INVESTORS_SQL})) USING (investor_id)
    WHERE {finite_or_null_sql("amount_raised")} > 0 AND {parse_date_sql("funding_date")} IS NOT NULL)
SELECT industry, count(before) AS deals_before, count(after) AS deals_after,
    {sum_money_sql("before")} AS raised_before, {sum_money_sql("after")} AS raised_after
FROM (
    SELECT industry, amount_raised AS before FROM deal
    UNION ALL BY NAME SELECT industry, amount_raised AS after FROM deal_after)
WHERE industry IS NOT NULL GROUP BY industry"""


def warehouse_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full load, apply the feed and run two incremental loads; return audit metrics after each load."""
    sources = Sources(spark, folder)
    warehouse = create_scratch_store(spark, "warehouse")
    copy_folder = create_scratch_folder(spark, "sources")
    run_concurrently(
        lambda: full_refresh(sources, warehouse.root, LOAD_OPTIONS),
        lambda: update_sources(sources, sources["source_updates"], copy_folder),
    )
    snapshots = {"before": warehouse.current()}
    for phase in ("after", "repeated"):
        extend_warehouse(sources.overlaid_by(copy_folder), warehouse.root, LOAD_OPTIONS)
        snapshots[phase] = warehouse.current()
    return union_by_name(
        warehouse_audit(snapshots[phase]).select(lit(phase).alias("phase"), "*")
        for phase in snapshots
    )


EXTENDED_WAREHOUSE_SQL = f"""{WITH_CLEAN},
startup_after AS (SELECT startup_id FROM startup UNION SELECT startup_id FROM ({NEW_STARTUPS_SQL})),
investor_after AS (SELECT investor_id FROM investor UNION SELECT investor_id FROM ({NEW_INVESTORS_SQL})),
round_after AS (
    SELECT funding_id, startup_id, investor_id, amount_raised, {parse_date_sql("funding_date")} AS date
    FROM (FROM first_round UNION ALL BY NAME FROM ({NEW_ROUNDS_SQL}))
    WHERE {finite_or_null_sql("amount_raised")} > 0 AND date IS NOT NULL
), report_after AS (
    SELECT startup_id, monthly_revenue, date FROM dated_report
    UNION ALL SELECT startup_id, monthly_revenue, {parse_date_sql("reporting_date")} AS date FROM ({CAUGHT_UP_REPORTS_SQL})
    WHERE date IS NOT NULL
), deal_after AS (
    SELECT amount_raised FROM deal UNION ALL
    SELECT amount_raised FROM round_after JOIN startup_after USING (startup_id) JOIN investor_after USING (investor_id)
    ANTI JOIN (FROM clean_round SEMI JOIN startup USING (startup_id)) USING (funding_id)
), span AS (
    SELECT true AS is_old, earliest, latest FROM event_span UNION ALL
    SELECT false, min(date), max(date) FROM (
        SELECT date FROM round_after UNION ALL SELECT date FROM report_after
        UNION ALL SELECT {parse_date_sql("date")} FROM ({MERGED_INDICATORS_SQL}))
), days AS (
    SELECT is_old, unnest(generate_series(
        coalesce(earliest, DATE '{LOAD_OPTIONS.today}') - 365, coalesce(latest, DATE '{LOAD_OPTIONS.today}') + 365,
        INTERVAL 1 DAY)) AS date
    FROM span
), fact_after AS (FROM report_after JOIN startup_after USING (startup_id))
""" + "\nUNION ALL\n".join(
    f"""SELECT '{phase}' AS phase, (SELECT count(*) FROM startup{suffix}) AS startup_rows,
        (SELECT count(*) FROM investor{suffix}) AS investor_rows,
        (SELECT count(DISTINCT date) FROM days WHERE is_old OR {bool(suffix)}) AS date_rows,
        (SELECT count(date) FROM {rounds_cte} JOIN startup{suffix} USING (startup_id)) AS funding_rows,
        (SELECT count(*) FROM {reports_cte}) AS revenue_rows, count(*) AS total_deals,
        {sum_money_sql("amount_raised")} AS total_funding, (SELECT avg(monthly_revenue) FROM {reports_cte}) AS avg_monthly_revenue,
        0::BIGINT AS dangling_keys
    FROM deal{suffix}"""
    for phase, suffix, rounds_cte, reports_cte in (
        ("before", "", "clean_round", "report"),
        ("after", "_after", "round_after", "fact_after"),
        ("repeated", "_after", "round_after", "fact_after"),
    )
)
