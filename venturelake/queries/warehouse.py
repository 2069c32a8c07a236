"""Loading, exporting and querying the star schema."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from venturelake.jobs.export import export_warehouse
from venturelake.jobs.refresh import FACT_SOURCES, LOAD_REPORT, full_refresh
from venturelake.jobs.sql import run_sql
from venturelake.operators.cleansing import tag_source, union_by_name
from venturelake.operators.constraints import Key, enforce
from venturelake.operators.joins import semi_join
from venturelake.plans import calendar, cleaned, stars, warehouse
from venturelake.queries.common import (
    DEAL_SOURCES,
    LOAD_OPTIONS,
    read_deals,
    create_scratch_store,
    create_scratch_table,
    create_scratch_warehouse,
)
from venturelake.queries.sql_parts import (
    COMPETITOR_DOUBLE_COLUMNS,
    REPORT_MEASURES,
    WITH_CLEAN,
    nullify_non_finite_sql,
    parse_date_sql,
    deduplicate_sql,
)
from venturelake.runtime import (
    run_concurrently,
    map_concurrently,
    materialize,
    create_small_dataframe,
)
from venturelake.schemas import (
    INDICATOR_MEASURES,
    SOURCE_SCHEMAS,
    WAREHOUSE_SCHEMAS,
    get_surrogate_key_column,
)
from venturelake.sources.catalog import Sources
from venturelake.sources.jdbc import Database, embedded_database

log = logging.getLogger(__name__)


def _publish_facts(name: str, facts: DataFrame, source: DataFrame) -> DataFrame:
    published_facts, source_count = run_concurrently(
        lambda: create_scratch_table(name, facts), source.count
    )
    log.info(
        "%s: %d of %d source rows dropped",
        name,
        source_count - published_facts.count(),
        source_count,
    )
    return published_facts


def _build_calendar(
    sources: Sources, rounds: DataFrame | None = None
) -> calendar.Calendar:
    return calendar.Calendar.around(
        sources.require(calendar.DATED_SOURCES), LOAD_OPTIONS.today, rounds=rounds
    )


def _startup_keys(sources: Sources) -> DataFrame:
    return materialize(
        warehouse.dim_startup(sources["startups"]).select("startup_id", "startup_key")
    )


def _investor_keys(sources: Sources) -> DataFrame:
    return materialize(
        warehouse.dim_investor(sources["investors"]).select(
            "investor_id", "investor_key"
        )
    )


def dim_startup_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the startup dimension: keep and clean the first row per ID, and assign surrogate keys 1..n in ID order."""
    return create_scratch_table(
        "dim_startup", warehouse.dim_startup(Sources(spark, folder)["startups"])
    )


DIM_STARTUP_SQL = f"""{WITH_CLEAN}
SELECT startup_key, startup_id, company AS company_name, founder_name, industry,
    {parse_date_sql("founded_date")} AS founded_date, business_model, employee_count,
    coalesce(headquarters_city, 'Unknown') AS headquarters_city, headquarters_country, website, stage,
    'OLTP1_Startups' AS source_system
FROM startup"""


def dim_investor_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the investor dimension: keep and clean the first row per ID, and assign surrogate keys 1..n in ID order."""
    return create_scratch_table(
        "dim_investor", warehouse.dim_investor(Sources(spark, folder)["investors"])
    )


DIM_INVESTOR_SQL = f"""{WITH_CLEAN}
SELECT investor_key, investor_id, name AS investor_name, investor_type, total_aum, founded_year, headquarters,
    investment_focus, stage_preference, coalesce(contact_email, 'unknown@email.com') AS contact_email,
    'OLTP2_Investors' AS source_system
FROM investor"""


def dim_accelerator_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the accelerator dimension: keep the first row per ID and assign surrogate keys 1..n in file order."""
    return create_scratch_table(
        "dim_accelerator",
        warehouse.dim_accelerator(Sources(spark, folder)["accelerators"]),
    )


DIM_ACCELERATOR_SQL = f"""
SELECT row_number() OVER (ORDER BY row_order) AS accelerator_key, accelerator_id, accelerator_name, location,
    cohort, year, equity_taken, startups_accepted, funding_provided, success_rate,
    'CSV_Accelerators' AS source_system
FROM ({deduplicate_sql("accelerators", "accelerator_id", "equity_taken", "funding_provided", "success_rate")})"""


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest and latest dates across cleaned funding rounds, revenue reports and indicators."""
    return calendar.date_bounds(
        calendar.event_days(Sources(spark, folder).require(calendar.DATED_SOURCES))
    )


DATE_BOUNDS_SQL = f"{WITH_CLEAN} SELECT * FROM event_span"


def dim_date_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the date dimension with one row per day, from a year before the first event to a year after the last."""
    return create_scratch_table(
        "dim_date", _build_calendar(Sources(spark, folder)).dim_date(spark)
    )


DIM_DATE_SQL = f"""{WITH_CLEAN}, days AS (
    SELECT unnest(generate_series(
        coalesce(earliest, DATE '{LOAD_OPTIONS.today}') - 365, coalesce(latest, DATE '{LOAD_OPTIONS.today}') + 365,
        INTERVAL 1 DAY))::DATE AS date
    FROM event_span)
SELECT row_number() OVER (ORDER BY date) AS date_key, date, day(date)::INT AS day, month(date)::INT AS month,
    quarter(date)::INT AS quarter, year(date)::INT AS year, dayname(date) AS day_of_week,
    weekofyear(date)::INT AS week_of_year, isodow(date) > 5 AS is_weekend,
    date = last_day(date) AND month(date) IN (3, 6, 9, 12) AS is_quarter_end,
    year(date)::INT AS fiscal_year, quarter(date)::INT AS fiscal_quarter
FROM days"""


def fact_funding_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load funding facts from cleaned rounds with a valid date and an existing startup, resolving dimension keys."""
    sources = Sources(spark, folder)
    rounds = sources["funding_rounds"]
    startup_keys, investor_keys, cleaned_rounds = run_concurrently(
        lambda: _startup_keys(sources),
        lambda: _investor_keys(sources),
        lambda: materialize(cleaned.clean_rounds(rounds)),
    )
    facts = warehouse.fact_funding(
        cleaned_rounds,
        startup_keys,
        investor_keys,
        _build_calendar(sources, cleaned_rounds),
    )
    return _publish_facts("fact_funding", facts, rounds)


FACT_FUNDING_SQL = f"""{WITH_CLEAN}
SELECT row_number() OVER (ORDER BY funding_id) AS funding_key, funding_id, startup_key, investor_key,
    366 + (date - (SELECT earliest FROM event_span)) AS date_key, round_type, amount_raised, valuation,
    valuation_multiple, number_of_investors, 'OLTP1_Startups' AS source_system
FROM clean_round JOIN startup USING (startup_id) LEFT JOIN investor USING (investor_id)
WHERE date IS NOT NULL"""


def fact_revenue_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load revenue facts from reports with a valid date and an existing startup, adding LTV/CAC ratio and runway.

    Reports are not deduplicated, so a duplicate `metric_id` raises `ConstraintError` before any fact is written.
    """
    sources = Sources(spark, folder)
    reports = sources["revenue_metrics"]
    startup_keys, event_calendar, _ = run_concurrently(
        lambda: _startup_keys(sources),
        lambda: _build_calendar(sources),
        lambda: enforce(
            {"revenue_metrics": reports}, [Key("revenue_metrics", "metric_id")]
        ),
    )
    return _publish_facts(
        "fact_revenue",
        warehouse.fact_revenue(reports, startup_keys, event_calendar),
        reports,
    )


FACT_REVENUE_SQL = f"""{WITH_CLEAN}
SELECT row_number() OVER (ORDER BY metric_id) AS revenue_key, metric_id, startup_key,
    366 + (date - (SELECT earliest FROM event_span)) AS date_key, {REPORT_MEASURES},
    ltv_cac_ratio, runway_months, 'OLTP1_Startups' AS source_system
FROM report"""


def fact_market_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load market facts from all cached quotes, assigning surrogate keys 1..n in file order."""
    return create_scratch_table(
        "fact_market_data",
        warehouse.fact_market_data(Sources(spark, folder)["live_market_data"]),
    )


FACT_MARKET_SQL = f"""{WITH_CLEAN}
SELECT row_number() OVER (ORDER BY row_order) AS market_key, * EXCLUDE (row_order) FROM quote"""


def warehouse_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild, validate and publish the warehouse; return each table's row count and maximum surrogate key."""
    store = create_scratch_store(spark, "warehouse")
    full_refresh(Sources(spark, folder), store.root, LOAD_OPTIONS)
    return union_by_name(
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            coalesce(F.max(get_surrogate_key_column(name)), lit(0)).alias("max_key"),
        )
        for name, df in store.current().items()
        if name in WAREHOUSE_SCHEMAS
    )


def warehouse_db_export(
    spark: SparkSession, folder: str, database: Database | None = None
) -> DataFrame:
    """Refresh and export the warehouse; return each table's row count and maximum surrogate key from the database.

    If `database` is omitted, run a test export to an `embedded_database`, which only works in local mode.
    """
    if database is None:
        with embedded_database(spark) as embedded_db:
            return warehouse_db_export(spark, folder, embedded_db)

    def get_table_stats(name: str) -> tuple:
        query = f'SELECT COUNT(*) AS row_count, COALESCE(MAX("{get_surrogate_key_column(name)}"), 0) AS max_key FROM {name}'
        return name, *database.read_query(spark, query).first()

    store = create_scratch_store(spark, "warehouse")
    full_refresh(Sources(spark, folder), store.root, LOAD_OPTIONS)
    table_stats = map_concurrently(
        get_table_stats, export_warehouse(spark, store.root, database)
    )
    return create_small_dataframe(
        spark,
        "table_name string, row_count bigint, max_key bigint",
        table_stats.values(),
    )


WAREHOUSE_TABLES_SQL = {
    "dim_startup": DIM_STARTUP_SQL,
    "dim_investor": DIM_INVESTOR_SQL,
    "dim_accelerator": DIM_ACCELERATOR_SQL,
    "dim_date": DIM_DATE_SQL,
    "fact_funding": FACT_FUNDING_SQL,
    "fact_revenue": FACT_REVENUE_SQL,
    "fact_market_data": FACT_MARKET_SQL,
}

WAREHOUSE_SIZES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, count(*) AS max_key FROM ({query})"
    for name, query in WAREHOUSE_TABLES_SQL.items()
)


def warehouse_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full refresh and return its report of extracted, cleaned, loaded and dropped row counts per table."""
    store = create_scratch_store(spark, "warehouse")
    full_refresh(Sources(spark, folder), store.root, LOAD_OPTIONS)
    return store.read(LOAD_REPORT)


_CLEANED_ROWS_SQL = {
    "startups": "SELECT DISTINCT startup_id FROM startups",
    "investors": "SELECT DISTINCT investor_id FROM investors",
    "accelerators": "SELECT DISTINCT accelerator_id FROM accelerators",
    "economic_indicators": "FROM economic_indicators",
    "live_market_data": "FROM live_market_data",
    "funding_rounds": f"{WITH_CLEAN} FROM clean_round",
}

LOAD_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{stage}' AS stage, '{name}' AS table_name, {count_expr} AS row_count FROM ({query})"
    for stage, name, count_expr, query in (
        *(("extracted", name, "count(*)", f"FROM {name}") for name in SOURCE_SCHEMAS),
        *(
            ("cleaned", name, "count(*)", query)
            for name, query in _CLEANED_ROWS_SQL.items()
        ),
        *(
            ("loaded", name, "count(*)", query)
            for name, query in WAREHOUSE_TABLES_SQL.items()
        ),
        *(
            (
                "dropped",
                name,
                f"(SELECT count(*) FROM {name}) - count(*)",
                WAREHOUSE_TABLES_SQL[fact_table],
            )
            for fact_table, name in FACT_SOURCES.items()
        ),
    )
)


def economic_indicators_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return every economic indicator row with its parsed date and chronological rank."""
    return cleaned.clean_indicators(Sources(spark, folder)["economic_indicators"])


CLEAN_INDICATORS_SQL = f"""
SELECT rank() OVER (ORDER BY date NULLS LAST) AS sort_order, {nullify_non_finite_sql(*INDICATOR_MEASURES)},
    'CSV_EconomicData' AS source_system
FROM (SELECT * REPLACE ({parse_date_sql("date")} AS date) FROM economic_indicators)"""


def random_investor_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Reproducibly assign a random investor to each funding fact, as a load does when the source specifies none."""
    sources = Sources(spark, folder)
    rounds = sources["funding_rounds"]
    investor_keys = _investor_keys(sources)
    facts = semi_join(
        cleaned.clean_dated_rounds(rounds),
        sources["startups"],
        "startup_id",
        source=rounds,
    )
    assignments = warehouse.assign_random_investors(
        facts.select("funding_id"), investor_keys
    )
    return assignments.join(investor_keys, "investor_key", "left").select(
        *assignments.columns, "investor_id"
    )


def funding_star(spark: SparkSession, folder: str) -> DataFrame:
    """Return the denormalized deals table used by reports and models, with date, startup and investor attributes."""
    return read_deals(spark, folder).drop("investor_id")


FUNDING_STAR_SQL = f"{WITH_CLEAN} SELECT * EXCLUDE (investor_id) FROM deal"


def revenue_star(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue reports with their derived ratios and date and startup attributes."""
    sources = Sources(spark, folder)
    return stars.reports_from_sources(sources["revenue_metrics"], sources["startups"])


REVENUE_STAR_SQL = f"""{WITH_CLEAN}
SELECT metric_id, {REPORT_MEASURES}, ltv_cac_ratio, runway_months,
    date, month(date)::INT AS month, year(date)::INT AS year, company AS company_name, industry, stage
FROM report"""


def deals_by_parameters(
    spark: SparkSession, folder: str, industry: str = "AI/ML", year: int = 2024
) -> DataFrame:
    """Query the published warehouse for deals in the given industry and year using parameterized SQL."""
    query = """
        SELECT funding_id, date, round_type, amount_raised, company_name, investor_name
        FROM funding_star
        WHERE industry = :industry AND year = :year
    """
    return run_sql(
        create_scratch_warehouse(spark, folder, *DEAL_SOURCES),
        query,
        {"industry": industry, "year": year},
    )


INDUSTRY_YEAR_DEALS_SQL = f"""{WITH_CLEAN}
SELECT funding_id, date, round_type, amount_raised, company_name, investor_name
FROM deal WHERE industry = 'AI/ML' AND year = 2024"""


def competitors_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Export competitors to CSV, read them back and tag the rows with their source system."""
    export_store = create_scratch_store(spark, "export")
    export_store.replace("competitors", Sources(spark, folder)["competitors"], "csv")
    return tag_source(Sources(spark, export_store.root)["competitors"], "competitors")


INGESTED_COMPETITORS_SQL = f"""
SELECT nullif(competitor_id, '') AS competitor_id, nullif(company_name, '') AS company_name,
    nullif(industry, '') AS industry, estimated_revenue, employee_count, market_share, growth_rate,
    nullif(funding_stage, '') AS funding_stage, nullif(competitive_advantage, '') AS competitive_advantage,
    'CSV_Competitors' AS source_system
FROM (SELECT {nullify_non_finite_sql(*COMPETITOR_DOUBLE_COLUMNS)} FROM competitors)"""
