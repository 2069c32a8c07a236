"""Shared DuckDB fragments for the reference SQL that defines the queries' expected results."""

from __future__ import annotations


def finite_or_null_sql(expr: str) -> str:
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def nullify_non_finite_sql(*columns: str) -> str:
    """Build a select list of all columns, replacing NaN and infinite values with null in the given ones."""
    return (
        f"* REPLACE ({', '.join(f'{finite_or_null_sql(name)} AS {name}' for name in columns)})"
        if columns
        else "*"
    )


def round_sql(expr: str, digits: int) -> str:
    scaled = f"(({expr}) * {10**digits})"
    half_even = f"CASE WHEN abs({scaled} - trunc({scaled})) = 0.5 THEN 2 * round({scaled} / 2) ELSE round({scaled}) END"
    return f"(CASE WHEN isfinite({scaled}) THEN ({half_even}) / {10**digits} END)"


def parse_date_sql(expr: str) -> str:
    date_pattern = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}'"
    return f"(CASE WHEN {expr} NOT LIKE '0000%' THEN TRY_CAST(regexp_extract({expr}, {date_pattern}) AS DATE) END)"


def trim_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def sum_money_sql(expr: str) -> str:
    return f"coalesce(sum(CAST({expr} AS DECIMAL(38, 6))), 0)::DOUBLE"


def deduplicate_sql(table: str, key: str, *double_columns: str) -> str:
    select_list = nullify_non_finite_sql(*double_columns)
    return f"SELECT {select_list} FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY row_order) = 1"


def extract_updates_sql(table: str, payload_column: str, *double_columns: str) -> str:
    """Build a query for a table's feed updates, deduplicated by update ID and with the payload flattened."""
    flattened_sql = f"""
        SELECT DISTINCT ON (update_id) update_id, submitted_at, startup_id, investor_id, unnest({payload_column})
        FROM source_updates WHERE target_table = '{table}'"""
    return f"SELECT {nullify_non_finite_sql(*double_columns)} FROM ({flattened_sql})"


REPORT_DOUBLE_COLUMNS = (
    "monthly_revenue",
    "churn_rate",
    "customer_acquisition_cost",
    "lifetime_value",
    "burn_rate",
)
REPORT_MEASURES = "monthly_revenue, customer_count, churn_rate, customer_acquisition_cost, lifetime_value, burn_rate"
COMPETITOR_DOUBLE_COLUMNS = ("estimated_revenue", "market_share", "growth_rate")

# CTEs for the cleaned sources. A statement with this prefix evaluates only the CTEs it references.
WITH_CLEAN = f"""
WITH startup AS (
    SELECT *, row_number() OVER (ORDER BY startup_id) AS startup_key, {trim_sql("company_name")} AS company
    FROM ({deduplicate_sql("startups", "startup_id")})
), investor AS (
    SELECT *, row_number() OVER (ORDER BY investor_id) AS investor_key, {trim_sql("investor_name")} AS name
    FROM ({deduplicate_sql("investors", "investor_id", "total_aum")})
), first_round AS (
    {deduplicate_sql("funding_rounds", "funding_id", "amount_raised", "valuation")}
), clean_round AS (
    SELECT *, {parse_date_sql("funding_date")} AS date, {round_sql("valuation / amount_raised", 2)} AS valuation_multiple
    FROM first_round WHERE amount_raised > 0
), deal AS (
    SELECT funding_id, round_type, amount_raised, valuation, valuation_multiple, number_of_investors, date,
        month(date)::INT AS month, year(date)::INT AS year, quarter(date)::INT AS quarter,
        startup_id, company AS company_name, industry, business_model, employee_count, headquarters_country,
        stage, name AS investor_name, investor_type, investment_focus, investor_id
    FROM clean_round JOIN startup USING (startup_id) JOIN investor USING (investor_id)
    WHERE date IS NOT NULL
), dated_report AS (
    SELECT *, {round_sql("lifetime_value / customer_acquisition_cost", 2)} AS ltv_cac_ratio,
        {round_sql("coalesce(monthly_revenue, 0) / burn_rate * 12", 1)} AS runway_months
    FROM (SELECT {nullify_non_finite_sql(*REPORT_DOUBLE_COLUMNS)}, {parse_date_sql("reporting_date")} AS date FROM revenue_metrics)
    WHERE date IS NOT NULL
), report AS (
    SELECT * FROM dated_report JOIN startup USING (startup_id)
), latest_report AS (
    SELECT * FROM dated_report WHERE startup_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY startup_id ORDER BY date DESC, metric_id DESC) = 1
), event_span AS (
    SELECT min(date) AS earliest, max(date) AS latest FROM (
        SELECT date FROM clean_round UNION ALL SELECT date FROM dated_report
        UNION ALL SELECT {parse_date_sql("date")} FROM economic_indicators)
), quote AS (
    SELECT ticker, company_name, {finite_or_null_sql("current_price")} AS current_price, market_cap::DOUBLE AS market_cap,
        {round_sql("market_cap / 1e9", 2)} AS market_cap_billions, volume,
        {finite_or_null_sql("price_change_30d")} AS price_change_30d, sector,
        {parse_date_sql("fetch_date")} + TRY_CAST(
            regexp_extract(fetch_date, '^.{{10}}[ T](([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])', 1) AS TIME
        ) AS fetch_date,
        'API_YahooFinance' AS source_system, row_order
    FROM live_market_data
)"""
