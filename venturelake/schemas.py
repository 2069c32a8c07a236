"""Schema definitions for source tables, feeds and warehouse tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def columns(**column_types: DataType) -> StructType:
    """Build a schema from column names and types, preserving argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return a copy of the schema without the named fields."""
    return StructType([field for field in schema if field.name not in names])


def extend_schema(schema: StructType, **column_types: DataType) -> StructType:
    """Return a copy of the schema with the given columns appended, dropping existing fields of the same name."""
    return StructType(
        drop_fields(schema, *column_types).fields + columns(**column_types).fields
    )


# A row's position in its extract or file. Deduplication keeps the row with the lowest position for each ID.
ROW_ORDER = "row_order"

REVENUE_MEASURES = {
    "monthly_revenue": DOUBLE,
    "customer_count": INT,
    "churn_rate": DOUBLE,
    "customer_acquisition_cost": DOUBLE,
    "lifetime_value": DOUBLE,
    "burn_rate": DOUBLE,
}

INDICATOR_MEASURES = {
    "gdp_growth_rate": DOUBLE,
    "unemployment_rate": DOUBLE,
    "inflation_rate": DOUBLE,
    "interest_rate": DOUBLE,
    "market_volatility_index": DOUBLE,
    "venture_capital_index": DOUBLE,
    "startup_confidence_score": DOUBLE,
}

# Schemas of the ten source tables. The first column of each is its ID.
SOURCE_SCHEMAS = {
    "startups": columns(
        startup_id=BIGINT,
        company_name=STRING,
        founder_name=STRING,
        industry=STRING,
        founded_date=STRING,
        business_model=STRING,
        employee_count=INT,
        headquarters_city=STRING,
        headquarters_country=STRING,
        website=STRING,
        stage=STRING,
        row_order=BIGINT,
    ),
    "funding_rounds": columns(
        funding_id=BIGINT,
        startup_id=BIGINT,
        round_type=STRING,
        amount_raised=DOUBLE,
        valuation=DOUBLE,
        funding_date=STRING,
        lead_investor=STRING,
        number_of_investors=INT,
        investor_id=BIGINT,
        row_order=BIGINT,
    ),
    "revenue_metrics": columns(
        metric_id=BIGINT, startup_id=BIGINT, reporting_date=STRING, **REVENUE_MEASURES
    ),
    "investors": columns(
        investor_id=BIGINT,
        investor_name=STRING,
        investor_type=STRING,
        total_aum=DOUBLE,
        founded_year=INT,
        headquarters=STRING,
        investment_focus=STRING,
        stage_preference=STRING,
        contact_email=STRING,
        row_order=BIGINT,
    ),
    "portfolio_companies": columns(
        portfolio_id=BIGINT,
        investor_id=BIGINT,
        company_name=STRING,
        investment_date=STRING,
        investment_amount=DOUBLE,
        equity_percentage=DOUBLE,
        current_valuation=DOUBLE,
        exit_status=STRING,
    ),
    "market_trends": columns(
        trend_id=BIGINT,
        industry=STRING,
        quarter=STRING,
        total_deals=INT,
        total_amount_invested=DOUBLE,
        average_deal_size=DOUBLE,
        top_funded_stage=STRING,
    ),
    "accelerators": columns(
        accelerator_id=STRING,
        accelerator_name=STRING,
        location=STRING,
        cohort=STRING,
        year=INT,
        startups_accepted=INT,
        equity_taken=DOUBLE,
        funding_provided=DOUBLE,
        success_rate=DOUBLE,
        row_order=BIGINT,
    ),
    "economic_indicators": columns(
        indicator_id=STRING, date=STRING, **INDICATOR_MEASURES, data_source=STRING
    ),
    "competitors": columns(
        competitor_id=STRING,
        company_name=STRING,
        industry=STRING,
        estimated_revenue=DOUBLE,
        employee_count=INT,
        market_share=DOUBLE,
        growth_rate=DOUBLE,
        funding_stage=STRING,
        competitive_advantage=STRING,
    ),
    "live_market_data": columns(
        ticker=STRING,
        company_name=STRING,
        current_price=DOUBLE,
        market_cap=BIGINT,
        volume=BIGINT,
        price_change_30d=DOUBLE,
        sector=STRING,
        fetch_date=STRING,
        row_order=BIGINT,
    ),
}

# Source system label for each table, used for data lineage.
SOURCE_SYSTEMS = {
    "startups": "OLTP1_Startups",
    "funding_rounds": "OLTP1_Startups",
    "revenue_metrics": "OLTP1_Startups",
    "investors": "OLTP2_Investors",
    "portfolio_companies": "OLTP2_Investors",
    "market_trends": "OLTP2_Investors",
    "accelerators": "CSV_Accelerators",
    "economic_indicators": "CSV_EconomicData",
    "competitors": "CSV_Competitors",
    "live_market_data": "API_YahooFinance",
}

STARTUP_SYSTEM_TABLES = ("startups", "funding_rounds", "revenue_metrics")
INVESTOR_SYSTEM_TABLES = ("investors", "portfolio_companies", "market_trends")
OPERATIONAL_TABLES = STARTUP_SYSTEM_TABLES + INVESTOR_SYSTEM_TABLES
FILE_SOURCE_TABLES = (
    "accelerators",
    "economic_indicators",
    "competitors",
    "live_market_data",
)

# Incremental feeds: price bars from the quote service and new rows for the source tables.
FEED_SCHEMAS = {
    "price_bars": columns(
        ticker=STRING,
        ts=TIMESTAMP,
        close=DOUBLE,
        volume=BIGINT,
        company_name=STRING,
        market_cap=BIGINT,
        sector=STRING,
    ),
    "source_updates": columns(
        update_id=BIGINT,
        submitted_at=TIMESTAMP,
        target_table=STRING,
        startup_id=BIGINT,
        investor_id=BIGINT,
        new_startup=drop_fields(SOURCE_SCHEMAS["startups"], "startup_id", ROW_ORDER),
        new_round=drop_fields(
            SOURCE_SCHEMAS["funding_rounds"],
            "funding_id",
            "startup_id",
            "funding_date",
            "investor_id",
            ROW_ORDER,
        ),
        new_report=columns(
            revenue_factor=DOUBLE,
            customer_factor=DOUBLE,
            burn_factor=DOUBLE,
            opening_revenue=DOUBLE,
            opening_customers=INT,
            opening_burn=DOUBLE,
            churn_rate=DOUBLE,
            customer_acquisition_cost=DOUBLE,
            lifetime_value=DOUBLE,
        ),
        new_investor=drop_fields(SOURCE_SCHEMAS["investors"], "investor_id", ROW_ORDER),
        new_trend=drop_fields(
            SOURCE_SCHEMAS["market_trends"], "trend_id", "quarter", "average_deal_size"
        ),
        new_month=drop_fields(
            SOURCE_SCHEMAS["economic_indicators"], "indicator_id", "date"
        ),
        new_competitor=drop_fields(SOURCE_SCHEMAS["competitors"], "competitor_id"),
    ),
}

INPUT_SCHEMAS = SOURCE_SCHEMAS | FEED_SCHEMAS

FETCH_MANIFEST_SCHEMA = columns(
    fetch_timestamp=STRING,
    data_source=STRING,
    tickers_fetched=BIGINT,
    api_status=STRING,
)

# Star schema tables in dependency order (dimensions before facts). The first column of each is its surrogate key.
WAREHOUSE_SCHEMAS = {
    "dim_startup": columns(
        startup_key=BIGINT,
        startup_id=BIGINT,
        company_name=STRING,
        founder_name=STRING,
        industry=STRING,
        founded_date=DATE,
        business_model=STRING,
        employee_count=INT,
        headquarters_city=STRING,
        headquarters_country=STRING,
        website=STRING,
        stage=STRING,
        source_system=STRING,
    ),
    "dim_investor": columns(
        investor_key=BIGINT,
        investor_id=BIGINT,
        investor_name=STRING,
        investor_type=STRING,
        total_aum=DOUBLE,
        founded_year=INT,
        headquarters=STRING,
        investment_focus=STRING,
        stage_preference=STRING,
        contact_email=STRING,
        source_system=STRING,
    ),
    "dim_accelerator": columns(
        accelerator_key=BIGINT,
        accelerator_id=STRING,
        accelerator_name=STRING,
        location=STRING,
        cohort=STRING,
        year=INT,
        equity_taken=DOUBLE,
        startups_accepted=INT,
        funding_provided=DOUBLE,
        success_rate=DOUBLE,
        source_system=STRING,
    ),
    "dim_date": columns(
        date_key=BIGINT,
        date=DATE,
        day=INT,
        month=INT,
        quarter=INT,
        year=INT,
        day_of_week=STRING,
        week_of_year=INT,
        is_weekend=BOOLEAN,
        is_quarter_end=BOOLEAN,
        fiscal_year=INT,
        fiscal_quarter=INT,
    ),
    "fact_funding": columns(
        funding_key=BIGINT,
        funding_id=BIGINT,
        startup_key=BIGINT,
        investor_key=BIGINT,
        date_key=BIGINT,
        round_type=STRING,
        amount_raised=DOUBLE,
        valuation=DOUBLE,
        valuation_multiple=DOUBLE,
        number_of_investors=INT,
        source_system=STRING,
    ),
    "fact_revenue": columns(
        revenue_key=BIGINT,
        metric_id=BIGINT,
        startup_key=BIGINT,
        date_key=BIGINT,
        **REVENUE_MEASURES,
        ltv_cac_ratio=DOUBLE,
        runway_months=DOUBLE,
        source_system=STRING,
    ),
    "fact_market_data": columns(
        market_key=BIGINT,
        ticker=STRING,
        company_name=STRING,
        current_price=DOUBLE,
        market_cap=DOUBLE,
        market_cap_billions=DOUBLE,
        volume=BIGINT,
        price_change_30d=DOUBLE,
        sector=STRING,
        fetch_date=TIMESTAMP,
        source_system=STRING,
    ),
}

# Fact schemas with `date` in place of `date_key`, for use without the date dimension.
APPENDED_FUNDING_FACTS_SCHEMA = columns(
    funding_key=BIGINT,
    funding_id=BIGINT,
    load_no=INT,
    startup_key=BIGINT,
    investor_key=BIGINT,
    date=DATE,
    round_type=STRING,
    amount_raised=DOUBLE,
    valuation=DOUBLE,
    number_of_investors=INT,
)
APPENDED_REVENUE_FACTS_SCHEMA = columns(
    metric_id=BIGINT,
    startup_key=BIGINT,
    date=DATE,
    **REVENUE_MEASURES,
    ltv_cac_ratio=DOUBLE,
    runway_months=DOUBLE,
    source_system=STRING,
)


def get_id_column(source: str) -> str:
    """Return the name of a source table's ID column."""
    return SOURCE_SCHEMAS[source].names[0]


def get_surrogate_key_column(table: str) -> str:
    """Return the name of a warehouse table's surrogate key column."""
    return WAREHOUSE_SCHEMAS[table].names[0]
