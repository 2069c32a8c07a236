"""Queries for the models' feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venturelake.operators.preparation import (
    fit_category_codes,
    assign_train_test_split,
)
from venturelake.plans import features
from venturelake.queries.common import read_deals
from venturelake.queries.sql_parts import WITH_CLEAN, finite_or_null_sql, sum_money_sql
from venturelake.runtime import materialize


def _category_code_sql(column: str) -> str:
    return f"(dense_rank() OVER (ORDER BY {column} NULLS LAST) - 1)::INT"


def startup_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the classifier input: funding history, category codes and success label per funded startup."""
    return features.startup_features(
        materialize(features.funding_histories(read_deals(spark, folder)))
    )


STARTUP_FEATURES_SQL = f"""{WITH_CLEAN}
SELECT startup_id, {sum_money_sql("amount_raised")} AS total_raised, count(*) AS funding_rounds,
    max(valuation) AS max_valuation, coalesce(sum(number_of_investors), 0)::BIGINT AS total_investors,
    industry, stage, business_model,
    CASE WHEN stage IN ('Series B', 'Series C', 'Growth') AND total_raised > 5e6 THEN 1 ELSE 0 END AS is_successful,
    {_category_code_sql("industry")} AS industry_encoded, {_category_code_sql("business_model")} AS model_encoded
FROM deal GROUP BY startup_id, industry, stage, business_model"""


def success_label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and share of funded startups labeled successful."""
    return features.label_balance(features.funding_histories(read_deals(spark, folder)))


LABEL_BALANCE_SQL = f"""
SELECT count(*) FILTER (is_successful = 1) AS successful_count, count(*) AS startup_count,
    avg(is_successful) AS success_rate
FROM ({STARTUP_FEATURES_SQL})"""


def category_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the label encodings of the five categorical columns, with the deal count per category."""
    codes = fit_category_codes(read_deals(spark, folder), features.CATEGORY_COLUMNS)
    return codes.withColumnRenamed("row_count", "deal_count")


CATEGORY_CODES_SQL = WITH_CLEAN + "\nUNION ALL\n".join(
    f"""SELECT '{column}' AS column_name, {column} AS category, {_category_code_sql(column)} AS code, count(*) AS deal_count
    FROM deal GROUP BY {column}"""
    for column in features.CATEGORY_COLUMNS
)


def funding_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the regression input: the log amount and fifteen imputed, encoded and derived features per deal."""
    return features.funding_features(
        features.regression_inputs(read_deals(spark, folder))
    ).drop("amount_raised")


FUNDING_FEATURES_SQL = f"""{WITH_CLEAN}, filled AS (
    SELECT * REPLACE (employee_count::DOUBLE AS employee_count, number_of_investors::DOUBLE AS number_of_investors),
        coalesce(valuation, median(valuation) OVER ()) AS valuation_filled
    FROM deal
), derived AS (
    SELECT funding_id, ln(1 + amount_raised) AS log_amount, employee_count, number_of_investors, valuation_filled,
        valuation_filled * valuation_filled AS valuation_squared,
        CASE WHEN valuation_filled > -1 THEN ln(1 + valuation_filled) END AS valuation_log,
        coalesce(valuation_multiple, median(valuation_multiple) OVER ()) AS valuation_multiple_filled,
        number_of_investors * employee_count AS investors_x_employees,
        valuation_filled / (number_of_investors + 1) AS valuation_per_investor,
        valuation_filled / (employee_count + 1) AS valuation_per_employee,
        {_category_code_sql("industry")} AS industry_encoded, {_category_code_sql("round_type")} AS round_encoded,
        {_category_code_sql("investor_type")} AS investor_type_encoded, {_category_code_sql("stage")} AS stage_encoded,
        (year - min(year) OVER ()) / (max(year) OVER () - min(year) OVER () + 1) AS year_normalized,
        quarter AS quarter_encoded
    FROM filled)
SELECT funding_id, coalesce({finite_or_null_sql("COLUMNS(* EXCLUDE (funding_id))::DOUBLE")}, 0) FROM derived"""


def deal_holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each deal to the training or test set using an exact, reproducible 70/30 random split."""
    deals = materialize(read_deals(spark, folder).select("funding_id"))
    return deals.withColumn("split", assign_train_test_split(deals, "funding_id"))


def investor_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate deals by investor name."""
    return features.investor_metrics(read_deals(spark, folder))


INVESTOR_METRICS_SQL = f"""{WITH_CLEAN}
SELECT investor_name, count(*) AS deal_count, {sum_money_sql("amount_raised")} AS total_invested,
    avg(valuation) AS avg_valuation, any_value(investor_type ORDER BY funding_id) AS investor_type,
    any_value(investment_focus ORDER BY funding_id) AS investment_focus,
    total_invested / deal_count AS avg_investment
FROM deal GROUP BY investor_name"""


def investor_features_scaled(spark: SparkSession, folder: str) -> DataFrame:
    """Return the z-scores of the four investor clustering features."""
    scaled = features.scaled_investor_metrics(
        materialize(investor_metrics(spark, folder))
    )
    return scaled.select(
        "investor_name", *(f"{name}_z" for name in features.INVESTOR_MEASURES)
    )


_Z_SCORES_SQL = ", ".join(
    f"""CASE WHEN min({name}) OVER () = max({name}) OVER () THEN 0
        ELSE ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER () END AS {name}_z"""
    for name in features.INVESTOR_MEASURES
)

SCALED_INVESTORS_SQL = f"""
SELECT investor_name, {_Z_SCORES_SQL}
FROM (SELECT * REPLACE (coalesce(avg_valuation, 0) AS avg_valuation) FROM ({INVESTOR_METRICS_SQL}))"""
