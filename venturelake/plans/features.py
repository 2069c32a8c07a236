"""Feature tables for the three models, built from deals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    log1p,
    min_by,
    try_divide,
    when,
)

from venturelake.functions.measures import success_label
from venturelake.functions.numbers import (
    dollar_remainder,
    cents_to_dollars,
    finite_or_null,
    sum_money,
    to_decimal_cents,
)
from venturelake.operators.preparation import (
    fit_category_codes,
    fit_medians,
    label_encode,
    standardize,
)
from venturelake.runtime import run_concurrently, materialize

CATEGORY_COLUMNS = (
    "industry",
    "business_model",
    "stage",
    "round_type",
    "investor_type",
)
INVESTOR_MEASURES = ("deal_count", "total_invested", "avg_investment", "avg_valuation")

# Each model's categorical columns, mapped to their encoded column names.
STARTUP_CODES = {"industry": "industry_encoded", "business_model": "model_encoded"}
DEAL_CODES = {
    "industry": "industry_encoded",
    "round_type": "round_encoded",
    "investor_type": "investor_type_encoded",
    "stage": "stage_encoded",
}


def funding_histories(deals: DataFrame) -> DataFrame:
    """Aggregate deals by startup and add the success label."""
    profile_cols = ("industry", "stage", "business_model")
    agg_exprs = {
        "total_raised": sum_money("amount_raised"),
        "funding_rounds": count("*"),
        "max_valuation": F.max("valuation"),
        "total_investors": coalesce(F.sum("number_of_investors"), lit(0)),
    }
    totals = deals.groupBy("startup_id", *profile_cols).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    label = success_label(col("stage"), col("total_raised"))
    return totals.select(
        "startup_id", *agg_exprs, *profile_cols, label.alias("is_successful")
    )


def label_balance(histories: DataFrame) -> DataFrame:
    """Summarize class balance in one row: successful startups, total funded startups and success rate."""
    return histories.agg(
        count_if(col("is_successful") == 1).alias("successful_count"),
        count("*").alias("startup_count"),
        avg("is_successful").alias("success_rate"),
    )


def startup_features(histories: DataFrame) -> DataFrame:
    """Build classifier features from materialized `funding_histories`, label-encoding industry and business model."""
    return label_encode(
        histories,
        materialize(fit_category_codes(histories, STARTUP_CODES)),
        STARTUP_CODES,
    )


def regression_inputs(deals: DataFrame) -> DataFrame:
    """Select the deal columns `funding_features` needs, materializing them because it scans them several times."""
    numeric_cols = (
        "valuation",
        "valuation_multiple",
        "employee_count",
        "number_of_investors",
        "year",
        "quarter",
    )
    return materialize(
        deals.select("funding_id", "amount_raised", *numeric_cols, *DEAL_CODES)
    )


def funding_features(deals: DataFrame) -> DataFrame:
    """Return each deal's ID, amount, log amount and fifteen features, built from `regression_inputs`.

    Missing valuations and multiples are imputed with the median across all deals. Any remaining null or
    non-finite feature values are set to 0.
    """
    codes, medians, (min_year, max_year) = run_concurrently(
        lambda: materialize(fit_category_codes(deals, DEAL_CODES)),
        lambda: fit_medians(deals, ["valuation", "valuation_multiple"]),
        lambda: deals.agg(F.min("year"), F.max("year")).first(),
    )

    employee_count = col("employee_count").cast("double")
    investor_count = col("number_of_investors").cast("double")
    valuation = coalesce("valuation", lit(medians["valuation"]))
    features = {
        "employee_count": employee_count,
        "number_of_investors": investor_count,
        "valuation_filled": valuation,
        "valuation_squared": valuation * valuation,
        "valuation_log": log1p(valuation),
        "valuation_multiple_filled": coalesce(
            "valuation_multiple", lit(medians["valuation_multiple"])
        ),
        "investors_x_employees": investor_count * employee_count,
        "valuation_per_investor": try_divide(valuation, investor_count + 1),
        "valuation_per_employee": try_divide(valuation, employee_count + 1),
        **{name: col(name) for name in DEAL_CODES.values()},
        "year_normalized": (col("year") - min_year) / (lit(max_year) - min_year + 1),
        "quarter_encoded": col("quarter"),
    }
    return label_encode(deals, codes, DEAL_CODES).select(
        "funding_id",
        "amount_raised",
        log1p("amount_raised").alias("log_amount"),
        *(
            coalesce(finite_or_null(expr), lit(0.0)).alias(name)
            for name, expr in features.items()
        ),
    )


def investor_metrics(deals: DataFrame) -> DataFrame:
    """Aggregate deals by investor name. Investors sharing a name are merged, using the first non-null type and focus.

    Aggregating strings forces a sort-based aggregation, so numeric columns are pre-aggregated by name, type and focus.
    """
    profile_cols = ("investor_type", "investment_focus")
    subtotals = deals.groupBy("investor_name", *profile_cols).agg(
        count("*").alias("deals"),
        F.min("funding_id").alias("first_deal"),
        F.sum(to_decimal_cents("amount_raised")).alias("cents"),
        F.sum(dollar_remainder("amount_raised")).alias("remainder"),
        F.sum("valuation").alias("valuations"),
        count("valuation").alias("valued"),
    )
    total_invested = coalesce(
        cents_to_dollars(F.sum("cents"), F.sum("remainder")), lit(0.0)
    )
    return subtotals.groupBy("investor_name").agg(
        F.sum("deals").alias("deal_count"),
        total_invested.alias("total_invested"),
        try_divide(F.sum("valuations"), F.sum("valued")).alias("avg_valuation"),
        *(
            min_by(name, when(isnotnull(name), col("first_deal"))).alias(name)
            for name in profile_cols
        ),
        (total_invested / F.sum("deals")).alias("avg_investment"),
    )


def scaled_investor_metrics(metrics: DataFrame) -> DataFrame:
    """Add a `<measure>_z` z-score per measure to materialized `investor_metrics`, treating missing valuations as 0."""
    z_score_cols = {f"{name}_z": coalesce(name, lit(0.0)) for name in INVESTOR_MEASURES}
    return standardize(metrics.withColumns(z_score_cols), z_score_cols)
