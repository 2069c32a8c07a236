"""Model training and evaluation queries.

The funding ensemble uses its compact model sizes here; pass `FundingSettings()` for the full sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venturelake.jobs.training import train_models
from venturelake.ml.estimator import RoundEstimator, build_incoming_rounds
from venturelake.ml.evaluation import (
    actual_vs_predicted,
    classification_accuracy,
    regression_metrics,
    segment_profile,
)
from venturelake.ml.funding import FundingSettings, fit_funding
from venturelake.ml.segments import fit_segments
from venturelake.ml.success import SuccessSettings, fit_success
from venturelake.plans.features import INVESTOR_MEASURES
from venturelake.queries.common import (
    DEAL_SOURCES,
    read_deals,
    create_scratch_store,
    create_scratch_table,
    create_scratch_warehouse,
)
from venturelake.runtime import create_scratch_folder, create_small_dataframe
from venturelake.schemas import BIGINT, DOUBLE, columns
from venturelake.sources.catalog import Sources

_ESTIMATE_SCHEMA = columns(
    update_id=BIGINT, startup_id=BIGINT, amount_raised=DOUBLE, predicted_amount=DOUBLE
)


def startup_success_prediction(
    spark: SparkSession, folder: str, settings: SuccessSettings = SuccessSettings()
) -> DataFrame:
    """Return each funded startup with its label, train/test assignment and predicted success probability."""
    return fit_success(read_deals(spark, folder), settings).scored


def success_model_accuracy(
    spark: SparkSession, folder: str, settings: SuccessSettings = SuccessSettings()
) -> DataFrame:
    """Compute the classifier's training and test accuracy from the saved predictions."""
    predictions = startup_success_prediction(spark, folder, settings)
    return classification_accuracy(create_scratch_table("scored_startups", predictions))


def success_feature_importance(
    spark: SparkSession, folder: str, settings: SuccessSettings = SuccessSettings()
) -> DataFrame:
    """Rank the classifier's features by importance."""
    return fit_success(read_deals(spark, folder), settings).importance()


def funding_amount_prediction(
    spark: SparkSession, folder: str, settings: FundingSettings = FundingSettings()
) -> DataFrame:
    """Return each deal with its random forest, gradient-boosted tree and ensemble predictions."""
    return fit_funding(read_deals(spark, folder), settings).scored


def funding_model_metrics(
    spark: SparkSession, folder: str, settings: FundingSettings = FundingSettings()
) -> DataFrame:
    """Compute the ensemble's R-squared and error metrics in dollars from the saved predictions."""
    return regression_metrics(
        create_scratch_table(
            "scored_deals", funding_amount_prediction(spark, folder, settings)
        )
    )


def funding_feature_importance(
    spark: SparkSession, folder: str, settings: FundingSettings = FundingSettings()
) -> DataFrame:
    """Return the funding ensemble's top eight features by importance."""
    return fit_funding(read_deals(spark, folder), settings).importance()


def funding_actual_vs_predicted(
    spark: SparkSession, folder: str, settings: FundingSettings = FundingSettings()
) -> DataFrame:
    """Return the chart data for actual vs. predicted funding amounts."""
    return actual_vs_predicted(
        create_scratch_table(
            "scored_deals", funding_amount_prediction(spark, folder, settings)
        )
    )


def new_round_amount_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and reload a model without valuation features, then predict amounts for the feed's new rounds."""
    estimator = RoundEstimator.fit(read_deals(spark, folder))
    if estimator is None:
        return create_small_dataframe(spark, _ESTIMATE_SCHEMA)
    store = create_scratch_store(spark, "estimator")
    estimator.save(store)
    incoming_rounds = build_incoming_rounds(
        *Sources(spark, folder)
        .require(["source_updates", "startups", "investors"])
        .values()
    )
    return (
        RoundEstimator.load(store)
        .estimate(incoming_rounds)
        .select(*_ESTIMATE_SCHEMA.names)
    )


def investor_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each investor with its four clustering features and assigned segment."""
    assignments = fit_segments(read_deals(spark, folder)).members
    return assignments.select(
        "investor_name", *INVESTOR_MEASURES, "cluster_name"
    ).fillna(0, ["avg_valuation"])


def investor_segment_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each investor segment's size and feature averages from the saved cluster assignments."""
    return segment_profile(
        create_scratch_table(
            "investor_segments", fit_segments(read_deals(spark, folder)).members
        )
    )


def model_training_run(
    spark: SparkSession, folder: str, funding: FundingSettings = FundingSettings()
) -> DataFrame:
    """Load a warehouse, train all three models on it and return each model's input size and score."""
    warehouse = create_scratch_warehouse(spark, folder, *DEAL_SOURCES)
    return train_models(
        spark, warehouse.root, create_scratch_folder(spark, "models"), funding=funding
    )["model_summary"]
