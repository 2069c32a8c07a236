"""Predict deal amounts with an equally weighted ensemble of a random forest and boosted trees, on the log scale.

The default features leak the target: valuation divided by multiple equals the amount. The metrics therefore
overstate predictive performance; `ml.estimator` excludes those features.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expm1

from venturelake.functions.numbers import SEED
from venturelake.ml.fitting import assemble_features, fit_models
from venturelake.ml.trees import Boosting, Forest
from venturelake.operators.preparation import assign_train_test_split, standardize
from venturelake.operators.ranking import top_k
from venturelake.plans.features import funding_features, regression_inputs
from venturelake.runtime import run_concurrently, materialize, create_small_dataframe

MIN_DEALS = 21

_NON_FEATURE_COLUMNS = ("funding_id", "amount_raised", "log_amount")
_SCORED_SCHEMA = (
    "funding_id bigint, amount_raised double, split string, "
    "forest_log double, boosting_log double, predicted_amount double"
)


@dataclass(frozen=True)
class FundingSettings:
    """Funding model settings. `features` selects columns from `funding_features` and defaults to all fifteen."""

    forest: Forest = Forest(trees=500, depth=25)
    boosting: Boosting = Boosting(stages=500, depth=8)
    features: tuple[str, ...] | None = None
    seed: int = SEED
    partitions: int | None = None


# Boosting makes one pass over the data per tree level per stage, about 4,000 with the default settings.
# These settings need fewer than 100 passes and are intended for interactive runs.
COMPACT_FUNDING_SETTINGS = FundingSettings(
    Forest(trees=20, depth=10), Boosting(stages=10, depth=8)
)


@dataclass(frozen=True)
class FundingFit:
    """The fitted models and scored deals. With too few deals, the models are None and `scored` is empty."""

    input_rows: int
    scored: DataFrame
    forest: RandomForestRegressionModel | None = None
    boosting: GBTRegressionModel | None = None
    features: tuple[str, ...] = ()

    def importance(self, k: int = 8) -> DataFrame:
        """Return the top k features by impurity-based importance, averaged across both models."""
        importances = [
            model.featureImportances.toArray().tolist()
            for model in (self.forest, self.boosting)
            if model
        ]
        importance_df = create_small_dataframe(
            self.scored.sparkSession,
            "feature string, forest_importance double, boosting_importance double",
            zip(self.features, *importances),
        )
        mean = (col("forest_importance") + col("boosting_importance")) / 2
        return top_k(
            importance_df.withColumn("avg_importance", mean),
            k,
            desc("avg_importance"),
            "feature",
        )


def fit_funding(
    deals_df: DataFrame, settings: FundingSettings = FundingSettings()
) -> FundingFit:
    """Fit both models concurrently on a 70% training split and predict the amount of every deal."""
    input_df = regression_inputs(deals_df)
    deal_count = input_df.count()
    if deal_count < MIN_DEALS:
        return FundingFit(
            deal_count, create_small_dataframe(deals_df.sparkSession, _SCORED_SCHEMA)
        )

    df, split = run_concurrently(
        lambda: funding_features(input_df),
        lambda: assign_train_test_split(input_df, "funding_id", settings.seed),
    )
    feature_cols = settings.features or tuple(
        name for name in df.columns if name not in _NON_FEATURE_COLUMNS
    )
    df = materialize(
        df.withColumn("split", split).withColumnRenamed("log_amount", "label")
    )
    is_train = col("split") == "train"
    features_df = assemble_features(
        standardize(df, feature_cols, fit_on=df.filter(is_train)), feature_cols
    )

    regressors = (
        RandomForestRegressor(
            **settings.forest.parameters(len(feature_cols), settings.seed)
        ),
        GBTRegressor(**settings.boosting.parameters(settings.seed)),
    )
    forest, boosting = fit_models(
        regressors, features_df.filter(is_train), "funding_id", settings.partitions
    )
    return FundingFit(
        deal_count,
        blend_predictions(features_df, forest, boosting),
        forest,
        boosting,
        feature_cols,
    )


def blend_predictions(
    df: DataFrame, forest: RandomForestRegressionModel, boosting: GBTRegressionModel
) -> DataFrame:
    """Return each model's log-amount prediction and their mean converted back to dollars."""
    df = forest.setPredictionCol("forest_log").transform(df)
    df = boosting.setPredictionCol("boosting_log").transform(df)
    predicted_amount = expm1((col("forest_log") + col("boosting_log")) / 2).alias(
        "predicted_amount"
    )
    return df.select(
        "funding_id",
        "amount_raised",
        "split",
        "forest_log",
        "boosting_log",
        predicted_amount,
    )
