"""Predict the success of funded startups with a random forest trained on their funding histories.

The default features leak the target: the label is partly derived from `total_raised`. The metrics therefore
overstate predictive performance; pass different `features` to evaluate without leakage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from venturelake.functions.numbers import SEED, round_even
from venturelake.ml.fitting import assemble_features, fit_models
from venturelake.ml.trees import Forest
from venturelake.operators.preparation import assign_train_test_split
from venturelake.operators.ranking import top_k
from venturelake.plans.features import funding_histories, startup_features
from venturelake.runtime import run_concurrently, materialize, create_small_dataframe

MIN_STARTUPS = 2

# Default feature columns and their display names.
FEATURE_LABELS = {
    "total_raised": "Total Raised",
    "funding_rounds": "Funding Rounds",
    "max_valuation": "Max Valuation",
    "total_investors": "Total Investors",
    "industry_encoded": "Industry",
    "model_encoded": "Business Model",
}

_SCORED_SCHEMA = "startup_id bigint, is_successful int, split string, probability double, predicted int"

# Declare both classes so the model stays binary even if the training set contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class SuccessSettings:
    """Success classifier settings. `features` selects columns from `startup_features`."""

    forest: Forest = Forest(trees=100, depth=10)
    features: tuple[str, ...] = tuple(FEATURE_LABELS)
    seed: int = SEED
    partitions: int | None = None


@dataclass(frozen=True)
class SuccessFit:
    """The fitted classifier and scored startups. With too few startups, `model` is None and `scored` is empty."""

    input_rows: int
    scored: DataFrame
    model: RandomForestClassificationModel | None = None
    features: tuple[str, ...] = ()

    def importance(self) -> DataFrame:
        """Return the features ranked by impurity-based importance."""
        scores = self.model.featureImportances.toArray().tolist() if self.model else []
        labels = [FEATURE_LABELS.get(name, name) for name in self.features]
        df = create_small_dataframe(
            self.scored.sparkSession,
            "feature string, importance double",
            zip(labels, scores),
        )
        ranked_df = top_k(df, len(labels), desc("importance"), "feature")
        return ranked_df.withColumn(
            "percentage", round_even(col("importance") * 100, 1)
        )


def fit_success(
    deals_df: DataFrame, settings: SuccessSettings = SuccessSettings()
) -> SuccessFit:
    """Fit the classifier on a 70% training split and predict a success probability for every funded startup."""
    history_df = materialize(funding_histories(deals_df))
    startup_count = history_df.count()
    if startup_count < MIN_STARTUPS:
        return SuccessFit(
            startup_count, create_small_dataframe(deals_df.sparkSession, _SCORED_SCHEMA)
        )

    startups_df, split = run_concurrently(
        lambda: startup_features(history_df),
        lambda: assign_train_test_split(history_df, "startup_id", settings.seed),
    )
    features_df = assemble_features(
        startups_df.withColumn("split", split), settings.features
    )
    label = col("is_successful").alias("label", metadata=_BINARY_LABEL_METADATA)
    classifier = RandomForestClassifier(
        **settings.forest.parameters(len(settings.features), settings.seed)
    )
    train_df = features_df.filter(col("split") == "train").select("*", label)
    (model,) = fit_models([classifier], train_df, "startup_id", settings.partitions)

    scored_df = model.transform(features_df).select(
        "startup_id",
        "is_successful",
        "split",
        vector_to_array("probability")[1].alias("probability"),
    )
    scored_df = scored_df.withColumn(
        "predicted", (col("probability") > 0.5).cast("int")
    )
    return SuccessFit(startup_count, scored_df, model, settings.features)
