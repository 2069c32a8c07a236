"""Predict the size of a newly announced funding round from features available before it closes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expm1, log1p, quarter, year

from venturelake.functions.numbers import SEED
from venturelake.ml.fitting import assemble_features, fit_models
from venturelake.ml.funding import MIN_DEALS
from venturelake.ml.trees import Forest
from venturelake.operators.joins import lookup_join
from venturelake.operators.preparation import fit_category_codes, label_encode
from venturelake.plans.cleaned import clean_investors, clean_startups
from venturelake.plans.features import DEAL_CODES
from venturelake.plans.updates import extract_updates
from venturelake.runtime import materialize
from venturelake.sources.store import TableStore

DEFAULT_FOREST = Forest(trees=20, depth=8)

_NUMERIC_FEATURES = ("employee_count", "number_of_investors", "year", "quarter")
_FEATURES = (*_NUMERIC_FEATURES, "investors_x_employees", *DEAL_CODES.values())
_MODEL_NAME = "round_estimator"
_CODES_TABLE = "round_estimator_codes"


@dataclass(frozen=True)
class RoundEstimator:
    """A random forest that predicts the log amount without valuation features, and its fitted category codes."""

    model: RandomForestRegressionModel
    codes: DataFrame

    @classmethod
    def fit(
        cls,
        deals_df: DataFrame,
        forest: Forest = DEFAULT_FOREST,
        seed: int = SEED,
        partitions: int | None = None,
    ) -> RoundEstimator | None:
        """Train on all deals. Returns None if there are fewer than `MIN_DEALS`."""
        deals_df = materialize(
            deals_df.select(
                "funding_id", "amount_raised", *_NUMERIC_FEATURES, *DEAL_CODES
            )
        )
        deal_count = deals_df.count()
        if deal_count < MIN_DEALS:
            return None
        codes_df = materialize(fit_category_codes(deals_df, DEAL_CODES))
        train_df = _with_features(deals_df, codes_df).withColumn(
            "label", log1p("amount_raised")
        )
        regressor = RandomForestRegressor(**forest.parameters(len(_FEATURES), seed))
        (model,) = fit_models([regressor], train_df, "funding_id", partitions)
        return cls(model, codes_df)

    @classmethod
    def load(cls, store: TableStore) -> RoundEstimator:
        """Load the most recently saved estimator from the store."""
        release = store.current()
        return cls(
            RandomForestRegressionModel.load(release.location(_MODEL_NAME)),
            release[_CODES_TABLE],
        )

    def save(self, store: TableStore) -> None:
        """Publish the model and category codes in one release, since their versions must match."""
        with store.draft() as draft:
            draft.attach(_MODEL_NAME, self.model.save)
            draft.replace(_CODES_TABLE, self.codes)

    def estimate(self, rounds_df: DataFrame) -> DataFrame:
        """Add `predicted_amount` in dollars. Rows with null features or unseen categories are still scored."""
        predictions_df = self.model.transform(_with_features(rounds_df, self.codes))
        return predictions_df.select(
            *rounds_df.columns, expm1("prediction").alias("predicted_amount")
        )


def build_incoming_rounds(
    feed_df: DataFrame, startups_df: DataFrame, investors_df: DataFrame
) -> DataFrame:
    """Extract funding rounds for known startups from the feed and enrich them with the deal feature columns."""
    companies_df = clean_startups(startups_df).select(
        "startup_id", "employee_count", "industry", "stage"
    )
    leads_df = clean_investors(investors_df).select("investor_id", "investor_type")
    df = materialize(extract_updates(feed_df, "funding_rounds"))
    joined_df = lookup_join(
        lookup_join(df, companies_df, "startup_id", "inner"),
        leads_df,
        "investor_id",
        source=df,
    )
    enriched_df = joined_df.withColumns(
        {"year": year("day"), "quarter": quarter("day")}
    )
    return enriched_df.select(
        "update_id", "startup_id", "amount_raised", *_NUMERIC_FEATURES, *DEAL_CODES
    )


def _with_features(rounds_df: DataFrame, codes_df: DataFrame) -> DataFrame:
    interaction = col("number_of_investors").cast("double") * col("employee_count")
    encoded_df = label_encode(rounds_df, codes_df, DEAL_CODES).withColumn(
        "investors_x_employees", interaction
    )
    return assemble_features(encoded_df, _FEATURES)
