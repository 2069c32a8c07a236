"""Tests for the ML models: holdout accuracy, metrics checked against NumPy, and insufficient training data."""

import inspect
import math
from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import desc, lit

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    write_sources,
)
from venturelake.jobs.training import train_models
from venturelake.ml import funding, success
from venturelake.ml.estimator import RoundEstimator, build_incoming_rounds
from venturelake.ml.evaluation import (
    actual_vs_predicted,
    classification_accuracy,
    regression_metrics,
    segment_profile,
)
from venturelake.ml.funding import (
    COMPACT_FUNDING_SETTINGS,
    FundingSettings,
    fit_funding,
)
from venturelake.ml.segments import SEGMENT_NAMES, SegmentSettings, fit_segments
from venturelake.ml.success import FEATURE_LABELS, SuccessSettings, fit_success
from venturelake.ml.trees import Boosting, Forest
from venturelake.plans.features import INVESTOR_MEASURES
from venturelake.queries import models
from venturelake.queries.common import (
    DEAL_SOURCES,
    read_deals,
    create_scratch_warehouse,
)
from venturelake.queries.features import STARTUP_FEATURES_SQL
from venturelake.queries.updates import NEW_ROUNDS_SQL
from venturelake.runtime import map_concurrently, create_small_dataframe
from venturelake.sources.catalog import Sources
from venturelake.sources.store import TableStore

TINY_FOREST = Forest(trees=3, depth=3)
TINY_SUCCESS = SuccessSettings(TINY_FOREST)
TINY_FUNDING = FundingSettings(TINY_FOREST, Boosting(stages=2, depth=2))


def r_squared(actual, predicted):
    return 1 - np.mean((actual - predicted) ** 2) / np.var(actual)


def write_equal_sized_deals(source_dir, deal_count, startups, investors):
    """Write source tables with `deal_count` equal-sized deals, assigned round-robin to startups and investors."""
    base_deal = {"amount_raised": 1e6, "funding_date": "2024-01-01"}
    return write_sources(
        source_dir,
        startups=[{"startup_id": i} for i in range(startups)],
        investors=[
            {"investor_id": i, "investor_name": str(i)} for i in range(investors)
        ],
        funding_rounds=[
            base_deal
            | {
                "funding_id": i,
                "startup_id": i % startups,
                "investor_id": i % investors,
            }
            for i in range(deal_count)
        ],
    )


class TestSuccess:
    @pytest.fixture(scope="class")
    @classmethod
    def fit(cls, spark, sample):
        return fit_success(read_deals(spark, sample))

    def test_every_funded_startup_is_scored(self, fit, sample):
        labels_df = fit.scored.select("startup_id", "is_successful")
        assert_matches_sql(
            labels_df,
            sample,
            f"SELECT startup_id, is_successful FROM ({STARTUP_FEATURES_SQL})",
        )
        scored_pdf = fit.scored.toPandas()
        assert (scored_pdf.split == "test").sum() == math.ceil(3 * len(scored_pdf) / 10)
        assert scored_pdf.probability.between(0, 1).all()
        assert (scored_pdf.predicted == (scored_pdf.probability > 0.5)).all()

    def test_accuracy_exceeds_majority_class_baseline(self, fit):
        scored_pdf = fit.scored.toPandas()
        majority_class = scored_pdf[scored_pdf.split == "train"].is_successful.mode()[0]
        for metrics in classification_accuracy(fit.scored).collect():
            split_pdf = scored_pdf[scored_pdf.split == metrics.split]
            assert metrics.accuracy == pytest.approx(
                (split_pdf.predicted == split_pdf.is_successful).mean()
            )
            assert metrics.baseline_accuracy == pytest.approx(
                (split_pdf.is_successful == majority_class).mean()
            )
            assert metrics.accuracy > metrics.baseline_accuracy

    def test_total_raised_outranks_categorical_features(self, fit):
        importance_pdf = (
            fit.importance().toPandas().set_index("feature").sort_values("rank")
        )
        assert set(importance_pdf.index) == set(FEATURE_LABELS.values())
        assert (
            importance_pdf.importance.is_monotonic_decreasing
            and importance_pdf.importance.sum() == pytest.approx(1)
        )
        assert (
            importance_pdf["rank"]["Total Raised"]
            < importance_pdf["rank"][["Industry", "Business Model"]].min()
        )

    def test_training_is_deterministic_regardless_of_row_order(self, spark, awkward):
        deals_df = read_deals(spark, awkward)
        shuffled_df = deals_df.orderBy(desc("funding_id")).repartition(5)
        assert collect_sorted_rows(
            fit_success(deals_df, TINY_SUCCESS).scored
        ) == collect_sorted_rows(fit_success(shuffled_df, TINY_SUCCESS).scored)

    def test_features_are_configurable(self, spark, awkward):
        fit = fit_success(
            read_deals(spark, awkward),
            replace(TINY_SUCCESS, features=("funding_rounds",)),
        )
        assert collect_sorted_rows(fit.importance(), "feature") == [("Funding Rounds",)]


class TestFunding:
    @pytest.fixture(scope="class")
    @classmethod
    def fit(cls, spark, sample):
        return fit_funding(read_deals(spark, sample), COMPACT_FUNDING_SETTINGS)

    @pytest.fixture(scope="class")
    @classmethod
    def splits(cls, fit):
        return dict(list(fit.scored.toPandas().groupby("split")))

    def test_base_models_and_ensemble_meet_holdout_r_squared_threshold(self, splits):
        test_pdf = splits["test"]
        actual_log = np.log1p(test_pdf.amount_raised)
        ensemble_log = (test_pdf.forest_log + test_pdf.boosting_log) / 2
        assert (
            min(
                r_squared(actual_log, test_pdf.forest_log),
                r_squared(actual_log, test_pdf.boosting_log),
            )
            > 0.9
        )
        assert r_squared(actual_log, ensemble_log) > 0.9
        assert np.allclose(test_pdf.predicted_amount, np.expm1(ensemble_log))

    def test_regression_metrics_match_scored_deals(self, fit, splits):
        train_pdf = splits["train"]
        test_pdf = splits["test"]
        abs_errors = (test_pdf.amount_raised - test_pdf.predicted_amount).abs()
        assert regression_metrics(fit.scored).first().asDict() == pytest.approx(
            {
                "train_rows": len(train_pdf),
                "test_rows": math.ceil(3 * fit.input_rows / 10),
                "r2_train": r_squared(
                    train_pdf.amount_raised, train_pdf.predicted_amount
                ),
                "r2_test": r_squared(test_pdf.amount_raised, test_pdf.predicted_amount),
                "mae": abs_errors.mean(),
                "mape": 100 * (abs_errors / (test_pdf.amount_raised + 1)).mean(),
                "mean_actual": test_pdf.amount_raised.mean(),
                "mean_predicted": test_pdf.predicted_amount.mean(),
            }
        )

    def test_chart_fits_least_squares_line_on_test_split(self, fit, splits):
        test_pdf = splits["test"]
        chart_pdf = actual_vs_predicted(fit.scored).toPandas()
        coefficients = np.polyfit(test_pdf.amount_raised, test_pdf.predicted_amount, 1)
        axis_max = max(test_pdf.amount_raised.max(), test_pdf.predicted_amount.max())
        assert (
            len(chart_pdf) == fit.input_rows
            and (chart_pdf.predicted.notna() == chart_pdf.is_test).all()
        )
        assert np.allclose(
            chart_pdf[["slope", "intercept", "axis_max"]], [*coefficients, axis_max]
        )

    def test_valuation_feature_has_highest_importance(self, fit):
        importance_pdf = fit.importance().toPandas().sort_values("rank")
        assert (
            list(importance_pdf["rank"]) == list(range(1, 9))
            and importance_pdf.avg_importance.is_monotonic_decreasing
        )
        assert 8 / 15 <= importance_pdf.avg_importance.sum() <= 1
        assert importance_pdf.feature.iloc[0].startswith("valuation")

    def test_predictions_are_finite_for_edge_case_deals(self, spark, awkward):
        scored_pdf = models.funding_amount_prediction(
            spark, awkward, TINY_FUNDING
        ).toPandas()
        assert len(scored_pdf) > 100 and np.isfinite(scored_pdf.predicted_amount).all()

    def test_r_squared_and_regression_line_are_null_for_constant_target(
        self, spark, tmp_path
    ):
        fit = fit_funding(
            read_deals(
                spark, write_equal_sized_deals(tmp_path, 21, startups=1, investors=1)
            ),
            TINY_FUNDING,
        )
        metrics_df = regression_metrics(fit.scored)
        assert collect_sorted_rows(
            metrics_df, "train_rows", "test_rows", "r2_train", "r2_test"
        ) == [(14, 7, None, None)]
        assert set(
            collect_sorted_rows(actual_vs_predicted(fit.scored), "slope", "intercept")
        ) == {(None, None)}


class TestEstimator:
    def test_predicts_incoming_round_amounts(self, spark, sample):
        estimates_df = models.new_round_amount_estimate(spark, sample)
        expected_sql = (
            f"SELECT update_id, startup_id, amount_raised FROM ({NEW_ROUNDS_SQL})"
        )
        assert_matches_sql(estimates_df.drop("predicted_amount"), sample, expected_sql)
        funded_pdf = estimates_df.where("amount_raised > 0").toPandas()
        assert (
            r_squared(
                np.log1p(funded_pdf.amount_raised),
                np.log1p(funded_pdf.predicted_amount),
            )
            > 0.6
        )

    def test_reloaded_model_matches_original_on_unseen_categories(
        self, spark, awkward, tmp_path
    ):
        estimator = RoundEstimator.fit(read_deals(spark, awkward), TINY_FOREST)
        store = TableStore(spark, str(tmp_path))
        estimator.save(store)
        tables = Sources(spark, awkward).require(
            ["source_updates", "startups", "investors"]
        )
        incoming_df = build_incoming_rounds(*tables.values()).withColumn(
            "industry", lit("Unheard of")
        )

        estimates = collect_sorted_rows(
            RoundEstimator.load(store).estimate(incoming_df),
            "update_id",
            "predicted_amount",
        )
        assert estimates and all(math.isfinite(amount) for _, amount in estimates)
        assert_same_rows(
            estimates,
            collect_sorted_rows(
                estimator.estimate(incoming_df), "update_id", "predicted_amount"
            ),
        )


class TestSegments:
    def test_recovers_synthetic_clusters_and_names_them_by_investment_size(self, spark):
        rng = Random(6)
        tier_by_investor = {
            f"{tier}-{member}": tier for tier in range(4) for member in range(15)
        }
        deals_df = create_small_dataframe(
            spark,
            "investor_name string, funding_id bigint, amount_raised double, valuation double",
            [
                (
                    name,
                    funding_id,
                    (tier + 1) * rng.uniform(0.98e6, 1.02e6),
                    (tier + 1) * 1e7,
                )
                for name, tier in tier_by_investor.items()
                for funding_id in range(2 * tier + 1)
            ],
        ).withColumns(dict.fromkeys(["investor_type", "investment_focus"], lit("Any")))
        assignments = collect_sorted_rows(
            fit_segments(deals_df).members, "investor_name", "cluster_name"
        )
        assert dict(assignments) == {
            name: SEGMENT_NAMES[tier] for name, tier in tier_by_investor.items()
        }

    def test_assigns_investors_to_nearest_centroid_and_profiles_segments(
        self, spark, sample
    ):
        fit = fit_segments(read_deals(spark, sample))
        members_pdf = fit.members.toPandas()
        features_pdf = members_pdf[list(INVESTOR_MEASURES)]
        scaled_pdf = (
            features_pdf.fillna(0) - features_pdf.fillna(0).mean()
        ) / features_pdf.fillna(0).std(ddof=0)
        centroids_pdf = scaled_pdf.groupby(members_pdf.cluster_name).mean()
        distances = np.linalg.norm(
            scaled_pdf.to_numpy()[:, None] - centroids_pdf.to_numpy(), axis=2
        )
        assert (
            np.mean(
                centroids_pdf.index[distances.argmin(axis=1)]
                == members_pdf.cluster_name
            )
            >= 0.99
        )

        profile_pdf = (
            segment_profile(fit.members)
            .toPandas()
            .set_index("cluster_name")
            .sort_values("total_invested")
        )
        assert tuple(profile_pdf.index) == SEGMENT_NAMES and set(
            profile_pdf.segment_count
        ) == {4}
        assert profile_pdf.investor_count.to_dict() == Counter(members_pdf.cluster_name)
        means_pdf = features_pdf.groupby(members_pdf.cluster_name).mean().round()
        assert np.allclose(
            profile_pdf[features_pdf.columns], means_pdf.loc[profile_pdf.index]
        )

    def test_uses_first_segment_names_when_fewer_distinct_points_than_clusters(
        self, spark, tmp_path
    ):
        segments_df = models.investor_segments(
            spark, write_equal_sized_deals(tmp_path, 7, startups=1, investors=6)
        )
        assert Counter(
            collect_sorted_rows(
                segments_df, "deal_count", "avg_valuation", "cluster_name"
            )
        ) == {
            (1, 0.0, "Smaller Investors"): 5,
            (2, 0.0, "Mid-Tier Investors"): 1,
        }


class TestTrainingRun:
    @staticmethod
    def train(spark, warehouse_dir, output_dir):
        return train_models(
            spark,
            warehouse_dir,
            str(output_dir),
            TINY_SUCCESS,
            TINY_FUNDING,
            SegmentSettings(starts=2),
        )

    def test_skips_only_models_with_insufficient_data(self, spark, tmp_path, caplog):
        warehouse = create_scratch_warehouse(
            spark,
            write_equal_sized_deals(tmp_path, 20, startups=2, investors=4),
            *DEAL_SOURCES,
        )
        assert collect_sorted_rows(
            self.train(spark, warehouse.root, tmp_path / "models")["model_summary"]
        ) == [
            ("funding_amount_prediction", 20, False, 0, None),
            ("investor_segments", 4, False, 0, None),
            ("startup_success_prediction", 2, True, 1, 1.0),
        ]
        assert "funding_amount_prediction skipped" in caplog.text

    def test_model_queries_return_no_rows_for_empty_input(self, spark, empty):
        queries = [
            models.startup_success_prediction,
            models.success_model_accuracy,
            models.success_feature_importance,
            models.funding_model_metrics,
            models.funding_feature_importance,
            models.funding_actual_vs_predicted,
            models.new_round_amount_estimate,
            models.investor_segment_profile,
        ]
        assert not any(
            map_concurrently(
                lambda query: query(spark, empty).collect(), queries
            ).values()
        )
        assert set(
            collect_sorted_rows(
                models.model_training_run(spark, empty), "input_rows", "trained"
            )
        ) == {(0, False)}


class TestQueries:
    @pytest.mark.parametrize(
        ("module", "query", "expected"),
        [
            (
                success,
                models.startup_success_prediction,
                [{"numTrees": 100, "maxDepth": 10}],
            ),
            (
                funding,
                models.funding_amount_prediction,
                [
                    {"numTrees": 500, "maxDepth": 25, "featureSubsetStrategy": "3"},
                    {
                        "maxIter": 500,
                        "maxDepth": 8,
                        "stepSize": 0.025,
                        "subsamplingRate": 0.8,
                    },
                ],
            ),
        ],
        ids=["success", "funding"],
    )
    def test_estimators_use_expected_default_hyperparameters(
        self, spark, small_sample, monkeypatch, module, query, expected
    ):
        def intercept_fit(estimators, *_):
            raise InterruptedError(estimators)

        monkeypatch.setattr(module, "fit_models", intercept_fit)
        with pytest.raises(InterruptedError) as exc_info:
            query(spark, small_sample)
        for estimator, model_params in zip(
            exc_info.value.args[0], expected, strict=True
        ):
            expected_params = model_params | {
                "minInstancesPerNode": 1,
                "minWeightFractionPerNode": 0.0,
                "seed": 42,
            }
            assert {
                name: estimator.getOrDefault(name) for name in expected_params
            } == expected_params

    def test_query_metrics_are_consistent_with_predictions(self, spark, small_sample):
        overrides_by_query = {
            models.startup_success_prediction: [TINY_SUCCESS],
            models.success_model_accuracy: [TINY_SUCCESS],
            models.success_feature_importance: [TINY_SUCCESS],
            models.funding_amount_prediction: [TINY_FUNDING],
            models.funding_model_metrics: [TINY_FUNDING],
            models.funding_feature_importance: [TINY_FUNDING],
            models.funding_actual_vs_predicted: [TINY_FUNDING],
            models.new_round_amount_estimate: [],
            models.investor_segment_profile: [],
        }
        for query, overrides in overrides_by_query.items():
            defaults = [
                param.default
                for param in list(inspect.signature(query).parameters.values())[2:]
            ]
            assert defaults == [type(override)() for override in overrides]
        results = map_concurrently(
            lambda query: query(spark, small_sample, *overrides_by_query[query]),
            overrides_by_query,
        )

        startups_df = results[models.startup_success_prediction]
        deals_df = results[models.funding_amount_prediction]
        assert_same_rows(
            collect_sorted_rows(results[models.success_model_accuracy]),
            collect_sorted_rows(classification_accuracy(startups_df)),
        )
        assert_same_rows(
            collect_sorted_rows(results[models.funding_model_metrics]),
            collect_sorted_rows(regression_metrics(deals_df)),
        )
        assert_same_rows(
            collect_sorted_rows(
                results[models.funding_actual_vs_predicted].where("is_test"),
                "funding_id",
                "actual",
                "predicted",
            ),
            collect_sorted_rows(
                deals_df.where("split = 'test'"),
                "funding_id",
                "amount_raised",
                "predicted_amount",
            ),
        )
        assert results[models.success_feature_importance].count() == 6
        assert results[models.funding_feature_importance].count() == 8
        estimates_df = results[models.new_round_amount_estimate]
        assert (
            estimates_df.where("predicted_amount > 0").count()
            == estimates_df.count()
            > 0
        )
        assert set(
            collect_sorted_rows(
                results[models.investor_segment_profile], "cluster_name"
            )
        ) == set(zip(SEGMENT_NAMES))
