"""Training job: trains and evaluates all three models on the warehouse's deals."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from venturelake.ml.evaluation import (
    actual_vs_predicted,
    classification_accuracy,
    regression_metrics,
    segment_profile,
)
from venturelake.ml.funding import FundingSettings, fit_funding
from venturelake.ml.segments import SegmentSettings, fit_segments
from venturelake.ml.success import SuccessSettings, fit_success
from venturelake.plans.stars import funding_star
from venturelake.runtime import (
    run_concurrently,
    materialize,
    scratch_scope,
    create_small_dataframe,
)
from venturelake.sources.store import Transaction, Snapshot, TableStore

log = logging.getLogger(__name__)

_SUMMARY_SCHEMA = (
    "model string, input_rows bigint, trained boolean, test_rows bigint, score double"
)


class _TrainingResult(NamedTuple):
    model: str
    input_rows: int
    trained: bool = False
    test_rows: int = 0
    score: float | None = None


@scratch_scope()
def train_models(
    spark: SparkSession,
    warehouse: str,
    output: str,
    success: SuccessSettings = SuccessSettings(),
    funding: FundingSettings = FundingSettings(),
    segments: SegmentSettings = SegmentSettings(),
) -> Snapshot:
    """Train the models and overwrite the tables at `output` with their predictions, metrics and a `model_summary`.

    A model with too few input rows is skipped with a warning, and its tables are written empty.
    """
    deals_df = materialize(
        funding_star(TableStore(spark, warehouse).current()).drop("company_name")
    )
    store = TableStore(spark, output)
    with store.draft() as txn:
        results = run_concurrently(
            lambda: _train_success_model(deals_df, success, txn),
            lambda: _train_funding_model(deals_df, funding, txn),
            lambda: _train_investor_segments(deals_df, segments, txn),
        )
        txn.replace(
            "model_summary", create_small_dataframe(spark, _SUMMARY_SCHEMA, results)
        )
    for result in results:
        if result.trained:
            log.info(
                "%s: score %.3f on %d input rows",
                result.model,
                result.score or 0,
                result.input_rows,
            )
        else:
            log.warning(
                "%s skipped: %d input rows are too few", result.model, result.input_rows
            )
    return store.current()


def _train_success_model(
    deals_df: DataFrame, settings: SuccessSettings, txn: Transaction
) -> _TrainingResult:
    fit = fit_success(deals_df, settings)
    scored_df = txn.replace("scored_startups", fit.scored)
    txn.replace_all(
        success_importance=fit.importance(),
        success_accuracy=classification_accuracy(scored_df),
    )
    test_metrics = txn["success_accuracy"].filter(col("split") == "test").first()
    result_fields = (
        (True, test_metrics.row_count, test_metrics.accuracy) if test_metrics else ()
    )
    return _TrainingResult("startup_success_prediction", fit.input_rows, *result_fields)


def _train_funding_model(
    deals_df: DataFrame, settings: FundingSettings, txn: Transaction
) -> _TrainingResult:
    fit = fit_funding(deals_df, settings)
    scored_df = txn.replace("scored_deals", fit.scored)
    txn.replace_all(
        funding_importance=fit.importance(),
        actual_vs_predicted=actual_vs_predicted(scored_df).filter("is_test"),
        funding_metrics=regression_metrics(scored_df),
    )
    metrics = txn["funding_metrics"].first()
    result_fields = (True, metrics.test_rows, metrics.r2_test) if metrics else ()
    return _TrainingResult("funding_amount_prediction", fit.input_rows, *result_fields)


def _train_investor_segments(
    deals_df: DataFrame, settings: SegmentSettings, txn: Transaction
) -> _TrainingResult:
    fit = fit_segments(deals_df, settings)
    members_df = txn.replace("investor_segments", fit.members)
    segment_count = txn.replace("segment_profile", segment_profile(members_df)).count()
    result_fields = (True, 0, float(segment_count)) if segment_count else ()
    return _TrainingResult("investor_segments", fit.input_rows, *result_fields)
