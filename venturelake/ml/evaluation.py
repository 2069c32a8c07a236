"""Model evaluation metrics from scored rows. Several functions scan their input twice, so materialize it first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    regr_intercept,
    regr_slope,
    struct,
    var_pop,
    when,
)

from venturelake.functions.numbers import safe_divide, round_even, has_variation
from venturelake.operators.ranking import scalar_aggregate
from venturelake.plans.features import INVESTOR_MEASURES


def classification_accuracy(scored_df: DataFrame) -> DataFrame:
    """Compute accuracy per split, along with a baseline that always predicts the training set's majority class."""
    positives = count_if(col("is_successful") == 1)
    majority = scalar_aggregate(
        scored_df.filter(col("split") == "train"),
        (2 * positives > count("*")).cast("int"),
    )
    correct_count = count_if(col("predicted") == col("is_successful"))
    baseline_correct_count = count_if(col("commoner") == col("is_successful"))
    return (
        scored_df.withColumn("commoner", majority)
        .groupBy("split")
        .agg(
            count("*").alias("row_count"),
            correct_count.alias("correct_count"),
            (correct_count / count("*")).alias("accuracy"),
            (baseline_correct_count / count("*")).alias("baseline_accuracy"),
        )
    )


def regression_metrics(scored_df: DataFrame) -> DataFrame:
    """Return one row with train and test R-squared on the dollar scale, plus test MAE, MAPE and mean amounts."""
    actual = col("amount_raised")
    predicted = col("predicted_amount")
    error = F.abs(actual - predicted)

    def r_squared(split: str) -> Column:
        unexplained = safe_divide(
            avg(_when_split(split, error * error)), var_pop(_when_split(split, actual))
        )
        return when(has_variation(_when_split(split, actual)), 1 - unexplained)

    metrics_df = scored_df.agg(
        count(_when_split("train", actual)).alias("train_rows"),
        count(_when_split("test", actual)).alias("test_rows"),
        r_squared("train").alias("r2_train"),
        r_squared("test").alias("r2_test"),
        avg(_when_split("test", error)).alias("mae"),
        (avg(_when_split("test", error / (actual + 1))) * 100).alias("mape"),
        avg(_when_split("test", actual)).alias("mean_actual"),
        avg(_when_split("test", predicted)).alias("mean_predicted"),
    )
    return metrics_df.filter(col("test_rows") > 0)


def actual_vs_predicted(scored_df: DataFrame) -> DataFrame:
    """Return chart data for all deals, with the test set's predictions, least-squares line and axis maximum."""
    df = scored_df.select(
        "funding_id",
        col("amount_raised").alias("actual"),
        (col("split") == "test").alias("is_test"),
        _when_split("test", col("predicted_amount")).alias("predicted"),
    )
    chart_stats = struct(
        when(has_variation("actual"), regr_slope("predicted", "actual")).alias("slope"),
        when(has_variation("actual"), regr_intercept("predicted", "actual")).alias(
            "intercept"
        ),
        F.max(greatest("actual", "predicted")).alias("axis_max"),
    )
    return df.withColumn(
        "chart", scalar_aggregate(df.filter("is_test"), chart_stats)
    ).select(*df.columns, "chart.*")


def segment_profile(members_df: DataFrame) -> DataFrame:
    """Return each segment's investor count and mean metrics, rounded to whole numbers."""
    segments_df = members_df.groupBy("cluster_name").agg(
        count("*").alias("investor_count"),
        *(round_even(avg(name)).alias(name) for name in INVESTOR_MEASURES),
    )
    return segments_df.withColumn(
        "segment_count", scalar_aggregate(segments_df, count("*")).cast("int")
    )


def _when_split(split: str, value: Column) -> Column:
    return when(col("split") == split, value)
