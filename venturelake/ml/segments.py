"""Segment investors with k-means on deal count, total invested, mean deal size and mean valuation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    collect_list,
    element_at,
    lit,
    sort_array,
    struct,
)

from venturelake.functions.numbers import SEED
from venturelake.ml.fitting import assemble_features, fit_models
from venturelake.operators.ranking import scalar_aggregate
from venturelake.plans.features import (
    INVESTOR_MEASURES,
    investor_metrics,
    scaled_investor_metrics,
)
from venturelake.runtime import materialize

# Segment names in ascending order of mean total invested.
SEGMENT_NAMES = (
    "Smaller Investors",
    "Mid-Tier Investors",
    "Large Investors",
    "Mega-Fund Investors",
)


@dataclass(frozen=True)
class SegmentSettings:
    """K-means settings, with one cluster per name. Of `starts` runs, the one with the lowest training cost is kept.

    A run converges once no centroid moves more than `tolerance` standard deviations.
    """

    names: tuple[str, ...] = SEGMENT_NAMES
    starts: int = 10
    max_iterations: int = 300
    tolerance: float = 1e-4
    seed: int = SEED
    partitions: int | None = None


@dataclass(frozen=True)
class SegmentFit:
    """The fitted k-means model and each investor's metrics and `cluster_name`.

    With too few investors, `model` is None and `members` is empty.
    """

    input_rows: int
    members: DataFrame
    model: KMeansModel | None = None


def fit_segments(
    deals_df: DataFrame, settings: SegmentSettings = SegmentSettings()
) -> SegmentFit:
    """Cluster investors and assign segment names, provided there are more investors than segments."""
    metrics_df = materialize(investor_metrics(deals_df))
    investor_count = metrics_df.count()
    if investor_count <= len(settings.names):
        return SegmentFit(
            investor_count,
            metrics_df.limit(0).withColumn("cluster_name", lit(None).cast("string")),
        )

    features_df = assemble_features(
        scaled_investor_metrics(metrics_df), [f"{name}_z" for name in INVESTOR_MEASURES]
    )
    estimators = [
        KMeans(
            k=len(settings.names),
            maxIter=settings.max_iterations,
            tol=settings.tolerance,
            seed=seed,
        )
        for seed in range(settings.seed, settings.seed + settings.starts)
    ]
    models = fit_models(estimators, features_df, "investor_name", settings.partitions)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    clustered_df = best_model.transform(features_df).select(
        *metrics_df.columns, "prediction"
    )
    return SegmentFit(
        investor_count, name_segments(clustered_df, settings.names), best_model
    )


def name_segments(
    clustered_df: DataFrame, names: tuple[str, ...] = SEGMENT_NAMES
) -> DataFrame:
    """Replace the cluster id in `prediction` with `cluster_name`, assigned by ascending mean total invested."""
    means_df = clustered_df.groupBy("prediction").agg(
        avg("total_invested").alias("mean")
    )
    sorted_ids = scalar_aggregate(
        means_df, sort_array(collect_list(struct("mean", "prediction")))["prediction"]
    )
    rank = array_position(sorted_ids, col("prediction")).cast("int")
    return clustered_df.withColumn(
        "cluster_name", element_at(lit(list(names)), rank)
    ).drop("prediction")
