"""Feature vector assembly and deterministic partitioning for reproducible MLlib training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, lit

from venturelake.runtime import map_concurrently, materialize, scratch_scope


def assemble_features(rows: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Assemble `feature_cols` into a dense `features` vector, replacing nulls with 0."""
    values = (coalesce(name, lit(0.0)) for name in feature_cols)
    return rows.withColumn("features", array_to_vector(array(*values)))


@scratch_scope()
def fit_models(
    learners: Sequence[Estimator],
    rows: DataFrame,
    key: str,
    partitions: int | None = None,
) -> list[Model]:
    """Fit estimators concurrently on the `features` column and, if present, `label`.

    MLlib samples per partition in row order, so the data is repartitioned and sorted by its unique key. The same seed
    and number of `partitions` (default: one per core) then produce the same model regardless of storage order.
    The data is materialized for the duration of the fit, so losing an executor only requires rereading its partitions.
    """
    input_df = materialize(
        rows.select(
            key, *(name for name in ("features", "label") if name in rows.columns)
        )
    )
    num_partitions = partitions or rows.sparkSession.sparkContext.defaultParallelism
    train_df = (
        input_df.repartition(num_partitions, key)
        .sortWithinPartitions(key)
        .drop(key)
        .persist()
    )
    try:
        train_df.count()
        return list(
            map_concurrently(lambda learner: learner.fit(train_df), learners).values()
        )
    finally:
        train_df.unpersist()
