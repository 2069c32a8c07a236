"""Gradient-boosted trees that MLlib fits and that plain SQL then evaluates."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from venturelake.functions.numbers import SEED
from venturelake.runtime import materialize, scratch_scope


@dataclass(frozen=True)
class BoostingConfig:
    """The size of a model, and the most labelled rows that it is fitted on."""

    trees: int = 20
    depth: int = 4
    step_size: float = 0.3
    sample_rows: int = 50_000


class SplitNode(NamedTuple):
    feature: str
    threshold: float
    at_most: SplitNode | float
    above: SplitNode | float


@dataclass(frozen=True)
class BoostedTrees:
    """Trees whose leaves add up to the log-odds of label 1."""

    trees: tuple[SplitNode | float, ...]

    def log_odds_sql(self, features: str) -> str:
        """An SQL expression over the struct of features that `features` names."""

        def sql(node: SplitNode | float) -> str:
            if isinstance(node, float):
                return f"({node!r}D)"
            return f"IF({features}.{node.feature} <= {node.threshold!r}D, {sql(node.at_most)}, {sql(node.above)})"

        return " + ".join(map(sql, self.trees))


def fit_trees(sample: DataFrame, boosting: BoostingConfig) -> BoostedTrees:
    """Fit a bounded sample with a struct of numeric `features` and a boolean `label`. No rows give even odds."""
    names = sample.schema["features"].dataType.names
    with scratch_scope():
        numbers = array([col("features")[name].cast("double") for name in names])
        stored = materialize(
            sample.select(numbers.alias("features"), col("label").cast("double"))
        )
        if stored.isEmpty():
            return BoostedTrees((0.0,))
        # Each level of each tree is a job. On a bounded sample, one sorted partition makes it quick and repeatable.
        ordered = stored.coalesce(1).sortWithinPartitions("features", "label")
        learner = GBTClassifier(
            maxIter=boosting.trees,
            maxDepth=boosting.depth,
            stepSize=boosting.step_size,
            maxBins=64,
            minInfoGain=1e-9,
            seed=SEED,
        )
        model = learner.fit(ordered.withColumn("features", array_to_vector("features")))
    # MLlib's margin is half the log-odds.
    descriptions = [iter(tree.toDebugString.splitlines()[1:]) for tree in model.trees]
    return BoostedTrees(
        tuple(
            _parse_tree(lines, names, 2 * w)
            for lines, w in zip(descriptions, model.treeWeights)
        )
    )


def _parse_tree(
    lines: Iterator[str], names: Sequence[str], weight: float
) -> SplitNode | float:
    """MLlib lists a tree as `If (feature 3 <= 0.5)`, a subtree, `Else (...)` and a subtree, or as `Predict: 0.2`."""
    words = next(lines).rstrip(")").split()
    if words[0] == "Predict:":
        return weight * float(words[1])
    at_most = _parse_tree(lines, names, weight)
    next(lines)
    return SplitNode(
        names[int(words[2])],
        float(words[4]),
        at_most,
        _parse_tree(lines, names, weight),
    )
