"""Tree ensemble hyperparameters and their mapping to MLlib parameters."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Any

_LEVELS_PER_CHECKPOINT = 15


@dataclass(frozen=True)
class Forest:
    """Hyperparameters for a random forest that considers sqrt(feature count) features at each split.

    By default a leaf can contain a single row. The fitted model must fit in one process's memory and deep trees grow
    with the data, so limit its size with `depth` or `least_leaf_share` (the minimum fraction of rows per leaf).
    Increasing the per-task `split_memory_mb` allows more nodes to be split in each pass over the data.
    """

    trees: int
    depth: int
    bins: int = 64
    least_leaf_share: float = 0.0
    split_memory_mb: int = 256

    def parameters(self, feature_count: int, seed: int) -> dict[str, Any]:
        return {
            "numTrees": self.trees,
            "maxDepth": self.depth,
            "maxBins": self.bins,
            "minWeightFractionPerNode": self.least_leaf_share,
            "maxMemoryInMB": self.split_memory_mb,
            "featureSubsetStrategy": str(math.isqrt(feature_count)),
            "cacheNodeIds": True,
            "checkpointInterval": _LEVELS_PER_CHECKPOINT,
            "seed": seed,
        }


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient-boosted trees with squared error loss.

    `rate` is the learning rate: the fraction of the residual corrected at each stage.
    """

    stages: int
    depth: int
    rate: float = 0.05
    subsample: float = 0.8
    bins: int = 64

    def parameters(self, seed: int) -> dict[str, Any]:
        # Halve the learning rate because MLlib fits each stage to the gradient, which is twice the residual.
        return {
            "maxIter": self.stages,
            "maxDepth": self.depth,
            "maxBins": self.bins,
            "stepSize": self.rate / 2,
            "subsamplingRate": self.subsample,
            "seed": seed,
        }
