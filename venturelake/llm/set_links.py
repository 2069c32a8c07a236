"""Exact Jaccard similarity clustering of a bounded number of shingle sets within a single task."""

from __future__ import annotations

import numpy as np

from venturelake.llm.batches import expand_ranges, run_start_mask

_COLUMNS_PER_BATCH = 2048


def compute_intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the pairwise intersection sizes of the sets concatenated in `shingles`.

    This is the product of the incidence matrix and its transpose. Shingles unique to one set are skipped, and those
    that occur in exactly the same sets, such as the shingles of a shared passage, collapse into one weighted column.
    """
    order = np.argsort(shingles, kind="stable")
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order]
    starts = np.flatnonzero(run_start_mask(shingles[order]))
    counts = np.diff(starts, append=len(shingles))
    set_hashes = np.random.default_rng(0).integers(
        2**64, size=len(sizes), dtype=np.uint64
    )
    shared_shingles = np.flatnonzero(counts > 1)
    _, unique_indices, weights = np.unique(
        np.add.reduceat(set_hashes[set_indices], starts)[shared_shingles],
        return_index=True,
        return_counts=True,
    )

    intersections = np.zeros((len(sizes), len(sizes)))
    for offset in range(0, len(unique_indices), _COLUMNS_PER_BATCH):
        columns = shared_shingles[unique_indices[offset : offset + _COLUMNS_PER_BATCH]]
        incidence = np.zeros((len(sizes), len(columns)))
        rows = set_indices[expand_ranges(starts[columns], counts[columns])]
        incidence[rows, np.repeat(np.arange(len(columns)), counts[columns])] = 1
        intersections += (
            incidence * weights[offset : offset + _COLUMNS_PER_BATCH]
        ) @ incidence.T
    np.fill_diagonal(intersections, sizes)
    return intersections.astype(np.int64)


def cluster_by_jaccard(
    ids: np.ndarray, shingles: np.ndarray, sizes: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Return the minimum id in each set's connected component, linking sets at Jaccard similarity >= `threshold_pct`."""
    intersections = compute_intersection_sizes(shingles, sizes)
    adjacency = 100 * intersections >= threshold_pct * (
        sizes[:, None] + sizes - intersections
    )
    component_ids = ids.copy()
    unvisited = adjacency.sum(axis=1) > 1
    for root in np.argsort(ids):
        frontier = np.flatnonzero(adjacency[root]) if unvisited[root] else ()
        while len(frontier):
            component_ids[frontier], unvisited[frontier] = ids[root], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return component_ids
