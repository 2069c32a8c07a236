"""One-bit quantization with random rotation and error bounds (RaBitQ: Gao and Long, SIGMOD 2024).

Each vector is centred, normalized to unit length and randomly rotated, and only its signs are kept. The `alignment`
is the cosine between the signs and the rotated vector. Dividing the signs' inner product with a rotated query by it
gives an unbiased estimate, with a standard error of at most `sqrt(1 - alignment**2) / alignment / sqrt(bits - 1)`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_VALUES_PER_BATCH = 1 << 16

# Relative rounding error that the bounds allow for in single precision. Its square is used for double precision.
_ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class QuantizedVectors:
    """Packed sign bits and two correction factors, with one row per vector."""

    signs: np.ndarray
    lengths: np.ndarray
    alignments: np.ndarray


@dataclass(frozen=True)
class Quantizer:
    """A centre and a random rotation into `bits` dimensions. Using more bits than dimensions tightens the bounds."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centre: np.ndarray, bits: int, seed: int) -> Quantizer:
        if bits < len(centre) or bits % 8:
            raise ValueError(
                "A code needs whole bytes, and at least one bit per dimension."
            )
        basis, upper_triangular = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((bits, len(centre)))
        )
        return cls(
            centre, (basis * np.sign(np.diag(upper_triangular))).T.astype(np.float32)
        )

    @property
    def bits(self) -> int:
        return self.rotation.shape[1]

    def encode(self, vectors: np.ndarray) -> QuantizedVectors:
        rotated, norms = self._rotated_units(vectors - self.centre)
        alignments = np.where(
            norms > 0, np.abs(rotated).sum(axis=1) / np.sqrt(self.bits), 1.0
        )
        return QuantizedVectors(
            np.packbits(rotated > 0, axis=1), norms, np.minimum(alignments, 1.0)
        )

    def upper_bounds(
        self, codes: QuantizedVectors, confidence: float
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps queries to upper bounds on their inner products with the quantized vectors.

        Each bound is the estimate plus `confidence` standard errors. The signs are unpacked and corrected once, and
        the error margin is appended as an extra dimension, so one matrix multiplication bounds all pairs.
        """
        scales = codes.lengths / codes.alignments
        max_scale = scales.max() or 1.0
        signs = np.unpackbits(codes.signs, axis=1).astype(np.float32) * 2 - 1
        signs *= (scales / max_scale / np.sqrt(self.bits))[:, None]
        margins = (
            scales
            / max_scale
            * (
                confidence * np.sqrt((1 - codes.alignments**2) / (self.bits - 1))
                + _ROUNDING_TOLERANCE
            )
        )
        corrected = np.column_stack([signs, margins.astype(np.float32)])

        def compute_bounds(queries: np.ndarray) -> np.ndarray:
            rotated, norms = self._rotated_units(queries)
            bounds = (
                np.pad(rotated, ((0, 0), (0, 1)), constant_values=1) @ corrected.T
            ) * (max_scale * norms[:, None])
            bounds += (
                queries @ self.centre
                + _ROUNDING_TOLERANCE**2 * (np.abs(queries) @ np.abs(self.centre))
            )[:, None]
            return bounds

        return compute_bounds

    def _rotated_units(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        norms = np.hypot.reduce(vectors, axis=1, initial=0.0)
        unit_vectors = vectors / np.where(norms > 0, norms, 1.0)[:, None]
        return unit_vectors.astype(np.float32) @ self.rotation, norms


def inner_products(
    queries: np.ndarray,
    vectors: np.ndarray,
    query_rows: np.ndarray,
    vector_rows: np.ndarray,
) -> np.ndarray:
    """Compute exact scores for the given row pairs. Terms are summed left to right, so equal vectors always tie."""
    scores = np.empty(len(vector_rows))
    batch_size = max(1, _VALUES_PER_BATCH // vectors.shape[1])
    for start in range(0, len(vector_rows), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.cumsum(
            queries[query_rows[batch]] * vectors[vector_rows[batch]], axis=1
        )[:, -1]
    return scores
