"""Shingle sets and their min-max hash signatures (Ji, Li, Yan, Tian and Zhang, ICDM 2013).

Under a random permutation, the probability that two sets have the same minimum equals their Jaccard similarity, and
the same holds for the maximum. Keeping both gives two unbiased samples per permutation. They are drawn without
replacement, so their mean has lower variance than that of two independent minima.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from venturelake.llm.batches import (
    WHITE_SPACE,
    to_list_array,
    split_words,
    run_start_mask,
    slice_texts_by_bytes,
)

_SHINGLES_PER_BATCH = 2048


@dataclass(frozen=True)
class MinMaxHash:
    """Computes shingle sets, min-max hash signatures and LSH buckets for texts.

    The default 64 permutations give 128 values in 32 bands. The false negative rate (no band in common) is 5e-6 at a
    Jaccard similarity of 0.75, and 5e-8 at 0.8.
    """

    shingle_words: int = 5
    permutations: int = 64
    band_size: int = 4
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.permutations, self.band_size) < 1
            or self.permutations % self.band_size
        ):
            raise ValueError(
                "Sizes must be positive, and band_size must divide permutations."
            )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's sorted, distinct 64-bit shingle hashes: one if it is too short, none if it has no words."""
        weights = self._odd_numbers(0, self.shingle_words, np.uint64)
        for span in slice_texts_by_bytes(texts):
            words = split_words(texts[span], WHITE_SPACE)
            vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
            word_hashes = np.fromiter(
                map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
            )[words.ids]
            shingle_hashes = word_hashes * weights[0]
            for offset, weight in enumerate(weights[1:], start=1):
                shingle_hashes[:-offset] += word_hashes[offset:] * weight
            for start, stop in zip(
                words.offsets[:-1].tolist(), words.offsets[1:].tolist()
            ):
                if stop - start >= self.shingle_words:
                    sorted_hashes = np.sort(
                        shingle_hashes[start : stop - self.shingle_words + 1].view(
                            np.int64
                        )
                    )
                    yield sorted_hashes[run_start_mask(sorted_hashes)]
                else:
                    yield np.cumsum(word_hashes[start:stop] * weights[: stop - start])[
                        -1:
                    ].view(np.int64)

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature row per set: the minimum under each permutation, followed by the corresponding maxima."""
        multipliers, offsets = (
            self._odd_numbers(stream, self.permutations, np.uint32)[:, None]
            for stream in (1, 2)
        )
        minima = np.full(
            (len(sets), self.permutations), np.iinfo(np.uint32).max, np.uint32
        )
        maxima = np.zeros_like(minima)
        for shingles, min_hashes, max_hashes in zip(sets, minima, maxima):
            for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
                permuted = multipliers * shingles[
                    start : start + _SHINGLES_PER_BATCH
                ].astype(np.uint32)
                permuted += offsets
                np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
                np.maximum(max_hashes, permuted.max(axis=1), out=max_hashes)
        return np.hstack([minima, maxima])

    def sketch(self, text: Column) -> Column:
        """Return a struct of the text's shingle count (`size`), shingle set `digest` and LSH `buckets`, one per band."""

        @arrow_udf("size long, digest binary, buckets array<long>")
        def sketch_texts(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._sketches(texts[span]) for span in slice_texts_by_bytes(texts)]
            )

        return sketch_texts(text)

    def shingles(self, text: Column) -> Column:
        """Return the text's full set of shingle hashes as an array column."""

        @arrow_udf("array<long>")
        def shingle_texts(texts: pa.Array) -> pa.Array:
            return to_list_array(list(self.shingle_sets(texts)))

        return shingle_texts(text)

    def _sketches(self, texts: pa.Array) -> pa.Array:
        sets = list(self.shingle_sets(texts))
        weighted = self.signatures(sets) * self._odd_numbers(
            3, 2 * self.permutations, np.uint64
        )
        buckets = (
            weighted.reshape(len(sets), -1, self.band_size).sum(axis=2).view(np.int64)
        )
        sizes = pa.array(map(len, sets), pa.int64())
        digests = pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
        return pa.StructArray.from_arrays(
            [sizes, digests, to_list_array(list(buckets))],
            ["size", "digest", "buckets"],
        )

    def _odd_numbers(self, stream: int, count: int, dtype: type) -> np.ndarray:
        return np.random.default_rng([self.seed, stream]).integers(
            np.iinfo(dtype).max, size=count, dtype=dtype
        ) | dtype(1)
