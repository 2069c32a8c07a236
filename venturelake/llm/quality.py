"""A positive-unlabelled (PU) quality classifier trained only on trusted documents and unlabelled web text.

The text metrics apply to any language with whitespace-separated words. The model's features measure how far each
metric falls above or below its normal range in the trusted documents. The text is the only input.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit

from venturelake.llm.batches import (
    WHITE_SPACE,
    to_list_array,
    get_bytes_and_offsets,
    split_words,
    run_start_mask,
    slice_texts_by_bytes,
)
from venturelake.llm.columns import text_or_empty
from venturelake.llm.positive_unlabelled import estimate_prior, minimise_risk, sigmoid
from venturelake.llm.sampling import bounded_sample
from venturelake.runtime import materialize, scratch_scope

# ASCII character classes whose ratios are used as metrics. All other bytes count as lower-case letters.
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t\v\f\r",
    "line_breaks": "\n",
    "stops": ".,;:",
    "exclamations": "!?",
    "quotes_and_brackets": "\"'()[]-",
    "symbols": "#$%&*+/<=>@\\^_`{|}~",
}
TEXT_METRICS = (
    "letters",
    *_CHARACTER_CLASSES,
    "word_length",
    "short_words",
    "variety",
    "commonest_word",
    "doubled_words",
    "repeated_phrases",
)

# A metric within this many standard deviations of the trusted mean is considered normal.
_Z_SCORE_THRESHOLD = 2.0
# Word count at which a text's metrics have twice the variance of a long text's.
_NOISE_SCALE_WORDS = 50
_MIN_STDDEV = 0.005


@dataclass(frozen=True)
class QualityModel:
    """Trusted means and standard deviations of `TEXT_METRICS`, feature weights, and the positive class prior."""

    means: tuple[float, ...]
    deviations: tuple[float, ...]
    weights: tuple[float, ...]
    prior: float

    def score(self, text: Column) -> Column:
        """Return a score from 0 to 1, where 0.5 or more is good quality. Nulls and texts without words score 0."""

        @arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            metrics = compute_text_metrics(texts)
            margins = (
                _build_features(metrics, self.means, self.deviations) * self.weights
            ).sum(axis=1)
            return pa.array(np.where(metrics[:, 0] > 0, sigmoid(margins), 0.0))

        return score_texts(text)


def fit_quality(
    documents: DataFrame,
    trusted_ids: DataFrame,
    sample_rows: int = 20_000,
    prior: float | None = None,
    l2_penalty: float = 0.002,
) -> QualityModel:
    """Fit a model with the documents in `trusted_ids` as positives and all documents as unlabelled examples.

    At most `sample_rows` documents are sampled from each set, by a hash of `doc_id`. The class `prior` is estimated
    unless provided. Null ids and texts without words are excluded, and ids are deduplicated. With no trusted
    texts to train on, the model scores every text that has words as 0.5.
    """
    positives, unlabelled = _compute_sample_metrics(documents, trusted_ids, sample_rows)
    if not len(positives) or not len(unlabelled):
        return QualityModel(
            (0.0,) * len(TEXT_METRICS),
            (1.0,) * len(TEXT_METRICS),
            (0.0,) * (1 + 2 * len(TEXT_METRICS)),
            1.0,
        )
    means = positives[:, 1:].mean(axis=0)
    stddevs = np.maximum(positives[:, 1:].std(axis=0), _MIN_STDDEV)
    positives, unlabelled = (
        _build_features(metrics, means, stddevs) for metrics in (positives, unlabelled)
    )
    prior = (
        estimate_prior(positives, unlabelled, l2_penalty) if prior is None else prior
    )
    weights = minimise_risk(positives, unlabelled, prior, l2_penalty)
    return QualityModel(
        tuple(means.tolist()), tuple(stddevs.tolist()), tuple(weights.tolist()), prior
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score` and `predicted` columns. `predicted` is 1 if the score is at least 0.5, and 0 otherwise.

    A row's score depends only on its full text, so identical texts get the same score. Texts without words score 0.
    Existing columns are preserved, except that output columns overwrite any with the same name.
    """
    scored = documents.withColumn("score", model.score(text_or_empty()))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_low_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Keep only the rows for which `score_quality` predicts 1. The schema is unchanged."""
    return documents.filter(model.score(text_or_empty()) >= 0.5)


def compute_text_metrics(texts: pa.Array) -> np.ndarray:
    """Return one row per text: its word count followed by its `TEXT_METRICS`. Texts without words get all zeros."""
    byte_to_class = bytearray(256)
    for class_id, chars in enumerate(_CHARACTER_CLASSES.values(), start=1):
        for byte in chars.encode():
            byte_to_class[byte] = class_id

    metrics = np.zeros((len(texts), 1 + len(TEXT_METRICS)))
    for chunk in slice_texts_by_bytes(texts):
        (data, offsets), words = get_bytes_and_offsets(texts[chunk]), split_words(
            texts[chunk], WHITE_SPACE
        )
        class_ids = np.frombuffer(data.translate(byte_to_class), np.uint8)
        word_lengths = np.diff(get_bytes_and_offsets(words.vocabulary)[1])[words.ids]
        for row in np.flatnonzero(np.diff(words.offsets)):
            span = slice(*words.offsets[row : row + 2])
            chars = class_ids[offsets[row] : offsets[row + 1]]
            ratios = np.bincount(chars, minlength=1 + len(_CHARACTER_CLASSES)) / len(
                chars
            )
            metrics[chunk.start + row] = (
                span.stop - span.start,
                *ratios,
                *_compute_word_metrics(words.ids[span], word_lengths[span]),
            )
    return metrics


def _compute_word_metrics(
    word_ids: np.ndarray, word_lengths: np.ndarray
) -> tuple[float, ...]:
    num_words = len(word_ids)
    ids_int64 = word_ids.astype(np.int64)
    counts = np.diff(
        np.flatnonzero(run_start_mask(np.sort(word_ids))), append=num_words
    )
    trigrams = np.sort(ids_int64[:-2] << 42 ^ ids_int64[1:-1] << 21 ^ ids_int64[2:])
    return (
        np.log(word_lengths.sum() / num_words),
        np.count_nonzero(word_lengths <= 3) / num_words,
        np.log1p(len(counts)) / np.log1p(num_words),
        (counts.max() - 1) / num_words,
        np.count_nonzero(word_ids[1:] == word_ids[:-1]) / num_words,
        np.count_nonzero(trigrams[1:] == trigrams[:-1]) / num_words,
    )


def _build_features(
    metrics: np.ndarray, means: np.ndarray, stddevs: np.ndarray
) -> np.ndarray:
    """Return an intercept and each z-score's excess above and below the normal range, damped for noisy short texts."""
    word_counts = metrics[:, :1]
    z_scores = (
        (metrics[:, 1:] - means)
        / stddevs
        * np.sqrt(word_counts / (word_counts + _NOISE_SCALE_WORDS))
    )
    return np.hstack(
        [
            np.ones_like(word_counts),
            np.log1p(
                np.maximum(np.hstack([z_scores, -z_scores]) - _Z_SCORE_THRESHOLD, 0)
            ),
        ]
    )


def _compute_sample_metrics(
    documents: DataFrame, trusted_ids: DataFrame, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return positive and unlabelled sample metrics. Broadcasts at most `2 * max_rows` ids and shuffles no text."""

    def sample_ids(ids: DataFrame, is_trusted: bool) -> DataFrame:
        return bounded_sample(
            ids.select("doc_id", lit(is_trusted).alias("is_trusted")), max_rows
        )

    @arrow_udf("array<double>")
    def compute_metrics(texts: pa.Array) -> pa.Array:
        return to_list_array(list(compute_text_metrics(texts)))

    trusted_flags = trusted_ids.select(
        "doc_id", lit(True).alias("is_trusted")
    ).distinct()
    with scratch_scope():
        ids = materialize(
            documents.select("doc_id")
            .dropna()
            .distinct()
            .join(trusted_flags, "doc_id", "left")
        )
        sampled_ids = sample_ids(ids.filter("is_trusted"), True).union(
            sample_ids(ids, False)
        )
        sample = (
            documents.select("doc_id", "text")
            .join(broadcast(sampled_ids), "doc_id", "left_semi")
            .select("doc_id", compute_metrics(text_or_empty()).alias("measures"))
            .groupBy("doc_id")
            .agg(F.max("measures").alias("measures"))
            .join(broadcast(sampled_ids), "doc_id")
            .toArrow()
            .sort_by("doc_id")
        )
    metrics = (
        sample["measures"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, 1 + len(TEXT_METRICS))
    )
    is_trusted = sample["is_trusted"].to_numpy()
    has_words = metrics[:, 0] > 0
    return metrics[has_words & is_trusted], metrics[has_words & ~is_trusted]
