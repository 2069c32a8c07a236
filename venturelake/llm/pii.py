"""PII detection and redaction: generate candidate spans, score them with boosted trees and apply thresholds.

Emails, IP addresses, card numbers and international phone numbers that pass validation are always selected. All other
candidates are classified by the trees. Detection is a single SQL projection, with no Python UDFs and no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count,
    count_if,
    decode,
    element_at,
    encode,
    exists,
    explode_outer,
    expr,
    floor,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from venturelake.functions.arrays import let, scan_array
from venturelake.llm.boosting import BoostedTrees, BoostingConfig, fit_trees
from venturelake.llm.columns import text_or_empty, unique_column_name
from venturelake.llm.pii_candidates import GENERATORS, generate_candidates
from venturelake.llm.sampling import bounded_sample
from venturelake.runtime import materialize, scratch_scope

_HOLDOUT_MODULUS = 4
_BINS_PER_UNIT = 10


@dataclass(frozen=True)
class Detector:
    """Boosted trees that predict a candidate's log-odds, and the per-kind thresholds above which it is selected."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]


def fit_detector(
    examples: DataFrame,
    least_probability: float = 0.5,
    boosting: BoostingConfig = BoostingConfig(depth=5),
) -> Detector:
    """Train a detector on fully annotated examples, given as `text` and `spans` of (`kind`, `start`, `end`).

    A candidate is positive if it exactly matches an annotated span. The trees are fitted on three quarters of the
    texts, using at most `boosting.sample_rows` candidates. The rest are held out to calibrate each kind's threshold to
    the score at which a candidate is positive with probability `least_probability`; lower it to redact more. Null
    spans count as no annotations. Without examples, only `certain` spans are detected.
    """
    with scratch_scope():
        with_candidates = examples.select(
            "text", "spans", generate_candidates(text_or_empty()).alias("candidates")
        )
        kind, start, end = map(col, ("found.kind", "found.start", "found.end"))
        is_annotated = exists(
            "spans",
            lambda span: (span.kind == kind)
            & (span.start == start)
            & (span.end == end),
        )
        candidates = materialize(
            with_candidates.withColumn("found", explode_outer("candidates")).select(
                "found.kind",
                "found.features",
                is_annotated.eqNullSafe(True).alias("label"),
                xxhash64("text").alias("example"),
            )
        ).filter(col("features").isNotNull())
        is_holdout = col("example") % _HOLDOUT_MODULUS == 0
        trees = fit_trees(
            bounded_sample(candidates.filter(~is_holdout), boosting.sample_rows),
            boosting,
        )
        return Detector(
            trees, _calibrate(candidates.filter(is_holdout), trees, least_probability)
        )


def find_personal_data(documents: DataFrame, detector: Detector) -> DataFrame:
    """Add a `spans` column of detected PII (`kind`, `start`, `end`, `certain`), sorted by start and then generator.

    Offsets are zero-based code point positions, and ends are exclusive. All `certain` spans are kept, even if they
    overlap. Other spans are dropped if nested in a selected span. When two have the same offsets, the higher-scoring
    one is kept, with ties broken by generator order.

    Each row, including duplicates, is searched independently and in full. A null or empty text has no spans. Other
    columns are preserved, but an existing `spans` column is replaced.
    """
    temp_column = unique_column_name(documents, "candidates")
    log_odds_sql = detector.trees.log_odds_sql("c.features")
    scored = expr(
        f"transform({temp_column}, c -> struct(c AS span, {log_odds_sql} AS odds))"
    )
    thresholds = lit([detector.thresholds[generator.kind] for generator in GENERATORS])
    selected = F.filter(
        scored,
        lambda candidate: candidate.span.certain
        | (candidate.odds > thresholds[candidate.span.generator]),
    )
    with_candidates = documents.withColumn(
        temp_column, generate_candidates(text_or_empty())
    )
    return with_candidates.withColumn("spans", _drop_nested_spans(selected)).drop(
        temp_column
    )


def redact(documents: DataFrame, detector: Detector) -> DataFrame:
    """Run `find_personal_data` and replace each span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans share one placeholder, and `spans` still refers to the original text. A null text stays null.
    """
    text, spans = col("text"), col("spans")

    def replace_spans(utf32_text: Column, max_ends: Column) -> Column:
        """Build the redacted text. UTF-32 is fixed-width, so slicing does not have to scan the preceding text."""

        def slice_text(start: Column, end: Column) -> Column:
            byte_order_mark = lit("\ufeff".encode("utf-32-be"))
            return decode(
                concat(
                    byte_order_mark,
                    substring(utf32_text, 4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        def redact_segment(span: Column, i: Column) -> Column:
            segment = concat(
                slice_text(max_ends[i], span.start),
                lit("["),
                upper(span.kind),
                lit("]"),
            )
            return when(span.start >= max_ends[i], segment)

        return concat(
            array_join(transform(spans, redact_segment), ""),
            slice_text(element_at(max_ends, -1), length(text)),
        )

    redacted = let(
        encode(text, "UTF-32"),
        lambda utf32_text: let(
            scan_array(spans.end, lit(0), greatest),
            lambda max_ends: replace_spans(utf32_text, max_ends),
        ),
    )
    with_spans = find_personal_data(documents, detector)
    return with_spans.withColumn(
        "text", when(size(spans) > 0, redacted).otherwise(text)
    )


def _drop_nested_spans(selected: Column) -> Column:
    """Drop spans nested in another span, unless they are `certain`.

    After sorting by start, longest first, a span is nested if an earlier span ends at or after its end.
    """

    def with_priority_key(candidate: Column) -> Column:
        span = candidate.span
        return struct(
            span.start,
            -span.end,
            ~span.certain,
            -candidate.odds,
            span.generator,
            span.alias("span"),
        )

    def drop_nested(spans: Column) -> Column:
        return let(
            scan_array(spans.end, lit(0), greatest),
            lambda max_ends: F.filter(
                spans, lambda span, i: span.certain | (span.end > max_ends[i])
            ),
        )

    def with_output_key(span: Column) -> Column:
        result = struct(
            *(span[name].alias(name) for name in ("kind", "start", "end", "certain"))
        )
        return struct(span.start, span.generator, result.alias("span"))

    return sort_array(
        transform(
            let(sort_array(transform(selected, with_priority_key)).span, drop_nested),
            with_output_key,
        )
    ).span


def _calibrate(
    candidates: DataFrame, trees: BoostedTrees, least_probability: float
) -> dict[str, float]:
    """Calibrate a threshold per kind. Kinds without held-out candidates use the log-odds of `least_probability`."""
    bins = (
        candidates.groupBy(
            "kind",
            floor(expr(trees.log_odds_sql("features")) * _BINS_PER_UNIT).alias("bin"),
        )
        .agg((count_if("label") - least_probability * count("*")).alias("gain"))
        .collect()
    )
    by_kind = groupby(sorted(bins, reverse=True), key=lambda row: row.kind)
    default_threshold = math.log(least_probability / (1 - least_probability))
    return {gen.kind: default_threshold for gen in GENERATORS} | {
        kind: _find_best_threshold(list(rows)) for kind, rows in by_kind
    }


def _find_best_threshold(descending_bins: Sequence[Row]) -> float:
    """Return the threshold that maximizes the gain above it, where an isotonic fit crosses the target probability."""
    cumulative_gains = list(
        accumulate((row.gain for row in descending_bins), initial=0.0)
    )
    split_index = cumulative_gains.index(max(cumulative_gains))
    if split_index == 0:
        return max(0.0, (descending_bins[0].bin + 1) / _BINS_PER_UNIT)
    if split_index == len(descending_bins):
        return min(0.0, descending_bins[-1].bin / _BINS_PER_UNIT)
    return (
        (descending_bins[split_index - 1].bin + descending_bins[split_index].bin + 1)
        / 2
        / _BINS_PER_UNIT
    )
