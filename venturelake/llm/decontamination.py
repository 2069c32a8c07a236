"""Benchmark decontamination with suffix arrays over the training documents.

Each task splits its documents into shards, builds a suffix array over each shard's words, and binary-searches it for
the suffixes of the benchmark items. Words are compared exactly, not by hash, and the search does not shuffle any text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    greatest,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
)

from venturelake.functions.arrays import let
from venturelake.llm.batches import TokenizedTexts, split_words, slice_texts_by_bytes
from venturelake.llm.columns import fingerprint, text_or_empty, unique_column_name
from venturelake.llm.suffix_array import SuffixArray
from venturelake.operators.cleansing import union_by_name
from venturelake.operators.joins import lookup_join
from venturelake.runtime import materialize

# A word is a sequence of letters, digits or non-ASCII characters.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_MATCH_FIELDS = ("start", "length", "item_id", "item_start")
_FINDINGS_SCHEMA = "n_words long, matches array<struct<start: long, length: long, item_id: string, item_start: long>>"
_BYTES_PER_ITEM = 64


@dataclass(frozen=True)
class ContaminationConfig:
    """Contamination thresholds and per-task text size limits. The two size limits never affect results.

    A window is `window` consecutive words of an item, or the whole item if it is shorter. A document is contaminated
    if matching windows cover at least `least_percent` percent of its words. The benchmark is broadcast in parts of at
    most `part_bytes`, and each part requires one pass over the documents.
    """

    window: int = 13
    least_percent: int = 5
    shard_bytes: int = 4 << 20
    part_bytes: int = 16 << 20


def contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return `doc_id`, `n_words`, `matches`, `n_hit`, `item_ids` and `contaminated` for each input row.

    `matches` holds the longest verbatim matches as (`start`, `length`, `item_id`, `item_start`), in words with 0-based
    offsets. `n_hit` counts the words they cover, and `item_ids` lists their item ids as sorted strings. ASCII case and
    punctuation are ignored. A text that exceeds the shard size gets its own shard, so matches are never split.

    Each row is evaluated on its text alone, even if its id is duplicated or null. Null and empty texts have no words,
    in both documents and items. Items sharing an id count as one; an item with a null id contributes to `n_hit` but is
    omitted from `item_ids`. Other columns are ignored.
    """
    return _with_findings(
        documents.select("doc_id", "text"), benchmark, config, "found"
    ).select("doc_id", "found.*")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that `contamination_report` flags as contaminated, preserving all columns."""
    findings_col = unique_column_name(documents, "found")
    return (
        _with_findings(documents, benchmark, config, findings_col)
        .filter(~col(findings_col).contaminated)
        .drop(findings_col)
    )


def get_longest_match_per_item(report: DataFrame) -> DataFrame:
    """Return each item's longest match in a `contamination_report`, breaking ties by lowest `doc_id` and position."""
    matches = report.select("doc_id", inline("matches"))
    match = struct("length", "doc_id", "start", "item_start")
    longest_match = min_by(match, struct(-col("length"), match))
    return (
        matches.groupBy("item_id")
        .agg(longest_match.alias("longest"))
        .select("item_id", "longest.*")
    )


def _with_findings(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig,
    output_col: str,
) -> DataFrame:
    """Add a findings struct. The first benchmark part is searched inline; matches from other parts are joined in."""
    first_part, *other_parts = _broadcast_parts(benchmark, config.part_bytes)
    searched = documents.withColumn(
        output_col, _search_benchmark_part(text_or_empty(), first_part, config)
    )
    findings = col(output_col)
    if not other_parts:
        return searched.withColumn(
            output_col,
            let(findings, lambda x: _evaluate_matches(x.n_words, x.matches, config)),
        )

    join_key = unique_column_name(searched, "key")
    extra_col = unique_column_name(searched, "more")
    part_matches = union_by_name(
        documents.select(
            fingerprint(text_or_empty()),
            _search_benchmark_part(text_or_empty(), part, config).matches,
        ).toDF(join_key, extra_col)
        for part in other_parts
    )
    extra_matches = (
        materialize(part_matches)
        .filter(F.size(extra_col) > 0)
        .groupBy(join_key)
        .agg(flatten(collect_set(extra_col)).alias(extra_col))
    )
    keyed = documents.withColumn(join_key, fingerprint(text_or_empty()))
    joined = lookup_join(
        searched.withColumn(join_key, fingerprint(text_or_empty())),
        materialize(extra_matches),
        join_key,
        source=keyed,
    )
    matches = concat(findings.matches, coalesce(extra_col, array()))
    return joined.withColumn(
        output_col, _evaluate_matches(findings.n_words, matches, config)
    ).drop(join_key, extra_col)


def _evaluate_matches(
    word_count: Column, matches: Column, config: ContaminationConfig
) -> Column:
    def build_findings(sorted_matches: Column) -> Column:
        hit_count = _count_covered_words(sorted_matches)
        return struct(
            word_count.alias("n_words"),
            sorted_matches.alias("matches"),
            hit_count.alias("n_hit"),
            sort_array(array_distinct(array_compact(sorted_matches.item_id))).alias(
                "item_ids"
            ),
            (
                (hit_count > 0) & (100 * hit_count >= config.least_percent * word_count)
            ).alias("contaminated"),
        )

    return let(sort_array(matches), build_findings)


def _broadcast_parts(benchmark: DataFrame, part_bytes: int) -> Iterator[Broadcast]:
    """Broadcast item ids and texts in one or more parts. Only a single-item part can exceed `part_bytes`."""
    sc = benchmark.sparkSession.sparkContext
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().cast("binary")
    )
    ids, texts, size = [], [], 0
    for item_id, text in items.toLocalIterator():
        item_size = _BYTES_PER_ITEM + len(item_id or "") + len(text)
        if ids and size + item_size > part_bytes:
            yield sc.broadcast((ids, texts))
            ids, texts, size = [], [], 0
        ids.append(item_id)
        texts.append(bytes(text))
        size += item_size
    yield sc.broadcast((ids, texts))


def _search_benchmark_part(
    text: Column, part: Broadcast, config: ContaminationConfig
) -> Column:
    @arrow_udf(_FINDINGS_SCHEMA)
    def search_shards(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        item_ids = pa.array(part.value[0], pa.string())
        items = split_words(pa.array(part.value[1], pa.binary()), _SEPARATORS)
        for texts in batches:
            shards = (
                split_words(texts[span], _SEPARATORS)
                for span in slice_texts_by_bytes(texts, config.shard_bytes)
            )
            yield pa.concat_arrays(
                [
                    _find_shard_matches(shard, items, item_ids, config.window)
                    for shard in shards
                ]
            )

    return search_shards(text)


def _find_shard_matches(
    shard: TokenizedTexts, items: TokenizedTexts, item_ids: pa.Array, window: int
) -> pa.Array:
    doc_index, start, length, item_index, item_start = (
        SuffixArray(shard).longest_matches(items, window).T
    )
    matches = pa.StructArray.from_arrays(
        [start, length, item_ids.take(item_index), item_start], _MATCH_FIELDS
    )
    matches_per_doc = pa.ListArray.from_arrays(
        np.searchsorted(doc_index, np.arange(len(shard.offsets))), matches
    )
    return pa.StructArray.from_arrays(
        [np.diff(shard.offsets), matches_per_doc], ["n_words", "matches"]
    )


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. `matches` must be sorted by start position."""

    def add_match(acc: Column, match: Column) -> Column:
        end = greatest(acc.end, match.start + match.length)
        return struct(
            (acc.words + end - greatest(acc.end, match.start)).alias("words"),
            end.alias("end"),
        )

    zero = lit(0).cast("long")
    return aggregate(
        matches, struct(zero.alias("words"), zero.alias("end")), add_match
    ).words
