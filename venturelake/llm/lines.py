"""Line-level deduplication: remove shared boilerplate from all but one document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from venturelake.functions.arrays import let
from venturelake.llm.batches import WHITE_SPACE
from venturelake.llm.columns import (
    ascii_lower,
    fingerprint,
    with_shuffle_hash_hint,
    text_or_empty,
    text_version,
    unique_column_name,
)
from venturelake.operators.joins import lookup_join
from venturelake.runtime import materialize, materialize_result


def drop_repeated_lines(
    documents: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Remove lines repeated across documents from `text`, and add `n_lines` (before removal) and `n_dropped`.

    The deduplication key is the trimmed, ASCII-lowercased line. If a key has at least `min_length` code points and
    occurs in at least `min_documents` documents, its lines are kept only in the document with the largest `doc_id`.

    Finding duplicates shuffles only line hashes and positions. Each text is shuffled once, to join the positions to drop.

    Every row is returned. A null or empty text counts as one empty line. A text with no dropped lines is unchanged,
    even if null; one with all lines dropped becomes empty. Rows sharing a `doc_id` count as one document. Rows with a
    null id do not count towards the threshold, but still have repeated lines removed. Other columns are preserved,
    unless overwritten by an output column of the same name.
    """
    removals = materialize_result(
        documents.sparkSession,
        lambda: _find_line_positions_to_drop(documents, min_documents, min_length),
    )
    removal_col = unique_column_name(documents, "loss")
    join_condition = col("doc_id").eqNullSafe(col(removal_col).doc_id) & (
        text_version() == col(removal_col).version
    )
    joined = documents.join(
        with_shuffle_hash_hint(removals.select(struct("*").alias(removal_col))),
        join_condition,
        "left",
    )
    drop_positions = col(removal_col).positions

    def rebuild_text(lines: Column) -> Column:
        keep_positions = array_except(sequence(lit(0), size(lines) - 1), drop_positions)
        return array_join(
            transform(keep_positions, lambda position: lines[position]), "\n"
        )

    output_columns = {
        "text": when(
            drop_positions.isNotNull(), let(_split_lines(), rebuild_text)
        ).otherwise(col("text")),
        "n_lines": size(_split_lines()).cast("long"),
        "n_dropped": coalesce(array_size(drop_positions), lit(0)).cast("long"),
    }
    return joined.withColumns(output_columns).drop(removal_col)


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _find_line_positions_to_drop(
    documents: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """Return the line positions to drop for each (`doc_id`, `version`)."""
    versioned_documents = documents.select("doc_id", "text", text_version())
    trimmed_line = btrim("line", lit(WHITE_SPACE.decode()))
    line_hashes = materialize(
        versioned_documents.select(
            "doc_id", "version", posexplode(_split_lines()).alias("position", "line")
        )
        .filter(length(trimmed_line) >= min_length)
        .select(
            "doc_id",
            "version",
            "position",
            fingerprint(ascii_lower(trimmed_line)).alias("key"),
        )
    )
    duplicate_keys = materialize(
        line_hashes.groupBy("key")
        .agg(
            count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("keeper")
        )
        .filter(col("documents") >= min_documents)
        .select("key", "keeper")
    )
    lines_to_drop = lookup_join(line_hashes, duplicate_keys, "key", "inner").filter(
        ~col("doc_id").eqNullSafe(col("keeper"))
    )
    return lines_to_drop.groupBy("doc_id", "version").agg(
        collect_set("position").alias("positions")
    )
