"""Near-duplicate detection: LSH banding of min-max signatures finds candidates, and exact Jaccard verifies them.

1. Documents with identical shingle sets are linked to the smallest of their ids, which represents them in later steps.
2. Documents that share a band share a bucket. Buckets with the same smallest id, their `anchor`, form one
   *candidate group*, so a shingle set is shuffled once per group instead of once per bucket.
3. Each group is split into blocks of bounded size. A task finds the exact edges in a *tile* of one or two blocks and
   returns only a spanning forest. If a group has few blocks, all block pairs are compared, which fully resolves it.
   A large group is instead partitioned in two different ways, so that its blocks overlap and a large cluster of
   duplicates is connected at a cost linear in its size.
4. If a large group still has multiple components, an exact bound prunes the documents that cannot match across
   components, such as those that only share boilerplate. The remaining blocks are compared pairwise, except for pairs
   within the group's largest component.

As a result, no bucket is capped, no group has to fit in a single task, and candidate pairs are never materialized.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    struct,
    transform,
    when,
    xxhash64,
)

from venturelake.llm.columns import with_shuffle_hash_hint, text_or_empty
from venturelake.llm.components import merge_components, find_connected_components
from venturelake.llm.minhash import MinMaxHash
from venturelake.llm.set_links import cluster_by_jaccard
from venturelake.operators.joins import lookup_join
from venturelake.runtime import materialize, materialize_result


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity and block partitioning settings. Partitioning never drops a candidate.

    The average block size is limited by `block_documents` and `block_shingles`. In candidate groups with at most
    `few_blocks` blocks, all block pairs are compared.
    """

    percent: int = 75
    hashing: MinMaxHash = MinMaxHash()
    block_documents: int = 500
    block_shingles: int = 1_000_000
    few_blocks: int = 8


def near_duplicate_groups(
    documents: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` (the component's smallest id) and `kept` (whether the ids are equal).

    Two documents are linked if the Jaccard similarity of their shingle sets is at least `config.percent` percent.
    Words are split on ASCII whitespace, and only A to Z are lowercased. Texts are never truncated.

    A null text, or one without words, has no shingles and no links. Rows that share a `doc_id` count as one document,
    linked through any of its texts. A row with a null id has no links or component and is kept. Other columns are
    ignored.
    """

    def build() -> DataFrame:
        texts = documents.select(
            col("doc_id").cast("long"), text_or_empty().alias("text")
        )
        sketched = texts.select(
            "doc_id", config.hashing.sketch(col("text")).alias("sketch")
        )
        sketches = materialize(sketched.select("doc_id", "sketch.*"))
        components = _find_duplicate_components(
            texts,
            sketches.filter(col("doc_id").isNotNull() & (col("size") > 0)),
            config,
        )
        return _with_component_id(sketches, components).select(
            "doc_id",
            col("size").alias("n_shingles"),
            "component_id",
            col("doc_id").eqNullSafe(col("component_id")).alias("kept"),
        )

    return materialize_result(documents.sparkSession, build)


def drop_near_duplicates(
    documents: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return the full rows that `near_duplicate_groups` keeps. Rows that share an id are kept or dropped together."""
    duplicates = materialize_result(
        documents.sparkSession,
        lambda: near_duplicate_groups(documents, config)
        .filter(~col("kept"))
        .select("doc_id"),
    )
    return documents.join(
        with_shuffle_hash_hint(duplicates),
        documents["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )


def _find_duplicate_components(
    texts: DataFrame, sketches: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    distinct_sets = sketches.groupBy("digest").agg(
        F.min(struct("doc_id", "size", "buckets")).alias("original"),
        count("*").alias("holders"),
    )
    representatives = materialize(
        distinct_sets.select("digest", "holders", "original.*")
    )
    duplicate_digests = representatives.filter("holders > 1").select(
        "digest", col("doc_id").alias("parent")
    )
    exact_duplicates = lookup_join(
        sketches.select(col("doc_id").alias("node"), "digest"),
        duplicate_digests,
        "digest",
        "inner",
    )

    candidate_groups = materialize(_build_candidate_groups(representatives))
    candidates = texts.join(
        with_shuffle_hash_hint(candidate_groups.select("doc_id").distinct()),
        "doc_id",
        "left_semi",
    )
    shingle_sets = materialize(
        candidates.select(
            "doc_id", config.hashing.shingles(col("text")).alias("shingles")
        )
    )

    num_blocks = ceil(F.sum(_document_weight(config)) / config.block_shingles).alias(
        "blocks"
    )
    block_counts = materialize(
        candidate_groups.groupBy("anchor").agg(num_blocks).filter("blocks > 1")
    )
    tile_assignments = lookup_join(candidate_groups, block_counts, "anchor").withColumn(
        "tile", explode(_initial_block_pairs(col("blocks"), config))
    )
    edges = _find_verified_edges(tile_assignments, shingle_sets, config).union(
        exact_duplicates.filter("parent < node").select("node", "parent")
    )
    components = find_connected_components(edges)
    large_groups = block_counts.filter(col("blocks") > config.few_blocks)
    if large_groups.isEmpty():
        return components
    return _merge_cross_block_components(
        components,
        lookup_join(candidate_groups, large_groups, "anchor", "left_semi"),
        shingle_sets,
        config,
    )


def _merge_cross_block_components(
    components: DataFrame,
    large_groups: DataFrame,
    shingle_sets: DataFrame,
    config: NearDuplicateConfig,
) -> DataFrame:
    """Merge components connected by edges between members of a candidate group that did not share a block."""
    members = materialize(_with_component_id(large_groups, components))
    unresolved_groups = materialize(
        members.groupBy("anchor")
        .agg(_has_several_components())
        .filter("several")
        .drop("several")
    )
    if unresolved_groups.isEmpty():
        return components
    unresolved_members = lookup_join(members, unresolved_groups, "anchor", "left_semi")
    tiles = _tiles_across_components(
        materialize(
            _filter_cross_component_candidates(unresolved_members, shingle_sets, config)
        ),
        config,
    )
    return merge_components(
        components,
        _find_verified_edges(tiles, shingle_sets, config, node="component_id"),
    )


def _has_several_components() -> Column:
    return (F.min("component_id") < F.max("component_id")).alias("several")


def _build_candidate_groups(representatives: DataFrame) -> DataFrame:
    """Pair each document with the distinct anchors of the buckets it shares with other documents."""
    members = representatives.select(
        "doc_id", "size", explode("buckets").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("anchor"), count("*").alias("members")
    )
    shared_buckets = materialize(buckets.filter("members > 1").drop("members"))
    return (
        lookup_join(members, shared_buckets, "bucket", "inner")
        .select("doc_id", "anchor", "size")
        .distinct()
    )


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component_id", coalesce("parent", "doc_id")).drop(
        "parent"
    )


def _document_weight(config: NearDuplicateConfig) -> Column:
    """Return a document's weight in shingles. A minimum weight limits the number of short documents per block."""
    return greatest("size", lit(config.block_shingles // config.block_documents))


def _block(num_blocks: Column, cut: int = 0) -> Column:
    return pmod(xxhash64("anchor", "doc_id", lit(cut)), num_blocks)


def _block_pair_id(block: Column, other_block: Column) -> Column:
    return shiftleft(least(block, other_block), 32) + greatest(block, other_block)


def _initial_block_pairs(num_blocks: Column, config: NearDuplicateConfig) -> Column:
    """Return a document's tile ids within its candidate group. A null `num_blocks` means a single block."""
    block = _block(num_blocks)
    block_pairs = transform(
        array_remove(sequence(lit(0), num_blocks - 1), block),
        lambda other_block: _block_pair_id(block, other_block),
    )
    overlapping_blocks = array(block, num_blocks + _block(num_blocks, cut=1))
    return (
        when(num_blocks > config.few_blocks, overlapping_blocks)
        .when(num_blocks > 1, block_pairs)
        .otherwise(array(lit(0)))
    )


def _find_verified_edges(
    tile_assignments: DataFrame,
    shingle_sets: DataFrame,
    config: NearDuplicateConfig,
    node: str = "doc_id",
) -> DataFrame:
    """Return a spanning forest of the exact Jaccard matches in each (`anchor`, `tile`), with `node` as the vertex id."""
    percent = config.percent

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        ids = tile[node].to_numpy()
        shingles = tile["shingles"].combine_chunks()
        sizes = shingles.value_lengths().to_numpy().astype(np.int64)
        parents = cluster_by_jaccard(ids, shingles.flatten().to_numpy(), sizes, percent)
        return pa.table({"node": ids, "parent": parents}).filter(parents < ids)

    joined = shingle_sets.filter(F.size("shingles") > 0).join(
        with_shuffle_hash_hint(tile_assignments), "doc_id"
    )
    tiles = joined.select("anchor", "tile", node, "shingles").groupBy("anchor", "tile")
    return tiles.applyInArrow(find_tile_edges, "node long, parent long")


def _filter_cross_component_candidates(
    unresolved_members: DataFrame, shingle_sets: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Keep the group members that could still match a document in another component.

    A document's overlap with all other components combined is an upper bound on its overlap with any one document in
    them. To reach similarity `t`, sets of sizes `a` and `b` need an overlap of at least both `t * a` and
    `t / (1 + t) * (a + b)`.
    """
    documents = shingle_sets.join(
        unresolved_members.select("doc_id", "component_id").distinct(), "doc_id"
    )
    shingles = documents.select(
        "doc_id", "component_id", explode("shingles").alias("shingle")
    )
    shared_shingles = materialize(
        shingles.groupBy("shingle")
        .agg(_has_several_components())
        .filter("several")
        .drop("several")
    )
    overlap_counts = (
        lookup_join(shingles, shared_shingles, "shingle", "left_semi")
        .groupBy("doc_id")
        .agg(count("*").alias("shared"))
    )

    overlap = col("shared")
    size = col("size")
    percent = config.percent
    candidates = materialize(
        unresolved_members.join(overlap_counts, "doc_id").filter(
            100 * overlap >= percent * size
        )
    )
    min_sizes = candidates.groupBy("anchor").agg(F.min("size").alias("smallest"))
    return lookup_join(candidates, min_sizes, "anchor").filter(
        (100 + percent) * overlap >= percent * (size + col("smallest"))
    )


def _tiles_across_components(
    members: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Assign group members to tiles (block pairs) so that any two from different components share a tile.

    A group's largest component occupies the last blocks, which are paired only with the other components' blocks.
    """
    component_weights = members.groupBy("anchor", "component_id").agg(
        F.sum(_document_weight(config)).alias("load")
    )
    layouts = component_weights.groupBy("anchor").agg(
        F.max(struct("load", "component_id")).component_id.alias("main"),
        ceil(F.max("load") / config.block_shingles).alias("main_blocks"),
        ceil((F.sum("load") - F.max("load")) / config.block_shingles).alias(
            "other_blocks"
        ),
    )
    is_main = col("component_id") == col("main")
    other_blocks = col("other_blocks")
    main_blocks = col("main_blocks")
    block_pairs = lookup_join(
        members, layouts.filter(other_blocks > 0), "anchor", "inner"
    ).select(
        "doc_id",
        "component_id",
        "anchor",
        when(is_main, other_blocks + _block(main_blocks))
        .otherwise(_block(other_blocks))
        .alias("block"),
        explode(
            sequence(
                lit(0),
                when(is_main, other_blocks).otherwise(other_blocks + main_blocks) - 1,
            )
        ).alias("partner"),
    )
    return block_pairs.withColumn("tile", _block_pair_id(col("block"), col("partner")))
