"""Nearest-neighbour search by inner product, using one-bit estimates and error bounds to select what to rerank.

Both the queries and the index may be too large to broadcast. They are hash-partitioned into blocks by id, and each
block pair is searched in one task, which returns only its top `k` results per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from venturelake.functions.numbers import SEED
from venturelake.llm.batches import get_bytes_and_offsets, run_start_mask
from venturelake.llm.one_bit_codes import QuantizedVectors, Quantizer, inner_products
from venturelake.runtime import materialize

_MAX_DIMENSIONS = 8192
_MIN_BITS = 256
_QUERIES_PER_BATCH = 64
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class VectorIndex:
    """A materialized table of `size` rows (`vec_id`, `embedding`, `code`) and the quantizer that produced the codes."""

    rows: DataFrame
    size: int
    quantizer: Quantizer


def build_index(
    vectors: DataFrame, bits: int | None = None, seed: int = SEED
) -> VectorIndex:
    """Build an index by quantizing every valid (`vec_id`, `embedding`) row, centred on the mean vector.

    Each code has `bits` bits, by default one per dimension but at least 256. Rows with a null id are dropped, as are
    vectors that are null, empty or zero or contain a null or non-finite value. Duplicate ids are resolved by keeping
    the lexicographically greatest vector. Shorter vectors are zero-padded. Other columns are ignored.
    """
    valid_vectors = materialize(_clean_vectors(vectors))
    elements = valid_vectors.select(posexplode("embedding").alias("dimension", "value"))
    stats_df = elements.groupBy("dimension").agg(
        avg("value").alias("mean"), count("*").alias("rows")
    )
    dimension_stats = stats_df.orderBy("dimension").take(_MAX_DIMENSIONS + 1)
    if len(dimension_stats) > _MAX_DIMENSIONS:
        raise ValueError(
            f"The rotation is sent to every task, so vectors may have {_MAX_DIMENSIONS} dimensions."
        )
    size = dimension_stats[0].rows if dimension_stats else 0
    centre = np.array(
        [stats.mean * (stats.rows / size) for stats in dimension_stats] or [0.0]
    )
    quantizer = Quantizer.around(
        centre, bits or max(_MIN_BITS, 64 * math.ceil(len(centre) / 64)), seed
    )

    @arrow_udf("signs binary, length double, alignment double")
    def encode(embeddings: pa.Array) -> pa.Array:
        codes = quantizer.encode(_to_matrix(embeddings, len(quantizer.centre)))
        signs = pa.array([row.tobytes() for row in codes.signs], pa.binary())
        return pa.StructArray.from_arrays(
            [signs, codes.lengths, codes.alignments], ["signs", "length", "alignment"]
        )

    return VectorIndex(
        materialize(valid_vectors.withColumn("code", encode("embedding"))),
        size,
        quantizer,
    )


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    confidence: float = 3.0,
    block_vectors: int = 16_384,
    block_queries: int = 4_096,
) -> DataFrame:
    """Return each query's top `k` inner products as `query_id`, 1-based `rank`, `vec_id` and exact `score`.

    Queries are (`vec_id`, `embedding`) rows, cleaned as in `build_index`. A query never matches its own id, and
    matches all other rows if there are at most `k`. Ties are broken by the smaller id. A vector is pruned only if its
    estimate is more than `confidence` standard errors below a score that `k` other vectors have reached.
    """
    quantizer = index.quantizer
    queries = materialize(_clean_vectors(queries))
    num_vector_blocks = max(1, math.ceil(index.size / block_vectors))
    num_query_blocks = max(1, math.ceil(queries.count() / block_queries))

    def assign_block(num_blocks: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")

    def explode_blocks(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    def search(cell: pa.Table) -> pa.Table:
        is_query = pc.is_null(cell["code"])
        batches = _search_cell(
            quantizer,
            cell.filter(is_query),
            cell.filter(pc.invert(is_query)),
            k,
            confidence,
        )
        return pa.Table.from_batches(batches, _RESULT_SCHEMA)

    cells = (
        index.rows.withColumn("vector_block", assign_block(num_vector_blocks))
        .withColumn("query_block", explode_blocks(num_query_blocks))
        .unionByName(
            queries.withColumn(
                "query_block", assign_block(num_query_blocks)
            ).withColumn("vector_block", explode_blocks(num_vector_blocks)),
            allowMissingColumns=True,
        )
    )
    # A cell (block pair) is compute-heavy for its size, so fix the partition count to prevent AQE coalescing.
    shuffle_partitions = int(
        queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned = cells.repartition(
        min(shuffle_partitions, 4 * num_vector_blocks * num_query_blocks),
        "vector_block",
        "query_block",
    )
    local_top_k = partitioned.groupBy("vector_block", "query_block").applyInArrow(
        search, from_arrow_schema(_RESULT_SCHEMA)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    embedding = col("embedding")
    is_valid = forall(embedding, lambda x: F.abs(x) < math.inf) & exists(
        embedding, lambda x: x != 0
    )
    valid_vectors = vectors.where(col("vec_id").isNotNull() & is_valid)
    return valid_vectors.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(embedding).alias("embedding")
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to float64 rows, zero-padded or truncated to the index's dimensions. Scores are unaffected."""
    embeddings = pc.list_slice(embeddings, 0, dimensions)
    matrix = np.zeros((len(embeddings), dimensions))
    has_value = (
        np.arange(dimensions) < pc.list_value_length(embeddings).to_numpy()[:, None]
    )
    matrix[has_value] = pc.list_flatten(embeddings).to_numpy()
    return matrix


def _search_cell(
    quantizer: Quantizer, queries: pa.Table, block: pa.Table, k: int, confidence: float
) -> Iterator[pa.RecordBatch]:
    if not len(block):
        return
    ids = block["vec_id"].to_numpy()
    vectors = _to_matrix(block["embedding"], len(quantizer.centre))
    signs, lengths, alignments = block["code"].combine_chunks().flatten()
    packed = np.frombuffer(get_bytes_and_offsets(signs)[0], np.uint8).reshape(
        len(ids), -1
    )
    compute_bounds = quantizer.upper_bounds(
        QuantizedVectors(packed, lengths.to_numpy(), alignments.to_numpy()), confidence
    )

    for batch in queries.combine_chunks().to_batches(_QUERIES_PER_BATCH):
        query_ids = batch["vec_id"].to_numpy()
        query_vectors = _to_matrix(batch["embedding"], len(quantizer.centre))
        bounds = compute_bounds(query_vectors)
        is_pruned = (
            bounds
            < _compute_pruning_threshold(query_vectors, vectors, bounds, k + 1)[:, None]
        ) | (query_ids[:, None] == ids)
        query_rows, vector_rows = np.divmod(np.flatnonzero(~is_pruned), len(ids))
        scores = inner_products(query_vectors, vectors, query_rows, vector_rows)

        order = np.lexsort((ids[vector_rows], -scores, query_rows))
        positions = np.arange(len(vector_rows))
        top_k = order[
            positions - np.maximum.accumulate(positions * run_start_mask(query_rows))
            < k
        ]
        yield pa.record_batch(
            [query_ids[query_rows[top_k]], ids[vector_rows[top_k]], scores[top_k]],
            _RESULT_SCHEMA,
        )


def _compute_pruning_threshold(
    queries: np.ndarray, vectors: np.ndarray, bounds: np.ndarray, k: int
) -> np.ndarray:
    """Return each query's `k`-th highest exact score among the `2 * k` vectors with the highest upper bounds."""
    num_candidates = 2 * k
    if len(vectors) <= num_candidates:
        return np.full(len(queries), -np.inf)
    vector_rows = np.argpartition(bounds, -num_candidates, axis=1)[:, -num_candidates:]
    scores = inner_products(
        queries,
        vectors,
        np.repeat(np.arange(len(queries)), num_candidates),
        vector_rows.ravel(),
    )
    return np.sort(scores.reshape(vector_rows.shape), axis=1)[:, -k]
