"""Readers for the tables in a corpus folder: `documents`, `embeddings`, `pages`, `benchmark` and `labels`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from venturelake.sources.filesystem import join_path


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(corpus_dir, f"{name}.parquet"))


def is_held_out() -> Column:
    """Return a predicate for the deterministic third of documents whose labels are held out for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def read_trusted_ids(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the ids of documents that are labelled as good quality and are not held out."""
    return (
        read_table(spark, corpus_dir, "labels")
        .filter((col("quality") == 1) & ~is_held_out())
        .select("doc_id")
    )
