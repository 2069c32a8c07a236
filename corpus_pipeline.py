"""Corpus pipeline: quality filtering, line and document deduplication, benchmark decontamination and tokenization.

Each stage consumes the output of the previous one. All stages except tokenization preserve the input columns.
"""

from __future__ import annotations

import json
from argparse import ArgumentParser
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from venturelake.llm.columns import text_or_empty
from venturelake.llm.decontamination import drop_contaminated
from venturelake.llm.lines import drop_repeated_lines
from venturelake.llm.near_duplicates import drop_near_duplicates
from venturelake.llm.quality import drop_low_quality, fit_quality
from venturelake.llm.stages import publish_stages, run_stages
from venturelake.llm.tables import read_table, read_trusted_ids
from venturelake.llm.tokenization import Tokenizer, tokenize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the trusted labels in `sf_dir`. Always drop texts with no words."""
    return drop_low_quality(docs, fit_quality(docs, read_trusted_ids(spark, sf_dir)))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and recompute `n_chars` for modified texts. Keep all rows, even those left empty."""
    deduped_df = drop_repeated_lines(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))
    )
    updated_columns = {
        "text": col("text"),
        "n_chars": when(col("n_dropped") > 0, length("text")).otherwise(
            col("others.n_chars")
        ),
    }
    return deduped_df.select(
        [
            updated_columns.get(name, col("others")[name]).alias(name)
            for name in docs.columns
        ]
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ID per group. Rows with no words or a null ID are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words match the benchmark in `sf_dir`. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and `round_trips` (whether the tokens decode to the original text).

    Null text is treated as empty. Existing columns with these three names are overwritten; the rest are preserved.
    """
    tokenized_df = tokenize(docs, Tokenizer(spark), decoded="round_trips")
    return tokenized_df.withColumn(
        "round_trips", col("round_trips") == text_or_empty()
    ).drop("text")


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("tokenization", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result to shared storage."""
    return run_stages(spark, STAGES, sf_dir)


def main(arguments: Sequence[str] | None = None) -> None:
    """Publish the result of each stage, and print how many documents it kept. A stopped run can be started again."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--corpus",
        required=True,
        help="the folder of the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="the folder at which the stages are published"
    )
    args = parser.parse_args(arguments)
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    print(
        json.dumps(
            publish_stages(spark, STAGES, args.corpus, args.output),
            indent=2,
            default=asdict,
        )
    )


if __name__ == "__main__":
    main()
