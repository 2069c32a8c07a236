"""Queries that run the operators on a folder of tables and return results small enough to compare and store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    lit,
    nvl,
    sha2,
    size,
    sort_array,
    transform,
)

from venturelake.llm.decontamination import contamination_report
from venturelake.llm.licenses import scan_licenses, standard_catalogue
from venturelake.llm.lines import drop_repeated_lines
from venturelake.llm.near_duplicates import near_duplicate_groups
from venturelake.llm.neighbours import build_index, nearest_neighbours
from venturelake.llm.pii import Detector, find_personal_data
from venturelake.llm.quality import fit_quality, score_quality
from venturelake.llm.tables import is_held_out, read_table, read_trusted_ids
from venturelake.llm.tokenization import Tokenizer, tokenize
from venturelake.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    fit_url_model,
    classify_urls,
)
from venturelake.llm.warc import archive_pages, read_archived_pages
from venturelake.runtime import materialize_result, create_scratch_folder

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(
        build_index(embeddings), embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def personal_data_report(documents: DataFrame, detector: Detector) -> DataFrame:
    """Return each document's PII spans as a string, with counts and a digest of the spans flagged as `certain`."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    certain_spans = F.filter("spans", lambda span: span.certain)
    return find_personal_data(documents, detector).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's canonical digest, full-text licence match and line-level licence notices."""
    return scan_licenses(
        read_table(spark, sf_dir, "documents"), standard_catalogue(spark)
    ).select(
        "doc_id",
        col("digest").alias("canonical_sha256"),
        "license",
        size("notices").cast("long").alias("n_notices"),
        array_join(sort_array(array_distinct("notices.license")), ",").alias(
            "notice_licenses"
        ),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each document's benchmark overlap: matched word count, matched items and longest match length."""
    report = contamination_report(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _list_digest("item_ids").alias("items_sha256"),
        "contaminated",
        coalesce(array_max("matches.length"), lit(0)).alias("longest_match"),
    )


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages to indexed WARC archives and read each page's record back."""

    def write_and_read() -> DataFrame:
        folder = create_scratch_folder(spark, "pages")
        archive_pages(read_table(spark, sf_dir, "pages"), folder)
        return read_archived_pages(spark, folder)

    return materialize_result(spark, write_and_read)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked. URLs that match a rule train the model that classifies the rest."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    classified = classify_urls(
        pages, fit_url_model(apply_rules(pages, URL_RULES)), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of boilerplate lines dropped from each document and a digest of the remaining text."""
    cleaned = drop_repeated_lines(read_table(spark, sf_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(nvl("text", lit("")), 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    documents = read_table(spark, sf_dir, "documents")
    scored = score_quality(
        documents, fit_quality(documents, read_trusted_ids(spark, sf_dir))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether deduplication keeps the document."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return tokenize(
        read_table(spark, sf_dir, "documents"), Tokenizer(spark), decoded="decoded"
    ).select(
        "doc_id",
        "n_tokens",
        _list_digest("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _list_digest(column_name: str) -> Column:
    return sha2(array_join(col(column_name).cast("array<string>"), ","), 256)
