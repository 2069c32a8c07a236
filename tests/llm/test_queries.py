"""Test the built-in queries on sample tables against SQL, brute force, a reference library and held-out labels."""

import hashlib

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.llm.test_decontamination import brute_force_contamination
from tests.llm.test_neighbours import compute_recall
from tests.llm.test_tokenization import library_ids
from tests.support import collect_sorted_rows
from venturelake.llm import queries, reference_sql


def read(folder, table, *columns):
    return sorted(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.archive_round_trip, reference_sql.ARCHIVED_PAGES_SQL),
        (queries.deduplicated_lines, reference_sql.DEDUPLICATED_LINES_SQL),
        (queries.near_duplicates, reference_sql.NEAR_DUPLICATES_SQL),
    ],
    ids=["archives", "lines", "copies"],
)
def test_query_matches_reference_sql(spark, sample, query, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{sample}/{table}.parquet").create_view(table)
        expected = connection.sql(statement)
        actual_df = query(spark, sample)
        assert actual_df.columns == expected.columns and collect_sorted_rows(
            actual_df
        ) == sorted(expected.fetchall())


def test_embedding_neighbours_meet_recall_target(spark, sample):
    embeddings = [
        vector for _, vector in read(sample, "embeddings", "vec_id", "embedding")
    ]
    neighbours = collect_sorted_rows(queries.embedding_neighbours(spark, sample))
    assert {row[0] for row in neighbours} == set(
        range(0, len(embeddings), 20)
    ) and compute_recall(neighbours, embeddings, 20) >= 0.99


def test_contamination_matches_brute_force(spark, sample):
    expected = brute_force_contamination(
        read(sample, "documents", "doc_id", "text"),
        read(sample, "benchmark", "item_id", "text"),
    )
    assert collect_sorted_rows(
        queries.benchmark_contamination(spark, sample).drop("longest_match")
    ) == [
        (*counts, len(items), sha256(",".join(items)), contaminated)
        for *counts, items, contaminated in expected
    ]


def test_token_round_trip_matches_reference_tokenizer(spark, sample):
    assert collect_sorted_rows(queries.token_round_trip(spark, sample)) == [
        (
            doc_id,
            len(token_ids := library_ids(text)),
            sha256(",".join(map(str, token_ids))),
            sha256(text),
        )
        for doc_id, text in read(sample, "documents", "doc_id", "text")
    ]


def test_document_quality_meets_holdout_accuracy_target(spark, sample):
    labels = dict(read(sample, "labels", "doc_id", "quality"))
    predictions = queries.document_quality(spark, sample).collect()
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in predictions
        if row.held_out and row.doc_id in labels
    ]
    assert (
        len(predictions) == len(read(sample, "documents", "doc_id"))
        and sum(is_correct) >= 0.97 * len(is_correct) > 0
    )


def test_license_and_url_verdict_queries_cover_all_input_rows(spark, sample):
    notices = dict(
        collect_sorted_rows(
            queries.document_licenses(spark, sample), "doc_id", "notice_licenses"
        )
    )
    for doc_id, text in read(sample, "documents", "doc_id", "text"):
        assert ("MIT" in notices[doc_id]) == (
            "Released under the MIT License." in map(str.strip, text.split("\n"))
        )
    verdicts = collect_sorted_rows(
        queries.url_verdicts(spark, sample), "page_id", "verdict"
    )
    assert [row[:1] for row in verdicts] == read(sample, "pages", "page_id")
    assert {verdict for _, verdict in verdicts} == {"allow", "block"}
