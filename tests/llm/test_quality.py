"""Test positive-unlabelled (PU) learning on known mixtures and the quality classifier on held-out texts."""

import random

import numpy as np
import pytest

from tests.llm.corpora import make_documents_df, junk, prose, add_placeholder_columns
from tests.support import collect_sorted_rows
from venturelake.llm.positive_unlabelled import estimate_prior, minimise_risk, sigmoid
from venturelake.llm.quality import drop_low_quality, fit_quality, score_quality
from venturelake.runtime import create_small_dataframe


def generate_gaussian_cluster(rng, num_rows, mean):
    return np.column_stack([np.ones(num_rows), rng.normal(mean, 1, (num_rows, 3))])


def generate_web_corpus(seed, count):
    """Generate (doc_id, text) rows in which every fourth document is low quality."""
    rng = random.Random(seed)
    return [
        (doc_id, (prose if doc_id % 4 else junk)(rng, rng.randint(5, 30)))
        for doc_id in range(count)
    ]


def ids(spark, doc_ids):
    return create_small_dataframe(
        spark, "doc_id long", [(doc_id,) for doc_id in doc_ids]
    )


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents_df(
        spark,
        [
            *generate_web_corpus(1, 600),
            *generate_web_corpus(1, 5),
            (None, "no id"),
            (700, None),
        ],
    )
    return fit_quality(
        add_placeholder_columns(docs_df, "is_trusted", "measures"),
        ids(spark, [*range(1, 600, 4), 1, 700, 999, None]),
    )


@pytest.mark.parametrize("prior", [0.3, 0.6, 0.9])
def test_recovers_class_prior_and_labels_from_known_mixture(prior):
    rng = np.random.default_rng(0)
    num_positives = round(5_000 * prior)
    positives = generate_gaussian_cluster(rng, 2_000, 1.5)
    unlabelled = np.vstack(
        [
            generate_gaussian_cluster(rng, num_positives, 1.5),
            generate_gaussian_cluster(rng, 5_000 - num_positives, -1.5),
        ]
    )
    estimated_prior = estimate_prior(positives, unlabelled, 0.002)
    assert estimated_prior == pytest.approx(prior, abs=0.03)
    weights = minimise_risk(positives, unlabelled, estimated_prior, 0.002)
    assert (
        (generate_gaussian_cluster(rng, 2_000, 1.5) @ weights > 0).mean()
        > 0.95
        < (generate_gaussian_cluster(rng, 2_000, -1.5) @ weights < 0).mean()
    )


def test_risk_stays_non_negative_when_model_can_overfit():
    rng = np.random.default_rng(1)
    positives, unlabelled = (
        np.column_stack([np.ones(num_rows), rng.normal(size=(num_rows, 200))])
        for num_rows in (30, 60)
    )
    weights = minimise_risk(positives, unlabelled, 0.5, 0.0)
    assert (
        sigmoid(unlabelled @ weights).mean() - 0.5 * sigmoid(positives @ weights).mean()
        > -0.05
    )


def test_classifies_held_out_texts(spark, model):
    assert model.prior == pytest.approx(0.75, abs=0.05)
    scored_rows = collect_sorted_rows(
        score_quality(make_documents_df(spark, generate_web_corpus(2, 400)), model),
        "doc_id",
        "predicted",
    )
    assert (
        np.mean([predicted == (doc_id % 4 > 0) for doc_id, predicted in scored_rows])
        >= 0.99
    )


def test_model_fit_on_bounded_sample_is_independent_of_partitioning(spark):
    docs_df = make_documents_df(spark, generate_web_corpus(1, 600))
    trusted_ids_df = ids(spark, range(1, 600, 2))
    assert fit_quality(docs_df, trusted_ids_df, sample_rows=100) == fit_quality(
        docs_df.repartition(3), trusted_ids_df, sample_rows=100
    )


def test_edge_case_rows_and_column_name_collisions(spark, model):
    clean_text = prose(random.Random(3), 20)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, clean_text),
        (4, clean_text),
        (5, clean_text + " BUY!!!" * 400_000),
        (None, clean_text),
    ]
    input_df = add_placeholder_columns(
        make_documents_df(spark, rows), "score", "predicted"
    )
    scored_rows = collect_sorted_rows(
        score_quality(input_df, model), "doc_id", "score", "predicted"
    )
    assert [score for _, score, _ in scored_rows[:3]] == [0, 0, 0] and scored_rows[3][
        1
    ] == scored_rows[4][1] == scored_rows[6][1] <= 1
    assert [predicted for *_, predicted in scored_rows] == [0, 0, 0, 1, 1, 0, 1]
    assert collect_sorted_rows(
        drop_low_quality(input_df, model), "doc_id", "score"
    ) == [(4, "score"), (4, "score"), (None, "score")]


def test_model_without_trusted_labels_accepts_all_texts_with_words(spark):
    untrained_model = fit_quality(make_documents_df(spark), ids(spark, []))
    assert score_quality(make_documents_df(spark), untrained_model).collect() == []
    assert collect_sorted_rows(
        score_quality(make_documents_df(spark, [(1, "a"), (2, "")]), untrained_model),
        "score",
    ) == [(0,), (0.5,)]
