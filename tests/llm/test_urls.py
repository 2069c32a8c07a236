"""Test URL rules on hand-computed cases and gradient-boosted trees on held-out URLs. All URLs are synthetic."""

import random

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, expr

from tests.llm.corpora import plan_uses_python, add_placeholder_columns, words
from tests.support import collect_sorted_rows
from venturelake.llm.boosting import BoostingConfig, fit_trees
from venturelake.llm.queries import URL_RULES
from venturelake.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    fit_url_model,
    classify_urls,
    lexical_features,
)
from venturelake.runtime import create_small_dataframe

LABELLED_URLS_SCHEMA = "url string, verdict string"


def make_pages_df(spark, urls=()):
    return create_small_dataframe(spark, "page_id long, url string", enumerate(urls))


def generate_labelled_urls(seed, count_per_class):
    rng = random.Random(seed)
    for _ in range(count_per_class):
        domain, page = words(rng, 2)
        spam_urls = [
            f"https://{rng.getrandbits(64):x}.example/{page}",
            f"https://{domain}.invalid/{page}",
            f"https://{domain}.example/{page}.exe",
            f"https://{domain}.example/{page}?"
            + "&".join(f"{key}=1" for key in "abcde"),
        ]
        yield rng.choice(spam_urls), BLOCK
        yield f"https://{domain}.example/{page}{rng.choice(['', '.htm', '?page=2'])}", ALLOW


@pytest.fixture(scope="module")
def model(spark):
    train_df = create_small_dataframe(
        spark,
        LABELLED_URLS_SCHEMA,
        [
            *generate_labelled_urls(1, 1_500),
            (None, ALLOW),
            ("x", None),
            ("y", "unsure"),
        ],
    )
    return fit_url_model(
        add_placeholder_columns(train_df, "label", "fold"),
        BoostingConfig(trees=6, sample_rows=2_000),
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.NET/en/x?q#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "http://example.net?/en/": ("example.net", "", None, None),
        "http://example.net:80/": ("example.net:80", "/", None, None),
        "http://internet/": ("internet", "/", None, None),
        "://É.org/fr/\n://net/": ("É.org", "/fr/\n://net/", "org/fr/", ALLOW),
        "example.com/de/": ("", "", None, None),
        None: ("", "", None, None),
    }
    assert [
        row[2:]
        for row in collect_sorted_rows(
            apply_rules(make_pages_df(spark, cases), URL_RULES)
        )
    ] == list(cases.values())
    tied_df = apply_rules(
        make_pages_df(spark, ["x://a/"]),
        [UrlRule(ALLOW, "a", "/"), UrlRule(BLOCK, "a", "/")],
    )
    assert collect_sorted_rows(tied_df, "verdict") == [(BLOCK,)]


def test_lexical_features_match_hand_computed_values(spark):
    features = (
        make_pages_df(spark, ["x://a-1./b//%2F?c=1&d#e&f"])
        .withColumns(lexical_features())
        .first()
    )
    assert (
        features.url_length,
        features.host_depth,
        features.path_depth,
        features.parameters,
    ) == (25, 1, 2, 2)
    assert (
        features.host_hyphens,
        features.escapes,
        features.digit_ratio,
        features.host_entropy,
    ) == (1, 1, 0.12, 2.0)


def test_classifier_meets_holdout_accuracy_target_without_python_udfs(spark, model):
    urls, labels = zip(*generate_labelled_urls(2, 500))
    predictions_df = classify_urls(make_pages_df(spark, urls), model)
    assert not plan_uses_python(predictions_df)
    assert (
        sum(
            verdict == labels[page_id]
            for page_id, verdict in collect_sorted_rows(
                predictions_df, "page_id", "verdict"
            )
        )
        >= 990
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    urls = [
        None,
        "",
        "https://a.example/" + "ab/" * 100_000,
        "https://kalo.invalid/mitu",
        "https://kalo.invalid/mitu",
    ]
    input_df = add_placeholder_columns(
        make_pages_df(spark, urls),
        "page",
        "features",
        "fold",
        "a.b",
        "host",
        "verdict",
        "Block_Probability",
    )
    predictions = (
        classify_urls(input_df, model, [UrlRule(ALLOW, "invalid", "/")])
        .orderBy("page_id")
        .collect()
    )
    assert [row.url for row in predictions] == urls and {
        (row.page, row["a.b"]) for row in predictions
    } == {("page", "a.b")}
    assert all(row.verdict in (ALLOW, BLOCK) for row in predictions)
    assert predictions[0].block_probability == predictions[1].block_probability
    assert [(row.verdict, row.block_probability > 0.5) for row in predictions[3:]] == [
        (ALLOW, True)
    ] * 2


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], ALLOW), ([("x://a/", BLOCK)], BLOCK)]
)
def test_handles_empty_or_single_class_labels_and_empty_input(spark, labels, verdict):
    model = fit_url_model(
        create_small_dataframe(spark, LABELLED_URLS_SCHEMA, labels),
        BoostingConfig(trees=2),
    )
    assert collect_sorted_rows(
        classify_urls(make_pages_df(spark, ["x://b/"]), model), "verdict"
    ) == [(verdict,)]
    assert classify_urls(make_pages_df(spark), model).collect() == []


def test_tree_sql_matches_mllib_probabilities(spark, monkeypatch):
    fitted_models = []
    original_fit = GBTClassifier.fit
    monkeypatch.setattr(
        GBTClassifier,
        "fit",
        lambda *args: fitted_models.append(original_fit(*args)) or fitted_models[0],
    )
    train_df = spark.range(500).selectExpr(
        "struct(sin(id) AS a, id * 1e-9 AS b) AS features", "sin(id) * id > 99 AS label"
    )
    log_odds = expr(
        fit_trees(train_df, BoostingConfig(trees=4)).log_odds_sql("features")
    )
    input_df = train_df.select(
        log_odds.alias("odds"),
        array_to_vector(array("features.a", "features.b")).alias("features"),
    )
    error = F.abs(vector_to_array(col("probability"))[1] - 1 / (1 + exp(-col("odds"))))
    assert fitted_models[0].transform(input_df).agg(F.max(error)).first()[0] < 1e-12
