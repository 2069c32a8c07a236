"""Test the corpus pipeline end to end on a synthetic corpus with one case targeting each stage."""

import json
import random

import pytest

import corpus_pipeline
from tests.llm.corpora import junk, prose, add_placeholder_columns
from tests.llm.test_tokenization import REFERENCE_TOKENIZER
from venturelake.runtime import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BANNER = "Kalomi the rentu of shaon dripel."


def write_corpus(spark, corpus_dir, docs_df, labels=(), benchmark_items=()):
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    create_small_dataframe(spark, "doc_id long, quality int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    create_small_dataframe(
        spark, "item_id long, text string", benchmark_items
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = {
        doc_id: prose(rng, rng.randint(10, 40)) for doc_id in [*range(200), None]
    }
    benchmark_text = prose(rng, 4)
    texts = clean_texts | {doc_id: junk(rng, 20) for doc_id in range(200, 240)}
    texts |= {doc_id: f"{BANNER}\n{clean_texts[doc_id]}" for doc_id in (10, 11, 12)}
    texts |= {
        300: clean_texts[1],
        301: clean_texts[2] + " Kalo mitu.",
        302: f"{prose(rng, 20)} {benchmark_text}",
        303: None,
        304: "",
    }
    rows = [
        (doc_id, text, None, "web", len(text or ""))
        for doc_id, text in [*texts.items(), (5, texts[5])]
    ]
    input_df = add_placeholder_columns(
        create_small_dataframe(spark, DOCUMENTS_SCHEMA, rows),
        "score",
        "n_lines",
        "kept",
        "others",
        "n_tokens",
    )
    labels = [(doc_id, 1) for doc_id in range(150)] + [(200, 0), (201, None), (None, 1)]

    actual = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, input_df, labels, [(1, benchmark_text)])
    ).collect()
    expected = clean_texts | {12: texts[12]}
    assert {
        row.doc_id: REFERENCE_TOKENIZER.decode(row.token_ids) for row in actual
    } == expected
    assert len(actual) == len(expected) + 1
    for row in actual:
        assert (row.n_chars, row.n_tokens, row.round_trips) == (
            len(expected[row.doc_id]),
            len(row.token_ids),
            True,
        )
        assert (row.score, row.n_lines, row.kept, row.others) == (
            "score",
            "n_lines",
            "kept",
            "others",
        )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, prose(random.Random(2), 30_000), None, None, None)]],
    ids=["empty", "long"],
)
def test_stages_before_tokenization_preserve_schema(spark, tmp_path, rows):
    input_df = create_small_dataframe(spark, DOCUMENTS_SCHEMA, rows)
    corpus_dir = write_corpus(spark, tmp_path, input_df)
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        result_df = stage(spark, input_df, corpus_dir)
        assert (
            result_df.dtypes == input_df.dtypes
            and list(map(tuple, result_df.collect())) == rows
        )
    assert [
        row.round_trips for row in encode(spark, input_df, corpus_dir).collect()
    ] == [True] * len(rows)


def test_cli_publishes_every_stage_and_reports_row_counts(spark, tmp_path, capsys):
    text = prose(random.Random(3), 20)
    input_df = create_small_dataframe(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, doc_text, None, None, None)
            for doc_id, doc_text in enumerate([text, text, None])
        ],
    )
    corpus_dir = write_corpus(spark, tmp_path / "corpus", input_df)
    corpus_pipeline.main(["--corpus", corpus_dir, "--output", str(tmp_path / "output")])

    reports = json.loads(capsys.readouterr().out)
    assert [(report["given"], report["kept"]) for report in reports] == [
        (3, 2),
        (2, 2),
        (2, 1),
        (1, 1),
        (1, 1),
    ]
    (row,) = spark.read.parquet(reports[-1]["location"]).collect()
    assert (row.doc_id, REFERENCE_TOKENIZER.decode(row.token_ids)) == (0, text)
