"""Test multi-stage pipelines: intermediate data cleanup, stage reports and resuming after a failure."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from tests.llm.corpora import make_documents_df
from venturelake.llm.stages import publish_stages, run_stages
from venturelake.sources.store import TableStore

EVEN_IDS_STAGE = ("even", lambda spark, docs, folder: docs.filter("doc_id % 2 = 0"))
SMALL_IDS_STAGE = ("small", lambda spark, docs, folder: docs.filter("doc_id < 5"))


def write_documents(spark, folder, count):
    make_documents_df(
        spark, [(doc_id, "text") for doc_id in range(count)]
    ).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def ids(df):
    return sorted(row.doc_id for row in df.collect())


def test_intermediate_input_is_deleted_before_next_stage(spark, tmp_path):
    input_paths, exists_by_stage = [], []

    def recording_stage(spark, docs, folder):
        input_paths.append(Path(urlparse(docs.inputFiles()[0]).path))
        exists_by_stage.append([path.exists() for path in input_paths])
        return docs.filter(col("doc_id") >= len(input_paths))

    result_df = run_stages(
        spark,
        [(name, recording_stage) for name in "abc"],
        write_documents(spark, tmp_path, 5),
    )
    assert ids(result_df) == [3, 4]
    assert exists_by_stage == [[True], [True, True], [True, False, True]]
    assert [path.exists() for path in input_paths] == [True, False, False]


def test_rerun_resumes_from_failed_stage(spark, tmp_path):
    corpus_dir = write_documents(spark, tmp_path / "corpus", 10)
    output_dir = str(tmp_path / "output")
    failing_stage = (
        "small",
        lambda spark, docs, folder: docs.withColumn(
            "text", raise_error("stop").cast("string")
        ),
    )
    with pytest.raises(PySparkException, match="stop"):
        publish_stages(spark, [EVEN_IDS_STAGE, failing_stage], corpus_dir, output_dir)
    assert list(TableStore(spark, output_dir).current()) == ["even"]

    published_stage = ("even", lambda *_: pytest.fail("A published stage ran again."))
    reports = publish_stages(
        spark, [published_stage, SMALL_IDS_STAGE], corpus_dir, output_dir
    )
    assert [(report.given, report.kept, report.reused) for report in reports] == [
        (10, 5, True),
        (5, 3, False),
    ]
    assert ids(spark.read.parquet(reports[-1].location)) == [0, 2, 4]


def test_rejects_output_from_different_corpus_or_stages(spark, tmp_path):
    empty_corpus_dir = write_documents(spark, tmp_path / "empty", 0)
    output_dir = str(tmp_path / "output")
    assert [
        report.kept
        for report in publish_stages(
            spark, [EVEN_IDS_STAGE, SMALL_IDS_STAGE], empty_corpus_dir, output_dir
        )
    ] == [0, 0]
    with pytest.raises(ValueError, match="not made from"):
        publish_stages(
            spark,
            [EVEN_IDS_STAGE, SMALL_IDS_STAGE],
            write_documents(spark, tmp_path / "other", 3),
            output_dir,
        )
    with pytest.raises(ValueError, match="not made from"):
        publish_stages(spark, [SMALL_IDS_STAGE], empty_corpus_dir, output_dir)
