"""Run a pipeline of stages over a corpus. Each stage's output is written to Parquet before the next stage reads it."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from venturelake.llm.tables import read_table
from venturelake.runtime import materialize_result, scratch_scope
from venturelake.sources.store import TableStore

# A (name, transform) pair. The transform takes the session, the input documents and the corpus folder.
Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


@dataclass(frozen=True)
class StageReport:
    """A stage's input and output row counts, its output location, and whether an earlier run's output was reused."""

    stage: str
    given: int
    kept: int
    location: str
    reused: bool


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], corpus_dir: str
) -> DataFrame:
    """Apply the stages to the `documents` table in `corpus_dir` and materialize the result in scratch space.

    A stage's input is released as soon as its output is written, so at most two copies of the corpus exist at once.
    """
    if not stages:
        return read_table(spark, corpus_dir, "documents")
    *upstream, (_, transform) = stages
    return materialize_result(
        spark,
        lambda: transform(spark, run_stages(spark, upstream, corpus_dir), corpus_dir),
    )


def publish_stages(
    spark: SparkSession, stages: Sequence[Stage], corpus_dir: str, output_dir: str
) -> list[StageReport]:
    """Apply the stages to the `documents` table and publish each result to `output_dir` under the stage's name.

    Each stage is published atomically. An interrupted run resumes from the first missing stage, so the corpus must not
    change between runs. Raises `ValueError` if existing output was built from a different folder or by other stages.
    """
    store = TableStore(spark, output_dir)
    documents = read_table(spark, corpus_dir, "documents")
    reports = []
    lineage = [store.files.qualified(corpus_dir)]
    for name, transform in stages:
        lineage = [*lineage, name]
        with scratch_scope(), store.draft() as draft:
            if name not in draft:
                draft.replace(name, transform(spark, documents, corpus_dir))
                draft.note(
                    name,
                    origin=lineage,
                    given=documents.count(),
                    kept=draft[name].count(),
                )
        metadata = draft.notes(name)
        if metadata.get("origin") != lineage:
            raise ValueError(
                f"{output_dir} holds a table {name} that was not made from {' > '.join(lineage)}."
            )
        reports.append(
            StageReport(
                name,
                metadata["given"],
                metadata["kept"],
                draft.location(name),
                name in draft.base,
            )
        )
        documents = draft[name]
    return reports
