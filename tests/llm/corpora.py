"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from venturelake.runtime import create_small_dataframe

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "vé",
    "on",
    "dri",
    "pel",
    "ñu",
    "ast",
]
_SHORT_WORDS = ["the", "of", "a", "and", "to", "in"]


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def prose(rng: random.Random, sentences: int) -> str:
    def generate_sentence() -> str:
        tokens = [
            rng.choice(_SHORT_WORDS) if rng.random() < 0.3 else word
            for word in words(rng, rng.randint(8, 16))
        ]
        return " ".join(tokens).capitalize() + rng.choice([". ", ". ", ".\n"])

    return "".join(generate_sentence() for _ in range(sentences)).strip()


def junk(rng: random.Random, sentences: int) -> str:
    """Generate low-quality text: all caps with exclamation marks, symbol noise, or a single repeated word."""
    tokens = prose(rng, sentences).split()
    return rng.choice(
        [
            "!! ".join(tokens).upper(),
            "### ".join(tokens),
            " ".join(tokens[:1] * len(tokens)),
        ]
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]] = ()
) -> DataFrame:
    return create_small_dataframe(spark, "doc_id long, text string", rows)


def add_placeholder_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a literal column for each name, using the name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in names))


def plan_uses_python(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(
        marker in plan for marker in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )
