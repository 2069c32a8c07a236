"""Column expressions and join helpers shared by the text operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    sha2,
    substring,
    translate,
    unhex,
    xxhash64,
)


def text_or_empty(column_name: str = "text") -> Column:
    return coalesce(col(column_name).cast("string"), lit(""))


def text_version() -> Column:
    """Return a content hash that distinguishes texts with the same or a null `doc_id`."""
    return xxhash64(text_or_empty()).alias("version")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. Unlike `lower`, this has no slow first call on each executor."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fingerprint(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256. The collision risk is negligible even for 10^13 texts."""
    return unhex(substring(sha2(text, 256), 1, 32))


def with_shuffle_hash_hint(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for narrow rows that grow with the corpus, avoiding a broadcast or a sort of the texts."""
    return df.hint("shuffle_hash")


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate
