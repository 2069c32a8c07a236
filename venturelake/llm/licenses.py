"""Licence detection by canonical text digest, using only Spark SQL expressions.

Texts are normalised loosely following the SPDX matching guidelines, and their digests are joined to those of known
licences. Matching is exact after normalisation: a single changed word prevents a match.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    array_remove,
    col,
    collect_set,
    concat,
    explode,
    from_json,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from venturelake.functions.arrays import let
from venturelake.llm.columns import text_or_empty, text_version
from venturelake.llm.license_catalogue import iter_license_variants
from venturelake.operators.joins import lookup_join
from venturelake.runtime import materialize

# Word prefixes with variant spellings, mapped to their canonical spelling.
_SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "practis": "practic",
    "programme": "program",
    "recognis": "recogniz",
    "sublicenc": "sublicens",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Match a copyright statement or list numbering at the start of a line, after any comment markers. Wrapped prose
# can also start a line with "copyright", so exclude cases where one of these words follows.
_PROSE_WORDS_PATTERN = "notice|holder|owner|law|licen[cs]e|interest|statement|protection|and|or|in|of|on|to"
_COPYRIGHT_PATTERN = rf"(?:copyright(?:\h*+[©(:\[<{{0-9]|\h++(?!(?:{_PROSE_WORDS_PATTERN})s?\b)\p{{L}})|(?<=\()c\)\h*+[0-9]|©).*+"
_IGNORED_TEXT_PATTERN = (
    rf"(?m)^[^\p{{L}}\p{{N}}\v©]*+(?:{_COPYRIGHT_PATTERN}|(?:[0-9]{{1,2}}|[a-h])[.)]\h)"
)
_ALL_RIGHTS_RESERVED = "allrightsreserved"


def canonical_lines(text: Column) -> Column:
    """Return lowercase, spelling-normalised lines without copyright statements, numbering, punctuation or spaces."""
    cleaned = replace(
        regexp_replace(lower(text), _IGNORED_TEXT_PATTERN, ""), lit("&"), lit(" and ")
    )
    words = replace(
        regexp_replace(cleaned, r"[^\p{L}\p{N}\n ]+", " "), lit("\n"), lit("\n ")
    )

    def normalize_spelling(words: Column) -> Column:
        normalized = words
        for variant, spelling in _SPELLING_VARIANTS.items():
            normalized = replace(normalized, lit(f" {variant}"), lit(f" {spelling}"))
        return when(
            words.rlike(f" (?:{'|'.join(_SPELLING_VARIANTS)})"), normalized
        ).otherwise(words)

    return split(
        replace(let(concat(lit(" "), words), normalize_spelling), lit(" ")), "\n"
    )


def standard_catalogue(spark: SparkSession) -> DataFrame:
    """Return a (`license`, `text`) DataFrame of common licences and their notices."""
    variants = from_json(
        lit(json.dumps(list(iter_license_variants()))), "array<array<string>>"
    )
    pairs = spark.range(1, numPartitions=1).select(explode(variants).alias("pair"))
    return pairs.select(col("pair")[0].alias("license"), col("pair")[1].alias("text"))


def scan_licenses(documents: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return `doc_id`, `version`, the canonical text `digest`, `license` and `notices` for each document.

    `catalogue` has `license` and `text` columns. The output `license` is set if the full text matches a catalogue
    entry. `notices` lists the individual lines that match a full entry, as (1-based `line`, `license`). If two licences
    share a canonical text, the name that sorts first is used. Only digests are shuffled, never the text.

    A text that is null or empty after normalisation has a null digest and matches nothing. Duplicate documents produce
    one row. Different texts with the same or a null `doc_id` produce one row each, distinguished by `version`.
    Catalogue rows with a null `license` and any other columns are ignored.
    """
    entries = catalogue.select(
        "license",
        _digest(let(canonical_lines(text_or_empty()), _join_canonical_lines)).alias(
            "digest"
        ),
    )
    license_lookup = materialize(
        entries.groupBy("digest").agg(F.min("license").alias("license"))
    ).dropna()

    texts = let(
        canonical_lines(text_or_empty()),
        lambda lines: array_prepend(lines, _join_canonical_lines(lines)),
    )
    digests = documents.select(
        "doc_id", text_version(), transform(texts, _digest).alias("digests")
    )
    exploded_digests = digests.select(
        "doc_id", "version", posexplode_outer("digests").alias("line", "digest")
    )
    is_full_text = col("line") == 0
    return (
        lookup_join(exploded_digests, license_lookup, "digest")
        .filter(is_full_text | col("license").isNotNull())
        .groupBy("doc_id", "version")
        .agg(
            F.max(when(is_full_text, col("digest"))).alias("digest"),
            F.max(when(is_full_text, col("license"))).alias("license"),
            sort_array(
                collect_set(when(~is_full_text, struct("line", "license")))
            ).alias("notices"),
        )
    )


def _join_canonical_lines(lines: Column) -> Column:
    """Concatenate canonical lines, dropping "All rights reserved" as copyright text unless it is the only content."""
    body = array_join(array_remove(lines, _ALL_RIGHTS_RESERVED), "")
    return when(body != "", body).otherwise(array_join(lines, ""))


def _digest(canonical: Column) -> Column:
    return when(canonical != "", sha2(canonical, 256))
