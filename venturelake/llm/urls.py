"""URL filtering in SQL: rules decide where one fits, and boosted trees on lexical features decide the rest."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    explode,
    expr,
    floor,
    get,
    greatest,
    length,
    lit,
    log10,
    log2,
    lower,
    pmod,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from venturelake.functions.arrays import let
from venturelake.llm.boosting import BoostedTrees, BoostingConfig, fit_trees
from venturelake.llm.columns import ascii_lower, text_or_empty
from venturelake.llm.sampling import bounded_sample
from venturelake.operators.joins import lookup_join
from venturelake.runtime import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# The suffixes that have statistics: the part of the URL, and the pattern that finds the suffix in it.
_SUFFIXES = {
    "top_level": ("host", r"\.[^.:]{1,63}(?=(?::[0-9]{0,5})?\z)"),
    "extension": ("path", r"\.[A-Za-z0-9]{1,8}\z"),
}
_NUM_FOLDS = 5
_SMOOTHING = 10


class UrlRule(NamedTuple):
    """Fits a host and all its subdomains, if the URL's path starts with `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """Trees that give the log-odds of blocking, and a stored table of `suffix`, `urls` and `blocked`."""

    trees: BoostedTrees
    suffixes: DataFrame


def fit_url_model(
    labelled: DataFrame, boosting: BoostingConfig = BoostingConfig()
) -> UrlModel:
    """Learn from rows of `url` and `verdict`. Those that are neither `allow` nor `block` are left out.

    Suffix statistics cover all distinct labelled URLs, and the trees are fitted on `boosting.sample_rows` of them.
    A URL is fitted with the statistics of the other folds, so that they do not give its own label away. Without
    labels, the model allows everything.
    """
    known = labelled.filter(col("verdict").isin(ALLOW, BLOCK))
    examples = known.select(
        text_or_empty("url").alias("url"), (col("verdict") == BLOCK).alias("label")
    ).distinct()
    examples = materialize(
        examples.withColumn("fold", pmod(xxhash64("url"), lit(_NUM_FOLDS)))
    )

    def by_fold(counted: Column) -> Column:
        """Counts without each fold in turn, and then over all folds."""
        return array(
            [
                count_if(counted & (col("fold") != fold))
                for fold in range(_NUM_FOLDS + 1)
            ]
        )

    suffixes = materialize(
        examples.withColumn(
            "suffix", explode(array([_extract_suffix(name) for name in _SUFFIXES]))
        )
        .groupBy("suffix")
        .agg(by_fold(lit(True)).alias("urls"), by_fold(col("label")).alias("blocked"))
    )
    sample = _with_features(bounded_sample(examples, boosting.sample_rows), suffixes)
    return UrlModel(fit_trees(sample, boosting), suffixes)


def apply_rules(pages: DataFrame, rules: Iterable[UrlRule]) -> DataFrame:
    """The pages with `host`, `path`, and the `rule` that fits and its `verdict`, or nulls.

    The host follows the first `://`, with A to Z in lower case. A null URL, or one without `://`, has an empty host and
    path. The longest rule wins; at equal length the longer host does, and then `block`.
    """
    host, path = col("host"), col("path")
    outcomes = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule),
            reverse=True,
        )
    ]
    outcome = coalesce(*outcomes, lit(None).cast("array<string>"))
    parsed = pages.withColumns(
        {"host": _extract_url_part("host"), "path": _extract_url_part("path")}
    )
    return parsed.withColumns({"rule": outcome[0], "verdict": outcome[1]})


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Iterable[UrlRule] = ()
) -> DataFrame:
    """`apply_rules`, with the model's `block_probability`. Where no rule fits, more than 0.5 blocks and a tie allows.

    Every row is judged by its whole URL, repeated ones too, and a null URL like an empty one. Other columns are kept,
    unless they have the name of a result column, which replaces them.
    """
    urls = pages.select(
        text_or_empty("url").alias("url"),
        lit(_NUM_FOLDS).alias("fold"),
        struct("*").alias("page"),
    )
    probability = 1 / (1 + exp(-expr(model.trees.log_odds_sql("features"))))
    kept = [
        col("page")[name].alias(name)
        for name in pages.columns
        if name.lower() != "block_probability"
    ]
    scored = _with_features(urls, model.suffixes).select(
        *kept, probability.alias("block_probability")
    )
    predicted = when(col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    return apply_rules(scored, rules).withColumn(
        "verdict", coalesce("verdict", predicted)
    )


def lexical_features() -> dict[str, Column]:
    """What the spelling of the column `url` tells, by name."""
    url = text_or_empty("url")
    host = _extract_url_part("host")
    path = _extract_url_part("path")
    query = _extract_url_part("query")

    def count(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count(text, "[0-9]") / greatest(length(text), lit(1))

    return {
        "url_length": length(url),
        "host_length": length(host),
        "query_length": length(query),
        "host_depth": count(host, "[^.]+"),
        "path_depth": count(path, "[^/]+"),
        "digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "host_hyphens": count(host, "-"),
        "escapes": count(url, "%[0-9A-Fa-f]{2}"),
        "entropy": _shannon_entropy(url),
        "host_entropy": _shannon_entropy(host),
        "parameters": count(query, "[^&;]+"),
    }


def _extract_url_part(name: str) -> Column:
    part = regexp_extract(
        text_or_empty("url"),
        _URL_PARTS_PATTERN,
        1 + ("host", "path", "query").index(name),
    )
    return ascii_lower(part) if name == "host" else part


def _extract_suffix(name: str) -> Column:
    part, pattern = _SUFFIXES[name]
    return concat(lit(name), lower(regexp_extract(_extract_url_part(part), pattern, 0)))


def _shannon_entropy(text: Column) -> Column:
    """Shannon's entropy of the characters, in bits."""

    def entropy(text: Column) -> Column:
        characters = array_remove(array_distinct(split(text, "")), "")
        shares = transform(
            characters, lambda each: 1 - length(replace(text, each)) / length(text)
        )
        return aggregate(
            shares, lit(0.0), lambda bits, share: bits - share * log2(share)
        )

    return let(text, entropy)


def _with_features(urls: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Add the struct `features`. An unknown suffix has been seen no times, and is blocked half of the time."""
    features = lexical_features()
    rows = keyed = urls.withColumns({name: _extract_suffix(name) for name in _SUFFIXES})
    for name in _SUFFIXES:
        rows = lookup_join(
            rows,
            suffixes.toDF(name, f"{name}_urls", f"{name}_blocked"),
            name,
            source=keyed,
        )
        seen, blocked = (
            coalesce(get(f"{name}_{each}", "fold"), lit(0))
            for each in ("urls", "blocked")
        )
        features[f"{name}_magnitude"] = floor(log10(seen + 1))
        features[f"{name}_blocked"] = F.round(
            (blocked + _SMOOTHING / 2) / (seen + _SMOOTHING), 1
        )
    return rows.withColumn(
        "features", struct(*(feature.alias(name) for name, feature in features.items()))
    )
