"""Test suffix arrays against a naive sort and contamination detection against a brute-force n-gram search."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import make_documents_df, add_placeholder_columns, words
from tests.support import collect_sorted_rows
from venturelake.llm.decontamination import (
    ContaminationConfig,
    contamination_report,
    drop_contaminated,
    get_longest_match_per_item,
)
from venturelake.llm.suffix_array import sort_suffixes
from venturelake.runtime import create_small_dataframe

BENCHMARK_ITEM = words(random.Random(0), 30)


def make_benchmark_df(spark, rows=()):
    return create_small_dataframe(spark, "item_id long, text string", rows)


def brute_force_contamination(rows, items):
    """Yield (doc_id, n_words, n_hit, item_ids, contaminated) by checking every benchmark n-gram at every position."""

    def tokenize(text):
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    ngram_index = {}
    for item_id, text in items:
        tokens = tokenize(text)
        for start in range(max(len(tokens) - 12, min(len(tokens), 1))):
            ngram_index.setdefault(tokens[start : start + 13], set()).add(str(item_id))
    ngram_lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        tokens = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(tokens) - length + 1):
                if item_ids := ngram_index.get(tokens[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(tokens), len(hit_positions), sorted(matched_ids), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(tokens)


@given(st.lists(st.integers(1, 3), min_size=3, max_size=80))
def test_suffixes_are_sorted(tokens):
    tokens = [*tokens, 0]
    assert sort_suffixes(np.array(tokens)).tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start:]
    )


def test_sorts_suffixes_when_input_is_too_large_for_packed_keys():
    tokens = np.append(np.random.default_rng(0).integers(1, 1 << 20, 1 << 21), 0)
    suffix_array = sort_suffixes(tokens)
    ranks = np.append(np.argsort(suffix_array), 0)
    assert (np.diff(tokens[suffix_array] << 32 | ranks[suffix_array + 1]) > 0).all()


@pytest.mark.parametrize(
    "rule",
    [ContaminationConfig(), ContaminationConfig(shard_bytes=500, part_bytes=900)],
)
def test_report_matches_brute_force_regardless_of_shard_size(spark, rule):
    rng = random.Random(1)

    def generate_text(length):
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(length)
        )

    rows = [(doc_id, generate_text(rng.randint(0, 300))) for doc_id in range(150)] + [
        (150, None),
        (151, "a " * 500),
    ]
    items = [(item_id, generate_text(rng.randint(9, 25))) for item_id in range(15)] + [
        (20, None),
        (21, "?!"),
        (100, "a " * 40),
    ]
    report_df = contamination_report(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), rule
    )
    assert collect_sorted_rows(
        report_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == list(brute_force_contamination(rows, items))


def test_matches_report_offsets_and_never_cross_document_boundaries(spark):
    filler = words(random.Random(2), 300_000)
    token_lists = [
        BENCHMARK_ITEM[:12],
        BENCHMARK_ITEM[12:24],
        ["x", *BENCHMARK_ITEM[2:22], "y", *BENCHMARK_ITEM[:13]],
        filler + BENCHMARK_ITEM[5:],
    ]
    docs_df = make_documents_df(spark, enumerate(map(" ".join, token_lists))).coalesce(
        1
    )
    report_df = contamination_report(
        docs_df, make_benchmark_df(spark, [(7, " ".join(BENCHMARK_ITEM))])
    )
    assert [
        [tuple(match) for match in row.matches]
        for row in report_df.orderBy("doc_id").collect()
    ] == [
        [],
        [],
        [(1, 20, "7", 2), (22, 13, "7", 0)],
        [(300_000, 25, "7", 5)],
    ]
    assert collect_sorted_rows(get_longest_match_per_item(report_df)) == [
        ("7", 25, 3, 300_000, 5)
    ]


@pytest.mark.parametrize(
    "rule", [ContaminationConfig(), ContaminationConfig(part_bytes=1)]
)
def test_drops_at_threshold_with_edge_case_rows_and_column_name_collisions(spark, rule):
    leaked_text = " ".join(BENCHMARK_ITEM[:13])
    clean_rows = [
        (2, leaked_text + " x" * 248),
        (3, "other"),
        (4, None),
        (4, None),
        (None, ""),
    ]
    docs_df = make_documents_df(
        spark,
        [
            (1, leaked_text + " x" * 247),
            (3, leaked_text),
            (5, leaked_text),
            (5, leaked_text),
            (None, leaked_text),
            *clean_rows,
        ],
    )
    benchmark_df = add_placeholder_columns(
        make_benchmark_df(spark, [(None, leaked_text), (None, leaked_text)]), "doc_id"
    )
    result_df = drop_contaminated(
        add_placeholder_columns(docs_df, "found", "contaminated", "key"),
        benchmark_df,
        rule,
    )
    assert collect_sorted_rows(result_df) == [
        (*row, "found", "contaminated", "key") for row in clean_rows
    ]


def test_drop_contaminated_searches_once_without_shuffle(spark):
    result_df = drop_contaminated(
        make_documents_df(spark, [(1, "a")]), make_benchmark_df(spark, [(1, "a")])
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("search_shards") == 1 and "Exchange" not in plan


def test_empty_tables(spark):
    assert (
        contamination_report(
            make_documents_df(spark), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    report_df = contamination_report(
        make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark)
    )
    assert collect_sorted_rows(report_df, "n_words", "n_hit", "contaminated") == [
        (2, 0, False)
    ]
