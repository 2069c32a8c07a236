"""Test near-duplicate groups and connected components against brute force, and min-max hashing against theory."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import make_documents_df, add_placeholder_columns, words
from tests.support import collect_sorted_rows, settings
from venturelake.llm import near_duplicates
from venturelake.llm.components import find_connected_components
from venturelake.llm.minhash import MinMaxHash
from venturelake.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from venturelake.llm.set_links import compute_intersection_sizes
from venturelake.runtime import create_small_dataframe


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, min(len(tokens), 1)))
    }


def reference_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def brute_force_near_duplicates(rows):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    pairs = itertools.combinations(
        [doc_id for doc_id in shingle_sets if shingle_sets[doc_id]], 2
    )
    component_ids = reference_connected_components(
        shingle_sets,
        [
            (a, b)
            for a, b in pairs
            if 4 * len(shingle_sets[a] & shingle_sets[b])
            >= 3 * len(shingle_sets[a] | shingle_sets[b])
        ],
    )
    return sorted(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingle_sets
    )


def make_near_duplicate_corpus():
    """Build borderline near duplicates, a chain of edits, exact duplicates, and distinct texts with a shared prefix."""
    rng = random.Random(1)

    def replace_random_words(tokens, num_edits):
        positions = rng.sample(range(len(tokens)), num_edits)
        return [
            words(rng, 1)[0] if i in positions else word
            for i, word in enumerate(tokens)
        ]

    base_tokens = words(rng, 100)
    shared_prefix = words(rng, 60)
    edit_chain = [words(rng, 100)]
    for _ in range(30):
        edit_chain.append(replace_random_words(edit_chain[-1], 2))
    token_lists = (
        [replace_random_words(base_tokens, rng.randint(1, 3)) for _ in range(120)]
        + edit_chain
        + [edit_chain[5]] * 20
    )
    token_lists += [shared_prefix + words(rng, rng.randint(6, 30)) for _ in range(80)]
    rng.shuffle(token_lists)
    return [(7 * i - 500, " ".join(tokens)) for i, tokens in enumerate(token_lists)]


@pytest.mark.parametrize(
    ("block_documents", "broadcast_bytes"), [(500, "10m"), (20, "10m"), (4, -1)]
)
def test_groups_match_brute_force_regardless_of_block_size(
    spark, block_documents, broadcast_bytes
):
    rows = make_near_duplicate_corpus()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        groups_df = near_duplicate_groups(
            make_documents_df(spark, rows),
            NearDuplicateConfig(block_documents=block_documents),
        )
    assert collect_sorted_rows(groups_df) == brute_force_near_duplicates(rows)


def test_large_near_duplicate_group_skips_cross_block_comparison(spark, monkeypatch):
    monkeypatch.delattr(near_duplicates, "_tiles_across_components")
    base_text = " ".join(words(random.Random(6), 1_000))
    docs_df = make_documents_df(
        spark,
        [
            (0, base_text),
            *((doc_id, f"{base_text} {doc_id}") for doc_id in range(1, 1_000)),
        ],
    )
    assert (
        collect_sorted_rows(
            near_duplicate_groups(docs_df, NearDuplicateConfig(block_documents=20)),
            "component_id",
        )
        == [(0,)] * 1_000
    )


def test_edge_case_texts_and_similarity_threshold_boundary(spark):
    long_doc_tokens = words(random.Random(2), 100_000)
    texts = [
        None,
        "",
        " \n\t",
        "one two",
        "ONE\x0btwo ",
        "two one",
        "é",
        "É",
        "a b c d e f g",
        "a b c d e f g h",
    ]
    texts += [
        " ".join(tokens)
        for tokens in (
            long_doc_tokens,
            long_doc_tokens[:80_000],
            long_doc_tokens[:50_000],
        )
    ]
    actual = collect_sorted_rows(
        near_duplicate_groups(make_documents_df(spark, enumerate(texts)))
    )
    assert actual == brute_force_near_duplicates(list(enumerate(texts)))
    assert [row[2] for row in actual] == [0, 1, 2, 3, 3, 5, 6, 7, 8, 8, 10, 10, 12]


def test_duplicate_ids_null_ids_and_column_name_collisions(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "a b"),
        (2, "c d"),
        (3, "c d"),
        (4, "e"),
        (None, "a b"),
    ]
    input_df = add_placeholder_columns(
        make_documents_df(spark, rows), "kept", "size", "sketch"
    )
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "kept") == [
        (1, "kept"),
        (1, "kept"),
        (4, "kept"),
        (None, "kept"),
    ]


def test_empty_table(spark):
    assert near_duplicate_groups(make_documents_df(spark)).collect() == []


def test_min_max_hash_gives_unbiased_jaccard_estimate():
    rng, hasher = random.Random(3), MinMaxHash()
    token_lists = [words(rng, 12) for _ in range(2_000)]
    full_signatures, prefix_signatures = (
        hasher.signatures(
            list(
                hasher.shingle_sets(
                    pa.array([" ".join(tokens[:length]) for tokens in token_lists])
                )
            )
        )
        for length in (12, 10)
    )
    matches = full_signatures == prefix_signatures
    assert (
        matches[:, :64].mean()
        == pytest.approx(0.75, abs=0.005)
        == matches[:, 64:].mean()
    )
    assert matches.mean(axis=1).var() < 0.75 * 0.25 / 128
    assert matches.reshape(-1, 32, 4).all(axis=2).any(axis=1).all()


def test_intersection_sizes_are_exact():
    rng = random.Random(4)
    sets = [set(rng.sample(range(9_000), rng.randint(1, 3_000))) for _ in range(25)]
    actual = compute_intersection_sizes(
        np.array([value for values in sets for value in values]),
        np.array([len(values) for values in sets]),
    )
    assert actual.tolist() == [[len(a & b) for b in sets] for a in sets]


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path_nodes = random.Random(5).sample(range(200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((5_000, leaf) for leaf in range(1_000, 2_000)),
    ]
    components_df = find_connected_components(
        create_small_dataframe(
            spark, "node long, parent long", [(max(e), min(e)) for e in edges]
        )
    )
    expected = reference_connected_components(set(itertools.chain(*edges)), edges)
    assert collect_sorted_rows(components_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
