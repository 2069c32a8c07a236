"""Test the trie-based BPE encoder against the tokenizers library and pairwise merging."""

import json
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpora import make_documents_df, prose, add_placeholder_columns
from tests.support import collect_sorted_rows
from venturelake.llm.bpe import Codec, Vocabulary
from venturelake.llm.tokenization import Tokenizer, tokenize
from venturelake.runtime import create_small_dataframe

TOKENIZER_PATH = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
REFERENCE_TOKENIZER = tokenizers.Tokenizer.from_file(str(TOKENIZER_PATH))
FRAGMENTS = [
    *"  \n\x00\x1c\x85\xa0''0=slved",
    "'s",
    "'re",
    "'LL",
    "aa",
    "the",
    "<|endoftext|>",
    "<|",
    "endoftext|>",
]


def library_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def codec():
    return Codec(Vocabulary.parse(TOKENIZER_PATH.read_bytes()))


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer(spark)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=5)).map("".join),
        max_size=4,
    )
)
def test_encode_matches_reference_on_arbitrary_text(codec, texts):
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(library_ids, texts)
    )


def test_words_do_not_span_document_boundaries(codec):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 8))) for _ in range(20_000)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(library_ids, texts))


def test_unicode_character_classes_match_reference(codec):
    code_points = [
        *range(0x3500),
        *range(0x9F00, 0xAD00),
        *range(0xF900, 0x20100),
        *range(0x2A600, 0x40000),
    ]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert (
        codec.encode(pa.array([text]))
        .flatten()
        .equals(pa.array(library_ids(text), pa.int32()))
    )


@pytest.mark.parametrize("seed", range(20))
def test_random_merges_with_unreachable_tokens_match_reference(seed):
    rng = random.Random(seed)
    config = json.loads(REFERENCE_TOKENIZER.to_str())
    tokens, merges = ["a", "b"], []
    while len(merges) < 25:
        if (
            "".join(pair := rng.choices(tokens, k=2)) not in tokens
            and len("".join(pair)) < 8
        ):
            merges.append(pair)
            tokens.append("".join(pair))
    alphabet = sorted(tokenizers.pre_tokenizers.ByteLevel.alphabet())
    config["model"] |= {
        "vocab": {
            token: token_id for token_id, token in enumerate(alphabet + tokens[2:])
        },
        "merges": merges,
    }
    config_json = json.dumps(config | {"added_tokens": []})
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(200)]
    expected = [
        encoding.ids
        for encoding in tokenizers.Tokenizer.from_str(config_json).encode_batch(texts)
    ]
    assert (
        Codec(Vocabulary.parse(config_json)).encode(pa.array(texts)).to_pylist()
        == expected
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.parse(TOKENIZER_PATH.with_name("word_bpe_49k.json").read_bytes())


def test_edge_case_rows_round_trip(spark, tokenizer):
    texts = [
        None,
        "",
        "\x00",
        "twice",
        "twice",
        "🙂<|endoftext|>\r\n",
        "ab" * 50_000,
        prose(random.Random(1), 30_000),
    ]
    input_df = add_placeholder_columns(
        make_documents_df(spark, [(None, text) for text in texts]), "token_ids", "other"
    )
    rows = (
        tokenize(input_df, tokenizer)
        .withColumn("decoded", tokenizer.decode(col("token_ids")))
        .collect()
    )
    assert [row.text for row in rows] == texts
    for row in rows:
        assert row.token_ids == library_ids(row.text)
        assert (row.n_tokens, row.decoded, row.other) == (
            len(row.token_ids),
            row.text or "",
            "other",
        )


def test_decode_matches_reference_on_invalid_utf8_and_unknown_ids(spark, tokenizer):
    rng = random.Random(2)
    sequences = [
        [rng.choice([rng.randrange(256), rng.randrange(50_300)]) for _ in range(12)]
        for _ in range(300)
    ]
    input_df = create_small_dataframe(
        spark,
        "n int, ids array<int>",
        [*enumerate(sequences), (300, None), (301, [None, -1, 60_000])],
    )
    decoded = collect_sorted_rows(input_df.select("n", tokenizer.decode(col("ids"))))
    assert [text for _, text in decoded] == [
        *REFERENCE_TOKENIZER.decode_batch(sequences, skip_special_tokens=False),
        "",
        "",
    ]


def test_tokenize_handles_empty_input(spark, tokenizer):
    assert tokenize(make_documents_df(spark), tokenizer).collect() == []
