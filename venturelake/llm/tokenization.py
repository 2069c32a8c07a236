"""Map-side encoding of text to token ids and decoding back to text, without a shuffle."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8, size

from venturelake.llm.batches import slice_by_size, slice_texts_by_bytes
from venturelake.llm.bpe import Codec, Vocabulary
from venturelake.llm.columns import text_or_empty

_MAX_FILE_BYTES = 64 << 20
_BYTES_PER_TRIE = 16 << 20
_TOKENS_PER_BATCH = 1 << 19


class Tokenizer:
    """A byte-level BPE tokenizer, loaded from a `tokenizer.json` on the driver and broadcast to the executors.

    Defaults to `byte_bpe_50k.json` in the folder set by the `TOKENIZER_DIR` environment variable.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )
        if file.stat().st_size > _MAX_FILE_BYTES:
            raise ValueError(f"{file} is too large to broadcast as a vocabulary.")
        self._tables = spark.sparkContext.broadcast(
            vars(Vocabulary.parse(file.read_bytes()))
        )

    def encode(self, text: Column) -> Column:
        """Encode text to token ids. Null yields no tokens. Special tokens in the text are encoded, but none are added."""
        broadcast_vocab = self._tables

        @arrow_udf("array<int>")
        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = Codec(Vocabulary(**broadcast_vocab.value))
            return map(codec.encode, _split_trie_batches(batches))

        return encode_texts(make_valid_utf8(text))

    def decode(self, token_ids: Column) -> Column:
        """Decode token ids to text. Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        broadcast_vocab = self._tables

        @arrow_udf("string")
        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = Codec(Vocabulary(**broadcast_vocab.value))
            return (_decode_in_batches(codec, id_lists) for id_lists in batches)

        return decode_ids(token_ids)

    def round_trip(self, text: Column) -> Column:
        """Return a struct of `token_ids` and `decoded` text, using one UDF to avoid a second transfer to Python."""
        broadcast_vocab = self._tables

        @arrow_udf("token_ids array<int>, decoded string")
        def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = Codec(Vocabulary(**broadcast_vocab.value))
            for id_lists in map(codec.encode, _split_trie_batches(batches)):
                yield pa.StructArray.from_arrays(
                    [id_lists, _decode_in_batches(codec, id_lists)],
                    ["token_ids", "decoded"],
                )

        return encode_and_decode(make_valid_utf8(text))


def tokenize(
    documents: DataFrame, tokenizer: Tokenizer, decoded: str | None = None
) -> DataFrame:
    """Add `token_ids` and `n_tokens` columns. If `decoded` is set, also add the decoded text under that column name.

    Every row is encoded independently and in full, including duplicates. Null or empty text yields no tokens. Existing
    columns are preserved, except that output columns overwrite any with the same name.
    """
    if decoded:
        round_trip = tokenizer.round_trip(text_or_empty())
        encoded = documents.withColumns(
            {"token_ids": round_trip.token_ids, decoded: round_trip.decoded}
        )
    else:
        encoded = documents.withColumn("token_ids", tokenizer.encode(text_or_empty()))
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


def _split_trie_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return (
        texts[chunk]
        for texts in batches
        for chunk in slice_texts_by_bytes(texts, _BYTES_PER_TRIE)
    )


def _decode_in_batches(codec: Codec, id_lists: pa.Array) -> pa.Array:
    chunks = slice_by_size(
        id_lists.value_lengths().fill_null(0).to_numpy(), _TOKENS_PER_BATCH
    )
    return pa.concat_arrays([codec.decode(id_lists[chunk]) for chunk in chunks])
