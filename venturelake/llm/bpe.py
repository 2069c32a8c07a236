"""Byte-level BPE tokenization using a depth-first traversal of a word trie.

Removing the last token from an encoding gives the encoding of the remaining prefix, so each prefix only needs to store
its *last token*: the unique token ending there that BPE would not merge with the preceding token. The traversal
computes it once per trie node, regardless of how many words share the prefix, in time linear in the word length.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from venturelake.llm.batches import (
    expand_ranges,
    get_bytes_and_offsets,
    sizes_to_offsets,
    slice_texts_by_bytes,
)
from venturelake.llm.pretokenizer import Pretokenizer

# Bytes stored unescaped in a vocabulary file. The rest are mapped, in order, to code points starting at U+0100.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_BYTE_RANK = -1
_MAX_CACHED_PAIRS = 500_000

# Python dicts bucket integers by their low bits, so packed (state, byte) keys would collide with a stride of 256.
_STRIDE = 257


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer lookup tables. Merge ranks start at 0, and single bytes rank before all merges."""

    pieces: dict[int, bytes]
    added: dict[str, int]
    merge_ranks: dict[tuple[int, int], int]
    origins: dict[int, tuple[int, int, int]]
    steps: dict[int, int]
    fallbacks: list[int]
    endings: list[tuple[tuple[int, int], ...]]

    @classmethod
    def parse(cls, tokenizer_json: str | bytes) -> Vocabulary:
        """Parse the contents of a `tokenizer.json`, rejecting anything other than plain byte-level BPE.

        `origins` maps each token that BPE can produce to (rank, left part, right part). Three tables form an
        Aho-Corasick automaton over these tokens: `steps` holds the transitions, keyed by `_STRIDE * state + byte`,
        `fallbacks` the failure links, and `endings` each state's matches as (token, length), longest first.
        """
        config = json.loads(tokenizer_json)
        _validate_byte_level_bpe(config)
        ids = config["model"]["vocab"]
        unescape_map = _build_unescape_map()
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        pieces = {
            token: _token_to_bytes(name, unescape_map)
            for name, token in (ids | added_tokens).items()
        }
        origins = {
            ids[name]: (_BYTE_RANK, ids[name], ids[name]) for name in unescape_map
        }
        vocabulary = cls(pieces, added_tokens, {}, origins, {}, [0], [()])

        seen_tokens = set(origins)
        for rank, merge in enumerate(config["model"]["merges"]):
            names = merge.split(" ") if isinstance(merge, str) else merge
            left = ids[names[0]]
            right = ids[names[1]]
            merged = ids["".join(names)]
            if (
                left not in seen_tokens
                or right not in seen_tokens
                or merged in seen_tokens
            ):
                raise ValueError(
                    f"Each token must be merged once, from earlier ones; {merge!r} is not."
                )
            seen_tokens.add(merged)
            if (
                left in origins
                and right in origins
                and vocabulary.stay_apart(left, right)
            ):
                origins[merged] = rank, left, right
            vocabulary.merge_ranks[left, right] = rank

        vocabulary._add_states({pieces[token]: token for token in origins})
        return vocabulary

    def _add_states(self, tokens: dict[bytes, int]) -> None:
        states = {b"": 0}
        for prefix in sorted(
            {piece[:end] for piece in tokens for end in range(1, len(piece) + 1)},
            key=len,
        ):
            fallback = next(
                states[prefix[i:]]
                for i in range(1, len(prefix) + 1)
                if prefix[i:] in states
            )
            self.steps[_STRIDE * states[prefix[:-1]] + prefix[-1]] = states[prefix] = (
                len(states)
            )
            self.fallbacks.append(fallback)
            self.endings.append(
                (((tokens[prefix], len(prefix)),) if prefix in tokens else ())
                + self.endings[fallback]
            )

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the concatenated bytes of two tokens as exactly those two tokens.

        Their merges are undone in reverse rank order. At each step, the pair at the token boundary must not have a
        merge that takes priority over the one just undone. On equal ranks, the leftmost merge takes priority.
        """
        rank_limit = len(self.merge_ranks)
        while self.merge_ranks.get((left, right), rank_limit) >= rank_limit:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self.origins[left],
                self.origins[right],
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank > _BYTE_RANK:
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False


class Trie(NamedTuple):
    """Trie nodes in depth-first order, each with its incoming byte label, depth and end-of-word flag."""

    labels: bytes
    depths: Sequence[int]
    ends_word: bytes

    @classmethod
    def of(cls, words: pa.Array) -> Trie:
        """Build a trie from sorted, distinct words. Each adds nodes after its common prefix with the previous word."""
        data, offsets = get_bytes_and_offsets(words)
        data = np.frombuffer(data, np.uint8)
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        lcp = np.zeros(len(words), np.int64)
        active = np.arange(1, len(words))
        while len(active):
            active = active[
                data[starts[active] + lcp[active]]
                == data[starts[active - 1] + lcp[active]]
            ]
            lcp[active] += 1
            active = active[lcp[active] < lengths[active - 1]]
        suffix_lengths = lengths - lcp
        depths = expand_ranges(lcp + 1, suffix_lengths)
        labels = data[expand_ranges(starts + lcp, suffix_lengths)]
        ends_word = depths == np.repeat(lengths, suffix_lengths)
        return cls(labels.tobytes(), memoryview(depths), ends_word.tobytes())


class Codec:
    """Encodes and decodes Arrow batches. Each `encode` call builds one trie from the batch's distinct words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._pretokenizer = Pretokenizer(vocabulary.added)
        pieces = vocabulary.pieces
        self._pieces = pa.array(
            [pieces.get(token, b"") for token in range(max(pieces) + 2)],
            pa.large_binary(),
        )
        self._apart: dict[int, bool] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. Null texts produce empty lists."""
        chunks = [
            self._pretokenizer.split(texts[span])
            for span in slice_texts_by_bytes(texts)
        ]
        words = (
            pa.chunked_array([chunk for chunk, _ in chunks], pa.binary())
            .dictionary_encode()
            .combine_chunks()
        )
        encodings = self._encodings(words.dictionary).take(words.indices)
        text_offsets = sizes_to_offsets(
            [count for _, counts in chunks for count in counts.tolist()]
        )
        return pa.ListArray.from_arrays(
            encodings.offsets.take(text_offsets), encodings.values
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        empty_id = len(self._pieces) - 1
        data, offsets = get_bytes_and_offsets(
            self._pieces.take(np.where((ids >= 0) & (ids < empty_id), ids, empty_id))
        )
        ends = offsets[
            sizes_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        ].tolist()
        return pa.array(
            [
                data[start:stop].decode(errors="replace")
                for start, stop in zip(ends, ends[1:])
            ],
            pa.string(),
        )

    def _encodings(self, words: pa.Array) -> pa.Array:
        """Return the token ids for each word. The words must be distinct."""
        order = pc.sort_indices(words)
        added_tokens = self._vocabulary.added
        added_encodings = pa.array(
            [[token] for token in added_tokens.values()], pa.list_(pa.int32())
        )
        encodings = pa.concat_arrays(
            [added_encodings, self._walk(Trie.of(words.take(order)))]
        )
        added_indices = pc.index_in(words, pa.array(list(added_tokens), pa.binary()))
        return encodings.take(
            pc.coalesce(added_indices, np.argsort(order.to_numpy()) + len(added_tokens))
        )

    def _walk(self, trie: Trie) -> pa.Array:
        """Encode the trie's words in order, tracking the automaton state and last token at each depth."""
        if len(self._apart) > _MAX_CACHED_PAIRS:
            self._apart.clear()
        vocabulary = self._vocabulary
        pair_cache = self._apart
        pair_stride = len(self._pieces)
        transitions = vocabulary.steps
        failure_links = vocabulary.fallbacks
        outputs = vocabulary.endings
        states, last_tokens, last_lengths = (
            [0] * (max(trie.depths, default=0) + 1) for _ in range(3)
        )
        reversed_tokens = array("i")
        offsets = array("i", [0])

        for byte, depth, ends_word in zip(*trie):
            state = states[depth - 1]
            while (next_state := transitions.get(_STRIDE * state + byte)) is None:
                state = failure_links[state]
            for token, length in outputs[next_state]:
                if length == depth:
                    break
                pair_key = last_tokens[depth - length] * pair_stride + token
                if (is_valid_pair := pair_cache.get(pair_key)) is None:
                    is_valid_pair = pair_cache[pair_key] = vocabulary.stay_apart(
                        *divmod(pair_key, pair_stride)
                    )
                if is_valid_pair:
                    break
            states[depth], last_tokens[depth], last_lengths[depth] = (
                next_state,
                token,
                length,
            )
            if ends_word:
                while depth:
                    reversed_tokens.append(last_tokens[depth])
                    depth -= last_lengths[depth]
                offsets.append(len(reversed_tokens))

        ends = np.asarray(offsets)
        forward_indices = np.repeat(
            ends[:-1] + ends[1:] - 1, np.diff(ends)
        ) - np.arange(len(reversed_tokens))
        return pa.ListArray.from_arrays(
            ends, np.asarray(reversed_tokens)[forward_indices]
        )


def _build_unescape_map() -> dict[str, int]:
    escaped = sorted(set(range(256)).difference(_PRINTABLE))
    return {chr(byte): byte for byte in _PRINTABLE} | {
        chr(0x100 + index): byte for index, byte in enumerate(escaped)
    }


def _token_to_bytes(token: str, unescape_map: dict[str, int]) -> bytes:
    return (
        bytes(map(unescape_map.get, token))
        if unescape_map.keys() >= set(token)
        else token.encode()
    )


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pretokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pretokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pretokenizer.get("add_prefix_space")
        or not pretokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token.get(flag)
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normalizer, prefix space, dropout or affixes."
        )
