"""A word-level suffix array over one shard of documents, with vectorized search for many query suffixes at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow.compute as pc

from venturelake.llm.batches import (
    TokenizedTexts,
    slice_by_size,
    expand_ranges,
    run_start_mask,
)

# Sentinel that terminates a benchmark item and replaces its out-of-vocabulary words. It never matches a shard token.
_NO_TOKEN = -1
_OCCURRENCES_PER_BATCH = 1 << 20


class SuffixArray:
    """The sorted word-level suffixes of a set of documents. Each document ends with a unique sentinel token."""

    def __init__(self, documents: TokenizedTexts) -> None:
        self._documents = len(documents.offsets) - 1
        self._vocabulary = documents.vocabulary
        self._starts = documents.offsets + np.arange(self._documents + 1)
        self._tokens = np.insert(
            documents.ids + self._documents,
            documents.offsets[1:],
            np.arange(self._documents),
        )
        self._order = sort_suffixes(self._tokens)

    def longest_matches(self, items: TokenizedTexts, min_words: int) -> np.ndarray:
        """Find all maximal exact matches of at least `min_words` words. Shorter items must match in full.

        Returns sorted rows of (document, document offset, length, item, item offset). Offsets and lengths are in words.
        """
        matches = np.vstack(
            [np.empty((0, 5), np.int64), *self._matches(items, min_words)]
        )
        return matches[np.lexsort(matches.T[::-1])]

    def _matches(self, items: TokenizedTexts, min_words: int) -> Iterator[np.ndarray]:
        shard_token_ids = pc.add(
            pc.index_in(items.vocabulary, self._vocabulary), self._documents
        ).fill_null(_NO_TOKEN)
        query = np.insert(
            shard_token_ids.to_numpy()[items.ids], items.offsets[1:], _NO_TOKEN
        )
        item_starts = items.offsets + np.arange(len(items.offsets))
        item_lengths = np.diff(items.offsets)
        suffix_counts = np.maximum(
            item_lengths - min_words + 1, np.minimum(item_lengths, 1)
        )
        suffixes = expand_ranges(item_starts[:-1], suffix_counts)
        prefix_lengths = np.repeat(np.minimum(item_lengths, min_words), suffix_counts)

        oov_cumsum = np.concatenate([[0], np.cumsum(query == _NO_TOKEN)])
        is_candidate = oov_cumsum[suffixes] == oov_cumsum[suffixes + prefix_lengths]
        suffixes = suffixes[is_candidate]
        prefix_lengths = prefix_lengths[is_candidate]
        lower_bounds = self._bisect(query, suffixes, prefix_lengths, past_equals=False)
        counts = (
            self._bisect(query, suffixes, prefix_lengths, past_equals=True)
            - lower_bounds
        )

        for chunk in slice_by_size(counts, _OCCURRENCES_PER_BATCH):
            shard_pos = self._order[expand_ranges(lower_bounds[chunk], counts[chunk])]
            query_pos = np.repeat(suffixes[chunk], counts[chunk])
            is_match_start = self._tokens[shard_pos - 1] != query[query_pos - 1]
            shard_pos = shard_pos[is_match_start]
            query_pos = query_pos[is_match_start]
            match_lengths = self._common_length(
                shard_pos, query, query_pos, np.full(len(shard_pos), len(query))
            )
            doc_idx = np.searchsorted(self._starts, shard_pos, side="right") - 1
            item_idx = np.searchsorted(item_starts, query_pos, side="right") - 1
            yield np.column_stack(
                [
                    doc_idx,
                    shard_pos - self._starts[doc_idx],
                    match_lengths,
                    item_idx,
                    query_pos - item_starts[item_idx],
                ]
            )

    def _bisect(
        self,
        query: np.ndarray,
        suffixes: np.ndarray,
        prefix_lengths: np.ndarray,
        past_equals: bool,
    ) -> np.ndarray:
        """Binary search for each query suffix's prefix. Return its lower bound, or its upper bound if `past_equals`."""
        low = np.zeros(len(suffixes), np.int64)
        high = np.full(len(suffixes), len(self._order))
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            query_pos = suffixes[active]
            max_lengths = prefix_lengths[active]
            shard_pos = self._order[middle]
            lcp = self._common_length(shard_pos, query, query_pos, max_lengths)
            is_before = np.where(
                lcp == max_lengths,
                past_equals,
                self._tokens[shard_pos + lcp] < query[query_pos + lcp],
            )
            low[active[is_before]] = middle[is_before] + 1
            high[active[~is_before]] = middle[~is_before]
        return low

    def _common_length(
        self,
        shard_pos: np.ndarray,
        query: np.ndarray,
        query_pos: np.ndarray,
        max_lengths: np.ndarray,
    ) -> np.ndarray:
        lcp = np.zeros(len(shard_pos), np.int64)
        active = np.arange(len(shard_pos))
        step = 0
        while len(active):
            active = active[
                (max_lengths[active] > step)
                & (
                    self._tokens[shard_pos[active] + step]
                    == query[query_pos[active] + step]
                )
            ]
            step += 1
            lcp[active] = step
        return lcp


def sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Return suffix start positions in sorted order. Tokens must be in `range(len(tokens))`, with the last one unique.

    Uses Larsson-Sadakane prefix doubling: each pass sorts only the suffixes that are still tied.
    """
    order = np.arange(len(tokens))
    slots = np.arange(len(tokens))
    ranks = np.empty(len(tokens), np.int32)
    bits = len(tokens).bit_length()
    keys = tokens.astype(np.int64)
    prefix_length = 1
    suffixes = order
    while len(slots):
        keys, suffixes = _sort_pairs(keys, suffixes, bits)
        order[slots] = suffixes
        is_group_start = run_start_mask(keys)
        ranks[suffixes] = np.maximum.accumulate(slots * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = (
            ranks[suffixes].astype(np.int64) << bits | ranks[suffixes + prefix_length]
        )
        prefix_length *= 2
    return order


def _sort_pairs(
    keys: np.ndarray, values: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort `bits`-wide values by keys twice as wide. Pairs that pack into one int64 sort several times faster."""
    if 3 * bits < 64:
        packed = np.sort(keys << bits | values)
        return packed >> bits, packed & ((1 << bits) - 1)
    order = np.argsort(keys)
    return keys[order], values[order]
