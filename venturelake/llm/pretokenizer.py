r"""Vectorized pre-tokenization for byte-level BPE. The resulting words are the matches of its standard pattern:

's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import sys
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex

from venturelake.llm.batches import get_bytes_and_offsets, run_start_mask

_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_SIGN, _LETTER, _NUMBER, _SPACE = range(4)

# Letters and numbers added after Unicode 16. The tokenizers library treats them as symbols (`_SIGN`).
_NEWER_LETTERS = (
    "\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U0003ffff"
)


class Pretokenizer:
    """Splits texts into words. Each occurrence of an `added` token is a single word and acts as a text boundary."""

    def __init__(self, added: Iterable[str]) -> None:
        self._added = regex.compile(
            "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) or "(?!)"
        )
        self._kinds = np.full(sys.maxunicode + 1, _SIGN, np.uint8)
        all_chars = (
            np.arange(len(self._kinds), dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        for category, char_class in [
            (_LETTER, r"\p{L}"),
            (_NUMBER, r"\p{N}"),
            (_SPACE, r"\s"),
            (_SIGN, _NEWER_LETTERS),
        ]:
            for run in regex.finditer(f"[{char_class}]+", all_chars):
                self._kinds[slice(*run.span())] = category

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the words of all texts as a flat binary array, along with the word count per text."""
        data, text_offsets = get_bytes_and_offsets(texts)
        joined = data.decode()
        byte_offsets = np.append(
            np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80), len(data)
        )
        text_char_offsets = np.searchsorted(byte_offsets, text_offsets).tolist()
        added_spans = [
            match.span()
            for bounds in pairwise(text_char_offsets)
            for match in self._added.finditer(joined, *bounds)
        ]

        boundaries = np.zeros(len(byte_offsets), np.bool_)
        boundaries[
            text_char_offsets + [offset for span in added_spans for offset in span]
        ] = True
        starts = self._word_starts(
            np.frombuffer((joined + "\0").encode("utf-32-le"), "<u4"), boundaries
        )
        for start, end in added_spans:
            starts[start + 1 : end] = False

        offsets = byte_offsets[starts].astype(np.int32)
        words = pa.Array.from_buffers(
            pa.binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )
        return words, np.diff(np.searchsorted(offsets, text_offsets))

    def _word_starts(
        self, code_points: np.ndarray, boundaries: np.ndarray
    ) -> np.ndarray:
        """Return a mask of word starts, which occur at `boundaries` and wherever the character category changes.

        There are two exceptions. The last whitespace character before a word is split from its run, and is attached
        to that word if it is a plain space. An apostrophe that starts a word is grouped with its contraction suffix.
        """
        categories = self._kinds.take(code_points)
        starts = run_start_mask(categories) | boundaries
        is_space = categories == _SPACE
        is_leading_space = is_space[:-1] & ~is_space[1:] & ~boundaries[1:]
        starts[:-1] |= is_leading_space
        starts[1:] &= ~(is_leading_space & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero(starts & (code_points == ord("'")))
        for contraction in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(contraction[1:], start=1):
                matches = matches[
                    (code_points[matches + offset] == ord(letter))
                    & ~boundaries[matches + offset]
                ]
            starts[matches + 1], starts[matches + len(contraction)] = False, True
        return starts
