"""Vectorized text processing on Arrow batches within a task, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"

# Intermediate arrays use tens of bytes per input byte, so batches are processed in slices of this size.
SLICE_BYTES = 2 << 20

_ALL_BYTES = bytes(range(256))


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. The tokens of text `i` are `vocabulary[ids[offsets[i] : offsets[i + 1]]]`."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `max_size`. An oversized item gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts_by_bytes(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of `texts` totalling at most `max_bytes` each. An oversized text gets its own slice."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), np.bool_)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    """Convert one or more NumPy arrays to an Arrow list array."""
    return pa.ListArray.from_arrays(
        sizes_to_offsets([len(array) for array in arrays]), np.concatenate(arrays)
    )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Lowercase ASCII letters, split on runs of ASCII `separators` and give each distinct token a unique ID."""
    data, text_offsets = get_bytes_and_offsets(texts)
    in_word = np.frombuffer(
        data.translate(bytes(byte not in separators for byte in _ALL_BYTES)), np.bool_
    )
    continues_word = np.zeros(len(data) + 1, np.bool_)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    ends = np.flatnonzero(in_word > continues_word[1:]) + 1

    word_buffer = pa.py_buffer(data.translate(_ALL_BYTES.lower(), separators))
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(starts),
        [None, pa.py_buffer(sizes_to_offsets(ends - starts)), word_buffer],
    ).dictionary_encode()
    return TokenizedTexts(
        words.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
        words.dictionary,
    )
