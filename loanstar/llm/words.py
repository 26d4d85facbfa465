"""Words and word shingles of Arrow text columns, as NumPy arrays.

A word is a run of characters other than the six ASCII white-space characters
(space and U+0009 to U+000D). Each function takes one Arrow batch of texts and
works on all its words at once; a null text has no words.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FINISH = np.uint64(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    """Words of a batch: text i has codes[bounds[i]:bounds[i + 1]], which index the vocabulary."""

    bounds: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array | pa.ChunkedArray, lower: bool = True) -> Words:
    """Words of each text; `lower` maps A-Z to a-z first and leaves other letters alone."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.offset:
        # Arrow's lower-casing reads past the texts of a slice; a copy has none before it.
        texts = texts.take(pa.array(np.arange(len(texts))))
    texts = texts.cast(pa.large_string()).fill_null("")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words = lists.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    edges = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    coded = words.filter(filled).dictionary_encode()
    return Words(before[edges], coded.indices.to_numpy(zero_copy_only=False), coded.dictionary)


def in_slices(function: Callable[..., pa.Array], slice_bytes: int = 4 << 20) -> Callable[..., pa.Array]:
    """`function` of texts and other columns, applied to a few megabytes of text at a time."""

    def sliced(texts: pa.Array, *others: pa.Array) -> pa.Array:
        size = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = [0, *(np.flatnonzero(np.diff(size // slice_bytes)) + 1).tolist(), len(texts)]
        parts = []
        for start, end in zip(cuts[:-1], cuts[1:]):
            parts.append(function(*[column.slice(start, end - start) for column in (texts, *others)]))
            pa.default_memory_pool().release_unused()
        return pa.concat_arrays(parts)

    return sliced


def hash_strings(values: pa.Array) -> np.ndarray:
    """64-bit hashes of strings, the same on every machine."""
    return pd.util.hash_array(values.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def scramble(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values, one to one."""
    values = values ^ (values >> np.uint64(32))
    values = values * _FINISH
    values = values ^ (values >> np.uint64(32))
    values = values * _FINISH
    return values ^ (values >> np.uint64(32))


def shingle_sets(words: Words, size: int = 5) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its word shingles.

    A text with fewer than `size` words has one shingle, its whole word
    sequence; a text without words has none.
    """
    hashes = hash_strings(words.vocabulary)[words.codes] if len(words.codes) else np.zeros(0, np.uint64)
    rolled = hashes.copy()
    for i in range(1, size):
        rolled = rolled[: max(len(hashes) - i, 0)] * _MIX + hashes[i:]
    rolled = scramble(rolled)
    sets = []
    for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if end - start >= size:
            own = np.sort(rolled[start : end - size + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif end > start:
            whole = np.array([end - start], np.uint64)
            for value in hashes[start:end]:
                whole = scramble(whole * _MIX + value)
            sets.append(whole)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
