"""Compute 64-bit hashes of words and word n-grams."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from clickweave.llm.batches import lengths_to_offsets

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The multipliers of the SplitMix64 generator.
_MIXERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flattened array of words and per-text offsets."""
    split = pc.ascii_split_whitespace(texts)
    parts = split.flatten()
    is_word = pc.binary_length(parts).to_numpy() > 0
    return parts.filter(is_word), lengths_to_offsets(is_word)[split.offsets.to_numpy()]


def hash_values(values: pa.Array) -> np.ndarray:
    """Hash each string or binary value."""
    return np.fromiter(
        map(
            xxh3_64_intdigest,
            values.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
        ),
        np.uint64,
    )


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`split_words`, but return a hash in place of each word."""
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    return hash_values(encoded.dictionary)[encoded.indices.to_numpy()], offsets


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every output bit depends on all input bits."""
    for multiplier in _MIXERS:
        values = (values ^ (values >> 31)) * multiplier
    return values ^ (values >> 31)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window ``values[i : i + width]``."""
    current_width = 1
    if values.itemsize == 1 and 8 <= width <= len(values):
        values = np.ndarray(len(values) - 7, "<u8", values, strides=1)
        current_width = 8
    hashes = (values + np.uint64(width)) * _MIXERS[0]
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes[:-step] >> 29
        combined ^= hashes[:-step]
        combined *= _MIXERS[1]
        combined += hashes[step:]
        hashes = combined
        current_width = current_width + step
    return hashes
