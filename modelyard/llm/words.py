"""Vectorized tokenization and word shingling with 64-bit hashes."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class Words(NamedTuple):
    """Dictionary-encoded tokens. Text i is ``codes[bounds[i] : bounds[i + 1]]``, as indices into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Tokenize texts on ASCII whitespace, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    return Words(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def shingle_sets(
    hashes: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    A non-empty text with fewer than ``shingle_size`` words produces a single shingle.
    """
    shingles = hashes.copy()
    word_counts = np.diff(offsets)
    words_left = np.repeat(offsets[1:], word_counts) - np.arange(len(hashes))
    for shift in range(1, shingle_size):
        np.copyto(
            shingles[:-shift],
            mix64(shingles[:-shift]) ^ hashes[shift:],
            where=words_left[:-shift] > shift,
        )
    sets = []
    for start, end in pairwise(offsets.tolist()):
        ordered = np.sort(
            shingles[start : min(end, max(end - shingle_size, start) + 1)]
        )
        sets.append(
            np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
        )
    return sets
