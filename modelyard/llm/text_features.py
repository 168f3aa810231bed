"""Document-level text features: a hashed bag of words, word lengths and shapes, and repetition."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from modelyard.llm.words import hash_strings, shingle_sets, split_words

FEATURES_TYPE = "array<struct<column:int,value:float>>"
LONGEST_WORD, MOST_MARKS, LETTER_CASES = 15, 3, 5
REPEAT_RUN_LENGTH = 3
# Words with the same prefix of this length share a feature, which groups inflected forms in any language.
STEM_LENGTH = 6
# The columns before the hashed words: word lengths, word shapes, repetition rate and inverse word count.
NUM_STYLE_FEATURES = (LONGEST_WORD + 1) + (MOST_MARKS + 1) * LETTER_CASES + 2
WORD_BUCKETS = 2**18
NUM_FEATURES = NUM_STYLE_FEATURES + WORD_BUCKETS


@dataclass(frozen=True)
class CsrMatrix:
    """A compressed sparse row matrix. Row i holds the entries from ``bounds[i]`` to ``bounds[i + 1]``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, rows: pa.ListArray) -> CsrMatrix:
        offsets = np.concatenate([[0], np.cumsum(rows.value_lengths().to_numpy())])
        return cls(offsets, *[field.to_numpy() for field in rows.flatten().flatten()])

    def to_arrow(self) -> pa.ListArray:
        entries = pa.StructArray.from_arrays(
            [self.columns.astype(np.int32), self.values], ["column", "value"]
        )
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), entries)

    def with_columns(self, selected: np.ndarray, num_columns: int) -> CsrMatrix:
        """Return a matrix with only the ``selected`` columns, reindexed from zero."""
        index_map = np.full(num_columns, -1, np.int32)
        index_map[selected] = np.arange(len(selected))
        entries = np.flatnonzero(index_map[self.columns] >= 0)
        return CsrMatrix(
            np.searchsorted(entries, self.bounds),
            index_map[self.columns[entries]],
            self.values[entries],
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        sums = np.add.reduceat(
            np.append(weights.take(self.columns) * self.values, 0), self.bounds[:-1]
        )
        return np.where(np.diff(self.bounds) > 0, sums, 0)

    def column_sums(self, row_weights: np.ndarray, num_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns,
            np.repeat(row_weights, np.diff(self.bounds)) * self.values,
            num_columns,
        )


def extract_text_features(texts: pa.Array) -> CsrMatrix:
    """Extract features normalised by word count, so that long and short texts are comparable.

    Stem frequencies are square-root scaled to give rare stems more weight.
    """
    unique_words, codes, offsets = split_words(texts)
    stripped = pc.ascii_trim(unique_words, string.punctuation)
    stems = pc.utf8_slice_codeunits(pc.utf8_lower(stripped), 0, STEM_LENGTH)
    hashes = hash_strings(stems)[codes]
    lengths = pc.utf8_length(stripped).to_numpy()
    punctuation_counts = np.minimum(
        pc.utf8_length(unique_words).to_numpy() - lengths, MOST_MARKS
    )
    checks = (pc.utf8_is_lower, pc.utf8_is_title, pc.utf8_is_upper, pc.utf8_is_numeric)
    cases = np.select(
        [check(stripped).to_numpy(zero_copy_only=False) for check in checks],
        range(len(checks)),
        len(checks),
    )
    num_words = np.diff(offsets)
    rows = np.repeat(np.arange(len(texts)), num_words)

    def histogram(bins: np.ndarray, num_bins: int) -> np.ndarray:
        return np.bincount(
            rows * num_bins + bins[codes], minlength=len(texts) * num_bins
        ).reshape(len(texts), num_bins)

    num_unique_ngrams = np.array(
        [len(ngrams) for ngrams in shingle_sets(hashes, offsets, REPEAT_RUN_LENGTH)],
        np.int64,
    )
    style_counts = np.column_stack(
        [
            histogram(np.minimum(lengths, LONGEST_WORD), LONGEST_WORD + 1),
            histogram(
                punctuation_counts * LETTER_CASES + cases,
                (MOST_MARKS + 1) * LETTER_CASES,
            ),
            np.maximum(num_words - REPEAT_RUN_LENGTH + 1 - num_unique_ngrams, 0),
            np.ones_like(num_words),
        ]
    )
    style_rows, style_columns = np.nonzero(style_counts)
    buckets = (hashes % WORD_BUCKETS).astype(np.int64)
    word_indices, word_counts = np.unique(
        rows * NUM_FEATURES + NUM_STYLE_FEATURES + buckets, return_counts=True
    )
    insert_positions = np.searchsorted(word_indices, style_rows * NUM_FEATURES)
    flat_indices = np.insert(
        word_indices, insert_positions, style_rows * NUM_FEATURES + style_columns
    )
    counts = np.insert(
        word_counts, insert_positions, style_counts[style_rows, style_columns]
    )
    entry_rows, columns = np.divmod(flat_indices, NUM_FEATURES)
    frequencies = counts / np.maximum(num_words, 1)[entry_rows]
    values = np.where(
        columns < NUM_STYLE_FEATURES, frequencies, np.sqrt(frequencies)
    ).astype(np.float32)
    return CsrMatrix(
        np.searchsorted(entry_rows, np.arange(len(texts) + 1)), columns, values
    )
