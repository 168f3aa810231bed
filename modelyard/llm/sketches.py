"""Fixed-size sketches that give an estimate and an upper bound for the Jaccard similarity of sets.

A sketch holds a MinHash signature (*tokens*) and a *parity* bitmap, in which each element flips one bit. Shared
elements cancel out, so the Hamming distance between two bitmaps is at most the size of the sets' symmetric difference
(Sandes, Teodoro and Melo, "Bitmap Filter", 2017). The bound gives no false negatives and is tight for sets of up to
about ``PARITY_BITS`` elements.
"""

import numpy as np
import pyarrow as pa

from modelyard.llm.batches import to_byte_buffer, from_byte_buffer

TOKENS, PARITY_BITS = 128, 1_024
TOKEN_BYTES = 2 * TOKENS
SKETCH_BYTES = TOKEN_BYTES + PARITY_BITS // 8
SETS_PER_BATCH = 128
ROUNDING_TOLERANCE = 1e-9


def sketch_sets(sets: list[np.ndarray], seed: int) -> pa.Array:
    """Compute a sketch per set of hashes. Each MinHash value is 16 bits of the minimum under a random permutation."""
    multipliers = (
        np.random.default_rng(seed).integers(2**32, size=TOKENS, dtype=np.uint32) | 1
    )
    signatures = np.zeros((len(sets), TOKENS), np.uint16)
    parities = np.zeros((len(sets), PARITY_BITS // 8), np.uint8)
    non_empty_rows = [row for row, elements in enumerate(sets) if len(elements)]
    for batch_start in range(0, len(non_empty_rows), SETS_PER_BATCH):
        rows = non_empty_rows[batch_start : batch_start + SETS_PER_BATCH]
        hashes = np.concatenate([sets[row] for row in rows])
        sizes = [len(sets[row]) for row in rows]
        elements, starts = hashes.astype(np.uint32) | 1, np.cumsum([0, *sizes[:-1]])
        signatures[rows] = np.transpose(
            [np.minimum.reduceat(elements * factor, starts) for factor in multipliers]
        )
        bits = (
            np.repeat(np.arange(len(rows)) * PARITY_BITS, sizes)
            + (hashes >> 32).astype(np.int64) % PARITY_BITS
        )
        flip_counts = np.bincount(bits, minlength=len(rows) * PARITY_BITS).reshape(
            len(rows), PARITY_BITS
        )
        parities[rows] = np.packbits(flip_counts.astype(np.uint8) & 1, axis=1)
    packed = np.hstack([signatures.view(np.uint8), parities])
    return from_byte_buffer(
        packed.ravel(), np.arange(len(sets) + 1) * SKETCH_BYTES
    ).cast(pa.binary())


class SketchBatch:
    """The ``sketch`` and ``size`` columns of a batch. Methods take row index arrays and follow NumPy broadcasting."""

    def __init__(self, batch: pa.RecordBatch):
        packed = to_byte_buffer(batch["sketch"])[0].reshape(-1, SKETCH_BYTES)
        self.tokens = packed[:, :TOKEN_BYTES].copy().view(np.uint16)
        self.parities = packed[:, TOKEN_BYTES:].copy().view(np.uint64)
        self.sizes = batch["size"].to_numpy()

    def likeness(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity as the fraction of matching MinHash values."""
        return (
            np.bitwise_count(
                (self.tokens[left] == self.tokens[right]).view(np.uint64)
            ).sum(axis=-1)
            / TOKENS
        )

    def may_reach(
        self, left: np.ndarray, right: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return False only for pairs whose similarity is guaranteed to be below ``threshold``."""
        hamming_distance = np.bitwise_count(
            self.parities[left] ^ self.parities[right]
        ).sum(axis=-1, dtype=np.int64)
        min_difference = np.maximum(
            hamming_distance, np.abs(self.sizes[left] - self.sizes[right])
        )
        total_size = self.sizes[left] + self.sizes[right]
        return total_size - min_difference >= (threshold - ROUNDING_TOLERANCE) * (
            total_size + min_difference
        )
