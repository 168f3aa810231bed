"""Batches of bounded min-heaps, updated together with vectorised NumPy operations."""

import numpy as np

# Sentinel score for an empty slot. No real entry has this score.
EMPTY_SLOT = np.iinfo(np.int64).min


class TopKHeaps:
    """A batch of min-heaps that each keep their top ``size`` entries, with the lowest-ranked entry at the root.

    Entries are ranked by descending score, then ascending id. This is a total order, so heaps built from different
    entries can be merged in any order.
    """

    def __init__(self, count: int, size: int):
        self.scores = np.full((count, size), EMPTY_SLOT)
        self.ids = np.full((count, size), EMPTY_SLOT)

    def thresholds(self) -> np.ndarray:
        """Return each heap's root score, below which new entries are rejected."""
        return self.scores[:, 0]

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the heap index, id and score of every entry."""
        occupied = self.scores != EMPTY_SLOT
        return np.nonzero(occupied)[0], self.ids[occupied], self.scores[occupied]

    def absorb(self, heap_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Push each row of ``scores`` onto its heap, highest first, until an entry is rejected.

        ``ids`` must be sorted in ascending order.
        """
        while len(heap_idx):
            best_idx = np.arange(len(heap_idx)), scores.argmax(axis=1)
            accepted = self.offer(heap_idx, scores[best_idx], ids[best_idx[1]])
            scores[best_idx] = EMPTY_SLOT
            heap_idx = heap_idx[accepted]
            scores = scores[accepted]

    def offer(
        self, heap_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Try to push one entry onto each given heap, and return a mask of the accepted entries.

        The indices in ``heap_idx`` must be distinct.
        """
        accepted = self._beats(scores, ids, heap_idx, 0)
        heap_idx, scores, ids = heap_idx[accepted], scores[accepted], ids[accepted]
        slot, last_slot = np.zeros(len(heap_idx), int), self.scores.shape[1] - 1
        while len(heap_idx):
            self.scores[heap_idx, slot], self.ids[heap_idx, slot] = scores, ids
            left = np.minimum(2 * slot + 1, last_slot)
            right = np.minimum(2 * slot + 2, last_slot)
            min_child = np.where(
                self._beats(
                    self.scores[heap_idx, left],
                    self.ids[heap_idx, left],
                    heap_idx,
                    right,
                ),
                right,
                left,
            )
            sift_down = (2 * slot < last_slot) & self._beats(
                scores, ids, heap_idx, min_child
            )
            heap_idx, scores, ids, slot, min_child = (
                values[sift_down] for values in (heap_idx, scores, ids, slot, min_child)
            )
            self.scores[heap_idx, slot], self.ids[heap_idx, slot] = (
                self.scores[heap_idx, min_child],
                self.ids[heap_idx, min_child],
            )
            slot = min_child
        return accepted

    def _beats(
        self,
        scores: np.ndarray,
        ids: np.ndarray,
        heap_idx: np.ndarray,
        slots: np.ndarray | int,
    ) -> np.ndarray:
        current_scores = self.scores[heap_idx, slots]
        return (scores > current_scores) | (
            (scores == current_scores) & (ids < self.ids[heap_idx, slots])
        )
