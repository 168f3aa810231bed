"""Merge the pre-tokens of overlapping chunks so that they match a single scan of the full text.

A chunk may start inside a pre-token, so its first boundaries can be wrong. Scanning is stateless, however, so a chunk
stays aligned from the first boundary it shares with the previous chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np

type Splitter = Callable[[str], list[str]]

# The end of a chunk may truncate its last pre-token and change the preceding one.
UNSTABLE_BOUNDARY_PIECES = 2


class Chunk(NamedTuple):
    """A chunk of ``text`` with the absolute start offsets of its pre-tokens, followed by its end offset."""

    text: str
    bounds: np.ndarray

    @classmethod
    def of(cls, text: str, start: int, lengths: np.ndarray) -> Chunk:
        return cls(
            text,
            start + np.cumulative_sum(lengths, dtype=np.int64, include_initial=True),
        )

    def pieces_before(self, boundary: int) -> list[str]:
        offsets = (self.bounds[self.bounds <= boundary] - self.bounds[0]).tolist()
        return [self.text[start:end] for start, end in pairwise(offsets)]

    def text_from(self, offset: int) -> str:
        return self.text[offset - self.bounds[0] :]


def piece_lengths(text: str, split: Splitter) -> np.ndarray:
    return np.fromiter(map(len, split(text)), np.int32)


def stitch_chunks(chunks: Iterator[Chunk], split: Splitter) -> Iterator[list[str]]:
    """Yield a text's pre-tokens in chunk-sized batches, given all of its chunks in order.

    If two chunks share no stable boundary, such as when a pre-token is longer than their overlap, the text is rescanned
    from the last stable one. Each rescan consumes as much new text as it repeats, so the total work stays linear.
    """
    pending = next(chunks)
    for chunk in chunks:
        stable = pending.bounds[
            : max(len(pending.bounds) - UNSTABLE_BOUNDARY_PIECES, 1)
        ]
        common = np.intersect1d(
            stable[stable >= chunk.bounds[0]], chunk.bounds[chunk.bounds <= stable[-1]]
        )
        boundary = common[0] if len(common) else stable[-1]
        yield pending.pieces_before(boundary)
        if len(common):
            pending = Chunk(
                chunk.text_from(boundary), chunk.bounds[chunk.bounds >= boundary]
            )
        else:
            text = pending.text_from(boundary)
            for next_chunk in [chunk, *islice(chunks, len(text) // len(chunk.text))]:
                text += next_chunk.text_from(boundary + len(text))
            pending = Chunk.of(text, boundary, piece_lengths(text, split))
    yield pending.pieces_before(pending.bounds[-1])
