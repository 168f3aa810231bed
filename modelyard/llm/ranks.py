"""Rank-based byte-level BPE vocabularies: a token's rank is its id, and lower ranks merge first."""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterable
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from pathlib import Path

# Standard pre-tokens: contractions; runs of letters, digits or symbols after an optional space; and whitespace.
STANDARD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Per-worker token id cache limits: maximum number of entries, and maximum piece length in characters.
REMEMBERED_PIECES, LONGEST_REMEMBERED = 2**19, 48


@dataclass(frozen=True)
class Ranks:
    """A token-to-rank mapping and the pre-tokenizer ``pattern``, whose matches are encoded independently.

    As in all common vocabularies, the pattern must leave no character unmatched, use no capture groups or lookbehind,
    and look ahead no further than the next match.
    """

    of_token: dict[bytes, int]
    pattern: str = STANDARD_PATTERN

    @classmethod
    def load(cls, path: str, pattern: str = STANDARD_PATTERN) -> Ranks:
        """Load a file with one base64 token and its rank per line. The file is only needed on the driver."""
        lines = (
            line.split(b" ") for line in Path(path).read_bytes().splitlines() if line
        )
        token_to_rank = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in token_to_rank for byte in range(256)):
            raise ValueError(f"{path} lacks a token for some single byte.")
        return cls(token_to_rank, pattern)

    def tokens(self) -> list[bytes]:
        """Return the token bytes indexed by id, with empty bytes for unused ids."""
        rank_to_token = {rank: token for token, rank in self.of_token.items()}
        return [rank_to_token.get(rank, b"") for rank in range(max(rank_to_token) + 1)]

    def merge(self, piece: bytes) -> list[int]:
        """Encode a piece as token ids by repeatedly merging the lowest-ranked adjacent pair, leftmost first."""
        get_rank, size = self.of_token.get, len(piece)
        if (piece_rank := get_rank(piece)) is not None:
            return [piece_rank]
        # For each boundary, track the end of the next part and the start of the previous part.
        ends = list(range(1, size + 2))
        starts = list(range(-1, size))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(piece[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            if (middle := ends[start]) != starts[end]:
                continue
            # Mark the removed boundary with two distinct sentinels so that stale heap entries cannot match it.
            ends[start], starts[end], ends[middle], starts[middle] = end, start, -1, -2
            if start and (rank := get_rank(piece[starts[start] : end])) is not None:
                heappush(heap, (rank, starts[start], end))
            if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
                heappush(heap, (rank, start, ends[end]))
        return [
            get_rank(piece[start:end])
            for start, end in enumerate(ends[:size])
            if end > 0
        ]


class PieceIdCache(dict):
    """A bounded cache from pieces to token ids packed as 32-bit integers. Long pieces are encoded but not cached."""

    def __init__(self, ranks: Ranks):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        packed = array("i", self.ranks.merge(piece.encode())).tobytes()
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_PIECES:
                # Frequent pieces tend to be cached early, so evict the newest half.
                for _ in range(REMEMBERED_PIECES // 2):
                    self.popitem()
            self[piece] = packed
        return packed

    def of_all(self, pieces: Iterable[str]) -> bytes:
        return b"".join(map(self.__getitem__, pieces))
