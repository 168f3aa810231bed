"""A deterministic finite automaton (DFA) that accepts exactly the token sequences byte-pair encoding can produce.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024). It
starts with one state that accepts any sequence of single bytes, and applies two steps per merge (u, v):

1. Wherever a transition on u is followed by one on v, add a transition on uv to the target of the second.
2. Redirect the transitions on u to a copy of their target state that has no transition on v.

All transitions on a token lead to the same state, so the table stores one target per token and the disallowed tokens
per state. Tokens are numbered so that those disallowed by one merge, including ones added later, form a contiguous
range. Every word matches exactly one accepted path, and the tokens on that path are its encoding.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from dataclasses import dataclass

from modelyard.llm.vocabulary import Vocabulary

START_STATE = 0
NO_TOKEN = -1


@dataclass(frozen=True)
class TokenAutomaton:
    """The DFA transition table, and a trie for finding the tokens that are prefixes of a byte string.

    A state has a transition on a token to ``targets[token]`` unless ``columns[token]`` falls in one of the ranges in
    ``gaps[state]``, stored as sorted boundaries. ``trie`` maps ``node + byte`` to the child node, and node ids are
    multiples of 256. ``longest`` maps a node to the longest token that is a prefix of its bytes, and ``shorter`` maps
    a token to the longest token that is a proper prefix of it.
    """

    labels: list[bytes]
    columns: list[int]
    targets: list[int]
    gaps: list[array]
    trie: dict[int, int]
    longest: dict[int, int]
    shorter: list[int]

    @classmethod
    def compile(cls, vocabulary: Vocabulary) -> TokenAutomaton:
        """Build the DFA by applying all merges, keeping only reachable states and deduplicating identical ones."""
        columns, disallowed_ranges = _assign_token_columns(vocabulary)
        # Maps each token to its target state, which is identified by its gaps (disallowed column ranges).
        target_gaps = dict.fromkeys(vocabulary.byte_ids(), array("i"))
        for (left, right, merged), gap in zip(vocabulary.merges, disallowed_ranges):
            if (
                left in target_gaps
                and right in target_gaps
                and bisect_right(target_gaps[left], columns[right]) % 2 == 0
            ):
                target_gaps[merged] = target_gaps[right]
                target_gaps[left] = _merge_range(target_gaps[left], *gap)

        state_ids = {b"": START_STATE}
        targets = [START_STATE] * len(vocabulary.tokens)
        for token, gaps in target_gaps.items():
            targets[token] = state_ids.setdefault(gaps.tobytes(), len(state_ids))
        states = [array("i", boundaries) for boundaries in state_ids]
        return cls(
            vocabulary.tokens,
            columns,
            targets,
            states,
            *_build_trie(vocabulary.tokens, list(target_gaps)),
        )

    def encode(self, word: bytes) -> list[int]:
        """Encode a word as the token ids on its accepted path.

        Tries the longest matching token first and backtracks at dead ends. Only one accepted path reaches any position
        in the word, so no position is visited twice and the running time is linear.
        """
        labels = self.labels
        columns = self.columns
        targets = self.targets
        gaps = self.gaps
        shorter = self.shorter
        get_child = self.trie.get
        path = []
        state = START_STATE
        position = 0
        size = len(word)
        while position < size:
            node, lookahead = 0, position
            while lookahead < size and (child := get_child(node + word[lookahead])):
                node, lookahead = child, lookahead + 1
            token = self.longest[node]
            while bisect_right(gaps[state], columns[token]) % 2:
                token = shorter[token]
                while token == NO_TOKEN:
                    last_token = path.pop()
                    position = position - len(labels[last_token])
                    token = shorter[last_token]
                    state = targets[path[-1]] if path else START_STATE
            path.append(token)
            state = targets[token]
            position = position + len(labels[token])
        return path


def _assign_token_columns(
    vocabulary: Vocabulary,
) -> tuple[list[int], list[tuple[int, int]]]:
    """Return each token's column in the transition table, and the range of columns that each merge disallows.

    A state with no transition on v never gains one on the tokens that later merges build from v. So each token is
    directly followed by its subtree of tokens that extend it on the right, with the latest merge first.
    """
    known_tokens = set(vocabulary.byte_ids())
    for left, right, merged in vocabulary.merges:
        if (
            merged in known_tokens
            or left not in known_tokens
            or right not in known_tokens
        ):
            raise ValueError(
                "Every token must be made by one merge, from tokens that were made before."
            )
        known_tokens.add(merged)

    subtree_sizes = [1] * len(vocabulary.tokens)
    offsets = {}
    widths = []
    for left, right, merged in reversed(vocabulary.merges):
        offsets[merged] = subtree_sizes[left]
        subtree_sizes[left] += subtree_sizes[merged]
        widths.append(subtree_sizes[right])

    columns = [0] * len(vocabulary.tokens)
    next_column = 0
    for token in vocabulary.byte_ids():
        columns[token], next_column = next_column, next_column + subtree_sizes[token]
    for left, _, merged in vocabulary.merges:
        columns[merged] = columns[left] + offsets[merged]
    starts = (columns[right] for _, right, _ in vocabulary.merges)
    return columns, [
        (start, start + width) for start, width in zip(starts, reversed(widths))
    ]


def _merge_range(boundaries: array, start: int, end: int) -> array:
    """Return the union of ``[start, end)`` and a set of ranges stored as sorted boundaries."""
    lo = bisect_left(boundaries, start)
    hi = bisect_right(boundaries, end)
    new_boundaries = [
        boundary for boundary, index in ((start, lo), (end, hi)) if index % 2 == 0
    ]
    return boundaries[:lo] + array("i", new_boundaries) + boundaries[hi:]


def _build_trie(
    labels: list[bytes], tokens: list[int]
) -> tuple[dict[int, int], dict[int, int], list[int]]:
    trie = {}
    longest = {0: NO_TOKEN}
    shorter = [NO_TOKEN] * len(labels)
    for token in sorted(tokens, key=lambda token: len(labels[token])):
        node = 0
        for byte in labels[token]:
            parent = node
            node = trie.setdefault(node + byte, 256 * len(longest))
            longest.setdefault(node, longest[parent])
        shorter[token], longest[node] = longest[node], token
    return trie, longest, shorter
