"""Count BPE tokens by merging symbols with a heap and a linked list, without producing token ids."""

from collections.abc import Callable
from functools import partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from modelyard.functions.columns import ColumnLike
from modelyard.llm.batches import map_column, cache_per_worker, sanitise_text
from modelyard.llm.vocabulary import (
    MAX_CACHED_PHRASE_LENGTH,
    PHRASE_CACHE_SIZE,
    Vocabulary,
    PreTokenizer,
)

# A heap entry is a packed integer: the merge rank in the high bits, the left symbol's position in the low bits.
POSITION_BITS = 32
POSITION_MASK = 2**POSITION_BITS - 1
NO_SYMBOL = -1


def count_tokens(
    df: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    output_column: str = "n_tokens",
) -> DataFrame:
    """Add a column with the token count of each full text, without a shuffle.

    A null or empty text has 0 tokens, and a special token within a text counts as one. A word of n bytes takes
    O(n log n) time regardless of length. All rows are preserved, including duplicates, and empty input gives an empty
    result. If ``output_column`` already exists, it is replaced.
    """
    return df.withColumn(output_column, token_count(df.sparkSession, vocabulary, text))


def token_count(
    spark: SparkSession, vocabulary: Vocabulary, text: ColumnLike
) -> Column:
    """Return the token count as a column expression. See ``count_tokens``."""
    get_counter = cache_per_worker(spark, partial(TokenCounter, vocabulary))
    return map_column(
        lambda texts: get_counter().count_texts(texts), "bigint", sanitise_text(text)
    )


class TokenCountCache:
    """An LRU cache of token counts for up to ``capacity`` short phrases.

    Phrases are stored in one Arrow array, most recent first, since Python objects would use several times the memory.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.phrases = pa.array([], pa.large_string())
        self.counts = np.empty(0, np.int32)

    def counts_of(
        self, unique_phrases: np.ndarray, count_fn: Callable[[str], int]
    ) -> np.ndarray:
        """Return the token count of each unique phrase, calling ``count_fn`` only on cache misses."""
        requested = pa.array(unique_phrases, pa.large_string())
        positions = pc.index_in(self.phrases, requested).fill_null(-1).to_numpy()
        is_hit = positions >= 0
        counts = np.full(len(requested), -1, np.int32)
        counts[positions[is_hit]] = self.counts[is_hit]
        is_miss = counts < 0
        counts[is_miss] = [*map(count_fn, unique_phrases[is_miss])]

        is_cacheable = pc.utf8_length(requested).to_numpy() <= MAX_CACHED_PHRASE_LENGTH
        self.phrases = pa.concat_arrays(
            [requested.filter(is_cacheable), self.phrases.filter(~is_hit)]
        )[: self.capacity]
        self.counts = np.concatenate([counts[is_cacheable], self.counts[~is_hit]])[
            : self.capacity
        ]
        return counts


class TokenCounter:
    def __init__(self, vocabulary: Vocabulary):
        self.splitter = PreTokenizer(vocabulary.specials)
        self.merges = vocabulary.merges
        self.byte_ids = vocabulary.byte_ids()
        # ranks[left][right] is the bit-shifted rank of that merge. The extra last entry is for NO_SYMBOL.
        self.ranks = [{} for _ in range(len(vocabulary.tokens) + 1)]
        for rank, (left, right, _) in enumerate(self.merges):
            self.ranks[left][right] = rank << POSITION_BITS
        # A count uses less memory than a list of ids, so this cache can hold more entries.
        self.remembered = TokenCountCache(3 * PHRASE_CACHE_SIZE // 2)

    def count_texts(self, texts: pa.Array) -> pa.Array:
        unique_phrases, codes, offsets = self.splitter.phrases(texts)
        counts = self.remembered.counts_of(unique_phrases, self.count_phrase)
        cumulative_counts = np.cumulative_sum(
            counts[codes], dtype=np.int64, include_initial=True
        )
        return pa.array(np.diff(cumulative_counts[offsets]))

    def count_phrase(self, phrase: str) -> int:
        count = 0
        for word in self.splitter.words(phrase):
            count += (
                len(word) - self.count_merges(word) if isinstance(word, bytes) else 1
            )
        return count

    def count_merges(self, word: bytes) -> int:
        """Repeatedly merge the lowest-ranked adjacent pair, leftmost first, and return the number of merges."""
        ranks = self.ranks
        merges = self.merges
        size = len(word)
        # One sentinel terminates the list at both ends, since index -1 is the same as index ``size``.
        symbols = [*map(self.byte_ids.__getitem__, word), NO_SYMBOL]
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        heap = [
            rank | pos
            for pos in range(size - 1)
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
        ]
        heapify(heap)
        num_merges = 0
        while heap:
            entry = heappop(heap)
            left, right, merged = merges[entry >> POSITION_BITS]
            pos = entry & POSITION_MASK
            right_pos = next_pos[pos]
            if symbols[pos] != left or symbols[right_pos] != right:
                continue
            num_merges += 1
            symbols[pos], symbols[right_pos] = merged, NO_SYMBOL
            before, after = prev_pos[pos], next_pos[right_pos]
            next_pos[pos], prev_pos[after] = after, pos
            if (rank := ranks[symbols[before]].get(merged)) is not None:
                heappush(heap, rank | before)
            if (rank := ranks[merged].get(symbols[after])) is not None:
                heappush(heap, rank | pos)
        return num_merges
