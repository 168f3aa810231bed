"""Encode texts to BPE token ids and decode them back, using a compiled automaton."""

from array import array
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from modelyard.functions.columns import ColumnLike, as_column
from modelyard.llm.automaton import TokenAutomaton
from modelyard.llm.batches import (
    to_byte_buffer,
    from_byte_buffer,
    map_column,
    cache_per_worker,
    sanitise_text,
)
from modelyard.llm.vocabulary import (
    MAX_CACHED_PHRASE_LENGTH,
    PHRASE_CACHE_SIZE,
    Vocabulary,
    PreTokenizer,
)


class Tokenizer:
    """Column expressions for encoding and decoding. The automaton is compiled once and broadcast; nothing is shuffled.

    Texts are never truncated, and no BOS or EOS token is added. The expressions process each row independently,
    produce no rows for empty input and leave column naming to the caller.
    """

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary):
        self.coder = cache_per_worker(
            spark,
            partial(
                BatchTokenizer, TokenAutomaton.compile(vocabulary), vocabulary.specials
            ),
        )

    def encode(self, text: ColumnLike) -> Column:
        """Encode text to token ids. Null or empty text gives an empty array; special tokens map to their own ids."""
        get_tokenizer = self.coder
        return map_column(
            lambda texts: get_tokenizer().encode(texts),
            "array<int>",
            sanitise_text(text),
        )

    def decode(self, ids: ColumnLike) -> Column:
        """Decode token ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        get_tokenizer = self.coder
        return map_column(
            lambda id_lists: get_tokenizer().decode(id_lists), "string", as_column(ids)
        )

    def round_trip(self, text: ColumnLike) -> Column:
        """Return a struct of the token ``ids`` and their ``decoded`` text, with no JVM transfer between the steps."""
        get_tokenizer = self.coder

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = get_tokenizer().encode(texts)
            return pa.StructArray.from_arrays(
                [ids, get_tokenizer().decode(ids)], ["ids", "decoded"]
            )

        return map_column(
            encode_and_decode,
            "struct<ids:array<int>,decoded:string>",
            sanitise_text(text),
        )


class BatchTokenizer:
    """Runs the automaton over the unique phrases in a batch of texts."""

    def __init__(self, automaton: TokenAutomaton, specials: dict[str, int]):
        self.automaton = automaton
        self.splitter = PreTokenizer(specials)
        self.labels = pa.array([*automaton.labels, b""], pa.large_binary())
        self.remembered = lru_cache(PHRASE_CACHE_SIZE)(self._packed_ids)

    def encode(self, texts: pa.Array) -> pa.Array:
        unique_phrases, codes, row_offsets = self.splitter.phrases(texts)
        cached = self.remembered
        uncached = self._packed_ids
        packed = [
            (
                cached(phrase)
                if len(phrase) <= MAX_CACHED_PHRASE_LENGTH
                else uncached(phrase)
            )
            for phrase in unique_phrases
        ]
        data, byte_offsets = to_byte_buffer(
            pa.array(packed, pa.large_binary()).take(codes)
        )
        ids = data.view(np.int32)
        return pa.ListArray.from_arrays(
            pa.array(byte_offsets[row_offsets] // ids.itemsize, pa.int32()), ids
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self.labels) - 1
        data, byte_offsets = to_byte_buffer(
            self.labels.take(np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id))
        )
        row_offsets = np.concatenate(
            [[0], np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())]
        )
        raw_texts = from_byte_buffer(data, byte_offsets[row_offsets]).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts], pa.string()
        )

    def _packed_ids(self, phrase: str) -> bytes:
        ids = []
        for word in self.splitter.words(phrase):
            ids += self.automaton.encode(word) if isinstance(word, bytes) else [word]
        return array("i", ids).tobytes()
