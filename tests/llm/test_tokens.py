"""Test that token counts and token IDs match the ``tokenizers`` library."""

import hashlib
import itertools
import os
import random
import struct
import sys

import numpy as np
import pyarrow as pa
import pytest

from modelyard.llm import queries
from modelyard.llm.automaton import TokenAutomaton
from modelyard.llm.token_counts import TokenCountCache, TokenCounter, count_tokens
from modelyard.llm.token_ids import BatchTokenizer, Tokenizer
from modelyard.llm.vocabulary import Vocabulary
from tests.comparison import assert_same_rows, collect_column

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's  we'll\n\n\nend.\r\n ",
    "it's  we'll\n\n\nend.\r\n ",
    "a\n\n<|endoftext|>  b<|endoftext|><|endoftext",
    "naïve \u00a0 \u2028 日本語 🙂🙂 \x00\x1f 12,345.60",
    "a" * 50_001,
    "ab " * 50_000,
]
FRAGMENTS = [
    *" \n\t\u00a0\u0085\u3000'.,!<|>aeésT10日",
    "  ",
    "'s",
    "'ll",
    "the",
    "ing",
    "<|endoftext|>",
    "\u088f",
]


@pytest.fixture(scope="module")
def coder(vocabulary) -> BatchTokenizer:
    return BatchTokenizer(TokenAutomaton.compile(vocabulary), vocabulary.specials)


def encode_texts(tokenizer, texts) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def test_tokenization_matches_library_on_random_edge_case_fragments(
    vocabulary, coder, library_tokenizer
):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(10_000)
    ]
    expected = encode_texts(library_tokenizer, texts)
    assert coder.encode(pa.array(texts)).to_pylist() == expected
    assert coder.decode(pa.array(expected)).to_pylist() == texts
    assert TokenCounter(vocabulary).count_texts(pa.array(texts)).to_pylist() == [
        len(ids) for ids in expected
    ]


def test_cache_retains_only_recent_short_phrases():
    cache = TokenCountCache(capacity=3)
    long_phrase = "x" * 100

    def get_cache_misses(*phrases: str) -> list[str]:
        misses = []
        counts = cache.counts_of(
            np.array(phrases, object),
            lambda phrase: misses.append(phrase) or len(phrase),
        )
        assert counts.tolist() == [len(phrase) for phrase in phrases]
        return misses

    assert get_cache_misses() == []
    assert get_cache_misses("a", "bb", long_phrase) == ["a", "bb", long_phrase]
    assert get_cache_misses("é日c", "bb", long_phrase) == ["é日c", long_phrase]
    assert get_cache_misses("dddd") == ["dddd"]
    assert get_cache_misses("a", "bb", "é日c", "dddd") == ["a"]


def test_encoding_matches_library_on_concatenated_random_tokens(
    vocabulary, coder, library_tokenizer
):
    rng = random.Random(1)
    alpha_tokens = [token.decode() for token in vocabulary.tokens if token.isalpha()]
    texts = ["".join(rng.choices(alpha_tokens, k=4)) for _ in range(10_000)]
    assert coder.encode(pa.array(texts)).to_pylist() == encode_texts(
        library_tokenizer, texts
    )


def test_library_pre_tokenizer_treats_all_isalpha_characters_as_letters(
    library_tokenizer,
):
    letters = "".join(filter(str.isalpha, map(chr, range(sys.maxunicode + 1))))
    assert len(library_tokenizer.pre_tokenizer.pre_tokenize_str(letters)) == 1


@pytest.mark.parametrize("seed", range(20))
def test_automaton_and_counter_match_naive_bpe_on_random_merges(seed):
    rng = random.Random(seed)
    tokens = [bytes([byte]) for byte in range(256)]
    merges = []
    while len(merges) < 12:
        left, right = rng.choices([*b"ab", *b"ab", *range(256, len(tokens))], k=2)
        if tokens[left] + tokens[right] not in tokens:
            merges.append((left, right, len(tokens)))
            tokens.append(tokens[left] + tokens[right])
    vocabulary = Vocabulary(tokens, merges, {})
    automaton = TokenAutomaton.compile(vocabulary)
    counter = TokenCounter(vocabulary)
    for word in map("".join, itertools.product("ab", repeat=9)):
        merged = word
        for left, right, token in merges:
            merged = merged.replace(chr(left) + chr(right), chr(token))
        assert automaton.encode(word.encode()) == [ord(token) for token in merged]
        assert counter.count_phrase(word) == len(merged)


def test_count_tokens_handles_edge_cases_and_overwrites_existing_column(
    table, vocabulary, library_tokenizer
):
    df = table(
        [(i, text, "old") for i, text in enumerate(EDGE_CASE_TEXTS)],
        "id int, text string, n_tokens string",
    )
    counts_df = count_tokens(df, vocabulary)
    assert counts_df.columns == df.columns
    assert collect_column(counts_df, "n_tokens", "id") == [
        len(ids) for ids in encode_texts(library_tokenizer, EDGE_CASE_TEXTS)
    ]
    assert count_tokens(df.limit(0), vocabulary).collect() == []


def test_tokenizer_round_trips_edge_cases_and_tolerates_invalid_ids(
    spark, table, vocabulary, library_tokenizer
):
    tokenizer = Tokenizer(spark, vocabulary)
    df = table(enumerate(EDGE_CASE_TEXTS), "id int, text string").coalesce(1)
    encoded_df = df.withColumn("text", tokenizer.encode("text"))
    assert collect_column(encoded_df, "text", "id") == encode_texts(
        library_tokenizer, EDGE_CASE_TEXTS
    )
    decoded_df = encoded_df.withColumn("text", tokenizer.decode("text"))
    assert collect_column(decoded_df, "text", "id") == [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    assert df.limit(0).select(tokenizer.round_trip("text")).collect() == []

    invalid_ids_df = table(
        enumerate([None, [], [64, None, -5, 99_999, 65], [8582, 64]]),
        "id int, ids array<int>",
    ).coalesce(1)
    texts = collect_column(
        invalid_ids_df.withColumn("text", tokenizer.decode("ids")), "text", "id"
    )
    assert texts == ["", "", "ab", library_tokenizer.decode([8582, 64])]


def test_vocabulary_load_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_token_queries_match_library_on_corpus(
    spark, data_dir, corpus, library_tokenizer
):
    expected_counts, expected_digests = [], []
    for (doc_id, text), ids in zip(
        corpus.items(), encode_texts(library_tokenizer, corpus.values())
    ):
        expected_counts.append((doc_id, len(text.encode()), len(ids), len(ids) > 1_024))
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        expected_digests.append(
            (
                doc_id,
                len(ids),
                *[hashlib.sha256(payload).hexdigest() for payload in payloads],
            )
        )
    assert_same_rows(queries.document_token_counts(spark, data_dir), expected_counts)
    assert_same_rows(queries.document_token_ids(spark, data_dir), expected_digests)
