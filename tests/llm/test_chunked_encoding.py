"""Compare chunked encoding with tiktoken, which encodes each text in a single pass."""

import hashlib
import os
import random

import pytest
import regex
import tiktoken

from modelyard.llm import ranks as ranks_module
from modelyard.llm.chunked_encoding import ChunkedTokenizer
from modelyard.llm.queries import document_byte_round_trip, load_standard_ranks
from modelyard.llm.ranks import STANDARD_PATTERN, PieceIdCache, Ranks
from modelyard.llm.stitching import Chunk, piece_lengths, stitch_chunks
from tests.comparison import assert_same_rows, collect_column, collect_rows

# Misaligned three-digit groups never resynchronize on their own, regardless of the overlap length.
THREE_DIGIT_SPLIT_PATTERN = (
    r" ?\p{L}+|\p{N}{1,3}| ?[^\s\p{L}\p{N}]+|\s*[\r\n]+|\s+(?!\S)|\s+"
)
FRAGMENTS = [
    "'",
    "l",
    "'ll",
    "'re",
    "e",
    " ",
    "   ",
    "\n",
    "\r\n",
    "12345",
    "é",
    "漢",
    "🙂",
    "!",
    "\x1c",
    "\x85",
    "\u00a0",
]


def make_random_text(seed: int, num_fragments: int) -> str:
    return "".join(random.Random(seed).choices(FRAGMENTS, k=num_fragments))


def make_reference_encoding(ranks: Ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "expected",
        pat_str=ranks.pattern,
        mergeable_ranks=ranks.of_token,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def ranks() -> Ranks:
    return load_standard_ranks()


@pytest.mark.parametrize("pattern", [STANDARD_PATTERN, THREE_DIGIT_SPLIT_PATTERN])
@pytest.mark.parametrize(
    ("size", "overlap"), [(1, 0), (2, 1), (3, 9), (7, 4), (16, 12)]
)
def test_stitched_chunks_match_single_pass_split(pattern, size, overlap):
    split = regex.compile(pattern).findall
    for text in (make_random_text(seed, 40) for seed in range(150)):
        parts = {
            start: text[start : start + size + overlap]
            for start in range(0, len(text), size)
        }
        chunks = (
            Chunk.of(part, start, piece_lengths(part, split))
            for start, part in parts.items()
        )
        assert [
            piece for pieces in stitch_chunks(chunks, split) for piece in pieces
        ] == split(text)


@pytest.mark.parametrize(
    ("text", "most_rescanned"), [("plain words, " * 800, 0), ("x" * 10_400, 4 * 10_400)]
)
def test_rescans_only_overlaps_without_a_shared_boundary(text, most_rescanned):
    split = regex.compile(STANDARD_PATTERN).findall
    rescan_lengths = []
    parts = {start: text[start : start + 120] for start in range(0, len(text), 100)}
    chunks = (
        Chunk.of(part, start, piece_lengths(part, split))
        for start, part in parts.items()
    )
    assert (
        "".join(
            map(
                "".join,
                stitch_chunks(
                    chunks, lambda part: rescan_lengths.append(len(part)) or split(part)
                ),
            )
        )
        == text
    )
    assert sum(rescan_lengths) <= most_rescanned


@pytest.mark.parametrize(
    "file", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_rows_match_tiktoken_and_round_trip(spark, table, file):
    ranks = Ranks.load(os.path.join(os.environ["TOKENIZER_DIR"], file))
    texts = [
        None,
        "",
        "<|endoftext|>",
        "\x00",
        " " * 999,
        "ab" * 20_000,
        *[make_random_text(i, i**2) for i in range(40)],
    ]
    rows = [*enumerate(texts), (5, texts[5]), (5, texts[-1]), (None, texts[-1])]
    documents = table(rows, "doc_id bigint, text string").selectExpr(
        "*", "1 AS id", "2 AS ids", "3 AS key"
    )
    tokenizer = ChunkedTokenizer(spark, ranks, chunk_chars=64, overlap=8)
    actual = collect_rows(
        tokenizer.encode(documents).withColumn("decoded", tokenizer.decode("ids"))
    )
    reference = make_reference_encoding(ranks)
    expected = [
        (doc_id, reference.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert tokenizer.encode(documents.limit(0)).count() == 0


def test_encodes_long_multibyte_text_with_default_chunk_settings(spark, table, ranks):
    text = make_random_text(0, 200_000)
    encoded = ChunkedTokenizer(spark, ranks).encode(
        table([("a", text)], "name string, text string"), "name"
    )
    assert collect_rows(encoded) == [
        ("a", make_reference_encoding(ranks).encode_ordinary(text))
    ]


def test_decode_preserves_invalid_utf8_and_skips_unknown_ids(spark, table, ranks):
    df = table(
        [(0, None), (1, [None, -1, 10**6, ranks.of_token[b"\xf0"]])],
        "id int, ids array<int>",
    )
    assert collect_column(
        df.withColumn("raw", ChunkedTokenizer(spark, ranks).decode("ids")), "raw", "id"
    ) == [b"", b"\xf0"]


def test_piece_id_cache_size_is_bounded(ranks, monkeypatch):
    monkeypatch.setattr(ranks_module, "REMEMBERED_PIECES", 10)
    cache = PieceIdCache(ranks)
    cache.of_all(map(str, range(100)))
    assert len(cache) <= 10 and "0" in cache


def test_corpus_digests_match_tiktoken(spark, data_dir, corpus, ranks):
    reference = make_reference_encoding(ranks)
    expected = []
    for doc_id, text in corpus.items():
        ids = reference.encode_ordinary(text or "")
        contents = " ".join(map(str, ids)).encode(), reference.decode_bytes(ids)
        expected.append(
            (
                doc_id,
                len(ids),
                *[hashlib.sha256(content).hexdigest() for content in contents],
            )
        )
    assert_same_rows(document_byte_round_trip(spark, data_dir), expected)
