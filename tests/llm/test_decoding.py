"""Tests for secret detection in escaped text, long lines and large streams. All credentials are fake."""

import base64
import gzip
import html
import lzma
import random

import pytest
import zstandard

from modelyard.llm import decoding
from modelyard.llm.secret_scan import OPAQUE, find_secrets, redact_secrets, scan_secrets

FAKE_SECRET = "made-up-value-1"
SECRET_JSON = f'{{"password": "{FAKE_SECRET}"}}'


def compress_and_encode(content: bytes) -> str:
    return base64.b64encode(zstandard.compress(content)).decode()


def test_redacts_secrets_in_repeatedly_html_escaped_text(table):
    texts = [
        html.escape(SECRET_JSON),
        html.escape(html.escape(SECRET_JSON)),
        "salt &amp; pepper",
    ]
    redacted = (
        redact_secrets(table(enumerate(texts), "doc_id bigint, text string"))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in redacted] == [
        text.replace(FAKE_SECRET, "[SECRET]") for text in texts
    ]


def test_secret_span_covers_entire_zstd_frame(table):
    # Without this much filler text, zstd would store the secret uncompressed.
    blob = compress_and_encode(f"{[i**3 for i in range(300)]} {SECRET_JSON}".encode())
    [secret] = (
        scan_secrets(table([(f"see {blob} here",)], "text string")).first().secrets
    )
    assert tuple(secret) == ("assign", 4, 4 + len(blob.rstrip("=")), ["base64", "zstd"])


def test_flags_zstd_bomb_as_opaque_and_ignores_corrupt_frame():
    assert OPAQUE in {
        secret.kind
        for secret in find_secrets(
            compress_and_encode(b" " * 2**26), max_inflated=2**24
        )
    }
    assert (
        find_secrets(base64.b64encode(zstandard.FRAME_HEADER + b"\xff" * 40).decode())
        == []
    )


def test_nested_escapes_in_long_line_have_bounded_decoding_overhead():
    words = "plain words " * 45_000
    line = f"{words} a%{'25' * 6}20b &{'amp;' * 7} {words}"
    assert find_secrets(line) == []
    assert (
        sum(len(layer.content) for layer in decoding.decode_layers(line))
        < len(line) + 10_000
    )


@pytest.mark.parametrize(
    "setting", ["pass%77ord  =  {}", "password %20 %20 %3D %20 {}", "token : %22{}"]
)
def test_detects_secret_in_partially_percent_encoded_assignment(setting):
    text = f"one two three {setting.format(FAKE_SECRET)} four five"
    assert [text[secret.start : secret.end] for secret in find_secrets(text)] == [
        FAKE_SECRET
    ]


@pytest.mark.parametrize("compress", [gzip.compress, lzma.compress, zstandard.compress])
@pytest.mark.parametrize("padding", [2**17 - 5, 1_000_000])
def test_detects_access_key_in_later_chunk_and_across_chunk_boundary(
    monkeypatch, compress, padding
):
    monkeypatch.setattr(decoding, "CHUNK_BYTES", 2**17)
    blob = base64.b64encode(
        compress(b" " * padding + b"AKIA" + b"MADEUP" * 9 + b" " * 2**17)
    ).decode()
    assert {secret.kind for secret in find_secrets(blob, max_inflated=None)} == {
        "access"
    }


def test_flags_nested_stream_truncated_at_chunk_boundary_as_opaque(monkeypatch):
    monkeypatch.setattr(decoding, "CHUNK_BYTES", 2**17)
    blob = base64.b64encode(
        gzip.compress(
            base64.b64encode(gzip.compress(random.Random(0).randbytes(2**17)))
        )
    ).decode()
    assert OPAQUE in {secret.kind for secret in find_secrets(blob)}


@pytest.mark.parametrize(
    ("window_bits", "kind"), [(20, "assign"), (28, "assign"), (35, OPAQUE)]
)
def test_large_window_zstd_frame_is_decoded_or_flagged_as_opaque(window_bits, kind):
    compressor = zstandard.ZstdCompressor().compressobj()
    frame = bytearray(
        compressor.compress(f"{[i**3 for i in range(300)]} {SECRET_JSON}".encode())
        + compressor.flush()
    )
    frame[5] = (window_bits - 10) << 3
    assert [
        secret.kind for secret in find_secrets(base64.b64encode(frame).decode())
    ] == [kind]
