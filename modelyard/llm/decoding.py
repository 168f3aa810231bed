"""Decode nested encodings in a text and map each decoded span back to its offsets in the original.

Binary content is stored as Latin-1 text (one character per byte), so the same patterns apply to every layer.
"""

from __future__ import annotations

import base64
import bz2
import html
import lzma
import math
import re
import sys
import unicodedata
import zlib
from bisect import bisect_left
from collections.abc import Callable, Generator, Iterator
from dataclasses import dataclass
from functools import partial

import regex
import xxhash
import zstandard

type Span = tuple[int, int]
# The encoding name, the decoded content, a function mapping its spans to the parent's, and optional ``Layer`` flags.
type Decoded = tuple[str, str, Callable[[int, int], Span], *tuple[bool, ...]]

PERCENT_ESCAPE = re.compile("%[0-9A-Fa-f]{2}")
# Numeric and named character escapes in source code and markup, escaped quotes, full-width ASCII, and invisible
# characters. Stripping NUL also recovers ASCII that is stored as UTF-16 or UTF-32.
UNICODE_ESCAPE = re.compile(
    r"(?P<hex>[\\%]u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\x[0-9A-Fa-f]{2}|&#[xX][0-9A-Fa-f]{1,6};)"
    r"""|&#(?P<decimal>[0-9]{1,7});|(?P<named>&(?:amp|apos|colon|equals|quot);)|\\(?P<quoted>["'/\\])"""
    "|(?P<wide>[\uff01-\uff5e])|[\\x00\u00ad\u200b-\u200d\u2060\ufeff]"
)
# Standard or URL-safe Base64, possibly line-wrapped. The shortest secret is 14 bytes, which encode to 19 characters.
BASE64_RUN = re.compile(r"[A-Za-z0-9+/_-]{19,}(?:\r?\n[A-Za-z0-9+/_-]+)*={0,2}")
LINE_BREAK = re.compile(r"\r?\n")
# Magic bytes of the supported compression formats.
COMPRESSED_START = re.compile(
    "(?P<gzip>\x1f\x8b\x08)|(?P<zlib>x[\x01^\x9c\xda])|(?P<bzip2>BZh[1-9]1AY&SY)|(?P<xz>\xfd7zXZ\x00)"
    "|(?P<zstd>[(]\xb5/\xfd)"
)
# A text that matches none of these patterns has no nested layers.
OUTER_ENCODINGS = (PERCENT_ESCAPE, UNICODE_ESCAPE, BASE64_RUN)

# A character that can occur in a secret, its name or an escape. Name, operator and value are at most two words apart.
_WORD_CHAR = (
    r"""[A-Za-z0-9+/_.=:"'%\\&#;\x00\u00ad\u200b-\u200d\u2060\ufeff\uff01-\uff5e-]"""
)
WORDS_AFTER = regex.compile(f"{_WORD_CHAR}*+(?: ++{_WORD_CHAR}++){{0,2}}")
WORDS_BEFORE = regex.compile(f"(?r)(?:{_WORD_CHAR}++ ++){{0,2}}{_WORD_CHAR}*+")

MAX_DECOMPRESSED_BYTES = 2**28
# Streams are decompressed incrementally, and the output is scanned in overlapping chunks.
INFLATE_STEP = 256
CHUNK_BYTES = 2**24
CHUNK_OVERLAP = 2**16
# The largest window that Zstandard allows. Memory is only used as the window fills.
MAX_WINDOW_SIZE = 2**31


@dataclass(frozen=True)
class Layer:
    """The original text, or content decoded from a span of the ``parent`` layer using ``encoding``.

    ``is_opaque`` means that some content could not be decoded, and ``is_cut`` that it continues in another chunk.
    """

    content: str
    parent: Layer | None = None
    encoding: str = ""
    to_parent: Callable[[int, int], Span] | None = None
    is_opaque: bool = False
    is_cut: bool = False

    def locate(self, start: int, end: int) -> Span:
        """Map a span of this layer to the span of the original text that it was decoded from."""
        for layer in self._outwards():
            start, end = layer.to_parent(start, end)
        return start, end

    def encodings(self) -> list[str]:
        """Return the encodings that were decoded to reach this layer, outermost first."""
        return [layer.encoding for layer in self._outwards()][::-1]

    def may_go_on(self) -> bool:
        return any(layer.is_cut for layer in self._outwards())

    def _outwards(self) -> Iterator[Layer]:
        layer = self
        while layer.parent is not None:
            yield layer
            layer = layer.parent


@dataclass
class _DecompressionBudget:
    """The remaining number of decompressed bytes allowed across all streams in a text."""

    left: float


def decode_layers(
    text: str, max_inflated: int | None = MAX_DECOMPRESSED_BYTES
) -> Iterator[Layer]:
    """Yield the text and all its nested layers depth-first, keeping only the current path in memory.

    Layers are deduplicated by content and source span, which skips cycles and alternative paths to a visited layer.
    Only decompression can make a layer longer than its source. To guard against decompression bombs, streams are
    marked opaque instead of decoded further once their total output exceeds ``max_inflated`` bytes (None for no limit).
    """
    budget = _DecompressionBudget(math.inf if max_inflated is None else max_inflated)
    root = Layer(text)
    stack = [(root, iter(_iter_decodings(root, budget)))]
    seen = {_layer_dedup_key(root)}
    yield root
    while stack:
        parent, decodings = stack[-1]
        for encoding, content, *rest in decodings:
            child = Layer(content, parent, encoding, *rest)
            if (content or child.is_opaque) and (
                dedup_key := _layer_dedup_key(child)
            ) not in seen:
                yield child
                seen.add(dedup_key)
                stack.append((child, iter(_iter_decodings(child, budget))))
                break
        else:
            stack.pop()


def _layer_dedup_key(layer: Layer) -> tuple:
    digest = xxhash.xxh3_128_digest(layer.content.encode(errors="surrogatepass"))
    return digest, layer.locate(0, len(layer.content)), layer.is_opaque


def _iter_decodings(layer: Layer, budget: _DecompressionBudget) -> Iterator[Decoded]:
    end = 0
    while layer.parent is not None and (
        header := COMPRESSED_START.search(layer.content, end)
    ):
        end = yield from _decompress_stream(layer, header, budget)
    yield from _decode_escaped_words(
        "url", layer.content, PERCENT_ESCAPE, lambda escape: chr(int(escape[0][1:], 16))
    )
    yield from _decode_escaped_words(
        "unicode", layer.content, UNICODE_ESCAPE, _decode_unicode_escape
    )
    yield from _decode_base64_runs(layer.content)


def _decode_escaped_words(
    encoding: str, content: str, pattern: re.Pattern, decode: Callable
) -> Iterator[Decoded]:
    """Decode escape sequences along with the surrounding words, because a secret may be only partially escaped."""
    match = pattern.search(content)
    while match:
        start = WORDS_BEFORE.match(content, 0, match.start()).start()
        end = match.end()
        while match and match.start() <= end:
            match = pattern.search(content, end)
            end = WORDS_AFTER.match(content, end).end()
        yield encoding, *_substitute_with_offsets(content, start, end, pattern, decode)


def _substitute_with_offsets(
    content: str, start: int, end: int, pattern: re.Pattern, decode: Callable
) -> tuple[str, Callable]:
    """Replace each match in a span with at most one character. Return the result and a span mapping to ``content``."""
    pieces = []
    positions = []
    shifts = [start]
    cursor = start
    for match in pattern.finditer(content, start, end):
        replacement = decode(match)
        pieces += content[cursor : match.start()], replacement
        positions.append(match.start() - shifts[-1])
        shifts.append(shifts[-1] + len(match[0]) - len(replacement))
        cursor = match.end()

    def to_content(first: int, last: int) -> Span:
        return (
            first + shifts[bisect_left(positions, first)],
            last + shifts[bisect_left(positions, last)],
        )

    return "".join([*pieces, content[cursor:end]]), to_content


def _decode_unicode_escape(escape: re.Match) -> str:
    if escape["hex"] or escape["decimal"]:
        code_point = (
            int(escape["hex"].strip("\\%uUxX&#;"), 16)
            if escape["hex"]
            else int(escape["decimal"])
        )
        return chr(code_point) if code_point <= sys.maxunicode else "\ufffd"
    if escape["named"]:
        return html.unescape(escape["named"])
    return (
        unicodedata.normalize("NFKC", escape["wide"])
        if escape["wide"]
        else escape["quoted"] or ""
    )


def _decode_base64_runs(content: str) -> Iterator[Decoded]:
    """Decode each Base64 run at all four alignments, since it may be prefixed with unrelated characters."""
    for match in BASE64_RUN.finditer(content):
        encoded, to_content = _substitute_with_offsets(
            content, *match.span(), LINE_BREAK, lambda _: ""
        )
        for skipped in range(4):
            aligned = encoded[skipped:].rstrip("=")
            data = base64.urlsafe_b64decode(
                aligned[: len(aligned) - (len(aligned) % 4 == 1)] + "=="
            )
            yield "base64", data.decode("latin-1"), partial(
                _base64_span, to_content, skipped
            )


def _base64_span(
    to_content: Callable[[int, int], Span], skipped: int, first: int, last: int
) -> Span:
    return to_content(skipped + first * 4 // 3, skipped + (last * 4 + 2) // 3)


def _decompress_stream(
    layer: Layer, header: re.Match, budget: _DecompressionBudget
) -> Generator[Decoded, None, int]:
    """Yield a stream's decompressed content in overlapping chunks, and return the stream's end offset.

    Any span in a chunk maps to all compressed input read so far. A corrupt stream yields the data before the error.
    """
    stream, buffer = (
        _StreamDecompressor(header.lastgroup, layer.content, header.start()),
        bytearray(),
    )

    def make_chunk(end: int, is_opaque: bool, is_cut: bool) -> Decoded:
        return (
            header.lastgroup,
            buffer.decode("latin-1"),
            lambda *_: (header.start(), end),
            is_opaque,
            is_cut,
        )

    for block in stream:
        budget.left -= len(block)
        if budget.left < 0:
            break
        if len(buffer) >= CHUNK_BYTES:
            yield make_chunk(stream.place, is_opaque=False, is_cut=True)
            del buffer[:-CHUNK_OVERLAP]
        buffer += block
    is_opaque = (
        budget.left < 0
        or stream.lacks_memory
        or (stream.lacks_input and layer.may_go_on())
    )
    end = len(layer.content) if is_opaque else max(stream.place, header.end())
    yield make_chunk(end, is_opaque, is_cut=False)
    return end


class _StreamDecompressor:
    """Decompresses a stream in bounded blocks, tracking the read offset (``place``) and why it stopped early."""

    def __init__(self, kind: str, content: str, start: int):
        self.kind = kind
        self.content = content
        self.place = start
        self.lacks_memory = self.lacks_input = False

    def __iter__(self) -> Iterator[bytes]:
        decompressor = self._decompressor()
        # Zstandard accepts no output limit, but one input step cannot produce more than about 8 MB.
        limit_args = () if self.kind == "zstd" else (CHUNK_BYTES,)
        try:
            while self.place < len(self.content) and not decompressor.eof:
                compressed = self.content[
                    self.place : self.place + INFLATE_STEP
                ].encode("latin-1", errors="replace")
                block = decompressor.decompress(compressed, *limit_args)
                self.place += len(compressed)
                yield block
                while limit_args and len(block) == CHUNK_BYTES and not decompressor.eof:
                    yield (
                        block := decompressor.decompress(
                            getattr(decompressor, "unconsumed_tail", b""), *limit_args
                        )
                    )
            self.place, self.lacks_input = (
                self.place - len(decompressor.unused_data),
                not decompressor.eof,
            )
        except (
            zlib.error,
            lzma.LZMAError,
            zstandard.ZstdError,
            OSError,
            MemoryError,
        ) as error:
            self.lacks_memory = "memory" in repr(error).lower()

    def _decompressor(self) -> object:
        if self.kind in ("gzip", "zlib"):
            return zlib.decompressobj(
                zlib.MAX_WBITS + (16 if self.kind == "gzip" else 0)
            )
        if self.kind == "zstd":
            return zstandard.ZstdDecompressor(
                max_window_size=MAX_WINDOW_SIZE
            ).decompressobj()
        return (
            bz2.BZ2Decompressor()
            if self.kind == "bzip2"
            else lzma.LZMADecompressor(memlimit=MAX_WINDOW_SIZE)
        )
