"""Byte-level BPE vocabularies, and pre-tokenization of texts into the words within which merges apply."""

from __future__ import annotations

import json
import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from modelyard.llm.batches import to_byte_buffer, from_byte_buffer

# The number of phrases cached per worker, and the maximum length in characters of a cached phrase.
PHRASE_CACHE_SIZE = 2**19
MAX_CACHED_PHRASE_LENGTH = 48

# Vocabulary files map these bytes to the same code point, and the remaining bytes, in order, to U+0100 onwards.
_PRINTABLE = [
    *range(ord("!"), ord("~") + 1),
    *range(ord("¡"), ord("¬") + 1),
    *range(ord("®"), ord("ÿ") + 1),
]
_UNICODE_TO_BYTE = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE)), start=256))

_ASCII_SPACE = b" \t\n\v\f\r"
# The UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes by id, merges as (left, right, merged) ids in rank order, and special token ids."""

    tokens: list[bytes]
    merges: list[tuple[int, int, int]]
    specials: dict[str, int]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a ``tokenizers`` JSON file. The file only needs to exist on the driver."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer with the standard word pattern."
            )
        ids = config["model"]["vocab"]
        specials = {added["content"]: added["id"] for added in config["added_tokens"]}
        id_to_bytes = {
            token_id: _token_to_bytes(token)
            for token, token_id in ids.items()
            if token not in specials
        }
        id_to_bytes |= {token_id: text.encode() for text, token_id in specials.items()}
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        return cls(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            merges,
            specials,
        )

    def with_specials(self, special_tokens: Iterable[str]) -> Vocabulary:
        """Return a copy with additional special tokens, assigned ids after the last existing one."""
        new_tokens = [text for text in special_tokens if text not in self.specials]
        ids = {
            text: token_id for token_id, text in enumerate(new_tokens, len(self.tokens))
        }
        return replace(
            self,
            tokens=[*self.tokens, *map(str.encode, new_tokens)],
            specials=self.specials | ids,
        )

    def byte_ids(self) -> list[int]:
        """Return the token id of each byte value."""
        ids = {
            token[0]: token_id
            for token_id, token in enumerate(self.tokens)
            if len(token) == 1
        }
        return [ids[byte] for byte in range(256)]


class Phrases(NamedTuple):
    """Dictionary-encoded phrases: text i is the concatenation of ``distinct[codes[bounds[i] : bounds[i + 1]]]``."""

    distinct: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray


class PreTokenizer:
    """Splits texts into phrases and then words, so that Python handles each unique phrase once, not every word."""

    def __init__(self, specials: dict[str, int]):
        self.specials = specials
        self.special = re.compile(
            f"({'|'.join(map(re.escape, sorted(specials, key=len, reverse=True))) or '(?!)'})"
        )
        self.standard = ByteLevel(add_prefix_space=False)
        special_bytes = "".join(specials).encode()
        self.is_space = _byte_mask(_ASCII_SPACE) & ~_byte_mask(special_bytes)
        self.opens_word = ~_byte_mask(
            _ASCII_SPACE
            + _UNICODE_SPACE_LEAD_BYTES
            + bytes(text.encode()[0] for text in specials)
        )
        self.is_letter = _byte_mask(byte for byte in range(128) if chr(byte).isalpha())
        self.is_mark = _byte_mask(string.punctuation.encode()) & ~_byte_mask(
            special_bytes
        )

    def phrases(self, texts: pa.Array) -> Phrases:
        """Split texts into phrases, only at positions that are word boundaries in any context.

        These are before the whitespace character that precedes a word, after it unless it is a plain space, and between
        a letter and a punctuation mark.
        """
        data, offsets = to_byte_buffer(texts)
        current_bytes, next_bytes = data[:-1], data[1:]
        is_boundary = np.zeros(len(data) + 2, bool)
        is_boundary[: len(current_bytes)] = (
            self.is_space[current_bytes] & self.opens_word[next_bytes]
        )
        # Ignore the lookahead at a text's last byte, since the next byte belongs to another text.
        is_boundary[offsets - 1] = False
        is_standalone = is_boundary[: len(current_bytes)] & (current_bytes != ord(" "))
        is_boundary[1 : len(current_bytes) + 1] |= is_standalone | (
            self.is_letter[current_bytes] & self.is_mark[next_bytes]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = from_byte_buffer(data, boundaries).dictionary_encode()
        unique_phrases = encoded.dictionary.cast(pa.large_string()).to_numpy(
            zero_copy_only=False
        )
        return Phrases(
            unique_phrases,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def words(self, phrase: str) -> Iterable[bytes | int]:
        """Split a phrase into words as bytes. Special tokens are returned as their ids."""
        return (
            (phrase.encode(),)
            if phrase.removeprefix(" ").isalpha()
            else self._mixed_words(phrase)
        )

    def _mixed_words(self, phrase: str) -> Iterator[bytes | int]:
        for part in self.special.split(phrase):
            if part in self.specials:
                yield self.specials[part]
            else:
                yield from (
                    _token_to_bytes(word)
                    for word, _ in self.standard.pre_tokenize_str(part)
                )


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *[
            added[option]
            for added in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ],
    ]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )
