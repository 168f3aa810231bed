"""Detect and redact credentials, including those nested in URL, Unicode, base64 or compression layers."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from modelyard.llm.batches import map_column, sanitise_text
from modelyard.llm.decoding import (
    MAX_DECOMPRESSED_BYTES,
    OUTER_ENCODINGS,
    Layer,
    decode_layers,
)


class SecretRule(NamedTuple):
    """A detection rule. The pattern's only capture group is the secret, and ``shortest`` is its minimum length."""

    kind: str
    pattern: re.Pattern
    shortest: int


# Values assigned to sensitive key names, cloud access key ids, and long hexadecimal keys.
SECRET_RULES = (
    SecretRule(
        "assign",
        re.compile(
            r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII,
        ),
        8,
    ),
    SecretRule("access", re.compile("(AKIA[A-Z0-9]+)"), 16),
    SecretRule("hex", re.compile("([0-9a-f]{32,})"), 32),
)
OPAQUE = "opaque"
SECRET_KINDS = (*[rule.kind for rule in SECRET_RULES], OPAQUE)
SECRETS_TYPE = "array<struct<kind:string,start:int,end:int,encodings:array<string>>>"

_PREFILTER_PATTERN = "|".join(
    pattern.pattern
    for pattern in [*[rule.pattern for rule in SECRET_RULES], *OUTER_ENCODINGS]
)


class SecretMatch(NamedTuple):
    """A secret's end-exclusive span in code points of the original text. Excludes the key name by default."""

    kind: str
    start: int
    end: int
    encodings: list[str]


def scan_secrets(
    df: DataFrame,
    text: str = "text",
    output_column: str = "secrets",
    max_inflated: int | None = MAX_DECOMPRESSED_BYTES,
    whole_matches: bool = False,
) -> DataFrame:
    """Add an array of ``SecretMatch`` structs for each text, sorted by start and then kind, without a shuffle.

    Plaintext secrets have empty ``encodings``. There is no limit on text length or decoding depth. Content that cannot
    be fully decompressed, such as when a text's streams exceed ``max_inflated`` bytes, is reported as ``opaque`` so
    that nothing is silently skipped. Null or empty texts have no secrets. All rows are preserved, including duplicates,
    and empty input gives an empty result. An existing ``output_column`` is replaced.

    With ``whole_matches``, each span covers the full regex match, so an assignment's span includes the key name.
    """
    secrets = _map_with_prefilter(
        lambda value: find_secrets(value, max_inflated, whole_matches),
        [],
        SECRETS_TYPE,
        text,
    )
    return df.withColumn(output_column, secrets)


def redact_secrets(
    df: DataFrame,
    text: str = "text",
    mask: str = "[SECRET]",
    max_inflated: int | None = MAX_DECOMPRESSED_BYTES,
) -> DataFrame:
    """Replace every ``scan_secrets`` match in ``text`` with ``mask``, merging overlapping spans.

    All rows and other columns are preserved. Texts without secrets, including null and empty ones, are unchanged.
    """
    redacted = _map_with_prefilter(
        lambda value: _redact(value, find_secrets(value, max_inflated), mask),
        None,
        "string",
        text,
    )
    return df.withColumn(text, coalesce(redacted, col(text)))


def find_secrets(
    text: str,
    max_inflated: int | None = MAX_DECOMPRESSED_BYTES,
    whole_matches: bool = False,
) -> list[SecretMatch]:
    """Find secrets in all decoded layers of a text, deduplicating matches by keeping the shallowest layer."""
    matches = {}
    for layer in decode_layers(text, max_inflated):
        for secret in _scan_layer(layer, whole_matches):
            match_key = secret.start, SECRET_KINDS.index(secret.kind), secret.end
            matches[match_key] = min(
                matches.get(match_key, secret), secret, key=lambda s: len(s.encodings)
            )
    return [matches[match_key] for match_key in sorted(matches)]


def _scan_layer(layer: Layer, whole_matches: bool) -> Iterator[SecretMatch]:
    if layer.is_opaque:
        yield SecretMatch(
            OPAQUE, *layer.locate(0, len(layer.content)), layer.encodings()
        )
    for rule in SECRET_RULES:
        for match in rule.pattern.finditer(layer.content):
            if len(match[1]) >= rule.shortest:
                yield SecretMatch(
                    rule.kind,
                    *layer.locate(*match.span(0 if whole_matches else 1)),
                    layer.encodings()
                )


def _redact(text: str, secrets: list[SecretMatch], mask: str) -> str | None:
    parts, last_end = [], 0
    for _, start, end, _ in secrets:
        if start >= last_end:
            parts += text[last_end:start], mask
        last_end = max(last_end, end)
    return "".join([*parts, text[last_end:]]) if parts else None


def _map_with_prefilter(
    func: Callable[[str], object], default: object, return_type: str, text: str
) -> Column:
    """Apply ``func`` after a vectorised regex prefilter. Texts with no secret and nothing to decode get ``default``."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def kernel(texts: pa.Array) -> pa.Array:
        results = [default] * len(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        ).to_pylist():
            results[row] = func(texts[row].as_py())
        return pa.array(results, arrow_type)

    return map_column(kernel, return_type, sanitise_text(text))
