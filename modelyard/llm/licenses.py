"""Detect licences by hashing their normalised text, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    array_position,
    broadcast,
    col,
    collect_set,
    concat,
    flatten,
    inline,
    least,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from modelyard.functions.columns import ColumnLike, typed_literal, let
from modelyard.llm.batches import sanitise_text
from modelyard.llm.license_texts import (
    CATEGORIES,
    OTHER_TERMS,
    PROPRIETARY,
    known_digests,
    known_texts,
)
from modelyard.runtime import materialize

# Maps spelling variants that do not change a licence's meaning to their canonical form, with spaces removed.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}
# Patterns for a line's leading comment markers, if any, and for the start of a copyright notice.
_LINE_PREFIX = r"(?md)^[^\p{L}\p{N}\n(©]*+"
_COPYRIGHT = r"(?:copyright\h*+(?:\(c\)|[©\d\[<{])|\(c\)\h*+\d|©)"
# Keywords for usage restrictions and other licence terms. Assumed not to appear in a copyright holder's name.
_RESTRICTION_KEYWORDS = r"not?|never|only|except|(?:non-?)?commercial|forbidden|prohibited|confidential|proprietary"
_LICENSE_KEYWORDS = r"all rights|licen[sc]\w+|permi\w+|(?:re)?distribut\w+|released|everyone|this|is|are|may|must|shall|use"
# Matches a copyright notice's years and holder, or a list item number.
_COPYRIGHT_OR_LIST_NUMBER = rf"{_LINE_PREFIX}(?:{_COPYRIGHT}.{{0,200}}?(?=\h(?:{_RESTRICTION_KEYWORDS}|{_LICENSE_KEYWORDS})\b|$)|\d{{1,2}}[.)](?=\h))"
_RESTRICTED_COPYRIGHT = (
    rf"{_LINE_PREFIX}{_COPYRIGHT}.{{0,200}}?\h(?:{_RESTRICTION_KEYWORDS})\b"
)
# Matches the standard clauses that name the copyright holder, after spaces are removed.
_NAMED_HOLDER = r"(neitherthenames?of|softwareisprovidedby|innoeventshall).{1,150}?(maybeused|asisand|beliable)"
# An embedded licence starts at a paragraph containing one of these keywords and spans at most this many paragraphs.
_OPENING_WORDS = "licens|permi|rightsreserved"
MOST_PARAGRAPHS = 10
# Matches the variants of a notice's "licensed under" prefix, after spaces are removed.
_NOTICE_OPENING = (
    r"^(?:this(?:work|file|project|software|code|content)is)?"
    r"(?:licensed|released|distributed|published|available)under(?:thetermsof)?(?:the|a(?=creative|cc))?"
)
# A digest takes about 100 bytes in a hash table, so this many are safe to broadcast on any cluster.
MAX_BROADCAST_DIGESTS = 100_000


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue: ``license``, ``category``, and ``text`` or, for long licences, only ``digest``."""
    entries = [
        dict(zip(("license", "category", "text"), entry)) for entry in known_texts()
    ]
    entries += [
        dict(zip(("license", "category", "digest"), entry)) for entry in known_digests()
    ]
    catalogue = typed_literal(
        entries,
        "array<struct<license:string,category:string,text:string,digest:string>>",
    )
    return spark.range(1, numPartitions=1).select(inline(catalogue))


def canonical_lines(text: ColumnLike) -> Column:
    """Normalise case and spelling, and strip copyright notices, list numbers, punctuation and spaces."""
    stripped = regexp_replace(lower(sanitise_text(text)), _COPYRIGHT_OR_LIST_NUMBER, "")
    normalised = regexp_replace(stripped, r"[^a-z\p{L}\p{N}\n&]++", "")
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        normalised = replace(normalised, lit(variant), lit(canonical))
    return normalised


def canonical_digest(lines: ColumnLike) -> Column:
    """Return the SHA-256 of ``canonical_lines`` output, ignoring newlines, holder names and notice prefix variants."""
    without_holder = regexp_replace(replace(lines, lit("\n")), _NAMED_HOLDER, "$1$2")
    return sha2(regexp_replace(without_holder, _NOTICE_OPENING, "licensedunder"), 256)


def scan_licenses(
    df: DataFrame,
    catalogue: DataFrame | None = None,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per id with its ``licenses``, their strictest ``category``, and the full-text ``digest``.

    If the full text is a known licence or notice, ``is_license`` is true. Otherwise its lines, paragraphs and spans of
    consecutive paragraphs are looked up, which detects embedded licences in texts of any length. Only exact canonical
    matches count, so a licence with a modified clause is not mistaken for the original. A restriction on a copyright
    line is reported as ``OTHER_TERMS``, and "All rights reserved" is reported only if no licence is found.

    Null and empty texts match nothing; without a match the category is null. Rows with the same id, including null,
    are merged into one document with the union of their licences and the smallest digest. Other columns are ignored,
    and an empty input gives an empty result. The text column is never shuffled.
    """
    digest_lookup = _build_digest_lookup(
        known_licenses(df.sparkSession) if catalogue is None else catalogue
    )
    is_restricted = (
        lower(sanitise_text(text)).rlike(_RESTRICTED_COPYRIGHT).alias("is_restricted")
    )
    normalised_df = df.select(
        col(id_column).alias("id"), canonical_lines(text).alias("lines"), is_restricted
    )
    passage_array = concat(
        array("lines"),
        let(split("lines", "\n\n+"), _candidate_passages),
        split("lines", "\n"),
    )
    passages = normalised_df.select(
        "id", "is_restricted", posexplode(passage_array)
    ).withColumn("digest", canonical_digest("col"))

    is_full_text = col("pos") == 0
    is_match = col("license").isNotNull()
    match = _license_match_struct(col("license"), col("category"))
    other_terms = _license_match_struct(lit(OTHER_TERMS), lit("restricted"))
    passages_by_id = (
        passages.join(digest_lookup, "digest", "left")
        .filter(is_full_text | is_match)
        .groupBy("id")
    )
    matches_df = passages_by_id.agg(
        F.min(when(is_full_text, col("digest"))).alias("digest"),
        collect_set(when(is_full_text & is_match, match)).alias("entire"),
        collect_set(when(is_match, match)).alias("any"),
        collect_set(when(col("is_restricted"), other_terms)).alias("other"),
    )
    is_license = F.size("entire") > 0
    non_proprietary = F.filter("any", lambda entry: entry["license"] != PROPRIETARY)
    embedded_matches = concat(
        when(F.size(non_proprietary) > 0, non_proprietary).otherwise(col("any")),
        "other",
    )
    matches = when(is_license, col("entire")).otherwise(embedded_matches)
    return matches_df.select(
        col("id").alias(id_column),
        sort_array(array_distinct(matches["license"])).alias("licenses"),
        array_min(matches)["category"].alias("category"),
        is_license.alias("is_license"),
        "digest",
    )


def _build_digest_lookup(catalogue: DataFrame) -> DataFrame:
    """Build a lookup table of ``digest``, ``license`` and ``category``, with a broadcast or shuffle hash join hint."""
    precomputed_digest = col("digest") if "digest" in catalogue.columns else lit(None)
    digest = (
        when(col("lines").rlike(r"[^\n]"), canonical_digest("lines"))
        .otherwise(precomputed_digest)
        .alias("digest")
    )
    digests = catalogue.withColumn("lines", canonical_lines("text")).select(
        digest, "license", "category"
    )
    lookup = materialize(digests.dropna(subset="digest").distinct())
    return (
        broadcast(lookup)
        if lookup.count() <= MAX_BROADCAST_DIGESTS
        else lookup.hint("shuffle_hash")
    )


def _candidate_passages(paragraphs: Column) -> Column:
    """Return each paragraph, unless it is the whole text, and the multi-paragraph spans that could be a licence."""

    def build_spans(paragraph: Column, index: Column) -> Column:
        max_size = when(paragraph.rlike(_OPENING_WORDS), MOST_PARAGRAPHS).otherwise(1)
        sizes = sequence(lit(1), least(max_size, F.size(paragraphs) - index))
        return transform(
            sizes, lambda size: array_join(F.slice(paragraphs, index + 1, size), "")
        )

    return when(
        F.size(paragraphs) > 1, flatten(transform(paragraphs, build_spans))
    ).otherwise(array())


def _license_match_struct(identifier: Column, category: Column) -> Column:
    """Build a match struct that sorts from most to least restrictive. Unknown categories sort first."""
    permissiveness = array_position(lit(list(reversed(CATEGORIES))), category)
    return struct(
        permissiveness.alias("leniency"),
        category.alias("category"),
        identifier.alias("license"),
    )
