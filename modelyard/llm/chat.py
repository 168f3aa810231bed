"""Format conversations of typed content parts as training text with a loss mask.

Each turn is rendered as ``<|im_start|>role``, a newline, its newline-separated parts, and ``<|im_end|>``.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    greatest,
    length,
    lit,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from modelyard.functions.columns import ColumnLike, as_column
from modelyard.llm.batches import sanitise_text
from modelyard.llm.token_counts import token_count
from modelyard.llm.vocabulary import Vocabulary
from modelyard.operators.joins import join_lookup
from modelyard.runtime import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}


def content_part(kind: str, **fields: ColumnLike) -> Column:
    """Build a content part struct: ``text``, or a ``uri`` with image size, audio ``seconds`` or document ``pages``."""
    values = {"type": lit(kind)} | {
        name: as_column(value) for name, value in fields.items()
    }
    return struct(
        *[
            values.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        ]
    )


def escape(text: Column) -> Column:
    """Insert an extra backslash between ``<`` and ``|`` so that input text cannot inject a special token."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


@dataclass(frozen=True)
class PartVisitor:
    """Converts each content part to a struct of its template ``text`` and ``attachment`` metadata.

    The settings determine how many tokens a model's encoders expand a placeholder to. An attachment whose size is
    missing or not positive defaults to ``unmeasured_tokens``. Override a method for a model that counts differently.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 768
    unmeasured_tokens: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type, treating a null type as text and an unknown type as a document."""
        kind = coalesce(part["type"], lit("text"))
        return (
            when(kind == "text", self.visit_text(part))
            .when(kind == "image", self.visit_image(part))
            .when(kind == "audio", self.visit_audio(part))
            .otherwise(self.visit_document(part))
        )

    def visit_text(self, part: Column) -> Column:
        null_attachment = lit(None).cast("struct<type:string,uri:string,tokens:bigint>")
        return struct(
            escape(sanitise_text(part["text"])).alias("text"),
            null_attachment.alias("attachment"),
        )

    def visit_image(self, part: Column) -> Column:
        grid_w, grid_h = (
            ceil(greatest(part[dim], lit(0)) / self.patch_pixels)
            for dim in ("width", "height")
        )
        return self.placeholder("image", part, grid_w * grid_h)

    def visit_audio(self, part: Column) -> Column:
        seconds = when(part["seconds"].between(0, 2**31), part["seconds"])
        return self.placeholder("audio", part, ceil(seconds * self.tokens_per_second))

    def visit_document(self, part: Column) -> Column:
        return self.placeholder(
            "document", part, part["pages"].cast("bigint") * self.tokens_per_page
        )

    def placeholder(self, kind: str, part: Column, tokens: Column) -> Column:
        n_tokens = (
            when(tokens > 0, tokens).otherwise(self.unmeasured_tokens).cast("bigint")
        )
        attachment = struct(
            lit(kind).alias("type"), part["uri"].alias("uri"), n_tokens.alias("tokens")
        )
        return struct(
            lit(PLACEHOLDERS[kind]).alias("text"), attachment.alias("attachment")
        )


def format_chats(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    loss_roles: Sequence[str] = ("assistant",),
    segment_turns: int = 1_000,
) -> DataFrame:
    """Apply the chat template to rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (a ``content_part`` array).

    The result has ``conv_id``, ``segment``, ``n_turns``, ``text``, ``loss_spans`` (code points, end exclusive)
    covering the content of ``loss_roles`` turns, and ``attachments`` in placeholder order. A conversation normally
    produces one row with a null ``segment``. One with more than ``segment_turns`` turns is distributed across tasks
    and split at turn boundaries into several rows, which should be read in ``segment`` order.

    Turns are sorted by number (nulls first), then by role and content; duplicate rows are kept as separate turns. A
    null role, text or parts array is treated as empty, and rows with a null ``conv_id`` form one conversation. Text
    is never truncated. Other columns are ignored, and empty input produces an empty result.
    """
    flattened = turns.select(
        "conv_id",
        "turn",
        sanitise_text("role").alias("role"),
        coalesce(transform("parts", lambda part: visitor.visit(part)), array()).alias(
            "pieces"
        ),
    )
    rendered = _with_turn_buckets(flattened, segment_turns).select(
        "conv_id",
        "stretch",
        "turn",
        "role",
        array_join("pieces.text", "\n").alias("body"),
        transform(
            array_compact("pieces.attachment"),
            lambda x: x.withField("turn", col("turn")),
        ).alias("held"),
    )

    header = concat(lit(TURN_START), url_encode("role"), lit("\n"))
    text = concat(header, "body", lit(TURN_END + "\n"))
    turn_window = Window.partitionBy("conv_id", "stretch").orderBy(
        "turn", "role", "body", "held"
    )
    offset = F.sum(length(text)).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - length(text)
    segment_index = floor((row_number().over(turn_window) - 1) / segment_turns)
    with_offsets = rendered.withColumns({"offset": offset, "run": segment_index})

    body_start = col("offset") + length(header)
    body_span = struct(
        body_start.alias("start"), (body_start + length("body")).alias("end")
    )
    loss_span = when(col("role").isin(*loss_roles), body_span)
    turn = struct("offset", text.alias("text"), loss_span.alias("loss"), "held")
    segments = with_offsets.groupBy("conv_id", "stretch", "run").agg(
        sort_array(collect_list(turn)).alias("turns"), F.min("offset").alias("origin")
    )

    def to_relative_span(span: Column) -> Column:
        return struct(
            *[
                (span[bound] - col("origin")).cast("int").alias(bound)
                for bound in ("start", "end")
            ]
        )

    return segments.select(
        "conv_id",
        when(col("stretch").isNotNull(), struct("stretch", "run")).alias("segment"),
        size("turns").cast("bigint").alias("n_turns"),
        array_join("turns.text", "").alias("text"),
        transform(array_compact("turns.loss"), to_relative_span).alias("loss_spans"),
        flatten("turns.held").alias("attachments"),
    )


def count_chat_tokens(chats: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``n_tokens``, counting each turn marker as one token and each placeholder at its expanded size."""
    chat_vocabulary = vocabulary.with_specials(
        [TURN_START, TURN_END, *PLACEHOLDERS.values()]
    )
    extra_tokens = aggregate(
        "attachments", lit(0).cast("bigint"), lambda acc, x: acc + x["tokens"] - 1
    )
    return chats.withColumn(
        "n_tokens",
        token_count(chats.sparkSession, chat_vocabulary, "text") + extra_tokens,
    )


def parse_turns(text: ColumnLike) -> Column:
    """Parse formatted text into an array of turns, each with its ``role`` and unescaped ``text``."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, "\n", 1)
        body = substr(substring_index(turn, TURN_END, 1), length(role) + 2)
        return struct(url_decode(role).alias("role"), unescape(body).alias("text"))

    return transform(array_remove(split(text, re.escape(TURN_START)), ""), parse_turn)


def extract_loss_text(text: ColumnLike, loss_spans: ColumnLike) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated."""

    def extract_span(span: Column) -> Column:
        return unescape(
            substr(as_column(text), span["start"] + 1, span["end"] - span["start"])
        )

    return array_join(transform(loss_spans, extract_span), "")


def _with_turn_buckets(turns: DataFrame, bucket_size: int) -> DataFrame:
    """Add ``stretch``: the turn number's bucket in conversations of more than ``bucket_size`` turns, otherwise null."""
    turn_counts = turns.groupBy("conv_id").count()
    long_chats = materialize(turn_counts.filter(col("count") > bucket_size))
    bucket = coalesce(floor(col("turn") / bucket_size), lit(-(2**63)))
    return join_lookup(turns, long_chats, ["conv_id"]).withColumn(
        "stretch", when(col("count").isNotNull(), bucket)
    )
