"""Find record boundaries in CSV files with multiline quoted fields, so that one file can be read in parallel.

A newline ends a record if and only if an even number of quotes precede it in the file. Spark reads lines in byte-range
splits. The first pass counts quotes per split to find the splits that start inside a quoted field. The second pass
assembles each split's lines into records. Only fragments of records that cross split boundaries are shuffled.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    lit,
    octet_length,
    replace,
    sort_array,
    struct,
    xxhash64,
)

from modelyard.runtime import stash

FRAGMENT_SCHEMA = (
    "file string, block bigint, text binary, opens boolean, closes boolean, line bigint"
)
# A quoted field with doubled inner quotes, or a field with no quotes. Spark's per-record parser also stops at U+FFFF.
_FIELD_PATTERN = r'(?:"(?:[^"\uffff]++|"")*+"|[^",\r\n\uffff]*+)'
VALID_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def read_records(spark: SparkSession, path: str | list[str]) -> DataFrame | None:
    """Read each non-blank ``record``, with an ``origin`` sort key and ``is_first`` marking each file's first record.

    Return None if a quote appears in an unquoted field or is never closed, since quote parity is then unreliable.
    """
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "value AS text",
    )
    splits_inside_quotes = spark.sparkContext.broadcast(
        _find_splits_inside_quotes(lines_df)
    )
    keyed_df = lines_df.select(
        "file",
        "block",
        xxhash64("file", "block").alias("range"),
        col("text").cast("binary"),
    )
    fragments_df = stash(
        keyed_df.mapInArrow(
            lambda batches: _assemble_records(batches, splits_inside_quotes.value),
            FRAGMENT_SCHEMA,
        )
    )

    # Each split has at most two boundary-crossing fragments, and each record has at most one fragment per split.
    record_number = count_if("opens").over(
        Window.partitionBy("file").orderBy("block", "line")
    )
    fragments_by_record = (
        fragments_df.filter("NOT (opens AND closes)")
        .withColumn("number", record_number)
        .groupBy("file", "number")
    )
    reassembled_df = fragments_by_record.agg(
        sort_array(collect_list(struct("block", "line", "text"))).alias("parts")
    ).selectExpr(
        "file",
        "parts[0].block",
        "parts[0].line",
        "array_join(CAST(parts.text AS array<string>), '\\n')",
    )
    complete_df = (
        fragments_df.filter("opens AND closes")
        .selectExpr("file", "block", "line", "string(text) AS text")
        .union(reassembled_df)
    )
    record_expr = (
        "if(endswith(text, '\\r'), left(text, length(text) - 1), text) AS record"
    )
    records_df = complete_df.selectExpr(
        record_expr,
        "block = 0 AND line = 0 AS is_first",
        "struct(file, block, line) AS origin",
    )
    return (
        records_df
        if records_df.filter(~col("record").rlike(VALID_RECORD_PATTERN)).count() == 0
        else None
    )


def _find_splits_inside_quotes(lines_df: DataFrame) -> set[int]:
    """Collect the hashes of splits that start inside a quoted field.

    At most one integer per split is collected, which is less than the driver already holds to plan the scan.
    """
    quote_count = octet_length("text") - octet_length(replace("text", lit('"')))
    counts_df = lines_df.groupBy("file", "block").agg(
        F.sum(quote_count).alias("quotes")
    )
    preceding_quotes = F.sum("quotes").over(
        Window.partitionBy("file").orderBy("block")
    ) - col("quotes")
    splits_df = (
        counts_df.withColumn("before", preceding_quotes)
        .filter("before % 2 = 1")
        .select(xxhash64("file", "block"))
    )
    return set(splits_df.toArrow().column(0).to_pylist())


def _assemble_records(
    batches: Iterator[pa.RecordBatch], splits_inside_quotes: set[int]
) -> Iterator[pa.RecordBatch]:
    """Yield the record fragments of each split in a partition, numbered in ``line`` after dropping blank records."""
    chunks = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["range"]).run_ends.to_pylist()]
        )
    )
    for split_hash, split_chunks in groupby(
        chunks, lambda chunk: chunk["range"][0].as_py()
    ):
        offset = 0
        for fragments in _assemble_split_records(
            split_chunks, split_hash in splits_inside_quotes
        ):
            is_blank = pc.and_(
                pc.is_in(fragments["text"], pa.array([b"", b"\r"])), fragments["closes"]
            )
            non_blank = fragments.filter(pc.invert(is_blank))
            yield non_blank.append_column(
                "line", pa.array(np.arange(offset, offset + len(non_blank)))
            )
            offset += len(non_blank)


def _assemble_split_records(
    chunks: Iterator[pa.RecordBatch], in_quotes: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the records of one split. The first may start in an earlier split, and the last may end in a later one."""
    pending_lines, opens = [], not in_quotes
    for chunk in chunks:
        in_quotes_after_line = (
            in_quotes + np.cumsum(pc.count_substring(chunk["text"], '"'))
        ) % 2 == 1
        end_offsets = np.flatnonzero(~in_quotes_after_line) + 1
        in_quotes = in_quotes_after_line[-1]
        if len(end_offsets):
            yield _build_fragments(
                chunk,
                [*pending_lines, chunk["text"]],
                end_offsets + sum(map(len, pending_lines)),
                opens,
                closes=True,
            )
            pending_lines = [chunk["text"][end_offsets[-1] :]]
            opens = True
        else:
            pending_lines.append(chunk["text"])
    if in_quotes:
        yield _build_fragments(
            chunk,
            pending_lines,
            np.array([sum(map(len, pending_lines))]),
            opens,
            closes=False,
        )


def _build_fragments(
    chunk: pa.RecordBatch,
    lines: list[pa.Array],
    end_offsets: np.ndarray,
    opens: bool,
    closes: bool,
) -> pa.RecordBatch:
    """Concatenate lines into one fragment per end offset. Every fragment after the first starts a new record."""
    grouped_lines = pa.ListArray.from_arrays(
        np.insert(end_offsets, 0, 0).astype(np.int32), pa.concat_arrays(lines)
    )
    return pa.record_batch(
        {
            "file": pa.repeat(chunk["file"][0], len(end_offsets)),
            "block": pa.repeat(chunk["block"][0], len(end_offsets)),
            "text": pc.binary_join(grouped_lines, b"\n"),
            "opens": opens | (np.arange(len(end_offsets)) > 0),
            "closes": np.full(len(end_offsets), closes),
        }
    )
