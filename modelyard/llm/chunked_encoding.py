"""Encode texts of any length as byte-level BPE ids, in overlapping chunks, and decode the ids to bytes."""

from collections.abc import Iterator, Sequence
from functools import cached_property, partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    to_json,
)

from modelyard.functions.columns import ColumnLike, as_column
from modelyard.llm.batches import (
    to_byte_buffer,
    from_byte_buffer,
    map_column,
    cache_per_worker,
    sanitise_text,
)
from modelyard.llm.ranks import PieceIdCache, Ranks
from modelyard.llm.stitching import Chunk, piece_lengths, stitch_chunks


class ChunkedTokenizer:
    """Tokenises text in chunks that start every ``chunk_chars`` code points and overlap by ``overlap``.

    Chunks are pre-tokenised in separate tasks, stitched where their pre-token boundaries align, and encoded piece by
    piece. The ids do not depend on either size. A text that fits in one chunk needs no stitching and is never shuffled.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Ranks,
        chunk_chars: int = 2**15,
        overlap: int = 256,
    ):
        if chunk_chars < 1 or overlap < 0:
            raise ValueError(
                "Chunks need at least one character, and an overlap that is not negative."
            )
        self.chunk_chars = chunk_chars
        self.overlap = overlap
        self.kernels = cache_per_worker(spark, partial(_WorkerKernels, ranks))

    def encode(
        self, df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each row's id and the token ``ids`` of its full text. Special tokens are encoded as ordinary text.

        Null or empty text produces an empty array. Every input row produces an output row, including duplicate rows
        and rows with a duplicate or null id. Other columns are ignored, and empty input produces an empty result.
        """
        kernels = self.kernels
        docs = df.select(
            col(id_column).alias("id"), sanitise_text(text_column).alias("text")
        )
        is_one_chunk = length("text") <= self.chunk_chars + self.overlap
        ids = map_column(
            lambda texts: kernels().encode_chunks(texts), "array<int>", col("text")
        )
        short_docs = docs.filter(is_one_chunk).select("id", ids)
        return short_docs.union(
            self._stitched(self._scanned_chunks(docs.filter(~is_one_chunk)))
        ).toDF(id_column, "ids")

    def decode(self, ids: ColumnLike) -> Column:
        """Decode token ids to concatenated raw bytes, which may be invalid UTF-8. Null and unknown ids are skipped."""
        kernels = self.kernels
        return map_column(
            lambda id_lists: kernels().decode(id_lists), "binary", as_column(ids)
        )

    def _scanned_chunks(self, docs: DataFrame) -> DataFrame:
        """Split texts into chunks with pre-token ``lengths``. Counting ``copies`` also shuffles them across tasks."""
        # Extract all chunks in one regex pass; ``substring`` would rescan from the start of the text for each chunk.
        chunk_pattern = f"(?s)(?=(.{{1,{self.chunk_chars + self.overlap}}}+)).{{1,{self.chunk_chars}}}+"
        keyed = docs.withColumn("key", concat(sha2("text", 256), to_json(array("id"))))
        exploded = posexplode(regexp_extract_all("text", lit(chunk_pattern))).alias(
            "number", "text"
        )
        chunks = keyed.select("key", "id", exploded)
        kernels = self.kernels
        lengths = map_column(
            lambda texts: kernels().scan(texts), "array<int>", col("text")
        )
        return (
            chunks.groupBy(*chunks.columns)
            .agg(count("*").alias("copies"))
            .withColumn("lengths", lengths)
        )

    def _stitched(self, chunks: DataFrame) -> DataFrame:
        """Stitch and encode chunks, repartitioning so that each document's chunks stream through one task in order."""
        kernels = self.kernels
        chunk_chars = self.chunk_chars
        sorted_chunks = chunks.repartition("key").sortWithinPartitions("key", "number")
        schema = f"id {chunks.schema['id'].dataType.simpleString()}, copies bigint, ids array<int>"
        encoded = sorted_chunks.mapInArrow(
            lambda batches: kernels().encode_texts(batches, chunk_chars), schema
        )
        return encoded.select("id", "ids", explode(sequence(lit(1), "copies"))).select(
            "id", "ids"
        )


class _WorkerKernels:
    """Per-worker kernels for encoding and decoding Arrow batches. Lookup tables are built lazily."""

    def __init__(self, ranks: Ranks):
        self.ranks = ranks
        self.piece_ids = PieceIdCache(ranks)
        self.split = regex.compile(ranks.pattern).findall

    @cached_property
    def tokens(self) -> pa.Array:
        return pa.array([*self.ranks.tokens(), b""], pa.large_binary())

    def scan(self, texts: pa.Array) -> pa.Array:
        return _unpack_int_lists(
            [piece_lengths(text, self.split).tobytes() for text in texts.to_pylist()]
        )

    def encode_chunks(self, texts: pa.Array) -> pa.Array:
        return _unpack_int_lists(
            [self.piece_ids.of_all(self.split(text)) for text in texts.to_pylist()]
        )

    def encode_texts(
        self, batches: Iterator[pa.RecordBatch], chunk_chars: int
    ) -> Iterator[pa.RecordBatch]:
        def to_chunk(row: pa.RecordBatch) -> Chunk:
            text, chunk_index, lengths = (
                row[name][0] for name in ("text", "number", "lengths")
            )
            return Chunk.of(
                text.as_py(),
                chunk_index.as_py() * chunk_chars,
                lengths.values.to_numpy(),
            )

        rows = (batch[i : i + 1] for batch in batches for i in range(len(batch)))
        for _, group in groupby(rows, lambda row: row["key"][0].as_py()):
            first = next(group)
            packed = b"".join(
                map(
                    self.piece_ids.of_all,
                    stitch_chunks(map(to_chunk, chain([first], group)), self.split),
                )
            )
            yield first.select(["id", "copies"]).append_column(
                "ids", _unpack_int_lists([packed])
            )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self.tokens) - 1
        data, offsets = to_byte_buffer(
            self.tokens.take(np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id))
        )
        row_bounds = np.cumulative_sum(
            id_lists.value_lengths().fill_null(0).to_numpy(), include_initial=True
        )
        return from_byte_buffer(data, offsets[row_bounds]).cast(pa.binary())


def _unpack_int_lists(packed: Sequence[bytes]) -> pa.Array:
    """Convert byte strings of packed 32-bit integers to an Arrow array with one list per byte string."""
    values = np.frombuffer(b"".join(packed), np.int32)
    offsets = np.cumsum([0, *map(len, packed)]) // values.itemsize
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
